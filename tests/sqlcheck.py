"""Running reference SQL in DuckDB over the same Parquet tables and comparing results."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = (
    "vehicle_logs", "upload_lines", "operational_store", "diagnostic_store", "purge_requests",
    "fragment_ranges", "column_groups", "orders", "customer", "lineitem", "nation", "region",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def expected(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(data_dir).execute(sql)
    return [c[0] for c in cur.description], [tuple(norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, data_dir: str, sql: str) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    cols, want = expected(data_dir, sql)
    assert list(df.columns) == cols
    got = rows_of(df)
    assert sorted(got, key=_key) == sorted(want, key=_key)
