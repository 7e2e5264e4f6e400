"""Jobs that go on from day to day: several runs, or several files of a stream, end where one run does."""

from __future__ import annotations

import os
from hashlib import md5
from pathlib import Path

import pytest
from tessera.sources.tables import Warehouse, read_table
from tessera.streaming import alerts


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def with_part_of(spark, given: str, folder: str, table: str, condition: str) -> str:
    """A folder with the given tables, of which ``table`` has only some rows."""
    os.makedirs(folder)
    for name in os.listdir(given):
        if name != f"{table}.parquet":
            os.symlink(f"{given}/{name}", f"{folder}/{name}")
    read_table(spark, given, table).where(condition).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", [alerts.stream_overdue_parts, alerts.stream_sample_readings])
def test_streams_resume(spark, odd_dir, scratch, job):
    logs, source = read_table(spark, odd_dir, "vehicle_logs").orderBy("received_at").collect(), f"{scratch}/in"
    schema, step = read_table(spark, odd_dir, "vehicle_logs").schema, -(-len(logs) // 4)
    for start in range(0, len(logs), step):
        spark.createDataFrame(logs[start : start + step], schema).coalesce(1).write.mode("append").parquet(source)
        got = job(spark, odd_dir, f"{scratch}/out", source=source)
    assert rows(got) == rows(job(spark, odd_dir, f"{scratch}/out", source=source)) == rows(job(spark, odd_dir))
    if job is alerts.stream_overdue_parts:
        given = Warehouse(spark, f"{scratch}/out").read("alerts")
        assert given.groupBy("vin", "ts", "arrived_at").count().where("count > 1").count() == 0


def test_sample_is_drawn_from_few_readings(spark):
    # One range has 40,000 readings, each sent twice; the other has fewer than the sample.
    sent = spark.range(80_000).selectExpr("'H1' AS fragment", "'V' || id % 40000 AS vin", "TIMESTAMP_NTZ'2026-03-02 00:00:00' AS ts")
    few = spark.range(30).selectExpr("'H2' AS fragment", "'W' || id AS vin", "TIMESTAMP_NTZ'2026-03-02 00:00:00' AS ts")
    left = [(r.fragment, r.vin) for r in alerts.least_draws(sent.unionByName(few), 50).collect()]
    draws = sorted((f"V{i}" for i in range(40_000)), key=lambda vin: md5(f"42|{vin}|2026-03-02 00:00:00.000000".encode()).hexdigest())
    assert all(left.count(("H1", vin)) == 2 for vin in draws[:50])
    assert len(left) < 1_000 and sum(fragment == "H2" for fragment, _ in left) == 30
