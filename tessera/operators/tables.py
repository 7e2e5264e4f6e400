"""Table-level operators: appending, replacing, counting and listing tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.conform import conform
from tessera.sources.tables import Warehouse


def append_rows(df: DataFrame, wh: Warehouse, name: str, tag: str | None = None) -> DataFrame:
    """Insert a query's rows into log table ``name`` by column name, in the fixed log schema."""
    wh.append(name, conform(df), tag=tag)
    return wh.read(name)


def materialize_replace(df: DataFrame, wh: Warehouse, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store a result as table ``name``, replacing an earlier one, and read it back."""
    return wh.replace(name, df, partition_by=partition_by)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, record_count)`` for every named table, 0 for an empty one."""
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("record_count")).select(
                F.lit(name).alias("table_name"), "record_count"
            )
            for name, df in tables.items()
        ],
    )


def ordered_listing(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """All rows in ascending order of ``by``, nulls first. A range-partitioned sort, so a
    hot leading value is still spread over tasks by the following columns."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in by])
