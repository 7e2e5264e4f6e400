"""Running totals over a globally ordered column, computed without one global window.

A window ``ORDER BY`` with no partition runs on one task. Instead the rows are range
partitioned on the order column, each partition is summed, the handful of partition totals
are turned into offsets, and each row adds its partition's offset to a running total within
its own partition. Every step is distributed; only one row per partition reaches the
driver's plan as a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def running_totals(df: DataFrame, order_by: str, values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``{v}_before`` for each value column: the sum of ``v`` over all rows that
    come strictly before the row in ``order_by`` order. ``order_by`` must be unique."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before_pid = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded, single-task window and a safe broadcast.
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{v}").over(before_pid), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    within = Window.partitionBy("_pid").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{v}_before") for v in values],
    )


def previous_in_order(df: DataFrame, group: str, order_by: str, values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``prev_{v}`` for each value column: the value on the previous row of the same
    ``group`` in ``order_by`` order, null on a group's first row.

    A window partitioned by ``group`` would put a group with a third of the rows on one task.
    Instead rows are range partitioned on ``(group, order_by)``, so a large group is cut into
    consecutive slices over several tasks; the previous row is taken within each slice, and each
    slice's first row takes the last row of the nearest non-empty slice before it, one row per
    slice, passed as a bounded broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [group, order_by, *[v for v in values if v not in (group, order_by)]]
    ranged = (
        df.repartitionByRange(n, group, order_by)
        .sortWithinPartitions(group, order_by)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    last_row = ranged.groupBy("_pid").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(group, order_by)).alias("_last")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    boundary = last_row.select("_pid", F.last("_last", ignorenulls=True).over(before).alias("_edge"))
    within = Window.partitionBy("_pid").orderBy(group, order_by)
    staged = ranged.join(F.broadcast(boundary), "_pid", "left").withColumn("_rn", F.row_number().over(within))
    same_group = F.col(f"_edge.{group}") == F.col(group)
    out = staged
    for v in values:
        in_slice = F.lag(v).over(within)
        from_edge = F.when((F.col("_rn") == 1) & same_group, F.col(f"_edge.{v}"))
        out = out.withColumn(f"prev_{v}", F.when(F.col("_rn") > 1, in_slice).otherwise(from_edge))
    prev_group = F.when(F.col("_rn") > 1, F.lag(group).over(within)).otherwise(F.col(f"_edge.{group}"))
    out = out.withColumn("_prev_group", prev_group)
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(F.col("_prev_group") == F.col(group), F.col(f"prev_{v}")))
    return out.select(*df.columns, *[f"prev_{v}" for v in values])
