"""Exact-size reproducible samples and deletion by key.

Samples order rows by a seeded md5 draw (see :mod:`tessera.functions.draws`). A global sample
is a top-n, planned as a per-partition top-n merged on one task, so only ``n`` rows per task
move. A per-stratum sample is a ranked window whose limit Spark applies before the shuffle as
well as after it, so a huge stratum still sends at most ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.draws import DEFAULT_SEED, draw_key, vehicle_draw_key


def sample_exact(
    df: DataFrame,
    n: int,
    vin: str = "vin",
    ts: str = "ts",
    seed: int = DEFAULT_SEED,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """The first ``n`` rows by ``(draw, vin, ts, *tiebreak)`` (all, if fewer), with
    ``draw_rank`` 1..n. The top-n is taken per partition and merged, never a full sort."""
    order = ["_draw", vin, ts, *tiebreak]
    top = df.withColumn("_draw", draw_key(vin, ts, seed)).orderBy(*order).limit(n)
    ranked = top.withColumn("draw_rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.drop("_draw")


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], n: int, vin: str = "vin", ts: str = "ts", seed: int = DEFAULT_SEED
) -> DataFrame:
    """The first ``n`` rows of every stratum by ``(draw, vin, ts)``, with ``draw_rank``."""
    w = Window.partitionBy(*strata).orderBy("_draw", vin, ts)
    return (
        df.withColumn("_draw", draw_key(vin, ts, seed))
        .withColumn("draw_rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("draw_rank") <= n)
        .drop("_draw")
    )


def sample_vehicles(df: DataFrame, n: int, vin: str = "vin", seed: int = DEFAULT_SEED) -> DataFrame:
    """Every row of ``n`` vehicles drawn by ``(md5(seed|vin), vin)`` among the non-null vins."""
    chosen = (
        df.select(vin)
        .filter(F.col(vin).isNotNull())
        .distinct()
        .withColumn("_draw", vehicle_draw_key(vin, seed))
        .orderBy("_draw", vin)
        .limit(n)
        .select(vin)
    )
    # The chosen side holds at most n rows, so broadcasting it is safe at any scale.
    return df.join(F.broadcast(chosen), vin, "left_semi").select(*df.columns)


def delete_by_key(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``; a null key part matches nothing."""
    return df.join(keys.select(*on).distinct(), list(on), "left_anti").select(*df.columns)
