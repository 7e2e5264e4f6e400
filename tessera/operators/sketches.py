"""Estimates and layout proposals over the range column: distinct counts, quantiles, hot keys,
balanced boundaries, and splitting oversized ranges.

Every job starts from one map-side combined count per key value, so the hottest vehicle is
a single row however many readings it has; the ordered steps then run on those counts with
:func:`~tessera.operators.ordering.running_totals`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.layout import KeyRange
from tessera.operators.ordering import running_totals


def value_counts(df: DataFrame, column: str = "vin") -> DataFrame:
    """``(column, c)``: rows per non-null value, repeats counted."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("c"))


def heavy_hitters(df: DataFrame, column: str = "vin", report_share: float = 0.045) -> DataFrame:
    """Values holding at least ``report_share`` of the non-null rows, with their share.

    Shares are exact: per-value counts are combined map-side, so the shuffle carries one row
    per value and task, and the total is one global sum of those counts.
    """
    counts = value_counts(df, column)
    total = counts.agg(F.sum("c")).scalar()
    return counts.select(column, (F.col("c") / total).cast("double").alias("share_estimate")).filter(
        F.col("share_estimate") >= report_share
    )


def balanced_boundaries(counts: DataFrame, parts: int = 4, column: str = "vin", prefix: str = "R") -> DataFrame:
    """``parts`` contiguous ranges over the ordered values of ``counts`` (``column``, ``c``),
    each close to an equal share of the rows.

    Each value is placed by the midpoint of its rows in the running total, which keeps every
    cut within half a value's rows of its target; the only values fetched to the driver are
    the ``parts - 1`` cut ranks, nudged apart so no range is empty while enough values exist.
    """
    ranked = running_totals(counts.withColumn("_one", F.lit(1)), column, ["c", "_one"])
    stats = counts.agg(F.sum("c").alias("t"), F.count(F.lit(1)).alias("d")).first()
    total, distinct = int(stats["t"] or 0), int(stats["d"] or 0)
    if distinct == 0:
        cuts: list[int] = []
    else:
        mid = (F.col("c_before") * 2 + F.col("c")) * parts
        placed = ranked.withColumn("_part", F.least(F.floor(mid / F.lit(2 * total)), F.lit(parts - 1)))
        last_rank = placed.groupBy("_part").agg(F.max("_one_before").alias("r")).collect()
        by_part = {int(r["_part"]): int(r["r"]) for r in last_rank}
        cuts = _spread_cuts(by_part, parts, distinct)
    rank = F.col("_one_before")
    part = F.lit(parts - 1)
    for i in reversed(range(len(cuts))):
        part = F.when(rank <= cuts[i], F.lit(i)).otherwise(part)
    assigned = ranked.withColumn("_part", part)
    per_part = assigned.groupBy("_part").agg(
        F.min(column).alias("vin_from"), F.max(column).alias("vin_to"), F.sum("c").cast("bigint").alias("record_count")
    )
    names = counts.sparkSession.createDataFrame(
        [(i, f"{prefix}{i + 1}") for i in range(parts)], "_part int, fragment string"
    )
    return names.join(per_part, "_part", "left").select(
        "fragment", "vin_from", "vin_to", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")
    )


def _spread_cuts(last_rank_by_part: dict[int, int], parts: int, distinct: int) -> list[int]:
    """Ranks of the last value of parts ``0 .. parts-2``, strictly increasing when possible."""
    cuts = []
    prev = -1
    for i in range(parts - 1):
        r = max((v for p, v in last_rank_by_part.items() if p <= i), default=-1)
        cuts.append(max(r, prev + 1) if distinct >= parts else r)
        prev = cuts[-1]
    if distinct >= parts:
        for i in reversed(range(parts - 1)):
            ceiling = distinct - (parts - i)
            cuts[i] = min(cuts[i], ceiling if i == parts - 2 else min(ceiling, cuts[i + 1] - 1))
    return cuts


@dataclass(frozen=True)
class SizedRange:
    name: str
    low: str
    high: str


def split_oversized(counts: DataFrame, ranges: list[KeyRange], parts_cap: int = 8, column: str = "vin") -> DataFrame:
    """Repeatedly split the range with the most rows at its median value until no range with
    at least two values holds more than ``ceil(C / parts_cap)`` rows, C the covered rows.

    ``counts`` is ``(column, c)``. One running total over all values is written first. Each round
    then picks the largest splittable range from one small aggregate, and its median value is a
    filter on that total: nothing is sorted again.
    """
    spark = counts.sparkSession
    ordered = running_totals(counts, column, ["c"]).checkpoint()
    current = [SizedRange(r.name, r.low, r.high) for r in ranges]

    def labelled(rs: list[SizedRange]) -> DataFrame:
        expr = None
        for r in rs:
            cond = F.col(column).between(F.lit(r.low), F.lit(r.high))
            expr = F.when(cond, F.lit(r.name)) if expr is None else expr.when(cond, F.lit(r.name))
        return ordered.withColumn("fragment", expr if expr is not None else F.lit(None).cast("string")).filter(
            F.col("fragment").isNotNull()
        )

    covered = labelled(current).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("t")).first()["t"]
    cap = -(-int(covered) // parts_cap)
    while True:
        sizes = labelled(current).groupBy("fragment").agg(
            F.sum("c").alias("n"), F.count(F.lit(1)).alias("k"), F.min("c_before").alias("before"), F.max(column).alias("last")
        ).collect()
        candidates = [s for s in sizes if s["n"] > cap and s["k"] >= 2]
        if not candidates:
            break
        largest = min(candidates, key=lambda s: (-s["n"], s["fragment"]))
        name, last = largest["fragment"], largest["last"]
        target = next(r for r in current if r.name == name)
        inside = ordered.filter(F.col(column).between(target.low, target.high))
        half = (F.col("c_before") - largest["before"] + F.col("c")) * 2 >= largest["n"]
        reached = inside.filter(half).agg(F.min(column).alias("v")).first()["v"]
        if reached == last:
            reached = inside.filter(F.col(column) < last).agg(F.max(column).alias("v")).first()["v"]
        upper = inside.filter(F.col(column) > reached).agg(F.min(column).alias("v")).first()["v"]
        i = current.index(target)
        current[i:i + 1] = [SizedRange(f"{name}a", target.low, reached), SizedRange(f"{name}b", upper, target.high)]
    final = labelled(current).groupBy("fragment").agg(F.sum("c").cast("bigint").alias("record_count"))
    layout = spark.createDataFrame([(r.name, r.low, r.high) for r in current], "fragment string, vin_from string, vin_to string")
    return layout.join(final, "fragment", "left").select(
        "fragment", "vin_from", "vin_to", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")
    )
