"""Jobs that size the data before a distributed split: estimates and proposed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments as fr
from tessera.operators import sketches as sk
from tessera.plans.common import load_layout, load_logs
from tessera.session import checkpoint_root

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_vins_per_fragment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per range (HyperLogLog++, mergeable per task), 0 when empty."""
    layout = load_layout(spark, data_dir)
    assigned = fr.assign_ranges(load_logs(spark, data_dir).select("vin"), layout)
    est = assigned.groupBy("fragment").agg(F.approx_count_distinct("vin", DISTINCT_RSD).alias("e"))
    return layout.ranges_frame(spark).join(est, "fragment", "left").select(
        "fragment", F.coalesce("e", F.lit(0)).cast("double").alias("distinct_vins_estimate")
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range: exact count of non-null speeds and their approximate 50th, 90th and 99th
    percentiles from a mergeable quantile sketch; null for an empty range."""
    layout = load_layout(spark, data_dir)
    assigned = fr.assign_ranges(load_logs(spark, data_dir).select("vin", "speed"), layout).filter(
        F.col("speed").isNotNull()
    )
    q = assigned.groupBy("fragment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("speed", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return layout.ranges_frame(spark).join(q, "fragment", "left").select(
        "fragment",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_heavy_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles holding a large share of the rows with a non-null vin: every share of 5% or
    more is reported, none under 4%. Shares are computed exactly from combined counts."""
    return sk.heavy_hitters(load_logs(spark, data_dir).select("vin"), "vin", report_share=0.045)


def balanced_range_boundaries(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Four contiguous vin ranges with nearly equal rows, as a proposed horizontal layout."""
    checkpoint_root(spark)
    counts = sk.value_counts(load_logs(spark, data_dir).select("vin")).checkpoint(eager=True)
    return sk.balanced_boundaries(counts, parts)


def split_oversized_fragments(spark: SparkSession, data_dir: str, parts_cap: int = 8) -> DataFrame:
    """Split the declared ranges at their median vehicle, largest first, until no range with
    two or more vehicles holds over an eighth of the covered rows."""
    checkpoint_root(spark)
    layout = load_layout(spark, data_dir)
    counts = sk.value_counts(load_logs(spark, data_dir).select("vin")).checkpoint(eager=True)
    return sk.split_oversized(counts, list(layout.ranges), parts_cap)


# Each recursion step replaces the largest splittable range by its two halves; the last step
# holds the final ranges.
SPLIT_OVERSIZED_FRAGMENTS_SQL = """
WITH RECURSIVE
v AS (SELECT vin, count(*)::BIGINT AS c FROM vehicle_logs WHERE vin IS NOT NULL GROUP BY vin),
cap AS (SELECT CAST(ceil(sum(v.c) / 8.0) AS BIGINT) AS cap
        FROM v JOIN fragment_ranges r ON v.vin BETWEEN r.vin_from AND r.vin_to),
steps(i, name, lo, hi) AS (
  SELECT 0, fragment, vin_from, vin_to FROM fragment_ranges
  UNION ALL
  (
    WITH cur AS (SELECT * FROM steps),
    sized AS (
      SELECT cur.i, cur.name, cur.lo, cur.hi, coalesce(sum(v.c), 0) AS n, count(v.vin) AS k
      FROM cur LEFT JOIN v ON v.vin BETWEEN cur.lo AND cur.hi GROUP BY ALL
    ),
    pick AS (SELECT sized.* FROM sized, cap WHERE n > cap AND k >= 2 ORDER BY n DESC, name LIMIT 1),
    members AS (
      SELECT v.vin, v.c, sum(v.c) OVER (ORDER BY v.vin) AS acc, row_number() OVER (ORDER BY v.vin DESC) AS from_end
      FROM pick JOIN v ON v.vin BETWEEN pick.lo AND pick.hi
    ),
    cut AS (
      SELECT (SELECT min(vin) FROM members, pick WHERE 2 * acc >= pick.n) AS reached,
             (SELECT vin FROM members WHERE from_end = 1) AS last_vin,
             (SELECT vin FROM members WHERE from_end = 2) AS before_last
    ),
    split AS (SELECT CASE WHEN reached = last_vin THEN before_last ELSE reached END AS vj FROM cut),
    upper AS (SELECT min(m.vin) AS vk FROM members m, split WHERE m.vin > split.vj)
    SELECT cur.i + 1, cur.name, cur.lo, cur.hi FROM cur WHERE EXISTS (SELECT 1 FROM pick)
      AND cur.name NOT IN (SELECT name FROM pick)
    UNION ALL
    SELECT pick.i + 1, pick.name || 'a', pick.lo, split.vj FROM pick, split
    UNION ALL
    SELECT pick.i + 1, pick.name || 'b', upper.vk, pick.hi FROM pick, upper
  )
),
final AS (SELECT * FROM steps WHERE i = (SELECT max(i) FROM steps))
SELECT final.name AS fragment, final.lo AS vin_from, final.hi AS vin_to, coalesce(sum(v.c), 0)::BIGINT AS record_count
FROM final LEFT JOIN v ON v.vin BETWEEN final.lo AND final.hi GROUP BY ALL
"""
