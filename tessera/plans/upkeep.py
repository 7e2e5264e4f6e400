"""Upkeep of the stored fragments: even ranges, and Diagnostic timestamps that lost their fraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import running_totals
from tessera.plans.common import STORE_TABLES, in_parallel, warehouse
from tessera.session import checkpoint_root
from tessera.sources.tables import SCHEMAS, Warehouse

STORED_KEY = ["fragment", "vin", "ts"]


def _stores(wh: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    """The stores as the folder has them, or the given ones on a first run."""
    return {
        group: wh.adopt_if_missing(table, f"{data_dir.rstrip('/')}/{table}.parquet", SCHEMAS[table])
        for group, table in STORE_TABLES.items()
    }


def _keys(stores: dict[str, DataFrame]) -> DataFrame:
    """The keys of all stored rows; ``operational`` and ``diagnostic`` are 1 for a row of that store."""
    flags = lambda group: [F.lit(int(g == group)).alias(g.lower()) for g in STORE_TABLES]
    return reduce(DataFrame.unionByName, [df.select(*STORED_KEY, *flags(g)) for g, df in stores.items()])


# ----- rebalance_stores ---------------------------------------------------------------------
def rebalance_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None, parts: int = 4) -> DataFrame:
    """Move both stores to ``parts`` new ranges with nearly equal numbers of stored rows; count what
    each range holds, what moved, and what the two groups rebuild.

    A vehicle goes by the number of rows stored for smaller vins, found from one count for each
    vehicle without a global sort. The few new ranges then become an expression, so the stores are
    rewritten in one pass each.
    """
    wh = warehouse(spark, "rebalance_stores", out_dir)
    stores = _stores(wh, data_dir)
    keys = _keys(stores)
    per_vin = keys.groupBy("vin").agg(F.count(F.lit(1)).alias("c"))
    total = per_vin.agg(F.sum("c")).first()[0] or 1
    part = F.expr(f"c_before * {parts} div {total}")
    placed = running_totals(per_vin, "vin", ["c"]).groupBy((part + 1).alias("n"))
    # One row for each new range.
    ranges = placed.agg(F.min("vin").alias("vin_from"), F.max("vin").alias("vin_to")).orderBy("n").collect()
    layout = spark.createDataFrame([(f"H{r.n}", r.vin_from, r.vin_to) for r in ranges], SCHEMAS["fragment_ranges"])
    target = F.col("fragment")
    for r in ranges:
        target = F.when(F.col("vin").between(r.vin_from, r.vin_to), f"H{r.n}").otherwise(target)

    per_key = keys.groupBy(target.alias("new"), "vin", "ts").agg(
        F.sum("operational").alias("o"), F.sum("diagnostic").alias("d"), F.count_if(F.col("fragment") != target).alias("moved")
    )
    counts = per_key.groupBy(F.col("new").alias("fragment")).agg(
        F.sum("o").alias("operational_rows"), F.sum("d").alias("diagnostic_rows"),
        F.sum("moved").alias("moved_rows"), F.sum(F.col("o") * F.col("d")).alias("rebuilt_rows"),
    )
    in_parallel(
        *[lambda g=g, t=t: wh.replace(t, stores[g].withColumn("fragment", target), ["fragment"]) for g, t in STORE_TABLES.items()],
        lambda: wh.replace("fragment_ranges", layout),
    )
    return layout.join(counts, "fragment")


REBALANCE_STORES_SQL = """
WITH s AS (
  SELECT fragment, vin, ts, 1 AS o, 0 AS d FROM operational_store
  UNION ALL SELECT fragment, vin, ts, 0, 1 FROM diagnostic_store
),
v AS (SELECT vin, count(*) AS c FROM s GROUP BY vin),
n AS (SELECT vin, 'H' || (1 + (4 * (sum(c) OVER (ORDER BY vin) - c)) // (SELECT count(*) FROM s))::BIGINT AS new FROM v),
k AS (
  SELECT new, vin, ts, sum(o) AS o, sum(d) AS d, count(*) FILTER (WHERE fragment <> new) AS moved
  FROM s JOIN n USING (vin) GROUP BY ALL
)
SELECT new AS fragment, min(vin) AS vin_from, max(vin) AS vin_to, sum(o)::BIGINT AS operational_rows,
       sum(d)::BIGINT AS diagnostic_rows, sum(moved)::BIGINT AS moved_rows, sum(o * d)::BIGINT AS rebuilt_rows
FROM k GROUP BY new
"""


# ----- rematch_truncated_timestamps ---------------------------------------------------------
def rematch_truncated_timestamps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Diagnostic keys that only seem to lack their Operational row because their timestamp was cut to
    milliseconds, with the full timestamp; the Diagnostic store is rewritten with it.

    A key is repaired if just one Operational key without a partner falls into its millisecond.
    Both sides meet in one grouping by vehicle and millisecond, with no join.
    """
    checkpoint_root(spark)
    wh = warehouse(spark, "rematch_truncated_timestamps", out_dir)
    stores = _stores(wh, data_dir)
    per_key = _keys(stores).groupBy(*STORED_KEY).agg(F.sum("operational").alias("o"), F.sum("diagnostic").alias("d"))
    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', ts)")
    fraction = F.pmod(micros, F.lit(1000))
    cut = (F.col("o") == 0) & (fraction == 0)
    alone = per_key.filter((F.col("d") == 0) | cut).groupBy("fragment", "vin", (micros - fraction).alias("ms"))
    repaired = alone.agg(
        F.min(F.when(cut, F.col("ts"))).alias("stored_ts"), F.min(F.when(F.col("d") == 0, F.col("ts"))).alias("repaired_ts"),
        F.count_if(F.col("d") == 0).alias("partners"), F.sum("d").alias("copies"),
    ).filter(F.col("stored_ts").isNotNull() & (F.col("partners") == 1)).drop("ms", "partners").checkpoint()
    full = repaired.select("fragment", "vin", F.col("stored_ts").alias("ts"), "repaired_ts")
    mended = stores["Diagnostic"].join(full, STORED_KEY, "left").withColumn("ts", F.coalesce("repaired_ts", "ts"))
    wh.replace(STORE_TABLES["Diagnostic"], mended.select(*stores["Diagnostic"].columns), ["fragment"])
    return repaired


REMATCH_TRUNCATED_TIMESTAMPS_SQL = """
WITH d AS (
  SELECT fragment, vin, ts, count(*) AS copies FROM diagnostic_store s
  WHERE epoch_us(ts) % 1000 = 0 AND NOT EXISTS (
    SELECT 1 FROM operational_store o WHERE o.fragment = s.fragment AND o.vin = s.vin AND o.ts = s.ts)
  GROUP BY ALL
),
o AS (
  SELECT DISTINCT fragment, vin, ts FROM operational_store s
  WHERE NOT EXISTS (
    SELECT 1 FROM diagnostic_store d WHERE d.fragment = s.fragment AND d.vin = s.vin AND d.ts = s.ts)
)
SELECT d.fragment, d.vin, d.ts AS stored_ts, min(o.ts) AS repaired_ts, any_value(d.copies) AS copies
FROM d JOIN o ON o.fragment = d.fragment AND o.vin = d.vin AND date_trunc('milliseconds', o.ts) = d.ts
GROUP BY d.fragment, d.vin, d.ts HAVING count(*) = 1
"""
