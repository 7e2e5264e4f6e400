"""From raw logs to fragments fit for use: one spelling, plausible values, the last correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import canonical_vin, tidy_location
from tessera.operators import fragments as fr
from tessera.operators.conform import MAX_LENGTH
from tessera.plans.common import in_parallel, load_layout, load_logs, warehouse
from tessera.plans.quality import DOMAINS
from tessera.session import checkpoint_root
from tessera.sources.tables import LOG_COLUMNS, read_table

KEY = ["vin", "ts"]


def standard_locations(logs: DataFrame) -> DataFrame:
    """For every ``location`` as written, its ``standard`` form: of the tidied forms that differ in
    case only, the one that most rows carry, and of several the smallest."""
    written = logs.filter(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    tidy = written.withColumn("tidy", tidy_location("location")).checkpoint()
    forms = tidy.groupBy(F.lower("tidy").alias("folded"), "tidy").agg(F.sum("n").alias("n"))
    best = forms.groupBy("folded").agg(F.min(F.struct(-F.col("n"), "tidy")).alias("b")).select("folded", F.col("b.tidy").alias("standard"))
    return tidy.withColumn("folded", F.lower("tidy")).join(best, "folded").select("location", "standard")


def build_clean_fragments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw logs as clean fragments: vins and locations in one spelling, implausible, unplaced and
    purged rows quarantined with the first reason that applies, and of each reading the row received
    last. One table is written for each column group; their rejoined rows are counted against the
    result, and a difference is an error.
    """
    checkpoint_root(spark)
    wh, layout, logs = warehouse(spark, "build_clean_fragments", out_dir), load_layout(spark, data_dir), load_logs(spark, data_dir)
    requests = read_table(spark, data_dir, "purge_requests").select(canonical_vin("vin").alias("vin"), "ts")
    purged = requests.filter(F.col("ts").isNotNull()).distinct().withColumn("purged", F.lit(True))
    rows = logs.withColumn("vin", canonical_vin("vin")).join(standard_locations(logs), "location", "left")
    rows = rows.withColumn("location", F.col("standard")).join(purged, KEY, "left").withColumn("fragment", layout.range_of())

    checks = [(F.col(c).isNull(), f"no_{c}") for c in LOG_COLUMNS]
    checks += [(~F.length(c).between(1, n), f"length_of_{c}") for c, n in MAX_LENGTH.items()]
    checks += [(~F.col(c).between(low, high), f"implausible_{c}") for c, (low, high) in DOMAINS.items()]
    checks += [(F.col("fragment").isNull(), "outside_ranges"), (F.col("purged").isNotNull(), "purged")]
    reason = F.coalesce(*(F.when(fails, F.lit(name)) for fails, name in checks))
    judged = rows.select("fragment", *LOG_COLUMNS, "received_at", reason.alias("reason")).checkpoint()

    order = ["received_at", "speed", "fuel_level", "engine_temp", "location"]
    last = judged.filter(F.col("reason").isNull()).groupBy("fragment", *KEY).agg(F.max(F.struct(*order)).alias("r"))
    clean = last.select("fragment", "ts", "vin", *(f"r.{c}" for c in ("speed", "fuel_level", "location", "engine_temp", "received_at")))
    clean = wh.replace("clean_readings", clean, ["fragment"])
    groups = {g.name: clean.select("fragment", *KEY, *g.columns) for g in layout.groups}
    in_parallel(
        lambda: wh.replace("quarantined_rows", judged.filter(F.col("reason").isNotNull())),
        *[lambda g=g, df=df: wh.replace(f"{g.lower()}_fragments", df, ["fragment"]) for g, df in groups.items()],
    )
    written = {g: wh.read(f"{g.lower()}_fragments") for g in groups}
    rebuilt, expected = fr.reconstruct(written, layout).count(), clean.count()
    if rebuilt != expected:
        raise RuntimeError(f"the written groups rejoin to {rebuilt} rows instead of {expected}")
    return clean


BUILD_CLEAN_FRAGMENTS_SQL = r"""
WITH l AS (
  SELECT ts, upper(regexp_replace(vin, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')) AS vin, speed, fuel_level,
         regexp_replace(nfc_normalize(location), '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g') AS tidy, engine_temp, received_at
  FROM vehicle_logs
),
f AS (
  SELECT lower(tidy) AS folded, tidy AS location FROM (SELECT tidy, count(*) AS n FROM l WHERE tidy IS NOT NULL GROUP BY tidy)
  QUALIFY row_number() OVER (PARTITION BY lower(tidy) ORDER BY n DESC, tidy) = 1
),
p AS (
  SELECT DISTINCT upper(regexp_replace(vin, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')) AS vin, ts
  FROM purge_requests WHERE ts IS NOT NULL
)
SELECT r.fragment, l.ts, l.vin, speed, fuel_level, f.location, engine_temp, received_at
FROM l JOIN f ON f.folded = lower(l.tidy) JOIN fragment_ranges r ON l.vin BETWEEN r.vin_from AND r.vin_to
WHERE l.ts IS NOT NULL AND length(l.vin) BETWEEN 1 AND 20 AND length(f.location) BETWEEN 1 AND 100
  AND speed BETWEEN 0 AND 120 AND fuel_level BETWEEN 5 AND 100 AND engine_temp BETWEEN 70 AND 120
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.vin = l.vin AND p.ts = l.ts)
QUALIFY row_number() OVER (PARTITION BY l.vin, l.ts ORDER BY received_at DESC, speed DESC, fuel_level DESC,
                           engine_temp DESC, f.location DESC) = 1
"""
