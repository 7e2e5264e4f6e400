"""Data-quality jobs over the raw log table: rules, duplicates, domains, lateness, spellings."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import canonical_location, canonical_vin
from tessera.operators import conform as cf
from tessera.operators.ordering import previous_in_order
from tessera.operators.tables import ordered_listing as ordered_listing_of
from tessera.operators.tables import row_counts
from tessera.plans.common import RAW_COLUMNS, VALIDATED_SQL, load_logs, warehouse
from tessera.sources.tables import read_table


# ----- conform_and_validate_logs ------------------------------------------------------------
def conform_and_validate_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conform the raw readings to the six-column schema, quarantine rule breakers with the
    rule each breaks, and write the validated table (a new version replacing the last)."""
    logs = load_logs(spark, data_dir)
    wh = warehouse(spark, "conform_and_validate_logs", out_dir)
    wh.replace("quarantined_logs", cf.quarantine(logs))
    return wh.replace("validated_logs", cf.validated_logs(logs))


CONFORM_AND_VALIDATE_LOGS_SQL = f"""
WITH {VALIDATED_SQL}
SELECT ts, vin, speed, fuel_level, location, engine_temp FROM s
"""


# ----- conform_logs -------------------------------------------------------------------------
def conform_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw readings in the fixed six-column log schema, every row kept."""
    return cf.conform(load_logs(spark, data_dir))


CONFORM_LOGS_SQL = """
SELECT ts, vin, speed, fuel_level, location, engine_temp FROM vehicle_logs
"""


# ----- constraint_audit ---------------------------------------------------------------------
def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the log table's not-null, maximum-length and primary-key rules."""
    return cf.constraint_audit(load_logs(spark, data_dir))


CONSTRAINT_AUDIT_SQL = """
SELECT 'not_null' AS rule, 'ts' AS target, count(*) FILTER (WHERE ts IS NULL) AS violations FROM vehicle_logs
UNION ALL SELECT 'not_null', 'vin', count(*) FILTER (WHERE vin IS NULL) FROM vehicle_logs
UNION ALL SELECT 'not_null', 'speed', count(*) FILTER (WHERE speed IS NULL) FROM vehicle_logs
UNION ALL SELECT 'not_null', 'fuel_level', count(*) FILTER (WHERE fuel_level IS NULL) FROM vehicle_logs
UNION ALL SELECT 'not_null', 'location', count(*) FILTER (WHERE location IS NULL) FROM vehicle_logs
UNION ALL SELECT 'not_null', 'engine_temp', count(*) FILTER (WHERE engine_temp IS NULL) FROM vehicle_logs
UNION ALL SELECT 'max_length', 'vin', count(*) FILTER (WHERE length(vin) > 20) FROM vehicle_logs
UNION ALL SELECT 'max_length', 'location', count(*) FILTER (WHERE length(location) > 100) FROM vehicle_logs
UNION ALL SELECT 'primary_key', 'vin, ts', coalesce(sum(n - 1), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM vehicle_logs WHERE vin IS NOT NULL AND ts IS NOT NULL GROUP BY vin, ts)
"""


# ----- duplicate_keys -----------------------------------------------------------------------
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one reading, with copies, distinct versions and arrival span."""
    logs = load_logs(spark, data_dir).filter(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    # Partitioned once by key: the per-version and the per-key aggregation both run in place.
    per_version = logs.repartition("vin", "ts").groupBy("vin", "ts", *cf.VALUES).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("lo"), F.max("received_at").alias("hi")
    )
    per_key = per_version.groupBy("vin", "ts").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_received"),
        F.max("hi").alias("last_received"),
    )
    return per_key.filter(F.col("copies") > 1).select(
        "vin", "ts", F.col("copies").cast("bigint").alias("copies"), F.col("versions").cast("bigint").alias("versions"),
        "first_received", "last_received",
    )


DUPLICATE_KEYS_SQL = """
SELECT vin, ts, count(*) AS copies, count(DISTINCT (speed, fuel_level, location, engine_temp)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM vehicle_logs WHERE vin IS NOT NULL AND ts IS NOT NULL
GROUP BY vin, ts HAVING count(*) > 1
"""


# ----- exact_duplicate_rows -----------------------------------------------------------------
def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once with all seven columns identical (nulls equal)."""
    logs = load_logs(spark, data_dir)
    return (
        logs.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies")).filter(F.col("copies") > 1)
    )


EXACT_DUPLICATE_ROWS_SQL = """
SELECT ts, vin, speed, fuel_level, location, engine_temp, received_at, count(*) AS copies
FROM vehicle_logs GROUP BY ALL HAVING count(*) > 1
"""


# ----- out_of_domain_readings ---------------------------------------------------------------
DOMAINS = {"speed": (0, 120), "fuel_level": (5, 100), "engine_temp": (70, 120)}


def out_of_domain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column, readings outside the column's domain and the extreme bad values.
    One global aggregate, unpivoted into three rows."""
    logs = load_logs(spark, data_dir)
    aggs = []
    for c, (lo, hi) in DOMAINS.items():
        bad = F.col(c).isNotNull() & ~F.col(c).between(lo, hi)
        aggs += [F.count_if(bad).alias(f"{c}_n"), F.min(F.when(bad, F.col(c))).alias(f"{c}_lo"),
                 F.max(F.when(bad, F.col(c))).alias(f"{c}_hi")]
    totals = logs.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_n").cast("bigint").alias("violations"),
                 F.col(f"{c}_lo").cast("int").alias("min_bad"), F.col(f"{c}_hi").cast("int").alias("max_bad"))
        for c in DOMAINS
    ])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


OUT_OF_DOMAIN_READINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi}) AS violations,
       min({c}) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi}) AS min_bad,
       max({c}) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi}) AS max_bad FROM vehicle_logs"""
    for c, (lo, hi) in DOMAINS.items()
)


# ----- late_arrivals ------------------------------------------------------------------------
LATE_AFTER_SECONDS = 3600


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading day: rows, rows over an hour late, rows received before their own time,
    and the greatest delay in whole seconds (truncated toward zero)."""
    logs = load_logs(spark, data_dir).filter(F.col("ts").isNotNull())
    delay = F.expr("timestampdiff(MICROSECOND, ts, received_at)")
    return logs.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        F.count_if(delay > LATE_AFTER_SECONDS * 1_000_000).cast("bigint").alias("late_rows"),
        F.count_if(delay < 0).cast("bigint").alias("early_rows"),
        F.max(F.expr("timestampdiff(MICROSECOND, ts, received_at) div 1000000")).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVALS_SQL = """
SELECT ts::DATE AS day, count(*) AS record_count,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE received_at < ts) AS early_rows,
       max(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000.0))::BIGINT AS max_delay_seconds
FROM vehicle_logs WHERE ts IS NOT NULL GROUP BY 1
"""


# ----- location_variants / vin_variants -----------------------------------------------------
def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location names written several ways that differ only in Unicode form, edge white space
    or case. Rows are counted per raw value first, so the normalization runs once per distinct
    spelling, not once per row."""
    logs = load_logs(spark, data_dir).filter(F.col("location").isNotNull())
    per_value = logs.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.withColumn("canonical", canonical_location("location"))
        .groupBy("canonical")
        .agg(F.count(F.lit(1)).cast("bigint").alias("variants"), F.sum("n").cast("bigint").alias("record_count"))
        .filter(F.col("variants") > 1)
    )


LOCATION_VARIANTS_SQL = """
WITH d AS (SELECT location, count(*) AS n FROM vehicle_logs WHERE location IS NOT NULL GROUP BY location),
c AS (SELECT lower(regexp_replace(nfc_normalize(location), '^\\s+|\\s+$', '', 'g')) AS canonical, n FROM d)
SELECT canonical, count(*) AS variants, sum(n)::BIGINT AS record_count FROM c GROUP BY canonical HAVING count(*) > 1
"""


def vin_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle numbers recorded in several spellings differing only by edge spaces or case."""
    logs = load_logs(spark, data_dir).filter(F.col("vin").isNotNull())
    per_value = logs.groupBy("vin").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.withColumn("canonical", canonical_vin("vin"))
        .filter(F.col("canonical") != "")
        .groupBy("canonical")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("variants"),
            F.sum("n").cast("bigint").alias("record_count"),
            F.coalesce(F.sum(F.when(F.col("vin") == F.col("canonical"), F.col("n"))), F.lit(0))
            .cast("bigint").alias("canonical_rows"),
        )
        .filter(F.col("variants") > 1)
    )


VIN_VARIANTS_SQL = """
WITH d AS (SELECT vin, count(*) AS n FROM vehicle_logs WHERE vin IS NOT NULL GROUP BY vin),
c AS (SELECT upper(regexp_replace(vin, '^\\s+|\\s+$', '', 'g')) AS canonical, vin, n FROM d)
SELECT canonical, count(*) AS variants, sum(n)::BIGINT AS record_count,
       coalesce(sum(n) FILTER (WHERE vin = canonical), 0)::BIGINT AS canonical_rows
FROM c WHERE canonical <> '' GROUP BY canonical HAVING count(*) > 1
"""


# ----- table_row_counts ---------------------------------------------------------------------
COUNTED_TABLES = (
    "vehicle_logs", "upload_lines", "operational_store", "diagnostic_store", "purge_requests",
    "fragment_ranges", "column_groups",
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table in one result."""
    return row_counts({t: read_table(spark, data_dir, t) for t in COUNTED_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS record_count FROM {t}" for t in COUNTED_TABLES
)


# ----- ordered_listing ----------------------------------------------------------------------
def ordered_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log table in ascending vin, then ts order, nulls first. A range-partitioned
    sort: the bounds are sampled on the whole key, so a vehicle holding a large share of the
    rows is spread over several tasks by time."""
    return ordered_listing_of(load_logs(spark, data_dir), ["vin", "ts"])


ORDERED_LISTING_SQL = """
SELECT * FROM vehicle_logs ORDER BY vin NULLS FIRST, ts NULLS FIRST
"""



# ----- vehicle_day_gaps ---------------------------------------------------------------------
def vehicle_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day: readings and the longest gap between consecutive readings, in the
    raw logs and in the stores (keys held by either group). A reading lost from both groups
    never shows in a key comparison, but it widens a gap in the stores.

    Readings are distinct ``(vin, ts)`` keys; a gap is attributed to the day of its later
    reading, in whole seconds. The previous reading is found without a per-vehicle window.
    """
    logs = load_logs(spark, data_dir).select("vin", "ts")
    stores = [read_table(spark, data_dir, t).select("vin", "ts") for t in ("operational_store", "diagnostic_store")]
    sides = {"source": logs, "store": stores[0].unionByName(stores[1])}
    per_day = []
    for name, keys in sides.items():
        distinct = keys.filter(F.col("vin").isNotNull() & F.col("ts").isNotNull()).distinct()
        gaps = previous_in_order(distinct, "vin", "ts", ["ts"]).select(
            "vin",
            F.to_date("ts").alias("day"),
            F.expr("timestampdiff(MICROSECOND, prev_ts, ts) div 1000000").alias("gap"),
        )
        per_day.append(gaps.groupBy("vin", "day").agg(
            F.count(F.lit(1)).alias(f"{name}_readings"), F.max("gap").alias(f"{name}_max_gap_seconds")
        ))
    joined = per_day[0].join(per_day[1], ["vin", "day"], "full_outer")
    return joined.select(
        "vin", "day",
        F.coalesce("source_readings", F.lit(0)).cast("bigint").alias("source_readings"),
        F.coalesce("store_readings", F.lit(0)).cast("bigint").alias("stored_readings"),
        F.col("source_max_gap_seconds").cast("bigint").alias("source_max_gap_seconds"),
        F.col("store_max_gap_seconds").cast("bigint").alias("store_max_gap_seconds"),
    )


VEHICLE_DAY_GAPS_SQL = """
WITH s AS (SELECT DISTINCT vin, ts FROM vehicle_logs WHERE vin IS NOT NULL AND ts IS NOT NULL),
sg AS (SELECT vin, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY vin ORDER BY ts))) // 1000000 AS gap FROM s),
sa AS (SELECT vin, ts::DATE AS day, count(*) AS n, max(gap) AS g FROM sg GROUP BY 1, 2),
k AS (SELECT vin, ts FROM operational_store UNION SELECT vin, ts FROM diagnostic_store),
kg AS (SELECT vin, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY vin ORDER BY ts))) // 1000000 AS gap FROM k),
ka AS (SELECT vin, ts::DATE AS day, count(*) AS n, max(gap) AS g FROM kg GROUP BY 1, 2)
SELECT coalesce(sa.vin, ka.vin) AS vin, coalesce(sa.day, ka.day) AS day,
       coalesce(sa.n, 0) AS source_readings, coalesce(ka.n, 0) AS stored_readings,
       sa.g AS source_max_gap_seconds, ka.g AS store_max_gap_seconds
FROM sa FULL JOIN ka ON sa.vin = ka.vin AND sa.day = ka.day
"""
