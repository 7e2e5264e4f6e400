"""What vehicles did: their trips, and how the record of each reading changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.conform import VALUES
from tessera.operators.ordering import previous_in_order
from tessera.plans.common import load_logs, warehouse

KEY = ("vin", "ts")
#: A pause longer than this ends a trip.
PAUSE_MINUTES = 30
MAX_SPEED = 120


# ----- vehicle_trips ------------------------------------------------------------------------
def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle's readings cut into trips wherever over 30 minutes pass without one: start,
    end, distinct reading times and the greatest plausible speed.

    Readings within the same half hour always belong to one trip, so they are first reduced to one
    row. What a vehicle's window then orders is a row per half hour, however many readings it sent.
    """
    speed = F.when(F.col("speed").between(0, MAX_SPEED), F.col("speed"))
    known = load_logs(spark, data_dir).filter(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    readings = known.groupBy(*KEY).agg(F.max(speed).alias("speed"))
    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', ts)")
    half_hour = micros - F.pmod(micros, F.lit(PAUSE_MINUTES * 60_000_000))
    slices = readings.groupBy("vin", half_hour.alias("slice")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.max("speed").alias("speed")
    )
    in_order = Window.partitionBy("vin").orderBy("slice")
    pause = F.expr("timestampdiff(MICROSECOND, before, first)") > PAUSE_MINUTES * 60_000_000
    starts = slices.withColumn("before", F.lag("last").over(in_order)).withColumn("starts", F.coalesce(pause, F.lit(True)).cast("int"))
    return starts.withColumn("trip", F.sum("starts").over(in_order)).groupBy("vin", "trip").agg(
        F.min("first").alias("trip_start"), F.max("last").alias("trip_end"),
        F.sum("n").cast("bigint").alias("readings"), F.max("speed").alias("max_speed"),
    ).drop("trip")


VEHICLE_TRIPS_SQL = """
WITH k AS (
  SELECT vin, ts, max(speed) FILTER (WHERE speed BETWEEN 0 AND 120) AS speed
  FROM vehicle_logs WHERE vin IS NOT NULL AND ts IS NOT NULL GROUP BY vin, ts
),
p AS (SELECT *, lag(ts) OVER (PARTITION BY vin ORDER BY ts) AS before FROM k),
t AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY vin ORDER BY ts) AS trip
  FROM p
)
SELECT vin, min(ts) AS trip_start, max(ts) AS trip_end, count(*) AS readings, max(speed) AS max_speed
FROM t GROUP BY vin, trip
"""


# ----- reading_version_history --------------------------------------------------------------
def reading_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All versions of every reading, corrected ones included: each distinct set of values of a
    ``(vin, ts)`` key, numbered by when it first arrived, and valid until the next one did.

    Copies are counted before the rows of a key meet, so a reading sent very often is one row for
    each of its versions by then. The history is written as a table, replacing an earlier one.
    """
    known = load_logs(spark, data_dir).filter(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    versions = known.groupBy(*KEY, *VALUES).agg(
        F.min("received_at").alias("valid_from"), F.count(F.lit(1)).cast("bigint").alias("copies")
    )
    in_order = Window.partitionBy(*KEY).orderBy("valid_from", "speed", "fuel_level", "location", "engine_temp")
    history = versions.select(
        *KEY, F.row_number().over(in_order).alias("version"), *VALUES,
        "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "copies",
    )
    return warehouse(spark, "reading_version_history", out_dir).replace("reading_versions", history)


READING_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT vin, ts, speed, fuel_level, location, engine_temp, min(received_at) AS valid_from, count(*) AS copies
  FROM vehicle_logs WHERE vin IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT vin, ts, row_number() OVER w AS version, speed, fuel_level, location, engine_temp,
       valid_from, lead(valid_from) OVER w AS valid_to, copies
FROM v
WINDOW w AS (PARTITION BY vin, ts ORDER BY valid_from, speed NULLS FIRST, fuel_level NULLS FIRST,
             location NULLS FIRST, engine_temp NULLS FIRST)
"""


# ----- vehicle_daily_summary ----------------------------------------------------------------
LONGEST_STEP_SECONDS = 1800


def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, distance, fuel used and greatest engine heat of every vehicle's day, from the last
    received plausible version of each reading.

    Each reading is set against the one before it, found without gathering a vehicle's readings in one
    task; the distance between two counts for the day of the earlier one.
    """
    plausible = "vin IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 120 AND fuel_level BETWEEN 5 AND 100 AND engine_temp BETWEEN 70 AND 120"
    version = F.max(F.struct("received_at", "speed", "fuel_level", "engine_temp")).alias("r")
    readings = load_logs(spark, data_dir).where(plausible).groupBy("vin", "ts").agg(version).select("vin", "ts", "r.speed", "r.fuel_level", "r.engine_temp")
    steps = previous_in_order(readings, "vin", "ts", ["ts", "speed", "fuel_level"])
    micros = F.expr("timestampdiff(MICROSECOND, prev_ts, ts)")
    driven = F.when(micros <= LONGEST_STEP_SECONDS * 1_000_000, F.col("prev_speed") * micros)
    part = lambda at, n, far, fuel, heat: F.struct(
        F.to_date(at).alias("day"), n.alias("n"), far.alias("far"), fuel.alias("fuel"), heat.alias("heat")
    )
    none = F.lit(0)
    days = steps.select("vin", F.explode(F.array(
        part("ts", F.lit(1), none.cast("long"), F.greatest(F.coalesce(F.col("prev_fuel_level") - F.col("fuel_level"), none), none), F.col("engine_temp")),
        part("prev_ts", none, F.coalesce(driven, none.cast("long")), none, F.lit(None).cast("int")),
    )).alias("p")).where("p.day IS NOT NULL")
    return days.groupBy("vin", "p.day").agg(
        F.sum("p.n").alias("readings"), (F.sum("p.far") / 3_600_000_000).alias("distance_km"), F.sum("p.fuel").alias("fuel_used"),
        F.max("p.heat").alias("max_engine_temp"),
    )


VEHICLE_DAILY_SUMMARY_SQL = """
WITH r AS (
  SELECT vin, ts, speed, fuel_level, engine_temp FROM vehicle_logs
  WHERE vin IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 120 AND fuel_level BETWEEN 5 AND 100 AND engine_temp BETWEEN 70 AND 120
  QUALIFY row_number() OVER (PARTITION BY vin, ts ORDER BY received_at DESC, speed DESC, fuel_level DESC, engine_temp DESC) = 1
),
s AS (
  SELECT *, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS gap, lag(fuel_level) OVER w - fuel_level AS fall
  FROM r WINDOW w AS (PARTITION BY vin ORDER BY ts)
)
SELECT vin, ts::DATE AS day, count(*) AS readings,
       coalesce(sum(speed * gap) FILTER (WHERE gap <= 1800000000), 0) / 3600000000 AS distance_km,
       coalesce(sum(fall) FILTER (WHERE fall > 0), 0)::BIGINT AS fuel_used, max(engine_temp) AS max_engine_temp
FROM s GROUP BY ALL
"""
