"""Streams that watch readings while they arrive: parts that are overdue, and a steady sample."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.draws import draw_key
from tessera.operators import fragments as fr
from tessera.plans.common import ASSIGNED_SQL, load_layout, warehouse
from tessera.streaming.jobs import run_stream, table_stream, tagged

ALERT = "vin string, ts timestamp_ntz, missing_fragment string, overdue_at timestamp_ntz, arrived_at timestamp_ntz"
OPEN = "vin string, ts timestamp_ntz, fragment string, o timestamp_ntz, d timestamp_ntz"
IN_TIME = datetime.timedelta(hours=1)


# ----- stream_overdue_parts -----------------------------------------------------------------
def _overdue(keys: DataFrame, now: Column) -> DataFrame:
    """Alerts for keys with the first arrival of each part, ``o`` and ``d`` (null: not yet)."""
    first, last = F.least("o", "d"), F.when(F.col("o").isNotNull() & F.col("d").isNotNull(), F.greatest("o", "d"))
    late = F.coalesce(last, now) > first + IN_TIME
    missing = F.when(F.col("o").isNull() | (F.col("o") > F.col("d")), "_Operational").otherwise("_Diagnostic")
    return keys.where(late).select(
        "vin", "ts", F.concat("fragment", missing).alias("missing_fragment"), (first + IN_TIME).alias("overdue_at"), last.alias("arrived_at")
    )


def stream_overdue_parts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alert when one column group of a reading has arrived and the other didn't follow within an hour.

    Files must come in the order of ``received_at``, which is the clock; rows within one may not. The
    first arrival of both parts of every reading is kept in the state store. Readings that still wait for a part are
    looked at again with each batch, so an alert doesn't need another row of its reading. The table
    ``alerts`` gets a row when a part is overdue, and another one if it arrives after all.
    """
    layout, wh = load_layout(spark, data_dir), warehouse(spark, "stream_overdue_parts", out_dir)
    rows = table_stream(spark, data_dir, "vehicle_logs", source, max_files_per_trigger)
    # Rows of no reading only move the clock.
    counts = F.col("ts").isNotNull() & layout.in_some_range()
    keyed = rows.withColumns({"vin": F.when(counts, F.col("vin")), "ts": F.when(counts, F.col("ts"))})
    arrival = lambda *parts: F.min(F.when(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in parts)), F.col("received_at")))
    parts = keyed.groupBy("vin", "ts").agg(
        arrival("speed", "fuel_level", "location").alias("o"), arrival("engine_temp").alias("d"), F.max("received_at").alias("seen")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        if wh.has_tag("waiting", tagged(batch_id)) or batch.isEmpty():
            return
        batch.persist()
        now = F.lit(batch.agg(F.max("seen")).first()[0])
        changed = batch.where("vin IS NOT NULL").withColumn("fragment", layout.range_of()).drop("seen")
        waiting = wh.read_or_empty("waiting", OPEN).join(changed, ["vin", "ts"], "left_anti").unionByName(changed)
        known = wh.read_or_empty("alerts", ALERT)
        # A re-sent row changes nothing about an alert that was given.
        same = lambda a, b: (a["vin"] == b["vin"]) & (a["ts"] == b["ts"]) & (b["arrived_at"].isNotNull() | a["arrived_at"].isNull())
        found = _overdue(waiting, now)
        wh.append("alerts", found.join(known, same(found, known), "left_anti"), tag=tagged(batch_id))
        still = waiting.where(F.col("o").isNull() != F.col("d").isNull()).where(F.least("o", "d") + IN_TIME >= now)
        wh.replace("waiting", still, tag=tagged(batch_id))
        batch.unpersist()

    run_stream(parts, wh, "overdue_parts", sink, mode="update", tables=[("alerts", ())])
    alerts = wh.read_or_empty("alerts", ALERT)
    return alerts.groupBy("vin", "ts", "missing_fragment", "overdue_at").agg(F.max("arrived_at").alias("arrived_at"))


STREAM_OVERDUE_PARTS_SQL = f"""
WITH {ASSIGNED_SQL},
p AS (
  SELECT fragment, vin, ts,
         min(received_at) FILTER (WHERE speed IS NOT NULL AND fuel_level IS NOT NULL AND location IS NOT NULL) AS o,
         min(received_at) FILTER (WHERE engine_temp IS NOT NULL) AS d
  FROM c WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT vin, ts, fragment || CASE WHEN o IS NULL OR o > d THEN '_Operational' ELSE '_Diagnostic' END AS missing_fragment,
       least(o, d) + INTERVAL 1 HOUR AS overdue_at, CASE WHEN o IS NOT NULL AND d IS NOT NULL THEN greatest(o, d) END AS arrived_at
FROM p
WHERE coalesce(CASE WHEN o IS NOT NULL AND d IS NOT NULL THEN greatest(o, d) END, (SELECT max(received_at) FROM vehicle_logs))
      > least(o, d) + INTERVAL 1 HOUR
"""


# ----- stream_sample_readings ---------------------------------------------------------------
SAMPLE = "fragment string, vin string, ts timestamp_ntz, deliveries bigint"
SAMPLE_SIZE = 1_000
#: The first 32 bits of a hash are less than this.
DRAWS = 1 << 32


def least_draws(rows: DataFrame, size: int) -> DataFrame:
    """The rows of each range whose hash is under a bound that leaves ``size`` readings or few more, or all
    if there are no more. So no task has to hold or sort the readings of a whole table.

    Hashes are spread evenly, so the number of readings tells where the bound lies. It is checked, and
    raised where too few readings are under it.
    """
    draw = F.conv(F.substring(draw_key(), 1, 8), 16, 10).cast("long")
    readings = rows.groupBy("fragment").agg(F.approx_count_distinct(F.xxhash64("vin", "ts")).alias("n")).collect()
    bounds = {r.fragment: min(DRAWS, 2 * (size + 50) * DRAWS // r.n) for r in readings}
    while True:
        bound = F.lit(0)
        for name, most in bounds.items():
            bound = F.when(F.col("fragment") == name, most).otherwise(bound)
        under = rows.where(draw < bound)
        held = {r.fragment: r.n for r in under.groupBy("fragment").agg(F.count_distinct("vin", "ts").alias("n")).collect()}
        few = [name for name, most in bounds.items() if most < DRAWS and held.get(name, 0) < size]
        if not few:
            return under
        bounds |= {name: min(DRAWS, 4 * bounds[name]) for name in few}


def stream_sample_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None, size: int = SAMPLE_SIZE,
) -> DataFrame:
    """The ``size`` readings of every range whose seeded hash is least, kept while readings stream in.

    A reading that isn't among them at its first delivery never will be, since their greatest hash only
    falls. So the sample is all the state there is: it is that of the whole table in whatever order
    readings arrive, and every delivery of its readings is counted.
    """
    layout, wh = load_layout(spark, data_dir), warehouse(spark, "stream_sample_readings", out_dir)
    rows = table_stream(spark, data_dir, "vehicle_logs", source, max_files_per_trigger).where("ts IS NOT NULL")
    order = Window.partitionBy("fragment").orderBy(draw_key(), "vin", "ts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if wh.has_tag("sample", tagged(batch_id)):
            return
        new = least_draws(batch, size).groupBy("fragment", "vin", "ts").agg(F.count("*").alias("deliveries"))
        both = wh.read_or_empty("sample", SAMPLE).unionByName(new).groupBy("fragment", "vin", "ts").agg(F.sum("deliveries").alias("deliveries"))
        best = both.withColumn("draw_rank", F.row_number().over(order)).where(F.col("draw_rank") <= size).drop("draw_rank")
        wh.replace("sample", best, tag=tagged(batch_id))

    run_stream(fr.assign_ranges(rows.select("vin", "ts"), layout), wh, "sample_readings", sink)
    ranked = wh.read_or_empty("sample", SAMPLE).withColumn("draw_rank", F.row_number().over(order).cast("bigint"))
    return ranked.select("fragment", "vin", "ts", "draw_rank", "deliveries")


STREAM_SAMPLE_READINGS_SQL = f"""
WITH {ASSIGNED_SQL},
k AS (SELECT fragment, vin, ts, count(*) AS deliveries FROM c WHERE ts IS NOT NULL GROUP BY ALL)
SELECT fragment, vin, ts,
       row_number() OVER (PARTITION BY fragment ORDER BY md5('42|' || vin || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')), vin, ts) AS draw_rank,
       deliveries
FROM k QUALIFY draw_rank <= 1000
"""
