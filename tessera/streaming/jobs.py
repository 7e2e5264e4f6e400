"""Structured Streaming versions of the fragmentation, ingest, purge and loss jobs.

Every job reads a file source (a folder that new Parquet files land in, or one file), keeps
its progress in a checkpoint folder, and writes through ``foreachBatch`` into a
:class:`~tessera.sources.tables.Warehouse`. Each micro-batch's writes carry the batch id as a
tag and are skipped when that tag is already committed, so a batch replayed after a crash or
a restart is applied exactly once. Stateful steps (running counts, first arrival, duplicate
line ids) live in Spark's state store, which the checkpoint restores.

With ``available_now`` (the default) a run processes everything present and stops; calling
the job again with the same ``out_dir`` resumes where the last run stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.layout import ColumnGroup, Layout
from tessera.operators import fragments as fr
from tessera.operators import loss
from tessera.plans.common import RAW_COLUMNS, STORE_TABLES, load_layout, warehouse
from tessera.plans.purges import first_requests
from tessera.sources.tables import LOG_COLUMNS, SCHEMAS, Warehouse
from tessera.sources.uploads import FIELDS, parse_upload_lines

LATE_AFTER_SECONDS = 3600


def table_stream(spark: SparkSession, data_dir: str, table: str, source: str | None, max_files: int | None) -> DataFrame:
    """A file stream of ``table``: the folder ``source`` that its files land in, or, without
    one, the table in ``data_dir``. Its path is given as a pattern, which a stream reads alike
    whether the table is one file or a folder of them."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source:
        return reader.parquet(source)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]")


def run_stream(stream: DataFrame, wh: Warehouse, name: str, sink, mode: str = "append", tables=()) -> None:
    """Run the stream until the available input is processed, then compact the tables its
    batches appended to."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{wh.root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for table, partition_by in tables:
        if wh.exists(table):
            wh.compact(table, partition_by=partition_by)


def tagged(batch_id: int) -> str:
    return f"b{batch_id}"


# ----- stream_fragment_counts ---------------------------------------------------------------
def stream_fragment_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running row counts of every range-and-group fragment over arriving readings.

    The count per range is a streaming aggregation whose state the checkpoint keeps; every
    micro-batch writes the ranges it changed, and the result takes each range's latest count.
    """
    layout = load_layout(spark, data_dir)
    wh = warehouse(spark, "stream_fragment_counts", out_dir)
    readings = table_stream(spark, data_dir, "vehicle_logs", source, max_files_per_trigger)
    counts = fr.assign_ranges(readings.select("vin"), layout).groupBy("fragment").agg(
        F.count(F.lit(1)).alias("record_count")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.append("range_counts", batch.withColumn("batch_id", F.lit(batch_id)), tag=tagged(batch_id))

    run_stream(counts, wh, "fragment_counts", sink, mode="update", tables=[("range_counts", ())])
    latest = (
        wh.read_or_empty("range_counts", "fragment string, record_count bigint, batch_id int")
        .groupBy("fragment").agg(F.max_by("record_count", "batch_id").alias("record_count"))
    )
    pairs = layout.group_fragments_frame(spark)
    return pairs.join(latest, "fragment", "left").select(
        F.col("group_fragment").alias("fragment"),
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
    )


# ----- stream_dedupe_readings ---------------------------------------------------------------
def stream_dedupe_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each distinct reading once, with its first arrival time, from a stream with re-sends.

    The least ``received_at`` per reading is kept in the state store; a reading is written
    again only if an earlier copy turns up later, and the result keeps its least arrival.
    """
    wh = warehouse(spark, "stream_dedupe_readings", out_dir)
    readings = table_stream(spark, data_dir, "vehicle_logs", source, max_files_per_trigger)
    first = readings.groupBy(*LOG_COLUMNS).agg(F.min("received_at").alias("received_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.append("first_arrivals", batch, tag=tagged(batch_id))

    run_stream(first, wh, "dedupe", sink, mode="update", tables=[("first_arrivals", ())])
    emitted = wh.read_or_empty("first_arrivals", SCHEMAS["vehicle_logs"])
    return emitted.groupBy(*LOG_COLUMNS).agg(F.min("received_at").alias("received_at"))


# ----- stream_latest_vehicle_state ----------------------------------------------------------
def stream_latest_vehicle_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The latest reading of every vehicle, kept up to date while readings arrive late, repeated and
    out of order. Between runs the table ``vehicle_state`` holds it.

    A vehicle's greatest row by ``ts``, then ``received_at`` and the values, stays in the state store;
    rows that a batch changed are appended, and the greatest of them is the current one.
    """
    wh = warehouse(spark, "stream_latest_vehicle_state", out_dir)
    readings = table_stream(spark, data_dir, "vehicle_logs", source, max_files_per_trigger)
    row = F.struct("ts", "received_at", "speed", "fuel_level", "engine_temp", "location")

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("vin").agg(F.max(row).alias("r")).select("vin", "r.*").select("vin", *(c for c in RAW_COLUMNS if c != "vin"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.append("state_changes", batch, tag=tagged(batch_id))

    known = readings.filter(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    run_stream(latest(known), wh, "vehicle_state", sink, mode="update", tables=[("state_changes", ())])
    return wh.replace("vehicle_state", latest(wh.read_or_empty("state_changes", SCHEMAS["vehicle_logs"])))


STREAM_LATEST_VEHICLE_STATE_SQL = """
SELECT vin, ts, speed, fuel_level, location, engine_temp, received_at FROM vehicle_logs
WHERE vin IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ts DESC, received_at DESC, speed DESC NULLS LAST,
  fuel_level DESC NULLS LAST, engine_temp DESC NULLS LAST, location DESC NULLS LAST) = 1
"""


# ----- stream_late_row_split ----------------------------------------------------------------
def stream_late_row_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fragment arriving readings, diverting those received over an hour after they were taken
    to a late-data table; counts of on-time and late rows per range. Stateless per row."""
    layout = load_layout(spark, data_dir)
    wh = warehouse(spark, "stream_late_row_split", out_dir)
    readings = table_stream(spark, data_dir, "vehicle_logs", source, max_files_per_trigger)
    delay = F.expr("timestampdiff(MICROSECOND, ts, received_at)")
    split = fr.assign_ranges(readings.filter(F.col("ts").isNotNull()), layout).withColumn(
        "late", delay > LATE_AFTER_SECONDS * 1_000_000
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        cols = ["fragment", *RAW_COLUMNS]
        wh.append("on_time_readings", batch.filter(~F.col("late")).select(*cols), ["fragment"], tag=tagged(batch_id))
        wh.append("late_readings", batch.filter(F.col("late")).select(*cols), tag=tagged(batch_id))

    run_stream(split, wh, "late_split", sink, tables=[("on_time_readings", ("fragment",)), ("late_readings", ())])
    schema = f"fragment string, {SCHEMAS['vehicle_logs']}"
    on_time = wh.read_or_empty("on_time_readings", schema).groupBy("fragment").agg(F.count(F.lit(1)).alias("on_time_rows"))
    late = wh.read_or_empty("late_readings", schema).groupBy("fragment").agg(F.count(F.lit(1)).alias("late_rows"))
    return layout.ranges_frame(spark).join(on_time, "fragment", "left").join(late, "fragment", "left").select(
        "fragment",
        F.coalesce("on_time_rows", F.lit(0)).cast("bigint").alias("on_time_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )


# ----- stream_ingest_upload_lines -----------------------------------------------------------
def stream_ingest_upload_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest upload lines as they arrive: each line id once (a streaming de-duplication kept
    in the state store), parsed and split into accepted readings and quarantined lines."""
    wh = warehouse(spark, "stream_ingest_upload_lines", out_dir)
    lines = table_stream(spark, data_dir, "upload_lines", source, max_files_per_trigger).dropDuplicates(["line_id"])
    parsed = parse_upload_lines(lines).filter(F.col("status") != "skipped")

    def sink(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.filter(F.col("status") == "accepted").select(*LOG_COLUMNS, "received_at", "line_id", "upload_id")
        rejected = batch.filter(F.col("status") == "rejected").select(
            "line_id", "upload_id", "line_no", "received_at", "line", "reason"
        )
        wh.append("vehicle_logs", accepted, tag=tagged(batch_id))
        wh.append("quarantined_lines", rejected, tag=tagged(batch_id))

    run_stream(parsed, wh, "ingest", sink, tables=[("vehicle_logs", ()), ("quarantined_lines", ())])
    schema = f"{SCHEMAS['vehicle_logs']}, line_id bigint, upload_id bigint"
    return wh.read_or_empty("vehicle_logs", schema).select("line_id", "upload_id", *FIELDS, "received_at")


# ----- stream_purge_requests ----------------------------------------------------------------
LEDGER_SCHEMA = "vin string, ts timestamp_ntz, request_id bigint, requested_at timestamp_ntz, rows_removed bigint"


def stream_purge_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply purge requests to both stores as they arrive; per request, the rows it removed.

    The first request for a key, by ``(requested_at, request_id)``, removes all its rows.
    A ledger has, for each batch and key, the first request and the rows the stores hold; read
    together, a request that arrives late but is ordered earlier takes over the credit.

    A batch's few keys are semi-joined with the stores, and its ledger entries appended. When the
    run ends, the stores are written once without the purged rows, unless nothing was requested
    since they last were.
    """
    wh = warehouse(spark, "stream_purge_requests", out_dir)
    for table in STORE_TABLES.values():
        wh.adopt_if_missing(table, f"{data_dir.rstrip('/')}/{table}.parquet", SCHEMAS[table])
    held = reduce(DataFrame.unionByName, [wh.read(t).select("vin", "ts") for t in STORE_TABLES.values()])
    requests = table_stream(spark, data_dir, "purge_requests", source, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = first_requests(batch)
        rows = held.join(firsts, ["vin", "ts"], "left_semi").groupBy("vin", "ts").agg(F.count(F.lit(1)).alias("rows_removed"))
        entries = firsts.join(rows, ["vin", "ts"], "left").fillna(0, ["rows_removed"])
        wh.append("purge_ledger", entries.select("vin", "ts", "request_id", "requested_at", "rows_removed"), tag=tagged(batch_id))
        wh.append("seen_requests", batch.select("request_id"), tag=tagged(batch_id))

    run_stream(requests, wh, "purge", sink, tables=[("purge_ledger", ()), ("seen_requests", ())])
    entries = wh.read_or_empty("purge_ledger", LEDGER_SCHEMA)
    if last := wh.last_tag("purge_ledger"):
        for table in STORE_TABLES.values():
            if not wh.has_tag(table, f"purged_{last}"):
                left = wh.read(table).join(entries.select("vin", "ts"), ["vin", "ts"], "left_anti")
                wh.replace(table, left, partition_by=["fragment"], tag=f"purged_{last}")
    seen = wh.read_or_empty("seen_requests", "request_id bigint").distinct()
    ledger = entries.groupBy("vin", "ts").agg(
        F.min_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"), F.max("rows_removed").alias("rows_removed")
    )
    return seen.join(ledger, "request_id", "left").select(
        "request_id", F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed")
    )


# ----- stream_loss_detection ----------------------------------------------------------------
def stream_loss_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, sources: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None, complete: bool = True,
) -> DataFrame:
    """Read both stores as streams and report the rows whose counterpart never arrived.

    Each batch appends how many copies of every key it brought for both groups; their sums are the
    copies so far, so no task keeps keys in memory from batch to batch. Whether a partner will still
    arrive is only known once the inputs are complete, so report rows are emitted only by a run with
    ``complete`` set (the caller's statement that both streams are fully delivered); earlier runs just
    add counts. Report rows are appended once, keyed by row and copy, so a resumed or repeated
    run never repeats them. Returns the report table.
    """
    wh = warehouse(spark, "stream_loss_detection", out_dir)
    streams = []
    for group, table in STORE_TABLES.items():
        src = (sources or {}).get(group)
        streams.append(
            table_stream(spark, data_dir, table, src, max_files_per_trigger)
            .select("fragment", "vin", "ts", F.lit(group).alias("_g"))
        )

    def sink(batch: DataFrame, batch_id: int) -> None:
        copies = batch.groupBy("fragment", "vin", "ts").agg(
            F.count_if(F.col("_g") == "Operational").alias("n_operational"),
            F.count_if(F.col("_g") == "Diagnostic").alias("n_diagnostic"),
        )
        wh.append("key_copies", copies, tag=tagged(batch_id))

    run_stream(reduce(DataFrame.unionByName, streams), wh, "copies", sink, tables=[("key_copies", ())])
    report_schema = (
        "fragment string, vin string, ts timestamp_ntz, error_type string, missing_fragment string, "
        "missing_columns string, description string, copy int"
    )
    if not complete:
        return wh.read_or_empty("loss_report", report_schema).drop("copy")
    latest = wh.read_or_empty(
        "key_copies", "fragment string, vin string, ts timestamp_ntz, n_operational bigint, n_diagnostic bigint"
    ).groupBy("fragment", "vin", "ts").agg(F.sum("n_operational").alias("n_operational"), F.sum("n_diagnostic").alias("n_diagnostic"))
    layout = _store_layout()
    orphan_rows = _presence_orphans(latest)
    report = loss.report_from_orphans(orphan_rows, layout).withColumn(
        "copy", F.row_number().over(_copy_window())
    )
    if wh.exists("loss_report"):
        report = report.join(wh.read("loss_report").select("fragment", "vin", "ts", "missing_fragment", "copy"),
                             ["fragment", "vin", "ts", "missing_fragment", "copy"], "left_anti")
    wh.append("loss_report", report)
    return wh.read("loss_report").drop("copy")


def _store_layout() -> Layout:
    return Layout(
        key=("vin", "ts"), range_column="vin", ranges=(),
        groups=(ColumnGroup("Diagnostic", ("engine_temp",)), ColumnGroup("Operational", ("speed", "fuel_level", "location"))),
    )


def _presence_orphans(latest: DataFrame) -> DataFrame:
    o, d = F.col("n_operational"), F.col("n_diagnostic")
    op_lost = latest.filter((o > 0) & (d == 0)).select(
        "fragment", "vin", "ts", F.lit("Operational").alias("present_group"),
        F.lit("Diagnostic").alias("missing_group"), o.cast("bigint").alias("copies"),
    )
    diag_lost = latest.filter((d > 0) & (o == 0)).select(
        "fragment", "vin", "ts", F.lit("Diagnostic").alias("present_group"),
        F.lit("Operational").alias("missing_group"), d.cast("bigint").alias("copies"),
    )
    return op_lost.unionByName(diag_lost)


def _copy_window() -> Window:
    return Window.partitionBy("fragment", "vin", "ts", "missing_fragment").orderBy("missing_fragment")


# ----- stream_windowed_counts_watermark -----------------------------------------------------
def stream_windowed_counts_watermark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None, window: str = "10 minutes", delay: str = "1 hour",
) -> DataFrame:
    """Readings per range in tumbling windows of ``ts``. A watermark ``delay`` behind the
    latest ``ts`` seen closes windows; a closed window is written once (append mode) and
    readings arriving for it afterwards are dropped, which bounds the state kept."""
    layout = load_layout(spark, data_dir)
    wh = warehouse(spark, "stream_windowed_counts_watermark", out_dir)
    readings = table_stream(spark, data_dir, "vehicle_logs", source, max_files_per_trigger)
    # A watermark needs instants. Taking the zone-free times as UTC keeps every window's length
    # whatever the session's time zone is.
    instant = F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp")
    zone_free = "timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({}))"
    timed = fr.assign_ranges(
        readings.filter(F.col("ts").isNotNull()).select("vin", instant.alias("event_time")), layout
    )
    counts = (
        timed.withWatermark("event_time", delay)
        .groupBy("fragment", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select(
            "fragment",
            F.expr(zone_free.format("w.start")).alias("window_start"),
            F.expr(zone_free.format("w.end")).alias("window_end"),
            F.col("record_count").cast("bigint").alias("record_count"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.append("windowed_counts", batch, tag=tagged(batch_id))

    run_stream(counts, wh, "windowed", sink, mode="append", tables=[("windowed_counts", ())])
    return wh.read_or_empty(
        "windowed_counts", "fragment string, window_start timestamp_ntz, window_end timestamp_ntz, record_count bigint"
    )


# DuckDB reference text for the streams whose final result a batch query states.
STREAM_DEDUPE_READINGS_SQL = """
SELECT ts, vin, speed, fuel_level, location, engine_temp, min(received_at) AS received_at
FROM vehicle_logs GROUP BY ts, vin, speed, fuel_level, location, engine_temp
"""

STREAM_LATE_ROW_SPLIT_SQL = """
WITH c AS (
  SELECT r.fragment, epoch_us(l.received_at) - epoch_us(l.ts) > 3600000000 AS late
  FROM vehicle_logs l JOIN fragment_ranges r ON l.vin BETWEEN r.vin_from AND r.vin_to
  WHERE l.ts IS NOT NULL
)
SELECT r.fragment, count(c.late) FILTER (WHERE NOT c.late) AS on_time_rows,
       count(c.late) FILTER (WHERE c.late) AS late_rows
FROM fragment_ranges r LEFT JOIN c ON c.fragment = r.fragment GROUP BY r.fragment
"""

STREAM_PURGE_REQUESTS_SQL = """
WITH held AS (
  SELECT vin, ts, count(*) AS n FROM (
    SELECT vin, ts FROM operational_store UNION ALL SELECT vin, ts FROM diagnostic_store
  ) GROUP BY vin, ts
),
ranked AS (
  SELECT request_id, vin, ts,
         row_number() OVER (PARTITION BY vin, ts ORDER BY requested_at, request_id) AS rn
  FROM purge_requests WHERE vin IS NOT NULL AND ts IS NOT NULL
)
SELECT p.request_id, coalesce(CASE WHEN r.rn = 1 THEN h.n END, 0) AS rows_removed
FROM purge_requests p
LEFT JOIN ranked r ON r.request_id = p.request_id
LEFT JOIN held h ON h.vin = r.vin AND h.ts = r.ts
"""
