"""Jobs that ingest device upload lines and reconcile them with the log table and the stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments as fr
from tessera.operators.conform import validated_logs
from tessera.plans.common import STORE_TABLES, VALIDATED_SQL, load_layout, load_logs, load_stores, warehouse
from tessera.session import checkpoint_root
from tessera.sources.tables import LOG_COLUMNS, SCHEMAS, Warehouse, read_table
from tessera.sources.uploads import FIELDS, accepted_of, accepted_readings, by_line_id, checked_lines, parse_upload_lines, rejected_of

LOG_TABLE = "vehicle_logs"


def ingest(lines: DataFrame, wh: Warehouse, tag: str | None = None) -> DataFrame:
    """Parse ``lines``, quarantine rejected lines, and append accepted readings whose
    ``line_id`` the log table does not hold yet; returns the accepted readings of ``lines``.

    The log table keeps ``line_id`` beside the reading, so a rerun over the same lines finds
    every id present and appends nothing. Lines are parsed once for both tables.
    """
    checkpoint_root(wh.spark)
    checked = checked_lines(lines).checkpoint()
    accepted, rejected = accepted_of(checked), rejected_of(checked)
    if wh.exists("quarantined_lines"):
        rejected = rejected.join(wh.read("quarantined_lines").select("line_id"), "line_id", "left_anti")
    wh.append("quarantined_lines", rejected)
    new = accepted
    if wh.exists(LOG_TABLE):
        new = accepted.join(wh.read(LOG_TABLE).select("line_id"), "line_id", "left_anti")
    wh.append(LOG_TABLE, new.select(*LOG_COLUMNS, "received_at", "line_id", "upload_id"), tag=tag)
    return accepted


# ----- ingest_upload_lines ------------------------------------------------------------------
def ingest_upload_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every upload line, quarantine failures with a reason, append accepted readings
    to the log table once per line id, and return the accepted readings."""
    wh = warehouse(spark, "ingest_upload_lines", out_dir)
    ingest(read_table(spark, data_dir, "upload_lines"), wh)
    return wh.read(LOG_TABLE).select("line_id", "upload_id", *FIELDS, "received_at")


PARSED_SQL = r"""
p0 AS (
  SELECT line_id, upload_id, line_no, received_at,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l
  FROM upload_lines
),
p1 AS (
  SELECT *, regexp_full_match(l, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){5}') AS shaped
  FROM p0 WHERE NOT regexp_full_match(l, '\s*') AND l <> 'ts,vin,speed,fuel_level,location,engine_temp'
),
p2 AS (
  SELECT *, list_transform(regexp_extract_all(l || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda x: CASE WHEN starts_with(x, '"') THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v
  FROM p1
),
p3 AS (
  SELECT *, v[1] AS f_ts, v[2] AS f_vin, v[3] AS f_speed, v[4] AS f_fuel, v[5] AS f_loc, v[6] AS f_temp FROM p2
),
parsed AS (
  SELECT *,
    CASE
      WHEN NOT shaped THEN 'field_count'
      WHEN NOT regexp_full_match(f_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           OR TRY_CAST(f_ts AS TIMESTAMP) IS NULL THEN 'bad_ts'
      WHEN f_vin = '' OR length(f_vin) > 20 THEN 'bad_vin'
      WHEN NOT (regexp_full_match(f_speed, '-?[0-9]+') AND TRY_CAST(f_speed AS INTEGER) IS NOT NULL
                AND regexp_full_match(f_fuel, '-?[0-9]+') AND TRY_CAST(f_fuel AS INTEGER) IS NOT NULL
                AND regexp_full_match(f_temp, '-?[0-9]+') AND TRY_CAST(f_temp AS INTEGER) IS NOT NULL) THEN 'bad_int'
      WHEN f_loc = '' OR length(f_loc) > 100 THEN 'bad_location'
    END AS reason
  FROM p3
),
accepted AS (
  SELECT DISTINCT line_id, upload_id, CAST(f_ts AS TIMESTAMP) AS ts, f_vin AS vin, CAST(f_speed AS INTEGER) AS speed,
         CAST(f_fuel AS INTEGER) AS fuel_level, f_loc AS location, CAST(f_temp AS INTEGER) AS engine_temp, received_at
  FROM parsed WHERE reason IS NULL
)"""

INGEST_UPLOAD_LINES_SQL = f"""
WITH {PARSED_SQL}
SELECT * FROM accepted
"""


# ----- upload_reject_reasons ----------------------------------------------------------------
def upload_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected upload lines per first failing rule, with the uploads they came from."""
    parsed = parse_upload_lines(read_table(spark, data_dir, "upload_lines")).filter(F.col("status") == "rejected")
    return parsed.groupBy("reason").agg(
        F.count_distinct("line_id").cast("bigint").alias("lines"),
        F.count_distinct("upload_id").cast("bigint").alias("uploads"),
    )


UPLOAD_REJECT_REASONS_SQL = f"""
WITH {PARSED_SQL}
SELECT reason, count(DISTINCT line_id) AS lines, count(DISTINCT upload_id) AS uploads
FROM parsed WHERE reason IS NOT NULL GROUP BY reason
"""


# ----- merge_uploads_into_logs --------------------------------------------------------------
def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert by ``(vin, ts)``: per key the version received last wins; on a tie the existing
    row wins, then the change with the smallest ``line_id``. One map-side combinable ``max_by``
    per key, no window and no join."""
    e = existing.select(*LOG_COLUMNS, "received_at", F.lit(1).alias("_prio"), F.lit(None).cast("bigint").alias("_neg_id"),
                        F.lit("logs").alias("origin"))
    c = changes.select(*LOG_COLUMNS, "received_at", F.lit(0).alias("_prio"), (-F.col("line_id")).alias("_neg_id"),
                       F.lit("upload").alias("origin"))
    row = F.struct(*LOG_COLUMNS, "received_at", "origin")
    order = F.struct("received_at", "_prio", "_neg_id")
    won = e.unionByName(c).groupBy("vin", "ts").agg(F.max_by(row, order).alias("_w"))
    return won.select(*[F.col(f"_w.{c}").alias(c) for c in (*LOG_COLUMNS, "received_at", "origin")])


def merge_uploads_into_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert parsed upload readings into the validated log table, the latest received
    version winning, and write the merged table as a new version."""
    existing = validated_logs(load_logs(spark, data_dir), keep_received=True)
    changes = accepted_readings(read_table(spark, data_dir, "upload_lines"))
    wh = warehouse(spark, "merge_uploads_into_logs", out_dir)
    return wh.replace("merged_logs", merge(existing, changes))


MERGE_UPLOADS_INTO_LOGS_SQL = f"""
WITH {VALIDATED_SQL}, {PARSED_SQL},
e AS (SELECT s.*, (SELECT max(l.received_at) FROM vehicle_logs l WHERE l.vin = s.vin AND l.ts = s.ts
                   AND l.speed = s.speed AND l.fuel_level = s.fuel_level AND l.location = s.location
                   AND l.engine_temp = s.engine_temp) AS received_at, 'logs' AS origin, 0 AS prio, NULL::BIGINT AS lid FROM s),
u AS (SELECT ts, vin, speed, fuel_level, location, engine_temp, received_at, 'upload' AS origin, 1 AS prio, line_id AS lid
      FROM accepted),
a AS (SELECT * FROM e UNION ALL SELECT * FROM u),
r AS (SELECT *, row_number() OVER (PARTITION BY vin, ts ORDER BY received_at DESC, prio, lid) AS rn FROM a)
SELECT ts, vin, speed, fuel_level, location, engine_temp, received_at, origin FROM r WHERE rn = 1
"""


# ----- upload_log_overlap -------------------------------------------------------------------
def upload_log_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered both as raw logs and as upload lines, and whether all their values agree.
    Both sides are stacked and reduced per key in one aggregation."""
    values = ("speed", "fuel_level", "location", "engine_temp")
    logs = load_logs(spark, data_dir).filter(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    uploads = accepted_readings(read_table(spark, data_dir, "upload_lines"))
    stacked = logs.select("vin", "ts", *values, F.lit("L").alias("_s")).unionByName(
        uploads.select("vin", "ts", *values, F.lit("U").alias("_s"))
    )
    tup = F.struct(*values)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in values])
    per_key = stacked.groupBy("vin", "ts").agg(
        F.count_if(F.col("_s") == "L").alias("log_rows"),
        F.count_if(F.col("_s") == "U").alias("upload_rows"),
        F.count_if(any_null).alias("_nulls"),
        F.min(tup).alias("_lo"),
        F.max(tup).alias("_hi"),
    )
    return per_key.filter((F.col("log_rows") > 0) & (F.col("upload_rows") > 0)).select(
        "vin", "ts",
        F.col("log_rows").cast("bigint").alias("log_rows"),
        F.col("upload_rows").cast("bigint").alias("upload_rows"),
        ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))).alias("agree"),
    )


UPLOAD_LOG_OVERLAP_SQL = f"""
WITH {PARSED_SQL},
a AS (
  SELECT vin, ts, speed, fuel_level, location, engine_temp, 'L' AS src FROM vehicle_logs
   WHERE vin IS NOT NULL AND ts IS NOT NULL
  UNION ALL SELECT vin, ts, speed, fuel_level, location, engine_temp, 'U' FROM accepted
)
SELECT vin, ts, count(*) FILTER (WHERE src = 'L') AS log_rows, count(*) FILTER (WHERE src = 'U') AS upload_rows,
       count(*) FILTER (WHERE speed IS NULL OR fuel_level IS NULL OR location IS NULL OR engine_temp IS NULL) = 0
       AND count(DISTINCT (speed, fuel_level, location, engine_temp)) = 1 AS agree
FROM a GROUP BY vin, ts
HAVING count(*) FILTER (WHERE src = 'L') > 0 AND count(*) FILTER (WHERE src = 'U') > 0
"""


# ----- append_uploads_to_fragments ----------------------------------------------------------
def latest_per_key(readings: DataFrame) -> DataFrame:
    """One reading per ``(vin, ts)``: greatest ``received_at``, ties to the smallest line id."""
    row = F.struct(*[F.col(c) for c in readings.columns])
    order = F.struct(F.col("received_at"), (-F.col("line_id")).alias("_neg"))
    return readings.groupBy("vin", "ts").agg(F.max_by(row, order).alias("_r")).select("_r.*")


def append_uploads_to_fragments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append upload readings the stores lack to both stores under their range, leaving
    existing rows alone; count rows per group fragment before, added and after.

    The new readings are written first, under a tag that their append to each store carries too.
    A run that finds a store without that tag finishes it before it looks for new readings."""
    layout = load_layout(spark, data_dir)
    stores = load_stores(spark, data_dir)
    wh = warehouse(spark, "append_uploads_to_fragments", out_dir)
    for group, table in STORE_TABLES.items():
        wh.adopt_if_missing(table, f"{data_dir.rstrip('/')}/{table}.parquet", SCHEMAS[table])
    before = {g: wh.read(t) for g, t in STORE_TABLES.items()}

    def append_to_stores(tag: str) -> None:
        new = wh.read("appended_readings")
        for group, table in STORE_TABLES.items():
            wh.append(table, new.select(*stores[group].columns), partition_by=["fragment"], tag=tag)

    last = wh.last_tag("appended_readings")
    if last:
        append_to_stores(last)
    readings = fr.assign_ranges(latest_per_key(accepted_readings(read_table(spark, data_dir, "upload_lines"))), layout)
    new = readings
    for table in STORE_TABLES.values():
        new = new.join(wh.read(table).select("vin", "ts"), ["vin", "ts"], "left_anti")
    tag = f"upload{int((last or 'upload0').removeprefix('upload')) + 1}"
    wh.replace("appended_readings", new, tag=tag)
    append_to_stores(tag)
    out = []
    for group, table in STORE_TABLES.items():
        b = before[group].groupBy("fragment").agg(F.count(F.lit(1)).alias("rows_before"))
        a = wh.read(table).groupBy("fragment").agg(F.count(F.lit(1)).alias("rows_after"))
        out.append(
            b.join(a, "fragment", "full_outer").select(
                F.concat("fragment", F.lit(f"_{group}")).alias("group_fragment"),
                F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                (F.coalesce("rows_after", F.lit(0)) - F.coalesce("rows_before", F.lit(0))).cast("bigint").alias("rows_added"),
                F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
            )
        )
    return reduce(DataFrame.unionByName, out)


APPEND_UPLOADS_TO_FRAGMENTS_SQL = f"""
WITH {PARSED_SQL},
lat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin, ts ORDER BY received_at DESC, line_id) AS rn
                      FROM accepted) WHERE rn = 1),
held AS (SELECT vin, ts FROM operational_store UNION SELECT vin, ts FROM diagnostic_store),
new AS (SELECT r.fragment, lat.* FROM lat JOIN fragment_ranges r ON lat.vin BETWEEN r.vin_from AND r.vin_to
        WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.vin = lat.vin AND held.ts = lat.ts)),
na AS (SELECT fragment, count(*) AS n FROM new GROUP BY 1),
bo AS (SELECT fragment, count(*) AS n FROM operational_store GROUP BY 1),
bd AS (SELECT fragment, count(*) AS n FROM diagnostic_store GROUP BY 1),
fo AS (SELECT fragment FROM bo UNION SELECT fragment FROM na),
fd AS (SELECT fragment FROM bd UNION SELECT fragment FROM na)
SELECT fo.fragment || '_Operational' AS group_fragment, coalesce(bo.n, 0) AS rows_before, coalesce(na.n, 0) AS rows_added,
       coalesce(bo.n, 0) + coalesce(na.n, 0) AS rows_after
FROM fo LEFT JOIN bo USING (fragment) LEFT JOIN na USING (fragment)
UNION ALL
SELECT fd.fragment || '_Diagnostic', coalesce(bd.n, 0), coalesce(na.n, 0), coalesce(bd.n, 0) + coalesce(na.n, 0)
FROM fd LEFT JOIN bd USING (fragment) LEFT JOIN na USING (fragment)
"""


# ----- upload_file_summary ------------------------------------------------------------------
def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload file: its non-blank, non-header lines (each line id once), how many were
    accepted and rejected, rejections by reason, and accepted readings whose key the raw log
    table already holds. Lines are partitioned by line id once, for parsing and de-duplication;
    the key check is one semi-join on ``(vin, ts)``."""
    lines = by_line_id(read_table(spark, data_dir, "upload_lines"))
    parsed = parse_upload_lines(lines).filter(F.col("status") != "skipped").dropDuplicates(["line_id"])
    logged = load_logs(spark, data_dir).select("vin", "ts").filter(F.col("vin").isNotNull() & F.col("ts").isNotNull())
    held = parsed.filter(F.col("status") == "accepted").join(logged.distinct(), ["vin", "ts"], "left_semi").select(
        "line_id", F.lit(True).alias("_held")
    )
    flagged = parsed.join(held, "line_id", "left")
    reasons = ("field_count", "bad_ts", "bad_vin", "bad_int", "bad_location")
    return flagged.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("status") == "accepted").cast("bigint").alias("accepted"),
        F.count_if(F.col("status") == "rejected").cast("bigint").alias("rejected"),
        *[F.count_if(F.col("reason") == r).cast("bigint").alias(r) for r in reasons],
        F.count_if(F.col("_held").isNotNull()).cast("bigint").alias("already_logged"),
    )


UPLOAD_FILE_SUMMARY_SQL = f"""
WITH {PARSED_SQL},
one AS (SELECT DISTINCT ON (line_id) line_id, upload_id, reason, f_vin, f_ts FROM parsed ORDER BY line_id),
held AS (
  SELECT a.line_id FROM accepted a
  WHERE EXISTS (SELECT 1 FROM vehicle_logs l WHERE l.vin = a.vin AND l.ts = a.ts)
)
SELECT upload_id, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'bad_ts') AS bad_ts,
       count(*) FILTER (WHERE reason = 'bad_vin') AS bad_vin,
       count(*) FILTER (WHERE reason = 'bad_int') AS bad_int,
       count(*) FILTER (WHERE reason = 'bad_location') AS bad_location,
       count(*) FILTER (WHERE line_id IN (SELECT line_id FROM held)) AS already_logged
FROM one GROUP BY upload_id
"""
