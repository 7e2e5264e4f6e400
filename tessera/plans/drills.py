"""The failure drill and the reproducible samples it and the spot checks rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments as fr
from tessera.operators import loss
from tessera.operators.conform import validated_logs
from tessera.operators.sampling import delete_by_key, sample_per_stratum
from tessera.operators.sampling import sample_exact as draw_exact
from tessera.operators.sampling import sample_vehicles as draw_vehicles
from tessera.plans.common import VALIDATED_SQL, in_parallel, load_layout, load_logs, load_stores, warehouse
from tessera.sources.tables import LOG_COLUMNS

DRAW_SQL = "md5('42|' || vin || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f'))"


def _validated_split(spark: SparkSession, data_dir: str):
    layout = load_layout(spark, data_dir)
    validated = validated_logs(load_logs(spark, data_dir))
    return layout, validated, fr.split_columns(fr.assign_ranges(validated, layout), layout)


def _delete_sample(groups: dict, group: str, fragment: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Draw ``n`` rows of one range from one group; return them and the group without them."""
    target = groups[group]
    drawn = draw_exact(target.filter(F.col("fragment") == fragment), n).drop("draw_rank")
    return drawn, delete_by_key(target, drawn, ["fragment", "vin", "ts"])


# ----- failure_drill ------------------------------------------------------------------------
def failure_drill(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  fragment: str = "H3", group: str = "Operational", n: int = 30) -> DataFrame:
    """The whole scenario: fragment the validated logs, delete ``n`` sampled rows of one group
    fragment, rebuild before and after, locate the loss and give the six-metric verdict.
    Every intermediate table is written, and every count is taken from a written table."""
    layout = load_layout(spark, data_dir)
    wh = warehouse(spark, "failure_drill", out_dir)
    source = wh.replace("validated_logs", validated_logs(load_logs(spark, data_dir)))
    groups = fr.split_columns(fr.assign_ranges(source, layout), layout)
    names = list(groups)
    written = dict(zip(names, in_parallel(
        *[lambda g=g: wh.replace(f"group_{g.lower()}", groups[g], partition_by=["fragment"]) for g in names]
    )))
    target = written[group]
    drawn = wh.replace("deleted_rows", draw_exact(target.filter(F.col("fragment") == fragment), n).drop("draw_rank"))
    after_groups = dict(written)
    after_groups[group] = wh.replace(
        f"group_{group.lower()}_after_failure", delete_by_key(target, drawn, ["fragment", "vin", "ts"]),
        partition_by=["fragment"],
    )
    before, after, report = in_parallel(
        lambda: wh.replace("rebuilt_before_failure", fr.reconstruct(written, layout, LOG_COLUMNS)),
        lambda: wh.replace("rebuilt_after_failure", fr.reconstruct(after_groups, layout, LOG_COLUMNS)),
        lambda: wh.replace("loss_report", loss.loss_report(after_groups, layout)),
    )
    wh.replace("loss_summary", report.groupBy("missing_fragment", "error_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("missing_records")
    ))
    return loss.verdict_from_losses(
        fr.count_frame(source), fr.count_frame(before), fr.count_frame(after), loss.losses_from_report(report)
    )


FAILURE_DRILL_SQL = f"""
WITH {VALIDATED_SQL},
c AS (SELECT r.fragment, s.* FROM s JOIN fragment_ranges r ON s.vin BETWEEN r.vin_from AND r.vin_to),
d AS (SELECT * FROM c WHERE fragment = 'H3' ORDER BY {DRAW_SQL}, vin, ts LIMIT 30),
n AS (SELECT count(*) AS n FROM d)
SELECT 1 AS ord, 'Original records' AS metric, (SELECT count(*) FROM s)::VARCHAR AS result
UNION ALL SELECT 2, 'Reconstructed records before failure', (SELECT count(*) FROM c)::VARCHAR
UNION ALL SELECT 3, 'Reconstructed records after failure', ((SELECT count(*) FROM c) - (SELECT n FROM n))::VARCHAR
UNION ALL SELECT 4, 'Missing records', (SELECT n FROM n)::VARCHAR
UNION ALL SELECT 5, 'Missing location',
  CASE WHEN (SELECT n FROM n) > 0 THEN 'H3_Operational = ' || (SELECT n FROM n) || ' records'
       ELSE 'No missing records' END
UNION ALL SELECT 6, 'Validation result', CASE WHEN (SELECT n FROM n) > 0 THEN 'FAIL' ELSE 'PASS' END
"""


# ----- reconstruct_after_loss ---------------------------------------------------------------
def reconstruct_after_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated logs rebuilt after 30 sampled Operational rows of H3 were deleted:
    readings that lost a group vanish from the rebuild."""
    layout, _, groups = _validated_split(spark, data_dir)
    damaged = dict(groups)
    _, damaged["Operational"] = _delete_sample(groups, "Operational", "H3", 30)
    return fr.reconstruct(damaged, layout, LOG_COLUMNS)


RECONSTRUCT_AFTER_LOSS_SQL = f"""
WITH {VALIDATED_SQL},
c AS (SELECT r.fragment, s.* FROM s JOIN fragment_ranges r ON s.vin BETWEEN r.vin_from AND r.vin_to),
d AS (SELECT fragment, vin, ts FROM c WHERE fragment = 'H3' ORDER BY {DRAW_SQL}, vin, ts LIMIT 30)
SELECT ts, vin, speed, fuel_level, location, engine_temp FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.fragment = c.fragment AND d.vin = c.vin AND d.ts = c.ts)
"""


# ----- loss_report_both_sides ---------------------------------------------------------------
def loss_report_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete 30 sampled Operational rows of H3 and 10 sampled Diagnostic rows of H1 from a
    split of the validated logs, and report every orphan this leaves on either side."""
    layout, _, groups = _validated_split(spark, data_dir)
    damaged = dict(groups)
    _, damaged["Operational"] = _delete_sample(groups, "Operational", "H3", 30)
    _, damaged["Diagnostic"] = _delete_sample(groups, "Diagnostic", "H1", 10)
    return loss.loss_report(damaged, layout)


LOSS_REPORT_BOTH_SIDES_SQL = f"""
WITH {VALIDATED_SQL},
c AS (SELECT r.fragment, s.* FROM s JOIN fragment_ranges r ON s.vin BETWEEN r.vin_from AND r.vin_to),
d3 AS (SELECT fragment, vin, ts FROM c WHERE fragment = 'H3' ORDER BY {DRAW_SQL}, vin, ts LIMIT 30),
d1 AS (SELECT fragment, vin, ts FROM c WHERE fragment = 'H1' ORDER BY {DRAW_SQL}, vin, ts LIMIT 10)
SELECT fragment, vin, ts, 'Missing Operational Record' AS error_type, 'H3_Operational' AS missing_fragment,
       'speed, fuel_level, location' AS missing_columns,
       'Diagnostic record exists, but matching Operational record is missing.' AS description FROM d3
UNION ALL
SELECT fragment, vin, ts, 'Missing Diagnostic Record', 'H1_Diagnostic', 'engine_temp',
       'Operational record exists, but matching Diagnostic record is missing.' FROM d1
"""


# ----- sample_exact -------------------------------------------------------------------------
def sample_exact(spark: SparkSession, data_dir: str, fragment: str = "H3", n: int = 30) -> DataFrame:
    """Exactly ``n`` reproducible rows of one stored Operational fragment, with ``draw_rank``.
    Rows sharing a key are further ordered by their values, so the draw is deterministic."""
    store = load_stores(spark, data_dir)["Operational"].filter(F.col("fragment") == fragment)
    return draw_exact(store, n, tiebreak=("speed", "fuel_level", "location"))


SAMPLE_EXACT_SQL = f"""
SELECT fragment, ts, vin, speed, fuel_level, location,
       row_number() OVER (ORDER BY {DRAW_SQL}, vin, ts, speed, fuel_level, location) AS draw_rank
FROM operational_store WHERE fragment = 'H3'
ORDER BY {DRAW_SQL}, vin, ts, speed, fuel_level, location LIMIT 30
"""


# ----- stratified_sample_per_fragment -------------------------------------------------------
def stratified_sample_per_fragment(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The same reproducible ``n``-row draw from every stored group fragment."""
    stores = load_stores(spark, data_dir)
    stacked = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(g).alias("group_name"), "fragment", "vin", "ts") for g, df in stores.items()],
    )
    return sample_per_stratum(stacked, ["group_name", "fragment"], n)


STRATIFIED_SAMPLE_PER_FRAGMENT_SQL = f"""
WITH st AS (
  SELECT 'Operational' AS group_name, fragment, vin, ts FROM operational_store
  UNION ALL SELECT 'Diagnostic', fragment, vin, ts FROM diagnostic_store
),
rk AS (SELECT *, row_number() OVER (PARTITION BY group_name, fragment ORDER BY {DRAW_SQL}, vin, ts) AS draw_rank FROM st)
SELECT * FROM rk WHERE draw_rank <= 100
"""


# ----- sample_vehicles ----------------------------------------------------------------------
def sample_vehicles(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Every raw reading of ``n`` reproducibly drawn vehicles."""
    return draw_vehicles(load_logs(spark, data_dir), n)


SAMPLE_VEHICLES_SQL = """
WITH v AS (SELECT DISTINCT vin FROM vehicle_logs WHERE vin IS NOT NULL),
ch AS (SELECT vin FROM v ORDER BY md5('42|' || vin), vin LIMIT 50)
SELECT * FROM vehicle_logs WHERE vin IN (SELECT vin FROM ch)
"""
