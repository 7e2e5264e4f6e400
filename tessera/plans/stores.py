"""Jobs over the stored column-group fragments: rebuild, audit, locate damage and repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments as fr
from tessera.operators import loss
from tessera.operators.conform import validated_logs
from tessera.plans.common import STORE_TABLES, VALIDATED_SQL, in_parallel, load_layout, load_logs, load_stores, warehouse
from tessera.sources.tables import LOG_COLUMNS, SCHEMAS

VALUE_COLUMNS = ("speed", "fuel_level", "location", "engine_temp")


def _stores(spark: SparkSession, data_dir: str, with_ranges: bool = False):
    stores = load_stores(spark, data_dir)
    base = load_layout(spark, data_dir) if with_ranges else None
    return stores, fr.store_layout(stores, base=base)


# ----- reconstruct_store --------------------------------------------------------------------
def reconstruct_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full readings rebuilt by joining the stored groups on fragment, vin and ts."""
    stores, layout = _stores(spark, data_dir)
    return fr.reconstruct(stores, layout, LOG_COLUMNS)


STORE_PAIRS_SQL = """
pairs AS (
  SELECT o.fragment, o.ts, o.vin, o.speed, o.fuel_level, o.location, d.engine_temp
  FROM operational_store o JOIN diagnostic_store d ON o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts
)"""

RECONSTRUCT_STORE_SQL = f"""
WITH {STORE_PAIRS_SQL}
SELECT ts, vin, speed, fuel_level, location, engine_temp FROM pairs
"""


# ----- count_check_store --------------------------------------------------------------------
def count_check_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source row count against the row count the stores rebuild; PASS when equal."""
    stores, layout = _stores(spark, data_dir)
    rebuilt = loss.pairs_from_presence(loss.key_presence(stores, layout), layout)
    return loss.count_check(fr.count_frame(load_logs(spark, data_dir)), rebuilt)


COUNT_CHECK_STORE_SQL = f"""
WITH {STORE_PAIRS_SQL}
SELECT (SELECT count(*) FROM vehicle_logs) AS source_records, (SELECT count(*) FROM pairs) AS rebuilt_records,
       CASE WHEN (SELECT count(*) FROM vehicle_logs) = (SELECT count(*) FROM pairs) THEN 'PASS' ELSE 'FAIL' END
         AS validation_result
"""


# ----- loss_report / loss_locations / audit_fragment_store ----------------------------------
def loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row whose counterpart in the other group is missing, each copy separately."""
    stores, layout = _stores(spark, data_dir)
    return loss.loss_report(stores, layout)


STORE_ORPHANS_SQL = """
orph AS (
  SELECT o.fragment, o.vin, o.ts, 'Missing Diagnostic Record' AS error_type,
         o.fragment || '_Diagnostic' AS missing_fragment, 'engine_temp' AS missing_columns,
         'Operational record exists, but matching Diagnostic record is missing.' AS description
  FROM operational_store o
  WHERE NOT EXISTS (SELECT 1 FROM diagnostic_store d WHERE d.fragment = o.fragment AND d.vin = o.vin AND d.ts = o.ts)
  UNION ALL
  SELECT d.fragment, d.vin, d.ts, 'Missing Operational Record',
         d.fragment || '_Operational', 'speed, fuel_level, location',
         'Diagnostic record exists, but matching Operational record is missing.'
  FROM diagnostic_store d
  WHERE NOT EXISTS (SELECT 1 FROM operational_store o WHERE d.fragment = o.fragment AND d.vin = o.vin AND d.ts = o.ts)
)"""

LOSS_REPORT_SQL = f"""
WITH {STORE_ORPHANS_SQL}
SELECT * FROM orph
"""


def loss_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stores' losses folded into one line, or ``No missing records``."""
    stores, layout = _stores(spark, data_dir)
    return loss.loss_locations(loss.orphans(stores, layout), layout)


LOSS_LOCATIONS_SQL = f"""
WITH {STORE_ORPHANS_SQL},
per AS (SELECT missing_fragment AS mf, count(*) AS n FROM orph GROUP BY 1)
SELECT coalesce((SELECT string_agg(mf || ' = ' || n || ' records', '; ' ORDER BY mf) FROM per),
                'No missing records') AS missing_location
"""


def loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost records per missing group fragment and kind of loss."""
    stores, layout = _stores(spark, data_dir)
    return loss.loss_summary(loss.orphans(stores, layout), layout)


def audit_fragment_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the stored groups key by key; write the row-level report and the per-place
    summary, and return the summary."""
    stores, layout = _stores(spark, data_dir)
    wh = warehouse(spark, "audit_fragment_store", out_dir)
    orphan_rows = loss.orphans(stores, layout)
    wh.replace("loss_report", loss.report_from_orphans(orphan_rows, layout))
    return wh.replace("loss_summary", loss.loss_summary(orphan_rows, layout))


AUDIT_FRAGMENT_STORE_SQL = f"""
WITH {STORE_ORPHANS_SQL}
SELECT missing_fragment, error_type, count(*) AS missing_records FROM orph GROUP BY 1, 2
"""


# ----- validation_result --------------------------------------------------------------------
def validation_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-metric verdict: the source table, a fresh rebuild of it, and the damaged stores."""
    stores, layout = _stores(spark, data_dir)
    ranges = load_layout(spark, data_dir)
    logs = load_logs(spark, data_dir)
    presence = loss.key_presence(stores, layout)
    return loss.verdict(
        fr.count_frame(logs),
        fr.fresh_split_pair_count(fr.assign_ranges(logs.select("vin", "ts"), ranges), ranges),
        loss.pairs_from_presence(presence, layout),
        loss.orphans_from_presence(presence, layout),
        layout,
    )


VALIDATION_RESULT_SQL = f"""
WITH {STORE_PAIRS_SQL}, {STORE_ORPHANS_SQL},
c AS (SELECT r.fragment, l.* FROM vehicle_logs l JOIN fragment_ranges r ON l.vin BETWEEN r.vin_from AND r.vin_to),
before AS (SELECT count(*) AS n FROM c o JOIN c d ON o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts),
per AS (SELECT missing_fragment AS mf, count(*) AS n FROM orph GROUP BY 1)
SELECT 1 AS ord, 'Original records' AS metric, (SELECT count(*) FROM vehicle_logs)::VARCHAR AS result
UNION ALL SELECT 2, 'Reconstructed records before failure', (SELECT n FROM before)::VARCHAR
UNION ALL SELECT 3, 'Reconstructed records after failure', (SELECT count(*) FROM pairs)::VARCHAR
UNION ALL SELECT 4, 'Missing records', (SELECT count(*) FROM orph)::VARCHAR
UNION ALL SELECT 5, 'Missing location',
  coalesce((SELECT string_agg(mf || ' = ' || n || ' records', '; ' ORDER BY mf) FROM per), 'No missing records')
UNION ALL SELECT 6, 'Validation result', CASE WHEN (SELECT count(*) FROM orph) = 0 THEN 'PASS' ELSE 'FAIL' END
"""


# ----- misfiled_store_rows ------------------------------------------------------------------
def misfiled_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows filed under a fragment other than the range of their vin. A pure scan:
    the expected range is computed per row from the layout, no join or shuffle."""
    stores, layout = _stores(spark, data_dir, with_ranges=True)
    expected = layout.range_of()
    return reduce(
        DataFrame.unionByName,
        [
            df.select(
                F.lit(group).alias("group_name"), "fragment", "vin", "ts", expected.alias("expected_fragment")
            ).filter(~F.col("fragment").eqNullSafe(F.col("expected_fragment")))
            for group, df in stores.items()
        ],
    )


MISFILED_STORE_ROWS_SQL = """
WITH rows AS (
  SELECT 'Operational' AS group_name, fragment, vin, ts FROM operational_store
  UNION ALL SELECT 'Diagnostic', fragment, vin, ts FROM diagnostic_store
),
x AS (SELECT rows.*, (SELECT r.fragment FROM fragment_ranges r WHERE rows.vin BETWEEN r.vin_from AND r.vin_to)
        AS expected_fragment FROM rows)
SELECT * FROM x WHERE fragment IS DISTINCT FROM expected_fragment
"""


# ----- duplicate_store_keys -----------------------------------------------------------------
def duplicate_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once within one store, and whether the copies are identical."""
    stores, layout = _stores(spark, data_dir)
    out = []
    for group, df in stores.items():
        values = F.struct(*[F.col(c) for c in layout.group(group).columns])
        per_key = df.groupBy("fragment", "vin", "ts").agg(
            F.count(F.lit(1)).alias("copies"), F.min(values).alias("_lo"), F.max(values).alias("_hi")
        )
        out.append(
            per_key.filter(F.col("copies") > 1).select(
                F.lit(group).alias("group_name"), "fragment", "vin", "ts",
                F.col("copies").cast("bigint").alias("copies"),
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
            )
        )
    return reduce(DataFrame.unionByName, out)


DUPLICATE_STORE_KEYS_SQL = """
SELECT 'Operational' AS group_name, fragment, vin, ts, count(*) AS copies,
       count(DISTINCT (speed, fuel_level, location)) = 1 AS identical
FROM operational_store GROUP BY fragment, vin, ts HAVING count(*) > 1
UNION ALL
SELECT 'Diagnostic', fragment, vin, ts, count(*), count(DISTINCT engine_temp) = 1
FROM diagnostic_store GROUP BY fragment, vin, ts HAVING count(*) > 1
"""


# ----- orphans_by_vin / orphans_by_day ------------------------------------------------------
def orphans_by_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, stored rows that lost their Operational or their Diagnostic counterpart."""
    stores, layout = _stores(spark, data_dir)
    o = loss.orphans(stores, layout)
    per_vin = o.groupBy("vin").agg(
        F.sum(F.when(F.col("missing_group") == "Operational", F.col("copies")).otherwise(0)).alias("missing_operational"),
        F.sum(F.when(F.col("missing_group") == "Diagnostic", F.col("copies")).otherwise(0)).alias("missing_diagnostic"),
    )
    return per_vin.select(
        "vin",
        F.col("missing_operational").cast("bigint").alias("missing_operational"),
        F.col("missing_diagnostic").cast("bigint").alias("missing_diagnostic"),
        (F.col("missing_operational") + F.col("missing_diagnostic")).cast("bigint").alias("total_missing"),
    )


ORPHANS_BY_VIN_SQL = f"""
WITH {STORE_ORPHANS_SQL}
SELECT vin,
       count(*) FILTER (WHERE missing_fragment LIKE '%\\_Operational' ESCAPE '\\') AS missing_operational,
       count(*) FILTER (WHERE missing_fragment LIKE '%\\_Diagnostic' ESCAPE '\\') AS missing_diagnostic,
       count(*) AS total_missing
FROM orph GROUP BY vin
"""


def orphans_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched stored rows per reading day and missing group fragment."""
    stores, layout = _stores(spark, data_dir)
    o = loss.orphans(stores, layout)
    return (
        o.select(
            F.to_date("ts").alias("day"),
            F.concat("fragment", F.lit("_"), "missing_group").alias("missing_fragment"),
            "copies",
        )
        .groupBy("day", "missing_fragment")
        .agg(F.sum("copies").cast("bigint").alias("missing_records"))
    )


ORPHANS_BY_DAY_SQL = f"""
WITH {STORE_ORPHANS_SQL}
SELECT ts::DATE AS day, missing_fragment, count(*) AS missing_records FROM orph GROUP BY 1, 2
"""


# ----- vehicle_coverage ---------------------------------------------------------------------
def vehicle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: rows in each store, distinct keys, and keys held in both groups of one fragment."""
    stores = load_stores(spark, data_dir)
    stacked = reduce(
        DataFrame.unionByName,
        [df.select("fragment", "vin", "ts", F.lit(g).alias("_g")) for g, df in stores.items()],
    )
    # Per key, the fragments each group files it under: at most one entry per declared or
    # misfiled fragment, so the sets are bounded by the layout, not by the data.
    is_o, is_d = F.col("_g") == "Operational", F.col("_g") == "Diagnostic"
    per_key = stacked.groupBy("vin", "ts").agg(
        F.count_if(is_o).alias("o"),
        F.count_if(is_d).alias("d"),
        (F.size(F.array_intersect(
            F.collect_set(F.when(is_o, F.col("fragment"))), F.collect_set(F.when(is_d, F.col("fragment")))
        )) > 0).alias("complete"),
    )
    per_vin = per_key.groupBy("vin").agg(
        F.sum("o").cast("bigint").alias("operational_rows"),
        F.sum("d").cast("bigint").alias("diagnostic_rows"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if("complete").cast("bigint").alias("complete_keys"),
    )
    return per_vin.withColumn("completeness", (F.col("complete_keys") / F.col("keys")).cast("double"))


VEHICLE_COVERAGE_SQL = """
WITH o AS (SELECT vin, count(*) AS n FROM operational_store GROUP BY vin),
d AS (SELECT vin, count(*) AS n FROM diagnostic_store GROUP BY vin),
k AS (SELECT vin, ts FROM operational_store UNION SELECT vin, ts FROM diagnostic_store),
kc AS (SELECT vin, count(*) AS keys FROM k GROUP BY vin),
cp AS (SELECT DISTINCT o.vin, o.ts FROM operational_store o JOIN diagnostic_store d
         ON o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts),
cc AS (SELECT vin, count(*) AS n FROM cp GROUP BY vin)
SELECT kc.vin, coalesce(o.n, 0) AS operational_rows, coalesce(d.n, 0) AS diagnostic_rows, kc.keys,
       coalesce(cc.n, 0) AS complete_keys, coalesce(cc.n, 0)::DOUBLE / kc.keys AS completeness
FROM kc LEFT JOIN o USING (vin) LEFT JOIN d USING (vin) LEFT JOIN cc USING (vin)
"""


# ----- reconcile_counts_per_fragment --------------------------------------------------------
def reconcile_counts_per_fragment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range: validated source rows, rows of each stored group, and rows the stores rebuild."""
    stores, layout = _stores(spark, data_dir, with_ranges=True)
    source = fr.assign_ranges(validated_logs(load_logs(spark, data_dir)).select("vin", "ts"), layout)
    # Store rows and rebuilt pairs per fragment come from one per-key count of both stores.
    index = {g.name: i for i, g in enumerate(layout.groups)}
    op, diag = F.col(f"_n{index['Operational']}"), F.col(f"_n{index['Diagnostic']}")
    stored = loss.key_presence(stores, layout).groupBy("fragment").agg(
        F.sum(op).alias("operational_rows"),
        F.sum(diag).alias("diagnostic_rows"),
        F.sum(F.when(F.col("_alone").isNull(), op * diag).otherwise(0)).alias("rebuilt_rows"),
    )
    parts = [source.groupBy("fragment").agg(F.count(F.lit(1)).alias("source_rows")), stored]
    out = layout.ranges_frame(spark)
    for p in parts:
        out = out.join(p, "fragment", "left")
    names = ("source_rows", "operational_rows", "diagnostic_rows", "rebuilt_rows")
    return out.select("fragment", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names]).withColumn(
        "result", F.when(F.col("rebuilt_rows") == F.col("source_rows"), "PASS").otherwise("FAIL")
    )


RECONCILE_COUNTS_PER_FRAGMENT_SQL = f"""
WITH {VALIDATED_SQL}, {STORE_PAIRS_SQL},
sc AS (SELECT r.fragment, count(*) AS n FROM s JOIN fragment_ranges r ON s.vin BETWEEN r.vin_from AND r.vin_to GROUP BY 1),
oc AS (SELECT fragment, count(*) AS n FROM operational_store GROUP BY 1),
dc AS (SELECT fragment, count(*) AS n FROM diagnostic_store GROUP BY 1),
pc AS (SELECT fragment, count(*) AS n FROM pairs GROUP BY 1)
SELECT r.fragment, coalesce(sc.n, 0) AS source_rows, coalesce(oc.n, 0) AS operational_rows,
       coalesce(dc.n, 0) AS diagnostic_rows, coalesce(pc.n, 0) AS rebuilt_rows,
       CASE WHEN coalesce(pc.n, 0) = coalesce(sc.n, 0) THEN 'PASS' ELSE 'FAIL' END AS result
FROM fragment_ranges r LEFT JOIN sc USING (fragment) LEFT JOIN oc USING (fragment)
LEFT JOIN dc USING (fragment) LEFT JOIN pc USING (fragment)
"""


# ----- reconcile_store_with_source ----------------------------------------------------------
def reconcile_store_with_source(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per key with an issue, the first of: lost from both groups, lost from one,
    misfiled, duplicated, changed, or not in the source. Written to an issue table.

    Source and both stores are stacked and reduced per key in one aggregation; value checks
    use the least and greatest stored value tuples, which equal the source tuple exactly
    when every stored copy agrees with it.
    """
    stores, layout = _stores(spark, data_dir, with_ranges=True)
    source = fr.assign_ranges(validated_logs(load_logs(spark, data_dir)), layout)
    op_cols = layout.group("Operational").columns
    diag_cols = layout.group("Diagnostic").columns
    null_values = {c: F.lit(None).cast(t) for c, t in (("speed", "int"), ("fuel_level", "int"),
                                                        ("location", "string"), ("engine_temp", "int"))}

    def tagged(df: DataFrame, src: str) -> DataFrame:
        return df.select(
            F.lit(src).alias("_src"), "fragment", "vin", "ts",
            *[(F.col(c) if c in df.columns else null_values[c]).alias(c) for c in VALUE_COLUMNS],
        )

    stacked = tagged(source, "S").unionByName(tagged(stores["Operational"], "O")).unionByName(
        tagged(stores["Diagnostic"], "D")
    )
    expected = layout.range_of()
    op_struct = F.struct(*[F.col(c) for c in op_cols])
    diag_struct = F.struct(*[F.col(c) for c in diag_cols])
    is_s, is_o, is_d = (F.col("_src") == s for s in ("S", "O", "D"))
    per_key = stacked.groupBy("vin", "ts").agg(
        F.count_if(is_s).alias("in_s"),
        F.count_if(is_o).alias("n_o"),
        F.count_if(is_d).alias("n_d"),
        F.count_if(~is_s & ~F.col("fragment").eqNullSafe(expected)).alias("misfiled"),
        F.max(F.when(is_s, op_struct)).alias("s_o"),
        F.max(F.when(is_s, diag_struct)).alias("s_d"),
        F.min(F.when(is_o, op_struct)).alias("lo_o"),
        F.max(F.when(is_o, op_struct)).alias("hi_o"),
        F.min(F.when(is_d, diag_struct)).alias("lo_d"),
        F.max(F.when(is_d, diag_struct)).alias("hi_d"),
    )
    in_s = F.col("in_s") > 0
    changed = (
        (F.col("n_o") > 0) & (~F.col("lo_o").eqNullSafe(F.col("s_o")) | ~F.col("hi_o").eqNullSafe(F.col("s_o")))
    ) | ((F.col("n_d") > 0) & (~F.col("lo_d").eqNullSafe(F.col("s_d")) | ~F.col("hi_d").eqNullSafe(F.col("s_d"))))
    issue = (
        F.when(in_s & (F.col("n_o") == 0) & (F.col("n_d") == 0), "lost_both")
        .when(in_s & (F.col("n_o") == 0), "lost_operational")
        .when(in_s & (F.col("n_d") == 0), "lost_diagnostic")
        .when(F.col("misfiled") > 0, "misfiled")
        .when((F.col("n_o") > 1) | (F.col("n_d") > 1), "duplicated")
        .when(in_s & changed, "changed")
        .when(~in_s, "extra")
    )
    issues = per_key.select("vin", "ts", issue.alias("issue"), expected.alias("expected_fragment")).filter(
        F.col("issue").isNotNull()
    )
    wh = warehouse(spark, "reconcile_store_with_source", out_dir)
    return wh.replace("store_issues", issues)


RECONCILE_STORE_WITH_SOURCE_SQL = f"""
WITH {VALIDATED_SQL},
src AS (SELECT s.* FROM s WHERE EXISTS (SELECT 1 FROM fragment_ranges r WHERE s.vin BETWEEN r.vin_from AND r.vin_to)),
keys AS (SELECT vin, ts FROM src UNION SELECT vin, ts FROM operational_store UNION SELECT vin, ts FROM diagnostic_store),
x AS (
  SELECT k.vin, k.ts,
    (SELECT r.fragment FROM fragment_ranges r WHERE k.vin BETWEEN r.vin_from AND r.vin_to) AS expected_fragment,
    EXISTS (SELECT 1 FROM src WHERE src.vin = k.vin AND src.ts = k.ts) AS in_s,
    (SELECT count(*) FROM operational_store o WHERE o.vin = k.vin AND o.ts = k.ts) AS n_o,
    (SELECT count(*) FROM diagnostic_store d WHERE d.vin = k.vin AND d.ts = k.ts) AS n_d
  FROM keys k
),
y AS (
  SELECT x.*,
    EXISTS (SELECT 1 FROM operational_store o WHERE o.vin = x.vin AND o.ts = x.ts
              AND o.fragment IS DISTINCT FROM x.expected_fragment)
    OR EXISTS (SELECT 1 FROM diagnostic_store d WHERE d.vin = x.vin AND d.ts = x.ts
              AND d.fragment IS DISTINCT FROM x.expected_fragment) AS misfiled,
    EXISTS (SELECT 1 FROM operational_store o JOIN src ON src.vin = o.vin AND src.ts = o.ts
             WHERE o.vin = x.vin AND o.ts = x.ts
               AND (o.speed, o.fuel_level, o.location) IS DISTINCT FROM (src.speed, src.fuel_level, src.location))
    OR EXISTS (SELECT 1 FROM diagnostic_store d JOIN src ON src.vin = d.vin AND src.ts = d.ts
             WHERE d.vin = x.vin AND d.ts = x.ts AND d.engine_temp IS DISTINCT FROM src.engine_temp) AS changed
  FROM x
),
z AS (
  SELECT vin, ts,
    CASE WHEN in_s AND n_o = 0 AND n_d = 0 THEN 'lost_both'
         WHEN in_s AND n_o = 0 THEN 'lost_operational'
         WHEN in_s AND n_d = 0 THEN 'lost_diagnostic'
         WHEN misfiled THEN 'misfiled'
         WHEN n_o > 1 OR n_d > 1 THEN 'duplicated'
         WHEN in_s AND changed THEN 'changed'
         WHEN NOT in_s THEN 'extra' END AS issue,
    expected_fragment
  FROM y
)
SELECT * FROM z WHERE issue IS NOT NULL
"""


# ----- repair_fragment_store ----------------------------------------------------------------
def repair_fragment_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refile every stored row under its vin's range, drop rows in no range, remove identical
    copies, write the repaired stores, and count rows per group fragment before and after."""
    stores, layout = _stores(spark, data_dir, with_ranges=True)
    wh = warehouse(spark, "repair_fragment_store", out_dir)

    def repair(group: str) -> DataFrame:
        table = STORE_TABLES[group]
        current = wh.adopt_if_missing(table, f"{data_dir.rstrip('/')}/{table}.parquet", SCHEMAS[table])
        repaired = (
            current.withColumn("fragment", layout.range_of()).filter(F.col("fragment").isNotNull()).distinct()
        )
        after = wh.replace(table, repaired.select(*current.columns), partition_by=["fragment"])
        return _before_after(current, after, group)

    return reduce(DataFrame.unionByName, in_parallel(*[lambda g=g: repair(g) for g in stores]))


def _before_after(before: DataFrame, after: DataFrame, group: str) -> DataFrame:
    b = before.groupBy("fragment").agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.groupBy("fragment").agg(F.count(F.lit(1)).alias("rows_after"))
    return b.join(a, "fragment", "full_outer").select(
        F.concat("fragment", F.lit(f"_{group}")).alias("group_fragment"),
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
    )


REPAIR_FRAGMENT_STORE_SQL = """
WITH ro AS (SELECT DISTINCT r.fragment, o.ts, o.vin, o.speed, o.fuel_level, o.location FROM operational_store o
            JOIN fragment_ranges r ON o.vin BETWEEN r.vin_from AND r.vin_to),
rd AS (SELECT DISTINCT r.fragment, d.ts, d.vin, d.engine_temp FROM diagnostic_store d
            JOIN fragment_ranges r ON d.vin BETWEEN r.vin_from AND r.vin_to),
bo AS (SELECT fragment, count(*) AS n FROM operational_store GROUP BY 1),
ao AS (SELECT fragment, count(*) AS n FROM ro GROUP BY 1),
bd AS (SELECT fragment, count(*) AS n FROM diagnostic_store GROUP BY 1),
ad AS (SELECT fragment, count(*) AS n FROM rd GROUP BY 1)
SELECT fragment || '_Operational' AS group_fragment, coalesce(bo.n, 0) AS rows_before, coalesce(ao.n, 0) AS rows_after
FROM bo FULL JOIN ao USING (fragment)
UNION ALL
SELECT fragment || '_Diagnostic', coalesce(bd.n, 0), coalesce(ad.n, 0) FROM bd FULL JOIN ad USING (fragment)
"""


# ----- restore_lost_rows_from_source --------------------------------------------------------
def restore_lost_rows_from_source(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-create stored group rows lost from either group, from the validated source, and
    append them to their store. Returns the restored rows of both groups."""
    stores, layout = _stores(spark, data_dir, with_ranges=True)
    source = fr.assign_ranges(validated_logs(load_logs(spark, data_dir)), layout)
    wh = warehouse(spark, "restore_lost_rows_from_source", out_dir)
    keyed = ["fragment", "vin", "ts"]

    def restore(group: str) -> DataFrame:
        table = STORE_TABLES[group]
        current = wh.adopt_if_missing(table, f"{data_dir.rstrip('/')}/{table}.parquet", SCHEMAS[table])
        missing = wh.replace(f"restored_{group.lower()}", source.join(current.select(*keyed), keyed, "left_anti"))
        wh.append(table, missing.select(*stores[group].columns), partition_by=["fragment"])
        cols = layout.group(group).columns
        return missing.select(
            F.lit(group).alias("group_name"), *keyed,
            *[(F.col(c) if c in cols else F.lit(None).cast(t)).alias(c)
              for c, t in (("speed", "int"), ("fuel_level", "int"), ("location", "string"), ("engine_temp", "int"))],
        )

    restored = in_parallel(*[lambda g=g: restore(g) for g in stores])
    return wh.replace("restored_rows", reduce(DataFrame.unionByName, restored))


RESTORE_LOST_ROWS_FROM_SOURCE_SQL = f"""
WITH {VALIDATED_SQL},
src AS (SELECT r.fragment, s.* FROM s JOIN fragment_ranges r ON s.vin BETWEEN r.vin_from AND r.vin_to)
SELECT 'Operational' AS group_name, fragment, vin, ts, speed, fuel_level, location, NULL::INTEGER AS engine_temp
FROM src WHERE NOT EXISTS (SELECT 1 FROM operational_store o
                           WHERE o.fragment = src.fragment AND o.vin = src.vin AND o.ts = src.ts)
UNION ALL
SELECT 'Diagnostic', fragment, vin, ts, NULL::INTEGER, NULL::INTEGER, NULL::VARCHAR, engine_temp
FROM src WHERE NOT EXISTS (SELECT 1 FROM diagnostic_store d
                           WHERE d.fragment = src.fragment AND d.vin = src.vin AND d.ts = src.ts)
"""


# ----- changed_value_columns ----------------------------------------------------------------
def changed_value_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored row whose key is in the validated source, one row for every stored value that
    differs from the source's, with both values as text. A stored row is matched to the source
    by ``(vin, ts)`` whatever fragment it is filed under; each stored copy is its own row.

    Each store is joined with the source on the full key, so a busy vehicle's rows spread over
    tasks by time; the per-column comparison is an array of structs exploded in place.
    """
    stores, layout = _stores(spark, data_dir)
    source = validated_logs(load_logs(spark, data_dir)).select(
        "vin", "ts", *[F.col(c).alias(f"_s_{c}") for c in VALUE_COLUMNS]
    )
    out = []
    for group, df in stores.items():
        cols = layout.group(group).columns
        joined = df.join(source, ["vin", "ts"], "inner")
        checks = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_s_{c}").cast("string").alias("source_value"),
                F.col(c).cast("string").alias("stored_value"),
                (~F.col(c).eqNullSafe(F.col(f"_s_{c}"))).alias("_differs"),
            )
            for c in cols
        ])
        out.append(
            joined.select(F.lit(group).alias("group_name"), "fragment", "vin", "ts",
                          F.explode(F.filter(checks, lambda x: x["_differs"])).alias("_d"))
            .select("group_name", "fragment", "vin", "ts", "_d.column_name", "_d.source_value", "_d.stored_value")
        )
    return reduce(DataFrame.unionByName, out)


CHANGED_VALUE_COLUMNS_SQL = f"""
WITH {VALIDATED_SQL}
SELECT 'Operational' AS group_name, o.fragment, o.vin, o.ts, 'speed' AS column_name,
       s.speed::VARCHAR AS source_value, o.speed::VARCHAR AS stored_value
FROM operational_store o JOIN s ON s.vin = o.vin AND s.ts = o.ts WHERE o.speed IS DISTINCT FROM s.speed
UNION ALL
SELECT 'Operational', o.fragment, o.vin, o.ts, 'fuel_level', s.fuel_level::VARCHAR, o.fuel_level::VARCHAR
FROM operational_store o JOIN s ON s.vin = o.vin AND s.ts = o.ts WHERE o.fuel_level IS DISTINCT FROM s.fuel_level
UNION ALL
SELECT 'Operational', o.fragment, o.vin, o.ts, 'location', s.location, o.location
FROM operational_store o JOIN s ON s.vin = o.vin AND s.ts = o.ts WHERE o.location IS DISTINCT FROM s.location
UNION ALL
SELECT 'Diagnostic', d.fragment, d.vin, d.ts, 'engine_temp', s.engine_temp::VARCHAR, d.engine_temp::VARCHAR
FROM diagnostic_store d JOIN s ON s.vin = d.vin AND s.ts = d.ts WHERE d.engine_temp IS DISTINCT FROM s.engine_temp
"""


# ----- fragment_freshness -------------------------------------------------------------------
def fragment_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range-and-group fragment: the latest reading time and arrival time of the raw logs
    in that range, the latest reading time held in the stored fragment, and the lag between the
    two in whole seconds (null while the stored fragment is empty)."""
    stores, layout = _stores(spark, data_dir, with_ranges=True)
    source = fr.assign_ranges(load_logs(spark, data_dir).select("vin", "ts", "received_at"), layout).groupBy(
        "fragment"
    ).agg(F.max("ts").alias("source_latest_ts"), F.max("received_at").alias("source_latest_received_at"))
    stored = reduce(
        DataFrame.unionByName,
        [df.groupBy("fragment").agg(F.max("ts").alias("store_latest_ts")).withColumn("group_name", F.lit(g))
         for g, df in stores.items()],
    )
    pairs = layout.group_fragments_frame(spark)
    lag = F.expr("timestampdiff(SECOND, store_latest_ts, source_latest_ts)")
    return (
        pairs.join(source, "fragment", "left").join(stored, ["fragment", "group_name"], "left")
        .select(
            F.col("group_fragment").alias("fragment"),
            "source_latest_ts", "source_latest_received_at", "store_latest_ts",
            lag.cast("bigint").alias("lag_seconds"),
        )
    )


FRAGMENT_FRESHNESS_SQL = """
WITH src AS (
  SELECT r.fragment, max(l.ts) AS source_latest_ts, max(l.received_at) AS source_latest_received_at
  FROM vehicle_logs l JOIN fragment_ranges r ON l.vin BETWEEN r.vin_from AND r.vin_to GROUP BY 1
),
st AS (
  SELECT fragment, 'Operational' AS group_name, max(ts) AS store_latest_ts FROM operational_store GROUP BY 1
  UNION ALL SELECT fragment, 'Diagnostic', max(ts) FROM diagnostic_store GROUP BY 1
),
g AS (SELECT DISTINCT group_name FROM column_groups)
SELECT r.fragment || '_' || g.group_name AS fragment, src.source_latest_ts, src.source_latest_received_at,
       st.store_latest_ts,
       CASE WHEN st.store_latest_ts IS NULL OR src.source_latest_ts IS NULL THEN NULL
            ELSE (epoch_us(src.source_latest_ts) - epoch_us(st.store_latest_ts)) // 1000000 END AS lag_seconds
FROM fragment_ranges r CROSS JOIN g
LEFT JOIN src ON src.fragment = r.fragment
LEFT JOIN st ON st.fragment = r.fragment AND st.group_name = g.group_name
"""


# ----- misfiled_summary ---------------------------------------------------------------------
def misfiled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misfiled stored rows counted per group, stored fragment and the range their vin belongs
    to (null for none), with the vehicles involved and the span of their vins. Rows piling up
    between neighbouring ranges point at a moved boundary; scattered counts at damage."""
    misfiled = misfiled_store_rows(spark, data_dir)
    return misfiled.groupBy("group_name", "fragment", "expected_fragment").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("vin").cast("bigint").alias("vehicles"),
        F.min("vin").alias("min_vin"),
        F.max("vin").alias("max_vin"),
    )


MISFILED_SUMMARY_SQL = f"""
WITH m AS ({MISFILED_STORE_ROWS_SQL})
SELECT group_name, fragment, expected_fragment, count(*) AS rows, count(DISTINCT vin) AS vehicles,
       min(vin) AS min_vin, max(vin) AS max_vin
FROM m GROUP BY ALL
"""
