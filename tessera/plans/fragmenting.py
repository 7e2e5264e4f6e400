"""Jobs that split the raw log table by range and column group, count and rebuild it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.layout import ColumnGroup, equal_width_layout
from tessera.operators import fragments as fr
from tessera.operators import loss
from tessera.operators.conform import validated_logs
from tessera.plans.common import ASSIGNED_SQL, VALIDATED_SQL, in_parallel, load_layout, load_logs, warehouse
from tessera.sources.tables import LOG_COLUMNS, read_table


# ----- fragment_horizontal ------------------------------------------------------------------
def fragment_horizontal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw reading labelled with the VIN range holding it; readings in no range left out."""
    return fr.assign_ranges(load_logs(spark, data_dir), load_layout(spark, data_dir))


FRAGMENT_HORIZONTAL_SQL = f"""
WITH {ASSIGNED_SQL}
SELECT fragment, ts, vin, speed, fuel_level, location, engine_temp, received_at FROM c
"""


# ----- horizontal_counts --------------------------------------------------------------------
def horizontal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings per declared range, 0 for empty ranges."""
    layout = load_layout(spark, data_dir)
    return fr.range_counts(fr.assign_ranges(load_logs(spark, data_dir).select("vin"), layout), layout)


HORIZONTAL_COUNTS_SQL = """
SELECT r.fragment, count(l.vin) AS record_count
FROM fragment_ranges r LEFT JOIN vehicle_logs l ON l.vin BETWEEN r.vin_from AND r.vin_to
GROUP BY r.fragment
"""


# ----- fragment_operational / fragment_diagnostic -------------------------------------------
def _group_of_raw(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    layout = load_layout(spark, data_dir)
    return fr.split_columns(fr.assign_ranges(load_logs(spark, data_dir), layout), layout)[group]


def fragment_operational(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Operational column group of every range: fragment, key and the group's columns."""
    return _group_of_raw(spark, data_dir, "Operational")


def fragment_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Diagnostic column group of every range: fragment, key and engine temperature."""
    return _group_of_raw(spark, data_dir, "Diagnostic")


FRAGMENT_OPERATIONAL_SQL = f"""
WITH {ASSIGNED_SQL}
SELECT fragment, vin, ts, speed, fuel_level, location FROM c
"""

FRAGMENT_DIAGNOSTIC_SQL = f"""
WITH {ASSIGNED_SQL}
SELECT fragment, vin, ts, engine_temp FROM c
"""


# ----- vertical_counts ----------------------------------------------------------------------
def vertical_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every range-and-group fragment of the raw logs, 0 where empty."""
    layout = load_layout(spark, data_dir)
    return fr.replicated_group_counts(fr.assign_ranges(load_logs(spark, data_dir).select("vin"), layout), layout)


VERTICAL_COUNTS_SQL = """
SELECT r.fragment || '_' || g.group_name AS fragment, count(l.vin) AS record_count
FROM fragment_ranges r
CROSS JOIN (SELECT DISTINCT group_name FROM column_groups) g
LEFT JOIN vehicle_logs l ON l.vin BETWEEN r.vin_from AND r.vin_to
GROUP BY 1
"""


# ----- unassigned_rows ----------------------------------------------------------------------
def unassigned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vins the layout drops (null or in no range) with their row counts."""
    layout = load_layout(spark, data_dir)
    dropped = fr.unassigned(load_logs(spark, data_dir).select("vin"), layout)
    return dropped.groupBy("vin").agg(F.count(F.lit(1)).alias("record_count")).select(
        "vin",
        F.when(F.col("vin").isNull(), "null_vin").otherwise("outside_ranges").alias("reason"),
        "record_count",
    )


UNASSIGNED_ROWS_SQL = """
SELECT vin, CASE WHEN vin IS NULL THEN 'null_vin' ELSE 'outside_ranges' END AS reason, count(*) AS record_count
FROM vehicle_logs l
WHERE NOT EXISTS (SELECT 1 FROM fragment_ranges r WHERE l.vin BETWEEN r.vin_from AND r.vin_to)
GROUP BY vin
"""


# ----- layout_check -------------------------------------------------------------------------
KEY_COLUMNS = ("vin", "ts")
DATA_COLUMNS = ("speed", "fuel_level", "location", "engine_temp")


def layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``(problem, subject)`` per defect of the declared layout tables.

    Works on the layout tables as data (they may be malformed, so they are not parsed into a
    :class:`~tessera.layout.Layout`); both tables are tiny, so the self-join for overlaps is
    a join of a handful of rows.
    """
    ranges = read_table(spark, data_dir, "fragment_ranges")
    groups = read_table(spark, data_dir, "column_groups")
    inverted = ranges.filter(F.col("vin_from") > F.col("vin_to")).select(
        F.lit("inverted_range").alias("problem"), F.col("fragment").alias("subject")
    )
    a, b = ranges.alias("a"), ranges.alias("b")
    overlap = a.join(
        b,
        (F.col("a.fragment") < F.col("b.fragment"))
        & (F.col("a.vin_from") <= F.col("b.vin_to"))
        & (F.col("b.vin_from") <= F.col("a.vin_to")),
    ).select(F.lit("overlap").alias("problem"), F.concat_ws(",", "a.fragment", "b.fragment").alias("subject"))
    duplicate = (
        ranges.groupBy("fragment").count().filter(F.col("count") > 1)
        .select(F.lit("duplicate_fragment").alias("problem"), F.col("fragment").alias("subject"))
    )
    two_groups = (
        groups.groupBy("column_name").agg(F.countDistinct("group_name").alias("n")).filter(F.col("n") > 1)
        .select(F.lit("column_in_two_groups").alias("problem"), F.col("column_name").alias("subject"))
    )
    listed = groups.select("column_name").distinct()
    key_in_group = listed.filter(F.col("column_name").isin(*KEY_COLUMNS)).select(
        F.lit("key_in_group").alias("problem"), F.col("column_name").alias("subject")
    )
    data = spark.createDataFrame([(c,) for c in DATA_COLUMNS], "column_name string")
    unplaced = data.join(listed, "column_name", "left_anti").select(
        F.lit("unplaced_column").alias("problem"), F.col("column_name").alias("subject")
    )
    unknown = listed.filter(~F.col("column_name").isin(*DATA_COLUMNS)).select(
        F.lit("unknown_column").alias("problem"), F.col("column_name").alias("subject")
    )
    return reduce(DataFrame.unionByName, [inverted, overlap, duplicate, two_groups, key_in_group, unplaced, unknown]).distinct()


LAYOUT_CHECK_SQL = """
SELECT 'inverted_range' AS problem, fragment AS subject FROM fragment_ranges WHERE vin_from > vin_to
UNION
SELECT 'overlap', a.fragment || ',' || b.fragment FROM fragment_ranges a JOIN fragment_ranges b
  ON a.fragment < b.fragment AND a.vin_from <= b.vin_to AND b.vin_from <= a.vin_to
UNION
SELECT 'duplicate_fragment', fragment FROM fragment_ranges GROUP BY fragment HAVING count(*) > 1
UNION
SELECT 'column_in_two_groups', column_name FROM column_groups GROUP BY column_name HAVING count(DISTINCT group_name) > 1
UNION
SELECT 'key_in_group', column_name FROM column_groups WHERE column_name IN ('vin', 'ts')
UNION
SELECT 'unplaced_column', c FROM (VALUES ('speed'), ('fuel_level'), ('location'), ('engine_temp')) t(c)
  WHERE c NOT IN (SELECT column_name FROM column_groups)
UNION
SELECT 'unknown_column', column_name FROM column_groups
  WHERE column_name NOT IN ('speed', 'fuel_level', 'location', 'engine_temp')
"""


# ----- fragment_profile ---------------------------------------------------------------------
def fragment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range: rows, vehicles, time span, and the busiest vehicle with its share.

    Rows are first reduced to one per (range, vin), map-side combined, so a hot vehicle never
    lands whole on one task; the second aggregate runs over distinct vehicles only.
    """
    layout = load_layout(spark, data_dir)
    assigned = fr.assign_ranges(load_logs(spark, data_dir).select("vin", "ts"), layout)
    per_vin = assigned.groupBy("fragment", "vin").agg(
        F.count(F.lit(1)).alias("c"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    per_range = per_vin.groupBy("fragment").agg(
        F.sum("c").alias("record_count"),
        F.count(F.lit(1)).alias("distinct_vins"),
        F.min("lo").alias("min_ts"),
        F.max("hi").alias("max_ts"),
        F.min_by(F.struct("vin", "c"), F.struct((-F.col("c")).alias("nc"), F.col("vin"))).alias("top"),
    )
    return layout.ranges_frame(spark).join(per_range, "fragment", "left").select(
        "fragment",
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("distinct_vins", F.lit(0)).cast("bigint").alias("distinct_vins"),
        "min_ts",
        "max_ts",
        F.col("top.vin").alias("top_vin"),
        (F.col("top.c") / F.col("record_count")).cast("double").alias("top_vin_share"),
    )


FRAGMENT_PROFILE_SQL = f"""
WITH {ASSIGNED_SQL},
pv AS (SELECT fragment, vin, count(*) AS n FROM c GROUP BY fragment, vin),
top AS (SELECT fragment, vin, n, row_number() OVER (PARTITION BY fragment ORDER BY n DESC, vin) AS rn FROM pv),
agg AS (SELECT fragment, count(*) AS rc, count(DISTINCT vin) AS dv, min(ts) AS mn, max(ts) AS mx FROM c GROUP BY fragment)
SELECT r.fragment, coalesce(agg.rc, 0) AS record_count, coalesce(agg.dv, 0) AS distinct_vins,
       agg.mn AS min_ts, agg.mx AS max_ts, t.vin AS top_vin, t.n::DOUBLE / agg.rc AS top_vin_share
FROM fragment_ranges r
LEFT JOIN agg ON agg.fragment = r.fragment
LEFT JOIN top t ON t.fragment = r.fragment AND t.rn = 1
"""


# ----- hot_vins_per_fragment ----------------------------------------------------------------
def hot_vins_per_fragment(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` vehicles by rows in each range, with their share of the range's rows."""
    layout = load_layout(spark, data_dir)
    assigned = fr.assign_ranges(load_logs(spark, data_dir).select("vin"), layout)
    per_vin = assigned.groupBy("fragment", "vin").agg(F.count(F.lit(1)).alias("record_count"))
    totals = per_vin.groupBy("fragment").agg(F.sum("record_count").alias("_total"))
    ranked = per_vin.withColumn(
        "rank", F.row_number().over(Window.partitionBy("fragment").orderBy(F.desc("record_count"), "vin"))
    ).filter(F.col("rank") <= top)
    # One total per declared range: bounded by the layout, so broadcasting it is safe.
    return ranked.join(F.broadcast(totals), "fragment").select(
        "fragment",
        F.col("rank").cast("int").alias("rank"),
        "vin",
        F.col("record_count").cast("bigint").alias("record_count"),
        (F.col("record_count") / F.col("_total")).cast("double").alias("share"),
    )


HOT_VINS_PER_FRAGMENT_SQL = f"""
WITH {ASSIGNED_SQL},
pv AS (SELECT fragment, vin, count(*) AS record_count FROM c GROUP BY fragment, vin),
rk AS (SELECT *, row_number() OVER (PARTITION BY fragment ORDER BY record_count DESC, vin) AS rank,
              sum(record_count) OVER (PARTITION BY fragment) AS total FROM pv)
SELECT fragment, rank::INTEGER AS rank, vin, record_count, record_count::DOUBLE / total AS share
FROM rk WHERE rank <= 5
"""


# ----- split_roundtrip_check ----------------------------------------------------------------
def split_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, rejoin, and compare the rebuilt rows with the covered rows as multisets.

    Neither side is materialized row by row: covered rows are counted per distinct six-column
    row, rebuilt rows per distinct value combination on each side of a key (so a key with k
    copies contributes k*k by multiplication, not by a join blow-up), and the two count tables
    are compared with one grouped union, where nulls group together as equal.

    The covered rows are hash-partitioned once on ``(vin, ts)``. Every later grouping key
    contains those columns and the rejoin uses exactly them (a fresh split derives the range
    from the vin, so the range needs no separate match), so no later step shuffles again.
    """
    layout = load_layout(spark, data_dir)
    assigned = fr.assign_ranges(load_logs(spark, data_dir).select(*LOG_COLUMNS), layout).repartition("vin", "ts")
    groups = fr.split_columns(assigned, layout)
    sides = []
    for i, g in enumerate(layout.groups):
        sides.append(
            groups[g.name].filter(F.col("ts").isNotNull() & F.col("vin").isNotNull())
            .groupBy("vin", "ts", *g.columns).agg(F.count(F.lit(1)).alias(f"_c{i}"))
        )
    rebuilt = reduce(lambda a, b: a.join(b, ["vin", "ts"], "inner"), sides)
    weight = reduce(lambda a, b: a * b, [F.col(f"_c{i}") for i in range(len(sides))])
    rebuilt_counts = rebuilt.select(*LOG_COLUMNS, F.lit(0).cast("bigint").alias("c"), weight.cast("bigint").alias("r"))
    covered_counts = assigned.select(*LOG_COLUMNS, F.lit(1).cast("bigint").alias("c"), F.lit(0).cast("bigint").alias("r"))
    per_row = covered_counts.unionByName(rebuilt_counts).groupBy(*LOG_COLUMNS).agg(
        F.sum("c").alias("c"), F.sum("r").alias("r")
    )
    totals = per_row.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("covered_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rebuilt_rows"),
        F.coalesce(F.sum(F.greatest(F.col("c") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("c"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )
    return totals.withColumn(
        "result", F.when((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0), "PASS").otherwise("FAIL")
    )


SPLIT_ROUNDTRIP_CHECK_SQL = f"""
WITH {ASSIGNED_SQL},
rb AS (SELECT o.ts, o.vin, o.speed, o.fuel_level, o.location, d.engine_temp
       FROM c o JOIN c d ON o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts),
cc AS (SELECT ts, vin, speed, fuel_level, location, engine_temp, count(*) AS n FROM c GROUP BY ALL),
rc AS (SELECT ts, vin, speed, fuel_level, location, engine_temp, count(*) AS n FROM rb GROUP BY ALL),
cmp AS (
  SELECT coalesce(cc.n, 0) AS cn, coalesce(rc.n, 0) AS rn FROM cc FULL JOIN rc
    ON cc.ts IS NOT DISTINCT FROM rc.ts AND cc.vin IS NOT DISTINCT FROM rc.vin
   AND cc.speed IS NOT DISTINCT FROM rc.speed AND cc.fuel_level IS NOT DISTINCT FROM rc.fuel_level
   AND cc.location IS NOT DISTINCT FROM rc.location AND cc.engine_temp IS NOT DISTINCT FROM rc.engine_temp
),
t AS (SELECT (SELECT count(*) FROM c) AS covered_rows, (SELECT count(*) FROM rb) AS rebuilt_rows,
             coalesce(sum(greatest(cn - rn, 0)), 0)::BIGINT AS missing_rows,
             coalesce(sum(greatest(rn - cn, 0)), 0)::BIGINT AS extra_rows FROM cmp)
SELECT *, CASE WHEN missing_rows = 0 AND extra_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM t
"""


# ----- fragment_logs ------------------------------------------------------------------------
def fragment_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the validated logs, write every group table partitioned by range, set aside
    validated rows in no range, and count the rows of every written group fragment."""
    layout = load_layout(spark, data_dir)
    wh = warehouse(spark, "fragment_logs", out_dir)
    validated = wh.replace("validated_logs", validated_logs(load_logs(spark, data_dir)))
    ranged = fr.with_range(validated, layout)
    assigned = ranged.filter(F.col("fragment").isNotNull())
    split = fr.split_columns(assigned, layout)
    names = list(split)
    results = in_parallel(
        lambda: wh.replace("unassigned_logs", ranged.filter(F.col("fragment").isNull()).drop("fragment")),
        *[lambda n=n: wh.replace(f"group_{n.lower()}", split[n], partition_by=["fragment"]) for n in names],
    )
    return fr.group_counts(dict(zip(names, results[1:])), layout)


FRAGMENT_LOGS_SQL = f"""
WITH {VALIDATED_SQL},
c AS (SELECT r.fragment, s.* FROM s JOIN fragment_ranges r ON s.vin BETWEEN r.vin_from AND r.vin_to)
SELECT r.fragment || '_' || g.group_name AS fragment, count(c.vin) AS record_count
FROM fragment_ranges r CROSS JOIN (SELECT DISTINCT group_name FROM column_groups) g
LEFT JOIN c ON c.fragment = r.fragment
GROUP BY 1
"""


# ----- rebuild_and_count_check --------------------------------------------------------------
def rebuild_and_count_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fragment the raw logs, write the groups, rebuild from them, write the rebuilt table,
    and compare rebuilt and source row counts."""
    layout = load_layout(spark, data_dir)
    wh = warehouse(spark, "rebuild_and_count_check", out_dir)
    logs = load_logs(spark, data_dir)
    assigned = fr.assign_ranges(logs.select(*LOG_COLUMNS), layout)
    split = fr.split_columns(assigned, layout)
    names = list(split)
    written = dict(zip(names, in_parallel(
        *[lambda n=n: wh.replace(f"group_{n.lower()}", split[n], partition_by=["fragment"]) for n in names]
    )))
    rebuilt = wh.replace("rebuilt_logs", fr.reconstruct(written, layout, LOG_COLUMNS))
    return loss.count_check(fr.count_frame(logs), fr.count_frame(rebuilt))


REBUILD_AND_COUNT_CHECK_SQL = f"""
WITH {ASSIGNED_SQL},
rb AS (SELECT count(*) AS n FROM c o JOIN c d ON o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts)
SELECT (SELECT count(*) FROM vehicle_logs) AS source_records, rb.n AS rebuilt_records,
       CASE WHEN (SELECT count(*) FROM vehicle_logs) = rb.n THEN 'PASS' ELSE 'FAIL' END AS validation_result
FROM rb
"""


# ----- reconstruct / count_check ------------------------------------------------------------
def reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw logs split by range and column group and rejoined within each range."""
    layout = load_layout(spark, data_dir)
    assigned = fr.assign_ranges(load_logs(spark, data_dir).select(*LOG_COLUMNS), layout)
    return fr.reconstruct(fr.split_columns(assigned, layout), layout, LOG_COLUMNS)


RECONSTRUCT_SQL = f"""
WITH {ASSIGNED_SQL}
SELECT o.ts, o.vin, o.speed, o.fuel_level, o.location, d.engine_temp
FROM c o JOIN c d ON o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts
"""


def count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """``PASS`` when a fresh split-and-rebuild of the raw logs has as many rows as the source."""
    layout = load_layout(spark, data_dir)
    logs = load_logs(spark, data_dir)
    assigned = fr.assign_ranges(logs.select("vin", "ts"), layout)
    return loss.count_check(fr.count_frame(logs), fr.fresh_split_pair_count(assigned, layout)).select("validation_result")


COUNT_CHECK_SQL = f"""
WITH {ASSIGNED_SQL},
rb AS (SELECT count(*) AS n FROM c o JOIN c d ON o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts)
SELECT CASE WHEN (SELECT count(*) FROM vehicle_logs) = rb.n THEN 'PASS' ELSE 'FAIL' END AS validation_result FROM rb
"""


# ----- validation_result_clean --------------------------------------------------------------
def validation_result_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-metric verdict of a fresh split of the raw logs with nothing removed."""
    layout = load_layout(spark, data_dir)
    logs = load_logs(spark, data_dir)
    groups = fr.split_columns(fr.assign_ranges(logs.select(*LOG_COLUMNS), layout), layout)
    presence = loss.key_presence(groups, layout)
    rebuilt = loss.pairs_from_presence(presence, layout)
    return loss.verdict(fr.count_frame(logs), rebuilt, rebuilt, loss.orphans_from_presence(presence, layout), layout)


VALIDATION_RESULT_CLEAN_SQL = f"""
WITH {ASSIGNED_SQL},
pairs AS (SELECT count(*) AS n FROM c o JOIN c d ON o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts),
orph AS (
  SELECT o.fragment || '_Diagnostic' AS mf FROM c o
   WHERE NOT EXISTS (SELECT 1 FROM c d WHERE d.fragment = o.fragment AND d.vin = o.vin AND d.ts = o.ts)
  UNION ALL
  SELECT d.fragment || '_Operational' FROM c d
   WHERE NOT EXISTS (SELECT 1 FROM c o WHERE d.fragment = o.fragment AND d.vin = o.vin AND d.ts = o.ts)
),
per AS (SELECT mf, count(*) AS n FROM orph GROUP BY mf)
SELECT 1 AS ord, 'Original records' AS metric, (SELECT count(*) FROM vehicle_logs)::VARCHAR AS result
UNION ALL SELECT 2, 'Reconstructed records before failure', (SELECT n FROM pairs)::VARCHAR
UNION ALL SELECT 3, 'Reconstructed records after failure', (SELECT n FROM pairs)::VARCHAR
UNION ALL SELECT 4, 'Missing records', (SELECT count(*) FROM orph)::VARCHAR
UNION ALL SELECT 5, 'Missing location',
  coalesce((SELECT string_agg(mf || ' = ' || n || ' records', '; ' ORDER BY mf) FROM per), 'No missing records')
UNION ALL SELECT 6, 'Validation result', CASE WHEN (SELECT count(*) FROM orph) = 0 THEN 'PASS' ELSE 'FAIL' END
"""


# ----- orders_three_group_roundtrip ---------------------------------------------------------
ORDER_GROUPS = (
    ColumnGroup("G1", ("o_custkey",)),
    ColumnGroup("G2", ("o_orderstatus", "o_orderpriority")),
    ColumnGroup("G3", ("o_totalprice", "o_orderdate")),
)


def orders_three_group_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fragmentation applied to ``orders``: four equal key ranges, three column groups;
    per range, source rows, rebuilt rows and rebuilt rows equal to their source row.

    A rebuild pairs every copy of a key in one group with every copy in the others. So copies are counted
    per distinct order, and per key and group values, and multiplied; no rows are joined.
    """
    orders = read_table(spark, data_dir, "orders")
    max_key = orders.agg(F.max("o_orderkey")).first()[0]
    layout = equal_width_layout("o_orderkey", int(max_key or 0), ORDER_GROUPS)
    key = ["fragment", "o_orderkey"]
    assigned = fr.assign_ranges(orders.select("o_orderkey", *layout.data_columns), layout)
    versions = assigned.groupBy(*key, *layout.data_columns).agg(F.count("*").alias("n"))
    # Every window divides the rows of one key further, so a single shuffle by key serves them all.
    copies = lambda *columns: F.sum("n").over(Window.partitionBy(*key, *columns))
    product = lambda counts: reduce(lambda a, b: a * b, counts, F.col("n"))
    counted = versions.select(
        "fragment", F.col("n").alias("source_rows"), product([copies()] * (len(ORDER_GROUPS) - 1)).alias("rebuilt_rows"),
        product([copies(*group.columns) for group in ORDER_GROUPS]).alias("equal_rows"),
    )
    counts = ["source_rows", "rebuilt_rows", "equal_rows"]
    sums = counted.groupBy("fragment").agg(*(F.sum(c).alias(c) for c in counts))
    out = layout.ranges_frame(spark).join(sums, "fragment", "left").select("fragment", *counts).fillna(0, counts)
    same = (F.col("source_rows") == F.col("rebuilt_rows")) & (F.col("rebuilt_rows") == F.col("equal_rows"))
    return out.withColumn("result", F.when(same, "PASS").otherwise("FAIL"))


ORDERS_THREE_GROUP_ROUNDTRIP_SQL = """
WITH w AS (SELECT ceil((max(o_orderkey) + 1) / 4)::BIGINT AS w FROM orders),
r AS (SELECT 'H' || i AS fragment, (i - 1) * w AS lo, i * w - 1 AS hi FROM w, range(1, 5) t(i)),
c AS (SELECT r.fragment, o.* FROM orders o JOIN r ON o.o_orderkey BETWEEN r.lo AND r.hi),
g1 AS (SELECT fragment, o_orderkey, o_custkey FROM c),
g2 AS (SELECT fragment, o_orderkey, o_orderstatus, o_orderpriority FROM c),
g3 AS (SELECT fragment, o_orderkey, o_totalprice, o_orderdate FROM c),
rb AS (SELECT * FROM g1 JOIN g2 USING (fragment, o_orderkey) JOIN g3 USING (fragment, o_orderkey)),
eq AS (
  SELECT rb.fragment, count(*) AS n FROM rb JOIN c ON rb.fragment = c.fragment AND rb.o_orderkey = c.o_orderkey
  WHERE rb.o_custkey IS NOT DISTINCT FROM c.o_custkey AND rb.o_orderstatus IS NOT DISTINCT FROM c.o_orderstatus
    AND rb.o_orderpriority IS NOT DISTINCT FROM c.o_orderpriority AND rb.o_totalprice IS NOT DISTINCT FROM c.o_totalprice
    AND rb.o_orderdate IS NOT DISTINCT FROM c.o_orderdate
  GROUP BY rb.fragment
),
src AS (SELECT fragment, count(*) AS n FROM c GROUP BY fragment),
bld AS (SELECT fragment, count(*) AS n FROM rb GROUP BY fragment)
SELECT r.fragment, coalesce(src.n, 0) AS source_rows, coalesce(bld.n, 0) AS rebuilt_rows,
       coalesce(eq.n, 0) AS equal_rows,
       CASE WHEN coalesce(src.n, 0) = coalesce(bld.n, 0) AND coalesce(bld.n, 0) = coalesce(eq.n, 0)
            THEN 'PASS' ELSE 'FAIL' END AS result
FROM r LEFT JOIN src USING (fragment) LEFT JOIN bld USING (fragment) LEFT JOIN eq USING (fragment)
"""
