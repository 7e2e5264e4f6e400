"""The fragmentation scenario on small built inputs: boundaries, each kind of damage, and the
full 10,000-row drill on seeded synthetic logs."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sqlcheck import TABLES, assert_same

from tessera.layout import ColumnGroup, KeyRange, Layout, LayoutError
from tessera.operators import fragments as fr
from tessera.operators import loss
from tessera.operators.conform import constraint_audit, validated_logs
from tessera.operators.generate import LOCATIONS, generate_logs, number_series
from tessera.operators.sampling import delete_by_key, sample_exact
from tessera.plans.common import load_layout, load_logs
from tessera.plans.fragmenting import LAYOUT_CHECK_SQL, layout_check

SCHEMA = "ts timestamp_ntz, vin string, speed int, fuel_level int, location string, engine_temp int"
COLS = ["ts", "vin", "speed", "fuel_level", "location", "engine_temp"]
GROUPS = (ColumnGroup("Diagnostic", ("engine_temp",)), ColumnGroup("Operational", ("speed", "fuel_level", "location")))
LAYOUT = Layout(
    key=("vin", "ts"),
    range_column="vin",
    ranges=(
        KeyRange("H1", "VIN000001", "VIN002500"),
        KeyRange("H2", "VIN002501", "VIN005000"),
        KeyRange("H3", "VIN005001", "VIN007500"),
        KeyRange("H4", "VIN007501", "VIN010000"),
    ),
    groups=GROUPS,
)
VIN_NUMBERS = [1, 1, 2500, 2501, 5000, 5001, 7500, 7501, 10000]


def nine_rows():
    base = datetime.datetime(2026, 5, 18, 8, 0)
    return [
        (base + datetime.timedelta(minutes=i + 1), f"VIN{n:06d}", 50, 60, "Can Tho", 90)
        for i, n in enumerate(VIN_NUMBERS)
    ]


def run(spark, rows, damage=lambda groups: groups):
    source = spark.createDataFrame(rows, SCHEMA)
    clean = fr.split_columns(fr.assign_ranges(source, LAYOUT), LAYOUT)
    damaged = damage({k: v for k, v in clean.items()})
    orphan_rows = loss.orphans(damaged, LAYOUT)
    report = loss.loss_report(damaged, LAYOUT).collect()
    verdict = {
        r["metric"]: r["result"]
        for r in loss.verdict(
            fr.count_frame(source), fr.rebuilt_pair_count(clean, LAYOUT), fr.rebuilt_pair_count(damaged, LAYOUT),
            orphan_rows, LAYOUT,
        ).collect()
    }
    check = loss.count_check(fr.count_frame(source), fr.rebuilt_pair_count(damaged, LAYOUT)).first()
    by_place = {}
    for r in report:
        by_place[r["missing_fragment"]] = by_place.get(r["missing_fragment"], 0) + 1
    return int(verdict["Reconstructed records after failure"]), by_place, verdict, check


def drop(group, row_numbers):
    def damage(groups):
        vins_ts = [(r[1], r[0]) for i, r in enumerate(nine_rows(), 1) if i in row_numbers]
        cond = F.lit(False)
        for vin, ts in vins_ts:
            cond = cond | ((F.col("vin") == vin) & (F.col("ts") == F.lit(ts)))
        groups[group] = groups[group].filter(~cond)
        return groups
    return damage


def test_a_no_damage(spark):
    rebuilt, places, verdict, check = run(spark, nine_rows())
    assert (rebuilt, places) == (9, {})
    assert verdict["Missing location"] == "No missing records"
    assert verdict["Validation result"] == "PASS"
    assert check["validation_result"] == "PASS"


def test_b_singular_count_text(spark):
    rebuilt, places, verdict, _ = run(spark, nine_rows(), drop("Operational", {6}))
    assert (rebuilt, places) == (8, {"H3_Operational": 1})
    assert verdict["Missing location"] == "H3_Operational = 1 records"
    assert verdict["Validation result"] == "FAIL"


def test_c_composite_key(spark):
    rebuilt, places, _, _ = run(spark, nine_rows(), drop("Diagnostic", {2}))
    assert (rebuilt, places) == (8, {"H1_Diagnostic": 1})


def test_d_location_text_is_sorted(spark):
    def damage(groups):
        return drop("Diagnostic", {2})(drop("Operational", {6})(groups))
    rebuilt, places, verdict, _ = run(spark, nine_rows(), damage)
    assert (rebuilt, places) == (7, {"H1_Diagnostic": 1, "H3_Operational": 1})
    assert verdict["Missing location"] == "H1_Diagnostic = 1 records; H3_Operational = 1 records"
    assert verdict["Missing records"] == "2"


def test_e_lost_from_both_groups_is_not_seen(spark):
    def damage(groups):
        return drop("Diagnostic", {6})(drop("Operational", {6})(groups))
    rebuilt, places, verdict, _ = run(spark, nine_rows(), damage)
    assert (rebuilt, places, verdict["Validation result"]) == (8, {}, "PASS")


def test_f_two_rows_of_one_fragment(spark):
    rebuilt, places, _, _ = run(spark, nine_rows(), drop("Diagnostic", {8, 9}))
    assert (rebuilt, places) == (7, {"H4_Diagnostic": 2})


def test_g_misfiled_row_is_reported_twice(spark):
    def damage(groups):
        op = groups["Operational"]
        moved = F.when(F.col("vin") == "VIN002501", F.lit("H3")).otherwise(F.col("fragment"))
        groups["Operational"] = op.withColumn("fragment", moved)
        return groups
    rebuilt, places, _, _ = run(spark, nine_rows(), damage)
    assert (rebuilt, places) == (8, {"H2_Operational": 1, "H3_Diagnostic": 1})


def test_h_duplicates_multiply_unreported(spark):
    def damage(groups):
        op = groups["Operational"]
        groups["Operational"] = op.unionByName(op.filter(F.col("vin") == "VIN005001"))
        return groups
    rebuilt, places, verdict, _ = run(spark, nine_rows(), damage)
    assert (rebuilt, places, verdict["Validation result"]) == (10, {}, "PASS")


def test_i_duplicated_orphan_reported_per_copy(spark):
    def damage(groups):
        op = groups["Operational"]
        groups["Operational"] = op.unionByName(op.filter(F.col("vin") == "VIN005001"))
        return drop("Diagnostic", {6})(groups)
    rebuilt, places, _, _ = run(spark, nine_rows(), damage)
    assert (rebuilt, places) == (8, {"H3_Diagnostic": 2})


def test_j_changed_value_goes_unnoticed(spark):
    def damage(groups):
        op = groups["Operational"]
        groups["Operational"] = op.withColumn("speed", F.when(F.col("vin") == "VIN000001", 99).otherwise(F.col("speed")))
        return groups
    rebuilt, places, verdict, _ = run(spark, nine_rows(), damage)
    assert (rebuilt, places, verdict["Validation result"]) == (9, {}, "PASS")


@pytest.mark.parametrize("vin", ["VIN010001", "VIN0025001"])
def test_k_l_rows_outside_every_range(spark, vin):
    rows = nine_rows() + [(datetime.datetime(2026, 5, 18, 9, 0), vin, 1, 50, "Can Tho", 80)]
    rebuilt, places, verdict, check = run(spark, rows)
    assert (rebuilt, places, verdict["Validation result"]) == (9, {}, "PASS")
    assert verdict["Original records"] == "10"
    assert check["validation_result"] == "FAIL"


def test_m_empty_source(spark):
    rebuilt, places, verdict, check = run(spark, [])
    assert (rebuilt, places, verdict["Validation result"]) == (0, {}, "PASS")
    assert check["validation_result"] == "PASS"
    counts = fr.range_counts(fr.assign_ranges(spark.createDataFrame([], SCHEMA), LAYOUT), LAYOUT).collect()
    assert sorted((r["fragment"], r["record_count"]) for r in counts) == [("H1", 0), ("H2", 0), ("H3", 0), ("H4", 0)]


def test_null_key_row_is_lost_on_both_sides(spark):
    rows = nine_rows() + [(None, "VIN000007", 1, 50, "Can Tho", 80)]
    rebuilt, places, _, _ = run(spark, rows)
    assert rebuilt == 9
    assert places == {"H1_Diagnostic": 1, "H1_Operational": 1}


def test_constraint_violations(spark):
    # Made-up rows: a copy of row 1, and three new keys that each break one rule.
    base = datetime.datetime(2026, 5, 18, 10, 0)
    rows = nine_rows() + [
        nine_rows()[0],
        (base, "VIN000100", None, 50, "Can Tho", 80),
        (base, "V" * 21, 10, 50, "Can Tho", 80),
        (base, "VIN000101", 10, 50, "x" * 101, 80),
    ]
    got = {(r["rule"], r["target"]): r["violations"] for r in constraint_audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 9
    ones = {("not_null", "speed"), ("max_length", "vin"), ("max_length", "location"), ("primary_key", "vin, ts")}
    assert got == {k: (1 if k in ones else 0) for k in got}


def test_overlapping_ranges_are_rejected():
    with pytest.raises(LayoutError):
        Layout(("vin", "ts"), "vin", (KeyRange("A", "a", "m"), KeyRange("B", "k", "z")), GROUPS)
    with pytest.raises(LayoutError):
        Layout(("vin", "ts"), "vin", (KeyRange("A", "a", "m"),), (ColumnGroup("G", ("vin",)),))


def test_number_series(spark):
    assert [r["n"] for r in number_series(spark, 5).orderBy("n").collect()] == [1, 2, 3, 4, 5]


def test_generated_logs_match_the_seeded_recipe(spark):
    logs = generate_logs(spark, 10_000, partitions=7)
    by_n = {r["vin"]: r for r in logs.filter(F.col("vin").isin("VIN000001", "VIN000002", "VIN010000")).collect()}
    assert (by_n["VIN000001"]["speed"], by_n["VIN000001"]["fuel_level"], by_n["VIN000001"]["engine_temp"]) == (65, 48, 98)
    assert by_n["VIN000001"]["location"] == LOCATIONS[1]
    assert (by_n["VIN000002"]["speed"], by_n["VIN000002"]["fuel_level"], by_n["VIN000002"]["engine_temp"]) == (102, 35, 112)
    assert by_n["VIN000002"]["location"] == LOCATIONS[4]
    assert (by_n["VIN010000"]["speed"], by_n["VIN010000"]["fuel_level"], by_n["VIN010000"]["engine_temp"]) == (96, 47, 89)
    assert by_n["VIN000001"]["ts"] == datetime.datetime(2026, 5, 18, 8, 1)
    sums = logs.agg(F.sum("speed"), F.sum("fuel_level"), F.sum("engine_temp"), F.count("*")).first()
    assert tuple(sums) == (600_434, 526_804, 949_607, 10_000)
    per_location = sorted(r["count"] for r in logs.groupBy("location").count().collect())
    assert per_location == sorted([1252, 1215, 1266, 1289, 1245, 1242, 1211, 1280])


def test_golden_failure_drill(spark):
    source = generate_logs(spark, 10_000)
    assigned = fr.assign_ranges(source, LAYOUT)
    assert sorted((r["fragment"], r["record_count"]) for r in fr.range_counts(assigned, LAYOUT).collect()) == [
        ("H1", 2500), ("H2", 2500), ("H3", 2500), ("H4", 2500)
    ]
    groups = fr.split_columns(assigned, LAYOUT)
    assert {r["record_count"] for r in fr.group_counts(groups, LAYOUT).collect()} == {2500}
    assert fr.reconstruct(groups, LAYOUT).count() == 10_000
    drawn = sample_exact(groups["Operational"].filter(F.col("fragment") == "H3"), 30)
    assert drawn.count() == 30 and [r["draw_rank"] for r in drawn.orderBy("draw_rank").collect()] == list(range(1, 31))
    damaged = dict(groups)
    damaged["Operational"] = delete_by_key(groups["Operational"], drawn, ["fragment", "vin", "ts"])
    assert damaged["Operational"].filter(F.col("fragment") == "H3").count() == 2470
    after = fr.reconstruct(damaged, LAYOUT)
    assert after.count() == 9970
    orphan_rows = loss.orphans(damaged, LAYOUT)
    report = loss.report_from_orphans(orphan_rows, LAYOUT)
    assert report.count() == 30
    assert {r["missing_fragment"] for r in report.collect()} == {"H3_Operational"}
    summary = loss.loss_summary(orphan_rows, LAYOUT).collect()
    assert [(r["missing_fragment"], r["missing_records"]) for r in summary] == [("H3_Operational", 30)]
    verdict = loss.verdict(
        fr.count_frame(source), fr.count_frame(fr.reconstruct(groups, LAYOUT)), fr.count_frame(after), orphan_rows, LAYOUT
    ).orderBy("ord").collect()
    assert [(r["metric"], r["result"]) for r in verdict] == [
        ("Original records", "10000"),
        ("Reconstructed records before failure", "10000"),
        ("Reconstructed records after failure", "9970"),
        ("Missing records", "30"),
        ("Missing location", "H3_Operational = 30 records"),
        ("Validation result", "FAIL"),
    ]


def test_split_then_rebuild_returns_covered_rows(spark, small_dir):
    layout = load_layout(spark, small_dir)
    source = fr.assign_ranges(validated_logs(load_logs(spark, small_dir)), layout)
    rebuilt = fr.reconstruct(fr.split_columns(source, layout), layout, COLS)
    covered = source.select(*COLS)
    assert rebuilt.exceptAll(covered).count() == 0
    assert covered.exceptAll(rebuilt).count() == 0
    assert rebuilt.repartition(3).exceptAll(covered.repartition(5)).count() == 0


def test_three_groups_report_each_missing_group(spark):
    layout = Layout(
        ("k",), "k", (KeyRange("H1", 0, 9),),
        (ColumnGroup("G1", ("a",)), ColumnGroup("G2", ("b",)), ColumnGroup("G3", ("c",))),
    )
    rows = spark.createDataFrame([(i, i, i, i) for i in range(10)], "k long, a long, b long, c long")
    groups = fr.split_columns(fr.assign_ranges(rows, layout), layout)
    groups["G2"] = groups["G2"].filter(F.col("k") != 3)
    groups["G3"] = groups["G3"].filter(F.col("k") != 3)
    report = loss.loss_report(groups, layout).collect()
    assert sorted(r["missing_fragment"] for r in report) == ["H1_G2", "H1_G3"]
    assert fr.reconstruct(groups, layout).count() == 9


def test_layout_check_reports_every_kind_of_problem(spark, small_dir, scratch):
    for t in TABLES:
        if t not in ("fragment_ranges", "column_groups"):
            os.symlink(f"{small_dir}/{t}.parquet", f"{scratch}/{t}.parquet")
    con = duckdb.connect()
    # A made-up broken layout: an inverted range, an overlap, a repeated name, a key column in
    # a group, a column in two groups, a column in no group and a column that does not exist.
    con.execute(f"""COPY (SELECT * FROM (VALUES ('A', 'a', 'm'), ('B', 'k', 'z'), ('C', 'q', 'p'), ('A', 'x', 'y'))
                 t(fragment, vin_from, vin_to)) TO '{scratch}/fragment_ranges.parquet' (FORMAT parquet)""")
    con.execute(f"""COPY (SELECT * FROM (VALUES ('Operational', 'speed', 1), ('Operational', 'vin', 2),
                 ('Diagnostic', 'speed', 1), ('Diagnostic', 'engine_temp', 2), ('Diagnostic', 'rpm', 3))
                 t(group_name, column_name, position)) TO '{scratch}/column_groups.parquet' (FORMAT parquet)""")
    result = layout_check(spark, scratch)
    assert_same(result, scratch, LAYOUT_CHECK_SQL)
    problems = {r["problem"] for r in result.collect()}
    assert problems == {
        "inverted_range", "overlap", "duplicate_fragment", "column_in_two_groups", "key_in_group",
        "unplaced_column", "unknown_column",
    }
