"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest

from tessera.plans import drills, fragmenting, quality, stores


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [fragmenting.fragment_horizontal, fragmenting.split_roundtrip_check, stores.loss_report, stores.validation_result,
     quality.constraint_audit, drills.sample_exact, stores.reconcile_store_with_source],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_plan(spark, small_dir, job, scratch):
    text = plan(job(spark, small_dir))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_counts_read_only_the_range_column(spark, small_dir):
    text = plan(fragmenting.horizontal_counts(spark, small_dir))
    scans = [line for line in text.splitlines() if "vehicle_logs.parquet" in line]
    assert scans and all("ReadSchema: struct<vin:string>" in line for line in scans)


def test_loss_detection_aggregates_instead_of_joining(spark, small_dir):
    text = plan(stores.loss_report(spark, small_dir))
    assert "FullOuter" not in text
    assert "HashAggregate" in text


def test_exact_sample_is_a_top_n(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(drills.sample_exact(spark, small_dir))


def test_stratified_sample_limits_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan(drills.stratified_sample_per_fragment(spark, small_dir))


def test_range_filter_on_a_stored_fragment_is_pushed(spark, small_dir):
    text = plan(drills.sample_exact(spark, small_dir))
    assert "PushedFilters: [IsNotNull(fragment), EqualTo(fragment,H3)]" in text


def test_gaps_never_window_by_vehicle(spark, small_dir):
    from tessera.plans.quality import vehicle_day_gaps

    text = plan(vehicle_day_gaps(spark, small_dir))
    windows = [line for line in text.splitlines() if line.strip().startswith(("Window ", "+- Window ", ":- Window "))
               or " Window [" in line]
    assert windows
    for line in windows:
        partition = line.split("], [", 1)[1].split("]", 1)[0] if "], [" in line else ""
        assert not partition.startswith("vin"), line
