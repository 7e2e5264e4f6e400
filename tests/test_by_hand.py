"""Results worked out by hand on small made-up tables, independent of any reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import fragmenting, uploads
from tessera.sources import tables
from tessera.sources.tables import SCHEMAS, Warehouse, read_table
from tessera.streaming import jobs

LONG = "x" * 50_000
TAIL = ",VINA,10,50,Depot,80"


def test_key_columns_in_a_group_are_unknown_data_columns(spark, scratch):
    ranges = [("H1", "A", "B"), ("H2", "B", "C"), ("H3", "Z", "Y")]
    groups = [("G", "speed", 1), ("G", "vin", 2), ("G", "fuel_level", 3), ("F", "speed", 1), ("F", "color", 2), ("F", "location", 3)]
    spark.createDataFrame(ranges, SCHEMAS["fragment_ranges"]).write.parquet(f"{scratch}/fragment_ranges.parquet")
    spark.createDataFrame(groups, SCHEMAS["column_groups"]).write.parquet(f"{scratch}/column_groups.parquet")
    assert {tuple(r) for r in fragmenting.layout_check(spark, scratch).collect()} == {
        ("overlap", "H1,H2"), ("inverted_range", "H3"), ("column_in_two_groups", "speed"), ("key_in_group", "vin"),
        ("unknown_column", "vin"), ("unknown_column", "color"), ("unplaced_column", "engine_temp"),
    }


def test_empty_orders_give_a_zero_row_for_each_range(spark, small_dir, scratch):
    read_table(spark, small_dir, "orders").limit(0).write.parquet(f"{scratch}/orders.parquet")
    got = fragmenting.orders_three_group_roundtrip(spark, scratch).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(f"H{i}", 0, 0, 0) for i in range(1, 5)]


def test_uploads_reach_both_stores_after_an_interrupted_run(spark, small_dir, scratch, monkeypatch):
    expected = {r.group_fragment: r.rows_after for r in uploads.append_uploads_to_fragments(spark, small_dir, f"{scratch}/whole").collect()}
    append = tables.Warehouse.append

    def stop_at_second_store(self, name, *args, **kwargs):
        if name == "diagnostic_store":
            raise InterruptedError
        return append(self, name, *args, **kwargs)

    monkeypatch.setattr(tables.Warehouse, "append", stop_at_second_store)
    with pytest.raises(InterruptedError):
        uploads.append_uploads_to_fragments(spark, small_dir, f"{scratch}/cut")
    monkeypatch.undo()
    got = uploads.append_uploads_to_fragments(spark, small_dir, f"{scratch}/cut").collect()
    assert {r.group_fragment: r.rows_after for r in got} == expected
    again = uploads.append_uploads_to_fragments(spark, small_dir, f"{scratch}/cut").collect()
    assert {r.rows_added for r in again} == {0}


STREAMS = (
    jobs.stream_fragment_counts, jobs.stream_dedupe_readings, jobs.stream_late_row_split, jobs.stream_ingest_upload_lines,
    jobs.stream_purge_requests, jobs.stream_loss_detection, jobs.stream_windowed_counts_watermark,
)


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    """The tables with several part files each, as large tables are stored."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in SCHEMAS:
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_streams_read_files_and_folders_alike(spark, small_dir, folder_tables, job):
    rows = lambda folder: sorted(map(repr, job(spark, folder).collect()))
    one = rows(small_dir)
    assert one and rows(folder_tables) == one


def test_stream_windows_do_not_depend_on_the_session_zone(spark, small_dir, monkeypatch):
    rows = lambda: sorted(map(repr, jobs.stream_windowed_counts_watermark(spark, small_dir).collect()))
    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_purge_stream_without_new_requests_writes_no_store(spark, small_dir, scratch):
    first = jobs.stream_purge_requests(spark, small_dir, scratch).collect()
    wh = Warehouse(spark, scratch)
    versions = [wh._versions(t) for t in ("operational_store", "diagnostic_store")]
    assert sorted(jobs.stream_purge_requests(spark, small_dir, scratch).collect()) == sorted(first)
    assert [wh._versions(t) for t in ("operational_store", "diagnostic_store")] == versions
