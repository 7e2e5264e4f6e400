"""Versioned table folders: replacing, appending once per tag, adopting inputs, and reruns of
the writing jobs changing nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from sqlcheck import assert_same
from tessera.operators.tables import append_rows, materialize_replace, row_counts
from tessera.plans import quality, uploads
from tessera.sources.tables import Warehouse


def test_replace_and_append_once_per_tag(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = spark.range(5).withColumn("g", F.col("id") % 2)
    materialize_replace(first, wh, "t", partition_by=["g"])
    materialize_replace(first, wh, "t", partition_by=["g"])
    assert wh.read("t").count() == 5
    assert wh.append("t", spark.range(3).withColumn("g", F.lit(1)), ["g"], tag="batch-7")
    assert not wh.append("t", spark.range(3).withColumn("g", F.lit(1)), ["g"], tag="batch-7")
    assert wh.read("t").count() == 8
    empty = spark.createDataFrame([], "id long, g long")
    assert materialize_replace(empty, wh, "t", partition_by=["g"]).count() == 0


def test_adopted_input_is_never_touched(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch)
    store = wh.adopt("ops", f"{small_dir}/operational_store.parquet")
    before = store.count()
    wh.append("ops", store.limit(3))
    assert wh.read("ops").count() == before + 3
    assert spark.read.parquet(f"{small_dir}/operational_store.parquet").count() == before


def test_append_rows_conforms_columns(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame(
        [("VIN1", "2026-05-18 08:01:00", 5, 10, "Can Tho", 80)],
        "vin string, ts string, engine_temp long, speed long, location string, fuel_level long",
    )
    out = append_rows(rows, wh, "logs")
    assert out.columns == ["ts", "vin", "speed", "fuel_level", "location", "engine_temp"]
    assert out.first()["speed"] == 10
    assert row_counts({"logs": out, "none": out.limit(0)}).orderBy("table_name").collect()[1]["record_count"] == 0


def test_ingest_rerun_adds_nothing(spark, scratch, small_dir):
    first = uploads.ingest_upload_lines(spark, small_dir, scratch)
    again = uploads.ingest_upload_lines(spark, small_dir, scratch)
    assert_same(again, small_dir, uploads.INGEST_UPLOAD_LINES_SQL)
    assert first.count() == again.count()
    rejected = Warehouse(spark, scratch).read("quarantined_lines")
    assert rejected.count() == rejected.select("line_id").distinct().count()


def test_validated_table_replaced_on_rerun(spark, scratch, small_dir):
    a = quality.conform_and_validate_logs(spark, small_dir, scratch).count()
    b = quality.conform_and_validate_logs(spark, small_dir, scratch).count()
    assert a == b
    quarantined = Warehouse(spark, scratch).read("quarantined_logs")
    assert quarantined.filter(F.col("rule").isNull()).count() == 0


def test_merge_rerun_changes_nothing(spark, scratch, small_dir):
    a = sorted(uploads.merge_uploads_into_logs(spark, small_dir, scratch).collect())
    b = sorted(uploads.merge_uploads_into_logs(spark, small_dir, scratch).collect())
    assert a == b


def test_union_tagged_labels_each_source(spark):
    from tessera.operators.fragments import union_tagged

    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(3,)], "k int")
    rows = sorted(tuple(r) for r in union_tagged({"H1": a, "H2": b}).collect())
    assert rows == [("H1", 1), ("H1", 2), ("H2", 3)]


def test_compaction_keeps_rows_and_tags(spark, scratch):
    wh = Warehouse(spark, scratch)
    for i in range(5):
        wh.append("t", spark.range(i * 10, i * 10 + 10), tag=f"b{i}")
    assert not wh.compact("t", min_deltas=10)
    assert wh.compact("t", min_deltas=3)
    assert wh.read("t").count() == 50
    assert wh.has_tag("t", "b2")
    assert not wh.append("t", spark.range(3), tag="b2")
    assert wh.read("t").count() == 50
