"""Streaming jobs stopped and resumed over folders that files arrive in, in any order: the
final result equals the batch answer, and a run with nothing new changes nothing."""

from __future__ import annotations

import datetime
import os

import duckdb

from sqlcheck import assert_same, rows_of
from tessera.plans.fragmenting import VERTICAL_COUNTS_SQL
from tessera.plans.stores import LOSS_REPORT_SQL
from tessera.plans.uploads import INGEST_UPLOAD_LINES_SQL
from tessera.streaming import jobs


def land(data_dir: str, table: str, folder: str, parts: int, order: str, first: int | None = None) -> list[str]:
    """Write ``table`` as ``parts`` files cut in ``order``; only the first ``first`` are placed
    in ``folder`` now, the rest are returned to be placed later."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS _part FROM '{data_dir}/{table}.parquet'")
    pending = []
    for k in range(1, parts + 1):
        target = f"{folder}/{table}-{k:02d}.parquet"
        staged = f"{folder}.staged-{k:02d}.parquet"
        con.execute(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {k}) TO '{staged}' (FORMAT parquet)")
        pending.append((staged, target))
    placed = pending[: first if first is not None else parts]
    for staged, target in placed:
        os.link(staged, target)
    return [p for p in pending if p not in placed]


def place(pending) -> None:
    for staged, target in pending:
        os.link(staged, target)


def test_fragment_counts_resume(spark, small_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rest = land(small_dir, "vehicle_logs", landing, 3, "received_at", first=1)
    jobs.stream_fragment_counts(spark, small_dir, out, source=landing, max_files_per_trigger=1).collect()
    place(rest)
    result = jobs.stream_fragment_counts(spark, small_dir, out, source=landing, max_files_per_trigger=1)
    assert_same(result, small_dir, VERTICAL_COUNTS_SQL)
    again = jobs.stream_fragment_counts(spark, small_dir, out, source=landing)
    assert_same(again, small_dir, VERTICAL_COUNTS_SQL)


def test_dedupe_resume_out_of_order(spark, small_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rest = land(small_dir, "vehicle_logs", landing, 3, "received_at DESC", first=2)
    jobs.stream_dedupe_readings(spark, small_dir, out, source=landing, max_files_per_trigger=1).collect()
    place(rest)
    result = jobs.stream_dedupe_readings(spark, small_dir, out, source=landing, max_files_per_trigger=1)
    assert_same(result, small_dir, jobs.STREAM_DEDUPE_READINGS_SQL)


def test_late_split_resume(spark, small_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rest = land(small_dir, "vehicle_logs", landing, 2, "received_at", first=1)
    jobs.stream_late_row_split(spark, small_dir, out, source=landing).collect()
    place(rest)
    assert_same(jobs.stream_late_row_split(spark, small_dir, out, source=landing), small_dir, jobs.STREAM_LATE_ROW_SPLIT_SQL)
    assert_same(jobs.stream_late_row_split(spark, small_dir, out, source=landing), small_dir, jobs.STREAM_LATE_ROW_SPLIT_SQL)


def test_ingest_resume_with_redelivered_lines(spark, small_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rest = land(small_dir, "upload_lines", landing, 3, "received_at, line_id", first=1)
    jobs.stream_ingest_upload_lines(spark, small_dir, out, source=landing, max_files_per_trigger=1).collect()
    place(rest)
    result = jobs.stream_ingest_upload_lines(spark, small_dir, out, source=landing, max_files_per_trigger=1)
    assert_same(result, small_dir, INGEST_UPLOAD_LINES_SQL)


def test_purge_requests_arriving_latest_first(spark, small_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rest = land(small_dir, "purge_requests", landing, 2, "requested_at DESC, request_id DESC", first=1)
    jobs.stream_purge_requests(spark, small_dir, out, source=landing).collect()
    place(rest)
    result = jobs.stream_purge_requests(spark, small_dir, out, source=landing, max_files_per_trigger=1)
    assert_same(result, small_dir, jobs.STREAM_PURGE_REQUESTS_SQL)
    removed = sum(r[1] for r in rows_of(result))
    con = duckdb.connect()
    named = con.execute(
        f"""SELECT count(*) FROM (SELECT vin, ts FROM '{small_dir}/operational_store.parquet'
            UNION ALL SELECT vin, ts FROM '{small_dir}/diagnostic_store.parquet') s
            WHERE EXISTS (SELECT 1 FROM '{small_dir}/purge_requests.parquet' p WHERE p.vin = s.vin AND p.ts = s.ts)"""
    ).fetchone()[0]
    assert removed == named


def test_loss_detection_resume_never_repeats_rows(spark, small_dir, scratch):
    out = f"{scratch}/out"
    sources = {"Operational": f"{scratch}/op", "Diagnostic": f"{scratch}/diag"}
    rest_op = land(small_dir, "operational_store", sources["Operational"], 2, "ts", first=1)
    rest_diag = land(small_dir, "diagnostic_store", sources["Diagnostic"], 2, "ts DESC", first=2)
    partial = jobs.stream_loss_detection(spark, small_dir, out, sources=sources, complete=False)
    assert partial.count() == 0
    place(rest_op + rest_diag)
    result = jobs.stream_loss_detection(spark, small_dir, out, sources=sources, max_files_per_trigger=1)
    assert_same(result, small_dir, LOSS_REPORT_SQL)
    again = jobs.stream_loss_detection(spark, small_dir, out, sources=sources)
    assert_same(again, small_dir, LOSS_REPORT_SQL)


def test_loss_detection_keeps_no_keys_in_state(spark, small_dir, scratch):
    assert jobs.stream_loss_detection(spark, small_dir, scratch).count() > 0
    (progress,) = os.listdir(f"{scratch}/_checkpoints")
    assert not os.path.exists(f"{scratch}/_checkpoints/{progress}/state")


def test_windowed_counts_close_by_watermark(spark, small_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(small_dir, "vehicle_logs", landing, 4, "ts NULLS FIRST")
    got = {
        (r["fragment"], r["window_start"]): r["record_count"]
        for r in jobs.stream_windowed_counts_watermark(
            spark, small_dir, out, source=landing, max_files_per_trigger=1, window="10 minutes", delay="1 hour"
        ).collect()
    }
    con = duckdb.connect()
    exact = dict(
        ((f, w), n)
        for f, w, n in con.execute(
            f"""SELECT r.fragment, time_bucket(INTERVAL '10 minutes', l.ts) AS w, count(*)
                FROM '{small_dir}/vehicle_logs.parquet' l
                JOIN '{small_dir}/fragment_ranges.parquet' r ON l.vin BETWEEN r.vin_from AND r.vin_to
                WHERE l.ts IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    )
    latest = con.execute(f"SELECT max(ts) FROM '{small_dir}/vehicle_logs.parquet'").fetchone()[0]
    closed = {k for k in exact if k[1] + datetime.timedelta(minutes=10) <= latest - datetime.timedelta(hours=1)}
    assert set(got) == closed
    assert all(got[k] == exact[k] for k in got)
