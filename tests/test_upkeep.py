"""Trips, versions, rebalancing and erasing on small made-up tables, and reruns that change nothing."""

from __future__ import annotations

import datetime as dt

from tessera.plans import upkeep, vehicles
from tessera.sources.tables import SCHEMAS, Warehouse
from tessera.streaming import jobs

START = dt.datetime(2026, 3, 2, 8)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def write(spark, folder: str, **tables) -> None:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(2).write.parquet(f"{folder}/{name}.parquet")


def log(vin, ts, speed=10, received=None, location="Depot"):
    return (ts, vin, speed, 50, location, 80, received or START)


def test_trips_end_after_more_than_thirty_minutes(spark, scratch):
    rows = [log("A", at(0)), log("A", at(30), 255), log("A", at(30), 40), log("A", at(60) + dt.timedelta(microseconds=1), 255)]
    write(spark, scratch, vehicle_logs=[*rows, log("a", at(1), None), log(None, at(1)), log("A", None)])
    got = {tuple(r) for r in vehicles.vehicle_trips(spark, scratch).collect()}
    late = at(60) + dt.timedelta(microseconds=1)
    assert got == {("A", at(0), at(30), 2, 40), ("A", late, late, 1, None), ("a", at(1), at(1), 1, None)}


def test_a_known_version_sent_again_is_not_current(spark, scratch):
    rows = [log("A", at(0), 10, at(1)), log("A", at(0), 20, at(2)), log("A", at(0), 10, at(3)), log("A", at(0), None, at(2))]
    write(spark, scratch, vehicle_logs=rows)
    got = vehicles.reading_version_history(spark, scratch).orderBy("version").collect()
    assert [(r.version, r.speed, r.valid_from, r.valid_to, r.copies) for r in got] == [
        (1, 10, at(1), at(2), 2), (2, None, at(2), at(2), 1), (3, 20, at(2), None, 1)
    ]


def test_rebalancing_again_moves_nothing(spark, small_dir, scratch):
    first = upkeep.rebalance_stores(spark, small_dir, scratch).collect()
    again = upkeep.rebalance_stores(spark, small_dir, scratch).collect()
    assert sum(r.moved_rows for r in first) > 0 and sum(r.moved_rows for r in again) == 0
    assert {r[:5] for r in first} == {r[:5] for r in again}
    assert Warehouse(spark, scratch).read("operational_store").count() == sum(r.operational_rows for r in first)


def test_cut_timestamps_are_mended_once(spark, scratch):
    full = lambda ms, us: START + dt.timedelta(milliseconds=ms, microseconds=us)
    ops = [full(1, 5), full(2, 5), full(2, 6), full(3, 0), full(4, 7)]
    diag = [full(1, 0), full(1, 0), full(2, 0), full(3, 0), full(4, 1)]
    write(
        spark, scratch,
        operational_store=[("H1", t, "A", 1, 2, "Depot") for t in ops], diagnostic_store=[("H1", t, "A", 80) for t in diag],
    )
    out = f"{scratch}/out"
    got = upkeep.rematch_truncated_timestamps(spark, scratch, out).collect()
    assert [tuple(r) for r in got] == [("H1", "A", full(1, 0), full(1, 5), 2)]
    mended = [r.ts for r in Warehouse(spark, out).read("diagnostic_store").collect()]
    assert sorted(mended) == sorted([full(1, 5), full(1, 5), *diag[2:]])
    assert upkeep.rematch_truncated_timestamps(spark, scratch, out).count() == 0


def test_latest_state_survives_a_restart(spark, scratch):
    write(spark, scratch, vehicle_logs=[log("A", at(5), 10), log("B", at(1), 1)])
    source, out = f"{scratch}/vehicle_logs.parquet", f"{scratch}/out"
    jobs.stream_latest_vehicle_state(spark, scratch, out)
    more = spark.createDataFrame([log("A", at(4), 99, at(9)), log("B", at(1), 2, at(9), None)], SCHEMAS["vehicle_logs"])
    more.write.mode("append").parquet(source)
    got = {r.vin: (r.ts, r.speed, r.location) for r in jobs.stream_latest_vehicle_state(spark, scratch, out).collect()}
    assert got == {"A": (at(5), 10, "Depot"), "B": (at(1), 2, None)}
    assert Warehouse(spark, out).read("vehicle_state").count() == 2
