"""Estimates within their stated error, proposed layouts against brute force, and the
imputation against a held-out sample."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sqlcheck import duck
from tessera.layout import KeyRange
from tessera.operators import impute
from tessera.operators import sketches as sk
from tessera.plans import imputation, sketches
from tessera.plans.common import load_stores

RANGES_SQL = "SELECT r.fragment, l.* FROM vehicle_logs l JOIN fragment_ranges r ON l.vin BETWEEN r.vin_from AND r.vin_to"


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_distinct_vins_within_five_percent(spark, data_dir):
    exact = dict(duck(data_dir).execute(
        f"SELECT r.fragment, count(DISTINCT c.vin) FROM fragment_ranges r LEFT JOIN ({RANGES_SQL}) c USING (fragment) GROUP BY 1"
    ).fetchall())
    for row in sketches.approx_distinct_vins_per_fragment(spark, data_dir).collect():
        want = exact[row["fragment"]]
        if want == 0:
            assert row["distinct_vins_estimate"] == 0
        else:
            assert abs(row["distinct_vins_estimate"] - want) <= 0.05 * want


def test_speed_quantiles_within_rank_error(spark, data_dir):
    con = duck(data_dir)
    for row in sketches.approx_speed_quantiles(spark, data_dir).collect():
        speeds = sorted(v for (v,) in con.execute(
            f"SELECT speed FROM ({RANGES_SQL}) WHERE fragment = ? AND speed IS NOT NULL", [row["fragment"]]
        ).fetchall())
        n = len(speeds)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            if n == 0:
                assert got is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(speeds) if v == got]
            assert ranks, "estimate must be a value that occurs"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_vins_bounds(spark, data_dir):
    shares = dict(duck(data_dir).execute(
        "SELECT vin, count(*) / sum(count(*)) OVER () FROM vehicle_logs WHERE vin IS NOT NULL GROUP BY vin"
    ).fetchall())
    got = {r["vin"]: r["share_estimate"] for r in sketches.approx_heavy_vins(spark, data_dir).collect()}
    assert {v for v, s in shares.items() if s >= 0.05} <= set(got)
    assert all(shares[v] >= 0.04 and abs(est - shares[v]) <= 0.005 for v, est in got.items())


def test_balanced_boundaries_laws(spark, data_dir):
    counts = dict(duck(data_dir).execute("SELECT vin, count(*) FROM vehicle_logs WHERE vin IS NOT NULL GROUP BY vin").fetchall())
    vins = sorted(counts, key=lambda v: v.encode("utf-8"))
    total, biggest = sum(counts.values()), max(counts.values())
    rows = sorted(sketches.balanced_range_boundaries(spark, data_dir).collect(), key=lambda r: r["fragment"])
    assert [r["fragment"] for r in rows] == ["R1", "R2", "R3", "R4"]
    assert rows[0]["vin_from"] == vins[0] and rows[-1]["vin_to"] == vins[-1]
    position = {v: i for i, v in enumerate(vins)}
    for a, b in zip(rows, rows[1:]):
        assert position[b["vin_from"]] == position[a["vin_to"]] + 1
    for r in rows:
        inside = [v for v in vins if position[r["vin_from"]] <= position[v] <= position[r["vin_to"]]]
        assert r["record_count"] == sum(counts[v] for v in inside)
        assert abs(r["record_count"] - total / 4) <= 0.01 * total + biggest


def brute_force_split(counts: dict[str, int], ranges: list[tuple[str, str, str]], parts_cap: int = 8):
    def members(lo, hi):
        return sorted((v for v in counts if lo.encode() <= v.encode() <= hi.encode()), key=lambda v: v.encode())

    covered = sum(counts[v] for _, lo, hi in ranges for v in members(lo, hi))
    cap = -(-covered // parts_cap)
    current = list(ranges)
    while True:
        sized = [(sum(counts[v] for v in members(lo, hi)), name, lo, hi) for name, lo, hi in current]
        options = [s for s in sized if s[0] > cap and len(members(s[2], s[3])) >= 2]
        if not options:
            break
        rows, name, lo, hi = min(options, key=lambda s: (-s[0], s[1]))
        vs = members(lo, hi)
        acc, j = 0, None
        for i, v in enumerate(vs):
            acc += counts[v]
            if 2 * acc >= rows:
                j = i
                break
        j = min(j, len(vs) - 2)
        i = [c[0] for c in current].index(name)
        current[i:i + 1] = [(name + "a", lo, vs[j]), (name + "b", vs[j + 1], hi)]
    return sorted((name, lo, hi, sum(counts[v] for v in members(lo, hi))) for name, lo, hi in current)


def test_split_oversized_matches_brute_force(spark, data_dir):
    con = duck(data_dir)
    counts = dict(con.execute("SELECT vin, count(*) FROM vehicle_logs WHERE vin IS NOT NULL GROUP BY vin").fetchall())
    ranges = con.execute("SELECT fragment, vin_from, vin_to FROM fragment_ranges").fetchall()
    got = sorted(tuple(r) for r in sketches.split_oversized_fragments(spark, data_dir).collect())
    assert got == brute_force_split(counts, ranges)


def test_split_oversized_on_made_up_counts(spark):
    counts = {"a": 50, "b": 1, "c": 1, "d": 30, "e": 5, "f": 5}
    frame = spark.createDataFrame(list(counts.items()), "vin string, c long")
    got = sorted(tuple(r) for r in sk.split_oversized(frame, [KeyRange("X", "a", "f")], parts_cap=8).collect())
    assert got == brute_force_split(counts, [("X", "a", "f")])


def test_imputation_beats_the_overall_mean_on_held_out_rows(spark, small_dir):
    stores = load_stores(spark, small_dir)
    matched = stores["Operational"].join(stores["Diagnostic"], ["fragment", "vin", "ts"])
    held = F.abs(F.hash("vin", "ts")) % 5 == 0
    train, test = matched.filter(~held), matched.filter(held)
    model = impute.fit_temperature_model(train)
    scored = impute.predict_temperature(test.drop("engine_temp"), model).join(test, ["fragment", "vin", "ts"])
    mean = train.agg(F.avg("engine_temp")).first()[0]
    err = scored.agg(
        F.avg(F.abs(F.col("engine_temp_estimate") - F.col("engine_temp"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("engine_temp"))).alias("baseline"),
    ).first()
    assert err["model"] < err["baseline"]


def test_imputation_covers_every_lost_row(spark, small_dir):
    lost = duck(small_dir).execute(
        """SELECT count(*) FROM operational_store o WHERE NOT EXISTS (SELECT 1 FROM diagnostic_store d
           WHERE d.fragment = o.fragment AND d.vin = o.vin AND d.ts = o.ts)"""
    ).fetchone()[0]
    result = imputation.impute_lost_engine_temp(spark, small_dir)
    assert result.count() == lost
    assert result.filter(F.col("engine_temp_estimate").isNull()).count() == 0
