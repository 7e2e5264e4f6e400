"""Ordered operators that avoid one-task windows, against brute force."""

from __future__ import annotations

import random

from tessera.operators.ordering import previous_in_order, running_totals


def test_previous_in_order_across_slices(spark):
    rng = random.Random(7)
    # Made-up keys: one group holds most rows, so it is cut over many slices.
    rows = [("hot", i) for i in rng.sample(range(10_000), 600)]
    rows += [(f"g{g}", i) for g in range(30) for i in rng.sample(range(100), rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "g string, t long")
    got = {(r["g"], r["t"]): r["prev_t"] for r in previous_in_order(df, "g", "t", ["t"], partitions=13).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ts = sorted(t for gg, t in rows if gg == g)
        for a, b in zip([None] + ts, ts):
            want[(g, b)] = a
    assert got == want


def test_running_totals_across_slices(spark):
    rows = [(f"k{i:04d}", (i * 37) % 11 + 1) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, c long")
    got = {r["k"]: r["c_before"] for r in running_totals(df, "k", ["c"], partitions=9).collect()}
    acc, want = 0, {}
    for k, c in sorted(rows):
        want[k] = acc
        acc += c
    assert got == want
