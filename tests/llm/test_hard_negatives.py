"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def vectors() -> list[tuple]:
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(600):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(3), [float(np.float32(c + rng.gauss(0, 0.4))) for c in centre], "x"))
    rows += [(1000 + i, i % 3, rows[50][2], "x") for i in range(40)]  # equal vectors: ties
    return [
        *rows, (2000, None, rows[1][2], "x"), (2010, 1, None, "x"), (2020, 1, [math.nan] * 8, "x"), (2030, 1, [math.inf] * 8, "x"),
        (2040, 1, [None] * 8, "x"), (2050, 1, [1.0], "x"), (2060, 1, [], "x"), (2070, 1, [0.0] * 8, "x"), (2080, 9, rows[2][2], "x"),
    ]


def brute_force(rows: list[tuple], anchor) -> set[tuple]:
    known = [
        (i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
        if label is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for a, label, v in known:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in known if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(-s, i) for s, i, other in scored if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out |= {(a, p, rank, i, -minus, s) for rank, (s, i) in enumerate(fit[:10], 1)}
    return out


@pytest.mark.parametrize("block", [negatives.ANCHORS, 20])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHORS", block)
    rows = vectors()
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 1000 and set(map(tuple, got)) == want


def test_nothing_to_mine(spark):
    rows = spark.createDataFrame(vectors(), SCHEMA)
    assert negatives.hard_negatives(rows, F.lit(False)).count() == 0
    assert negatives.hard_negatives(rows.where("false"), F.lit(True)).count() == 0
    alone = rows.where("vec_id = 2080")
    assert negatives.hard_negatives(alone, F.lit(True)).collect() == []


def test_bounds_spare_most_of_the_scoring():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 300, (20, 16))
    points = np.round(centres[rng.integers(0, 20, 4000)] + rng.normal(0, 5, (4000, 16)))
    tree = negatives.spanning_tree(np.arange(200), np.zeros(200, np.int64), points[:200])
    search = negatives.Search(tree, np.full((200, 1), -np.inf), np.full((200, 1), np.inf), True, 5)
    for start in range(0, 4000, 500):
        search.add(np.arange(start, start + 500), np.zeros(500, np.int64), points[start : start + 500])
    assert search.scored < 200 * 4000 / 3
