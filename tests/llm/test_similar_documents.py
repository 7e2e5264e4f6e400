"""The set-similarity join against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD_TEXTS, by_id, documents, lowered, prose

from tessera.llm import setjoin


def shingles(text) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)


def changed(text: str, times: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(times):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def texts() -> list:
    out = list(ODD_TEXTS)
    for seed, size in enumerate([8, 9, 10, 12, 20, 40, 80, 150, 300, 900, 3000]):
        base = prose(seed + 400, size)
        out += [base, base.upper(), base + " tail", "head " + base]
        out += [changed(base, t, s) for s in range(6) for t in (1, 1 + size // 60, 1 + size // 25)]
    return out


def components(sets: list[set]) -> list[int]:
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and similar(a, sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("block", [setjoin.BLOCK, 700])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(setjoin, "BLOCK", block)
    rows = texts()
    sets = list(map(shingles, rows))
    want = components(sets)
    got = by_id(setjoin.similar_documents(documents(spark, rows).selectExpr("*", "1 AS members", "'' AS root")))
    assert [tuple(got[i]) for i in range(len(rows))] == [(i, len(s), w) for i, (s, w) in enumerate(zip(sets, want, strict=True))]


def test_similar_sets_share_a_signature():
    rng = random.Random(5)
    for size in [6, 7, 8, 11, 12, 13, 14, 20, 33, 64, 100, 500] * 30:
        a = {rng.getrandbits(64) for _ in range(size)}
        b = set(a)
        while True:
            more = b - {rng.choice(sorted(b))} if rng.random() < 0.5 else b | {rng.getrandbits(64)}
            if 100 * len(a & more) < 85 * len(a | more):
                break
            b = more
        values = np.array(sorted(a) + sorted(b), np.uint64)
        found, owner = setjoin.signatures(values, np.array([0, len(a), len(values)]))
        assert set(found[owner == 0]) & set(found[owner == 1]), size
        at, band = setjoin.bands(np.array([len(a), len(b)]))
        assert a == b or set(band[at == 0]) & set(band[at == 1])


def test_groups_of_copies_and_missing_ids(spark):
    base = prose(70, 60)
    rows = [(5, base, 1), (3, base + " x", 1), (5, base, 1), (None, base + " y", 1), (None, None, 1), (9, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, text_hash int")
    got = sorted(map(tuple, setjoin.similar_documents(df).collect()), key=str)
    assert got == sorted([(5, 57, 3), (5, 57, 3), (3, 58, 3), (None, 58, 3), (None, 0, None), (9, 0, 9)], key=str)
    assert setjoin.similar_documents(df.where("false")).count() == 0


def test_common_shingles_are_counted_alike_whether_rare_or_not(monkeypatch):
    rows = pa.array([prose(5, 50) + f" {prose(i, i)}" for i in range(30)])
    values = setjoin.shingle_sets(rows)
    want = setjoin.similar_sets(*values)
    monkeypatch.setattr(setjoin, "RARE", 1)
    assert (setjoin.similar_sets(*values) == want).all() and len(set(want)) < 30
