"""Keys found in small tables against a search of all column sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tessera.operators import keys


def searched(names: list[str], rows: list[tuple], one_in: int) -> set[tuple]:
    found: dict[frozenset, int] = {}
    for size in range(1, len(names) + 1):
        for some in combinations(range(len(names)), size):
            surplus = len(rows) - len({tuple(row[i] for i in some) for row in rows})
            if surplus * one_in <= len(rows) and not any(k < set(some) for k in found):
                found[frozenset(some)] = surplus
    return {(",".join(sorted(names[i] for i in k)), len(k), surplus) for k, surplus in found.items()}


@pytest.mark.parametrize("one_in", [1000, 20])
def test_keys_equal_those_of_a_full_search(spark, monkeypatch, one_in):
    monkeypatch.setattr(keys, "SETS_AT_ONCE", 7)
    monkeypatch.setattr(keys, "CROWD", 30)
    rng = random.Random(one_in)
    values = lambda n: rng.choice([None, *range(n)])
    rows = list({(values(3), values(40), values(9), values(60), values(2)) for _ in range(900)})
    names = ["b", "a.x", "d", "c", "e"]
    df = spark.createDataFrame(rows, "b int, `a.x` long, d int, c int, e int")
    got = [tuple(r) for r in keys.smallest_keys(df, one_in).collect()]
    assert got and len(set(got)) == len(got)
    assert set(got) == searched(names, rows, one_in)


def test_null_and_zero_are_values_like_others(spark):
    # Two rows differ only in which column is null; zero has one value whatever its sign.
    df = spark.createDataFrame([(None, 1.0, 0.0), (1.0, None, -0.0), (None, None, float("nan"))], "a double, b double, c double")
    assert {tuple(r) for r in keys.smallest_keys(df).collect()} == {("a,b", 2, 0), ("a,c", 2, 0), ("b,c", 2, 0)}


def test_tables_of_one_row_and_none(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert {tuple(r) for r in keys.smallest_keys(df).collect()} == {("a", 1, 0), ("b", 1, 0)}
    assert keys.smallest_keys(df.where("false")).collect() == []


def test_rows_are_shuffled_once_for_all_sets(spark, monkeypatch):
    passes = []
    counted = keys._surplus_of_task
    monkeypatch.setattr(keys, "_surplus_of_task", lambda sets, first: passes.append(len(sets)) or counted(sets, first))
    # Only `a` with any other column is a key; the 31 sets without `a` repeat in every copy.
    df = spark.range(4_000).selectExpr("id DIV 4 AS a", *(f"id % 4 + {i} AS c{i}" for i in range(5)))
    assert {tuple(r) for r in keys.smallest_keys(df).collect()} == {(f"a,c{i}", 2, 0) for i in range(5)}
    assert passes == [32]
