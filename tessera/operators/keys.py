"""The smallest sets of columns that tell the rows of a table apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An estimated count is off by less than this share: over seven standard errors of a sketch of 2^16 cells.
MARGIN, CELLS = 0.03, 16
#: Sets counted in one round, if those of one size aren't more.
SETS_AT_ONCE = 5_000
#: Rows of a task, about, and rows of one value above which it is split further.
TASK_ROWS, CROWD = 500_000, 1_000_000

#: Column numbers, ascending; columns are numbered from the one with most values.
Numbers = tuple[int, ...]


def _hash(names: list[str]) -> Column:
    """A 64-bit hash of the values in some columns. Hashes skip nulls, so it is told which values are null."""
    return F.xxhash64(*(v for name in names for v in (F.isnull(f"`{name}`"), F.col(f"`{name}`"))))


def _estimated(rows: DataFrame, sets: list[list[str]]) -> list[int]:
    """About how many value combinations each set of columns has; no rows are shuffled."""
    return list(rows.agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(_hash(s), CELLS)).alias(f"n{i}") for i, s in enumerate(sets))).first())


def _surplus_of_task(sets: list[Numbers], first: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts, for the rows of a task, by how many they exceed their value combinations in each set.

    Sets that begin with the same columns share the work. Rows that these tell apart need no further
    look, so that only the repeated ones go on to the next column.
    """
    tree: dict = {}
    for i, numbers in enumerate(sets):
        node = tree
        for number in numbers:
            node = node.setdefault(number - first, {})
        node["set"] = i

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if not parts:
            return
        rows = pd.concat(parts)
        codes = [pd.factorize(rows[c])[0] for c in rows.columns]
        surplus: dict[int, int] = {}

        def visit(node: dict, left: np.ndarray, group: np.ndarray) -> None:
            for column, below in node.items():
                if column == "set":
                    continue
                code = codes[column][left]
                finer = pd.factorize(group * (code.max() + 1) + code)[0]
                sizes = np.bincount(finer)
                if len(sizes) < len(left):
                    if "set" in below:
                        surplus[below["set"]] = len(left) - len(sizes)
                    repeated = sizes[finer] > 1
                    visit(below, left[repeated], finer[repeated])

        visit(tree, np.arange(len(rows)), np.zeros(len(rows), np.int64))
        yield pd.DataFrame({"i": list(surplus), "surplus": list(surplus.values())}, dtype="int64")

    return count


def _add_surplus(rows: DataFrame, start: Numbers, sets: list[Numbers], surplus: Counter, most: int) -> None:
    """Add to ``surplus`` by how many ``rows`` exceed their value combinations in each of ``sets``, which
    all begin with ``start``. Sets that have over ``most`` already may get less.

    Rows with the same values in ``start`` go to one task, so it can count all the sets. Where these are
    too many, rows are dealt by one more column.
    """
    names, first = rows.columns, start[0]
    together = _hash([names[i] for i in start])
    crowded = [r.h for r in rows.groupBy(together.alias("h")).count().where(F.col("count") > CROWD).collect()]
    used = names[first : max(map(max, sets)) + 1]
    dealt = rows.where(~together.isin(crowded)).select(*(f"`{c}`" for c in used)).repartition(max(1, -(-rows.count() // TASK_ROWS)), together)
    hashes = dealt.select(*(_hash([c]).alias(f"c{i}") for i, c in enumerate(used)))
    found = hashes.mapInPandas(_surplus_of_task(sets, first), "i long, surplus long").groupBy("i").agg(F.sum("surplus").alias("surplus"))
    surplus.update({sets[r.i]: r.surplus for r in found.collect()})
    if crowded:
        crowd = rows.where(together.isin(crowded))
        if start in sets:
            surplus[start] += crowd.count() - crowd.select(*(f"`{names[i]}`" for i in start)).distinct().count()
        open_ = [s for s in sets if s != start and surplus[s] <= most]
        for longer in sorted({s[: len(start) + 1] for s in open_}):
            _add_surplus(crowd, longer, [s for s in open_ if s[: len(longer)] == longer], surplus, most)


def _larger(sets: list[Numbers], width: int) -> list[Numbers]:
    """Sets with one more column, of which every part with one less is in ``sets``."""
    known = set(sets)
    longer = ((*s, i) for s in sets for i in range(s[-1] + 1, width))
    return [s for s in longer if all(s[:i] + s[i + 1 :] in known for i in range(len(s)))]


def smallest_keys(rows: DataFrame, one_in: int = 1000) -> DataFrame:
    """The sets of columns that identify ``rows`` but for one row in ``one_in`` and have no smaller such
    set inside: ``key_columns`` (sorted names), ``column_count`` and ``surplus_rows``, the number of
    rows less that of distinct value combinations.

    ``rows`` must not repeat a row; it is read several times, so it should be stored. Null equals null.
    An empty table has no keys.

    All sets that share their column with most values are counted exactly in one pass, which deals the rows
    by that column: it shuffles the rows once, however many sets there are. Sets without the columns
    with most values often can't be keys, which estimates tell beforehand. Very wide tables are
    searched in rounds by size, and have very many sets if they have no small key.
    """
    n = rows.count()
    # Negative zero becomes zero.
    rows = rows.select(*((F.col(f"`{c}`") + F.lit(0).cast(t)).alias(c) if t in ("float", "double") else F.col(f"`{c}`") for c, t in rows.dtypes))
    is_key = lambda distinct: (n - distinct) * one_in <= n
    keys: dict[Numbers, int] = {}
    tried: list[Numbers] = []
    if n:
        sizes = dict(zip(rows.columns, _estimated(rows, [[c] for c in rows.columns]), strict=True))
        rows = rows.select(*(f"`{c}`" for c in sorted(rows.columns, key=lambda c: (-sizes[c], c))))
        tried = [(i,) for i in range(len(sizes))]
    names = rows.columns
    # A set has no more combinations than its first column and all that follow have together.
    starts = min(1, len(tried))
    while 0 < starts < len(names) and is_key(int(_estimated(rows, [names[starts:]])[0] * (1 + MARGIN)) + 1):
        starts += 1
    while tried:
        sets, last = list(tried), tried
        while (more := _larger(last, len(names))) and len(sets) + len(more) <= SETS_AT_ONCE:
            sets, last = sets + more, more
        surplus: Counter = Counter()
        for i in range(starts):
            if some := [s for s in sets if s[0] == i]:
                _add_surplus(rows, (i,), some, surplus, n // one_in)
        for s in sets:  # smaller ones come first
            if s[0] < starts and is_key(n - surplus[s]) and not any(set(k) < set(s) for k in keys):
                keys[s] = surplus[s]
        tried = _larger([s for s in last if not any(set(k) <= set(s) for k in keys)], len(names))
    found = [(",".join(sorted(names[i] for i in s)), len(s), more) for s, more in keys.items()]
    return rows.sparkSession.createDataFrame(found, "key_columns string, column_count int, surplus_rows long")
