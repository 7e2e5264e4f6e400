"""Column expressions shared by the operators that run wholly in Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 256
_CHUNK = 1024  # characters


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def ascii_lower(text: Column) -> Column:
    """``text`` with small letters, where only A-Z become ASCII letters: the Kelvin sign, whose small
    form is k, is put aside first."""
    return F.lower(F.replace(text, F.lit("K"), F.lit("ĸ")))


def chunks(text: Column) -> Column:
    """``text`` in pieces of one length, for :func:`between`: reaching a place deep in a long text takes a
    walk from its start, which very many of them can't afford."""
    return F.when(F.length(text) <= _CHUNK, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0)))


def between(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` (from 0) up to ``end`` of the text that :func:`chunks` cut."""
    first = F.floor(start / _CHUNK).cast("int")
    n = F.floor((F.greatest(end, start + 1) - 1) / _CHUNK).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(pieces, first + 1, n), ""), start - first * _CHUNK + 1, end - start)


def greatest_before(values: Column) -> Column:
    """For each of an array of positive integers the greatest of those before it, or 0."""
    most = lambda v, start, n: F.coalesce(F.array_max(F.slice(v, start, n)), F.lit(0))

    def spread(blocks: Column) -> Column:
        whole = lambda i: F.floor(i / _BLOCK).cast("int")
        before = F.transform(blocks, lambda _, b: most(blocks, F.lit(1), b))
        one = lambda known: F.transform(
            values, lambda _, i: F.greatest(F.element_at(known, whole(i) + 1), most(values, whole(i) * _BLOCK + 1, i % _BLOCK))
        )
        return let(before, one)

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int")), lambda b: most(values, b * _BLOCK + 1, F.lit(_BLOCK))
    )
    return let(blocks, spread)


def located(text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` in ``text`` from left to right, without overlaps, as an array of
    ``first`` and ``end`` (character positions from 0, end exclusive) and ``value``.

    A match starts after all gaps and matches before it. Their lengths are summed by blocks, so a
    text with very many matches does not cost their square.
    """
    no_match = F.expr("cast(array() as array<struct<first:int,end:int,value:string>>)")

    def total(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

    def place(gaps: Column, found: Column, sizes: Column, before: Column) -> Column:
        def one(value: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            earlier = F.element_at(before, block + 1) + total(F.slice(sizes, block * _BLOCK + 1, i % _BLOCK))
            first = earlier + F.length(F.element_at(gaps, i + 1))
            return let(first, lambda f: F.struct(f.alias("first"), (f + F.length(value)).alias("end"), value.alias("value")))

        return F.transform(found, one)

    def sized(gaps: Column, found: Column) -> Column:
        sizes = F.transform(found, lambda v, i: F.length(v) + F.length(F.element_at(gaps, i + 1)))
        blocks = lambda s: F.transform(
            F.sequence(F.lit(0), F.floor((F.size(s) - 1) / _BLOCK).cast("int")),
            lambda b: total(F.slice(s, b * _BLOCK + 1, F.lit(_BLOCK))),
        )
        before = lambda s: let(blocks(s), lambda t: F.transform(t, lambda _, i: total(F.slice(t, F.lit(1), i))))
        return let(sizes, lambda s: let(before(s), lambda b: place(gaps, found, s, b)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(
        F.split(text, pattern, -1),
        lambda gaps: F.when(F.size(gaps) > 1, let(found, lambda f: sized(gaps, f))).otherwise(no_match),
    )


def hashed_sample(rows: DataFrame, size: int, by: str, *also: str) -> DataFrame:
    """At most ``size`` rows (for each value of ``also``), spread evenly over the hashes of column
    ``by``: the smallest hash of each of ``size`` residue classes. Rows with equal ``by`` count once.
    The same rows come out however the table is partitioned, and each task passes on ``size`` rows at
    most, to many receivers."""
    hashed = F.xxhash64(by)
    first = F.min(F.struct(hashed.alias("h"), *(c for c in rows.columns if c not in also))).alias("s")
    return rows.groupBy(*also, F.pmod(hashed, F.lit(size)).alias("class")).agg(first).select(*also, "s.*")
