"""Personal data in texts: candidate spans, scored by boosted trees, and their redaction.

Patterns propose spans generously; they may overlap. Checks (address ranges, check digits, digit
counts) accept some outright. Trees score all candidates by format and context. They learn from the
checks: which formats and contexts go with candidates that pass. So a number that looks like the
accepted ones but has a wrong check digit, or a key after ``token =``, is still found. Everything
that touches texts is a Spark SQL expression, the trees included.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import boosting
from tessera.llm.columns import between, chunks, greatest_before, hashed_sample, let, located

#: The kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "number", "secret")
BASE_KINDS = KINDS[:4]

# Possessive repeats, and starts only where a run of such characters starts: the matches are those
# of the plain patterns, found in one pass even over very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9+(])(?<!\+[0-9]{1,3}[\x20.-]{1,2})\(?[0-9]{2,4}\)?[\x20./-]{1,2}[0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+",
}
#: Characters before a span that count as its context, and words there that may announce it.
CONTEXT = 24
CONTEXT_WORDS = r"(?i)token|secret|passw|api|key|phone|tel|call|fax|mobile|card|visa|account|mail|contact"

FEATURES = ("kind", "length", "digits", "letters", "signs", "announced", "after_letter")
SAMPLE = 1_000  # candidates of each kind that pass, and as many that fail, that the trees are fitted on at most
PRECISION = 0.95  # share of the candidates of a kind from its threshold up that pass, at least


@dataclass(frozen=True)
class Model:
    """``thresholds`` has the lowest accepted score for each of ``KINDS``."""

    trees: boosting.Trees
    thresholds: tuple[float, ...]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"\A{part}(?:\.{part}){{3}}\z")
    if kind == "secret":
        return value.rlike(r"(?:[0-9]++[A-Za-z]++){4}")
    digits = _digits(value)
    if kind == "card":
        return let(digits, lambda d: F.length(d).between(14, 19) & F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False))
    return F.length(digits).between(10, 15)


#: What a text must have for a pattern to match at all.
_NEEDS = {"email": lambda t: t.contains("@"), "phone": lambda t: t.contains("+")}


def candidates(text: Column) -> Column:
    """All proposed spans of a text as an array of ``first``, ``rank`` (the kind's place in ``KINDS``),
    ``end``, ``passes`` and the ``FEATURES``; empty for a null or empty text."""

    def described(pieces: Column, kind: str) -> Column:
        rank = KINDS.index(kind)

        def one(span: Column) -> Column:
            value, first, end = span["value"], span["first"], span["end"]
            start = F.greatest(first - CONTEXT, F.lit(0))
            before = between(pieces, start, first)
            digits, letters = F.length(_digits(value)), F.length(F.regexp_replace(value, "[^A-Za-z]+", ""))
            numbers = {
                "kind": F.lit(rank), "length": F.length(value), "digits": digits, "letters": letters,
                "signs": F.length(value) - digits - letters, "announced": before.rlike(CONTEXT_WORDS).cast("int"),
                "after_letter": before.rlike(r"[A-Za-z]\z").cast("int"),
            }
            return F.struct(
                first.alias("first"), F.lit(rank).alias("rank"), end.alias("end"), _passes(kind, value).alias("passes"),
                *(numbers[name].alias(name) for name in FEATURES),
            )

        some = _NEEDS.get(kind, lambda t: t.rlike("[0-9]"))(text)
        return F.when(some, F.transform(located(text, PATTERNS[kind]), one))

    none = F.expr(
        "cast(array() as array<struct<first:int,rank:int,end:int,passes:boolean," + ",".join(f"{f}:int" for f in FEATURES) + ">>)"
    )
    return let(chunks(text), lambda pieces: F.concat(*(F.coalesce(described(pieces, kind), none) for kind in KINDS)))


def fit(docs: DataFrame) -> Model:
    """Learn from the candidates of all texts of ``docs``: the trees from a bounded sample, in which a
    rare kind counts as much as a common one, and the threshold of each kind from all of them."""
    spans = docs.select(F.xxhash64("text").alias("source"), F.explode(candidates(F.col("text"))).alias("c"))
    rows = spans.select(F.xxhash64("source", "c.first", "c.rank").alias("id"), "c.passes", *(f"c.{name}" for name in FEATURES))
    groups = defaultdict(list)
    for r in sorted(hashed_sample(rows, SAMPLE, "id", "kind", "passes").select("id", "passes", *FEATURES).collect()):
        groups[r.kind, r.passes].append([float(x) for x in r[1:]])
    # Small groups are repeated up to the size of the others.
    table = np.array([group[i % len(group)] for _, group in sorted(groups.items()) for i in range(SAMPLE)]).reshape(-1, 1 + len(FEATURES))
    trees = boosting.fit(table[:, 1:], table[:, 0], trees=20, depth=3)
    scored = spans.select("c.rank", "c.passes", _score(trees, F.col("c")).alias("score")).where("score >= 0")
    counts = scored.groupBy("rank", "score").agg(F.count("*").alias("n"), F.count_if("passes").alias("good")).collect()
    return Model(trees, tuple(_threshold([(r.score, r.n, r.good) for r in counts if r["rank"] == k]) for k in range(len(KINDS))))


def _threshold(counts: list[tuple[int, int, int]]) -> float:
    """The lowest score from which at least ``PRECISION`` of the candidates pass, given how many
    candidates have each score and how many of those pass; infinite if there is none."""
    lowest, total, passing = math.inf, 0, 0
    for score, n, good in sorted(counts, reverse=True):
        total, passing = total + n, passing + good
        if passing >= PRECISION * total:
            lowest = score
    return lowest


def _score(trees: boosting.Trees, span: Column) -> Column:
    """The trees' log odds in whole hundredths, as a SQL expression over the features of ``span``; from
    0 up it is more like those that pass."""
    inner = trees.feature.shape[1]

    def node(tree: int, i: int) -> Column:
        if i >= inner:
            return F.lit(float(trees.leaf[tree, i - inner]))
        limit = float(trees.limit[tree, i])
        if math.isinf(limit):
            return node(tree, 2 * i + 1)
        value = span[FEATURES[trees.feature[tree, i]]]
        return F.when(value > limit, node(tree, 2 * i + 2)).otherwise(node(tree, 2 * i + 1))

    odds = F.lit(trees.base)
    for tree in range(len(trees.feature)):
        odds = odds + node(tree, 0)
    return F.floor(odds * 100)


def personal_spans(text: Column, model: Model) -> Column:
    """The spans of a text that hold personal data, in order: ``first``, ``rank``, ``end`` and ``base``
    (accepted by a check of the first four kinds; the others come from the trees)."""

    limits = F.array(*map(F.lit, map(float, model.thresholds)))

    def choose(span: Column) -> Column:
        base = span["passes"] & (span["rank"] < len(BASE_KINDS))
        return base | (_score(model.trees, span) >= limits[span["rank"]])

    def brief(span: Column) -> Column:
        base = span["passes"] & (span["rank"] < len(BASE_KINDS))
        return F.struct(span["first"].alias("first"), span["rank"].alias("rank"), span["end"].alias("end"), base.alias("base"))

    return F.array_sort(F.transform(F.filter(candidates(text), choose), brief))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["first"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def find_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``found`` (see :func:`personal_spans`) for every row of ``docs`` (``doc_id``,
    ``text``; other columns are ignored), repeated rows included. Null and empty texts have none."""
    # The generator keeps the optimizer from working the spans out again for each use.
    found = F.explode(F.array(F.struct(personal_spans(F.col("text"), model).alias("found"))))
    return docs.select("doc_id", found.alias("s")).select("doc_id", "s.found")


def redact(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, overlapping spans
    by that of the first; other columns and null texts stay."""
    text, kinds = F.col("text"), F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def rewritten(spans: Column, pieces: Column) -> Column:
        def joined(done: Column) -> Column:
            def one(span: Column, i: Column) -> Column:
                last = F.element_at(done, i + 1)
                gap = F.concat(between(pieces, last, span["first"]), F.element_at(kinds, span["rank"] + 1))
                return F.when(span["first"] >= last, gap).otherwise("")

            rest = between(pieces, F.array_max(spans["end"]), F.length(text))
            return F.concat(F.array_join(F.transform(spans, one), ""), rest)

        return F.when(F.size(spans) > 0, let(greatest_before(spans["end"]), joined)).otherwise(text)

    clean = F.when(text.isNotNull(), let(personal_spans(text, model), lambda spans: let(chunks(text), lambda pieces: rewritten(spans, pieces))))
    return docs.withColumn("text", clean)
