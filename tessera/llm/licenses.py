"""License notices in documents, by an exact set-similarity join with license templates.

A document is cut into overlapping blocks of words. A block matches a template when it contains at
least a given share of the template's distinct words. Words are ordered by how many documents have
them, rarest first. A block that contains enough of a template must hold one of the template's
first few words in that order, so blocks are joined with templates on those words alone. Length and
position in the order rule out most of the pairs left, and the rest are counted in full.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import ascii_lower, let

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STRIDE = 64  # words from the start of one block to the next


@dataclass(frozen=True)
class Template:
    """``text`` stands for the license ``label``. A phrase must be there word for word; of a notice,
    a share ``contained`` of its words is enough."""

    label: str
    text: str
    contained: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


PHRASES = (
    Template("gpl", "gnu general public license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("cc-by", "cc by", 1.0, True),
    Template("mit", "mit license", 1.0, True),
)
#: Opening words of common notices.
NOTICES = (
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3", 0.9),
    Template("apache-2.0", "licensed under the apache license version 2 0", 1.0),
    Template("cc-by-nc", "licensed under cc by nc 4 0", 1.0),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    Template("all-rights-reserved", "copyright all rights reserved", 1.0),
)


def document_words(text: Column) -> Column:
    """The words of a text, ASCII capitals as small letters; none for a null."""
    return F.regexp_extract_all(F.coalesce(ascii_lower(text), F.lit("")), F.lit(WORD), F.lit(0))


def word_order(docs: DataFrame, templates: Sequence[Template]) -> list[str]:
    """The templates' words, those in the fewest documents first, counted over all of ``docs``."""
    words = sorted({w for t in templates for w in t.words})
    there = F.explode(F.array_intersect(document_words(F.col("text")), _literal(words)))
    counts = dict(docs.select(there.alias("w")).groupBy("w").count().collect())  # a row per template word
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _literal(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words))


def find_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """One row for each block of each document and template that matches it, and one without a
    match for every other block: ``row`` (a number for each row of ``docs``, so that repeated rows stay
    apart), ``doc_id``, ``n_words`` of the document, ``label``, ``phrase``,
    ``contained`` (share of the template's words) and, for phrases, ``places`` (word positions at
    which it starts, each given in one block only).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text gives one
    row with no words. Words outside all templates count for no match and are left out of the sets.
    """
    order = word_order(docs, templates)
    rank = {w: i for i, w in enumerate(order)}
    index = []
    for t in templates:
        tokens = sorted(set(t.words), key=rank.__getitem__)
        need = math.ceil(t.contained * len(tokens) - 1e-9)
        first = tokens[: len(tokens) - need + 1]
        index += [(w, i, t.label, t.phrase, t.words, tokens, need) for i, w in enumerate(first)]
    schema = "word string, at int, label string, phrase boolean, words array<string>, tokens array<string>, need int"
    # A few rows for each template of the list.
    templates_by_word = F.broadcast(docs.sparkSession.createDataFrame(index, schema))
    length = STRIDE + max(len(t.words) for t in templates) - 1

    def blocks(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(STRIDE))
        return F.transform(
            starts,
            lambda s: F.struct(F.size(words).alias("n_words"), s.alias("start"), F.slice(words, s + 1, F.lit(length)).alias("block")),
        )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    cut = rows.select("row", "doc_id", F.explode(let(document_words(F.col("text")), blocks)).alias("b")).select("row", "doc_id", "b.*")
    # The block's template words in global order.
    ranked = F.when(
        F.arrays_overlap("block", _literal(sorted({row[0] for row in index}))), F.array_intersect(_literal(order), F.col("block"))
    )
    held = cut.select("row", "doc_id", "n_words", "start", F.when(ranked.isNotNull(), F.col("block")).alias("block"), ranked.alias("held"))
    candidates = held.select("*", F.explode_outer("held").alias("word")).join(templates_by_word, "word", "left")
    place = F.array_position("held", F.col("word")).cast("int") - 1
    left = F.least(F.size("tokens") - F.col("at"), F.size("held") - place)
    possible = (F.size("held") >= F.col("need")) & (F.least(F.col("at"), place) + left >= F.col("need"))
    common = F.array_intersect("tokens", "held")
    # A pair may share several of the joined words; the first one speaks for it.
    matched = possible & (F.element_at(common, 1) == F.col("word")) & (F.size(common) >= F.col("need"))
    starts = F.filter(
        F.sequence(F.lit(1), F.lit(STRIDE)), lambda i: F.slice("block", i, F.size("words")) == F.col("words")
    )
    places = F.when(matched & F.col("phrase"), F.transform(starts, lambda i: F.col("start") + i - 1))
    found = matched & (~F.col("phrase") | (F.size(places) > 0))
    return candidates.select(
        "row",
        "doc_id",
        "n_words",
        F.when(found, F.col("label")).alias("label"),
        F.when(found, F.col("phrase")).alias("phrase"),
        F.when(found, F.size(common) / F.size("tokens")).alias("contained"),
        F.when(found, places).alias("places"),
    )


def license_summary(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """One row for each row of ``docs``, repeated ones included: ``doc_id``, ``n_words``, the phrases' places (``n_base`` of them, from
    ``first_word`` to ``last_word``), ``base_labels`` and ``labels`` (sorted, joined by commas) and
    ``score``, the largest share of a template that a block contains."""
    label = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    return find_licenses(docs, templates).groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum(F.size("places")), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        label(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        label(F.col("label")).alias("labels"),
        F.coalesce(F.max("contained"), F.lit(0.0)).alias("score"),
    ).drop("row")
