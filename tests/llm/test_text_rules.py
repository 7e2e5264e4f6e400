"""Repetition, licenses, benchmark passages and personal data against plain Python versions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from corpus import ODD_TEXTS, by_id, documents, lowered, prose
from pyspark.sql import functions as F

from tessera.llm import benchmarks, licenses, pii, repetition

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_repetition(spark):
    got = by_id(repetition.repetition(documents(spark)))
    for i, text in enumerate(ODD_TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert got[15].kept and not got[18].kept


def test_license_phrases_are_found_wherever_they_stand(spark):
    # Every offset around the block borders, and phrases cut in two by a line end.
    texts = [prose(9, n) + " GNU General\nPublic LICENSE " + prose(10, 70) + " apache license" for n in range(55, 135)] + ODD_TEXTS
    got = by_id(licenses.license_summary(documents(spark, texts)))
    phrases = {tuple(t.words): t.label for t in licenses.PHRASES}
    for i, text in enumerate(texts):
        words = WORD.findall(lowered(text))
        hits = [(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k : k + len(p)]) == p]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(hits)), text
        assert (r.first_word, r.last_word) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_license_notices_match_by_share_of_words(spark):
    notice = next(t for t in licenses.NOTICES if t.label == "bsd")
    words = notice.words
    near = " ".join(words[2:])  # two words short
    far = " ".join(words[: len(words) // 2])
    got = by_id(licenses.license_summary(documents(spark, [prose(3, 100) + " " + near, far, prose(4, 500)])))
    kept = len(set(words[2:])) / len(set(words))
    assert kept >= notice.contained and got[0].labels == "bsd" and got[0].score == pytest.approx(kept)
    assert (got[1].labels, got[2].labels) == ("", "")


ITEMS = [("q1", prose(50, 30)), ("q2", prose(51, 10)), ("q3", "Short  item, three"), ("q4", prose(50, 30)), ("q5", None), ("q6", "..."), (None, "x y")]


def benchmark_texts() -> list[str | None]:
    item = prose(50, 30).split()
    passage = "".join(c.upper() if c.isascii() else c for c in " ".join(item[5:17]))
    return [
        prose(60, 40) + " " + passage + " " + prose(61, 40), " ".join(item[5:14]), prose(51, 10).replace(" ", ", "),
        "a short item three b", "a short item thre", prose(50, 30) + " " + prose(50, 30), *ODD_TEXTS,
    ]


@pytest.mark.parametrize("block", [500_000, 20])
def test_benchmark_passages(spark, monkeypatch, block):
    monkeypatch.setattr(benchmarks, "MAX_WINDOWS", block)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    texts = benchmark_texts()
    got = by_id(benchmarks.find_passages(documents(spark, texts), items))
    windows: dict[tuple, set] = {}
    for item, text in ITEMS:
        words = WORD.findall(lowered(text))
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k : k + 10]), set()).update({item} - {None})
    for i, text in enumerate(texts):
        words, hit, named = WORD.findall(lowered(text)), set(), set()
        for k in range(len(words)):
            for size in {len(w) for w in windows}:
                found = windows.get(tuple(words[k : k + size])) if k + size <= len(words) else None
                if found is not None:
                    hit |= set(range(k, k + size))
                    named |= found
        r = got[i]
        assert r.n_words == len(words)
        assert {w for s in r.spans for w in range(s.first, s.last + 1)} == hit
        assert set(r["items"]) == named


@pytest.mark.parametrize("block", [500_000, 20])
def test_rows_with_the_same_id_stay_apart(spark, monkeypatch, block):
    monkeypatch.setattr(benchmarks, "MAX_WINDOWS", block)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = [(1, prose(51, 10)), (1, prose(51, 10)), (1, "clean"), (None, None), (None, None), (None, prose(50, 30))]
    found = benchmarks.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    got = sorted((r.doc_id or 0, r.n_words, ",".join(sorted(r["items"]))) for r in found)
    assert got == [(0, 0, ""), (0, 0, ""), (0, 30, "q1,q4"), (1, 1, ""), (1, 10, "q2"), (1, 10, "q2")]


def test_repeated_items_take_no_room(spark, monkeypatch):
    monkeypatch.setattr(benchmarks, "MAX_WINDOWS", 200)
    items = spark.createDataFrame(ITEMS * 50, "item_id string, text string")
    assert sorted(map(str, (tuple(r) for b in benchmarks._blocks(items) for r in b.collect()))) == sorted(map(str, ITEMS))


@pytest.mark.parametrize("block", [500_000, 20])
def test_passages_are_cut_and_clean_documents_stay(spark, monkeypatch, block):
    monkeypatch.setattr(benchmarks, "MAX_WINDOWS", block)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    texts = benchmark_texts()
    docs = documents(spark, texts)
    clean = benchmarks.remove_passages(docs, items)
    assert clean.columns == docs.columns
    got = by_id(clean)
    assert got[0].text == prose(60, 40) + "  " + prose(61, 40)
    assert not {2, 3, 5} & set(got)
    for i in [1, 4, *range(6, len(texts))]:
        assert got[i].text == (texts[i] and texts[i].replace("x@y", ""))  # the item without id


def expected_spans(text: str | None) -> list[tuple[int, int, int]]:
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c.isdigit()][::-1]
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)]
        if 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_personal_data(spark):
    # Made up: none of these belongs to anyone.
    many = " ".join(f"é a{i}@b{i}.org" for i in range(700))
    docs = documents(spark, [*ODD_TEXTS, many, "é" * 10 + " 4111111111111111"])
    model = pii.fit(docs)
    got = by_id(pii.find_personal_data(docs, model))
    for row in docs.collect():
        base = [(s.first, s["rank"], s.end) for s in got[row.doc_id].found if s.base]
        assert base == expected_spans(row.text), row.text
    clean = by_id(pii.redact(docs, model))
    for row in docs.collect():
        after = clean[row.doc_id]
        assert after[2:] == row[2:] and (after.text is None) == (row.text is None)
        assert not expected_spans(after.text)
        if not got[row.doc_id].found:
            assert after.text == row.text


def test_trees_add_keys_and_national_numbers(spark):
    # Made up: random keys and numbers that belong to nobody.
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789") + rng.choice("abcdef") for _ in range(20))
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f'{prose(i, 30)} token = "{key()}" call {number()} or +1 {number()} {prose(i + 500, 9)}' for i in range(200)]
    docs = documents(spark, texts + [prose(i, 50) + f" {i}{'z' * 30}" for i in range(200)])
    got = by_id(pii.find_personal_data(docs, pii.fit(docs)))
    kinds = [[pii.KINDS[s["rank"]] for s in got[i].found] for i in range(400)]
    assert kinds == [["secret", "number", "phone"]] * 200 + [[]] * 200


def test_many_plain_numbers_do_not_hide_keys_and_national_numbers(spark):
    # Made up: random keys and numbers that belong to nobody.
    rng = random.Random(9)
    key = lambda: "".join(rng.choice("0123456789") + rng.choice("abcdef") for _ in range(20))
    texts = [f'{prose(i, 30)} token = "{key()}" call (212) 555-{rng.randrange(1000, 9999)} {prose(i + 500, 9)}' for i in range(20)]
    plain = [", ".join(str(rng.randrange(10, 10**6)) for _ in range(1000)) for _ in range(100)]
    docs = documents(spark, texts + plain)
    got = by_id(pii.find_personal_data(docs, pii.fit(docs)))
    kinds = [[pii.KINDS[s["rank"]] for s in got[i].found] for i in range(120)]
    assert kinds == [["secret", "number"]] * 20 + [[]] * 100


def test_no_rows(spark):
    none = documents(spark).limit(0)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert repetition.repetition(none).count() == 0
    assert licenses.license_summary(none).count() == 0
    assert benchmarks.find_passages(none, items).count() == 0
    assert by_id(benchmarks.find_passages(documents(spark), items.limit(0)))[15]["items"] == []
    assert pii.redact(none, pii.fit(none)).count() == 0


def test_extra_columns_and_repeated_rows(spark):
    docs = documents(spark, ["one two three mit license " * 3, "gnu general public license"])
    docs = docs.unionByName(docs).withColumns({c: F.lit(1) for c in ("n_words", "found", "spans", "label", "fingerprint")})
    assert repetition.repetition(docs).count() == 4
    found = sorted((r.n_words, r.n_base) for r in licenses.license_summary(docs).collect())
    assert found == [(4, 1), (4, 1), (15, 3), (15, 3)]
    assert pii.redact(docs, pii.fit(docs)).columns == docs.columns


def test_personal_data_in_very_long_texts(spark):
    # Made up: none of these belongs to anyone.
    rng = random.Random(4)
    numbers = " ".join(str(rng.randrange(10, 10**6)) for _ in range(60_000))
    mails = " ".join(f"é{'x' * (i % 7)} a{i}@b{i}.org" for i in range(20_000))
    docs = documents(spark, [numbers, mails, prose(1, 20)]).repartition(3)
    model = pii.fit(docs)
    began = time.monotonic()
    got = by_id(pii.redact(docs, model))
    assert time.monotonic() - began < 40
    assert got[1].text == re.sub(r"a\d+@b\d+\.org", "[EMAIL]", mails) and got[2].text == prose(1, 20)
    found = by_id(pii.find_personal_data(docs, model))
    base = [(s.first, s["rank"], s.end) for s in found[0].found if s.base]
    assert base == expected_spans(numbers)
