"""Near duplicates, address groups, tokens and packing against exact versions; classifiers on
held-out texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from corpus import ODD_TEXTS, by_id, documents, lowered, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import boosting, components, languages, packing, quality, simhash, tokens, url_filter


def roots_of(nodes, links) -> dict:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    links += [(500, k) for k in range(501, 700)] + [(7, 7), (None, 3), (60, 2), (60, 2)]
    df = spark.createDataFrame(links, "x long, y long")
    got = {r.node: r.root for r in components.connected_components(df, "x", "y").collect()}
    real = [p for p in links if None not in p]
    want = roots_of({n for p in real for n in p}, real)
    assert got == {n: r for n, r in want.items() if n != r}


def test_fingerprints_and_groups(spark):
    got = by_id(simhash.near_duplicates(documents(spark)))
    prints = {}
    for i, text in enumerate(ODD_TEXTS):
        words = lowered(text).encode().split()
        runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert got[i].fingerprint % 2**64 == prints[i]
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == roots_of(prints, links)


def test_one_of_each_group_stays(spark):
    a, b, c, d = (prose(i, 200) for i in range(200, 204))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, c + " end"), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (2, b), (3, c), (0, d)])


@pytest.mark.parametrize("dense", [256, 2])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, dense):
    monkeypatch.setattr(simhash, "DENSE_KEY", dense)
    rng = random.Random(dense)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = {rng.getrandbits(64) for _ in range(150)}
    prints |= {flip(x, rng.choice([1, 2, 3, 3, 4])) for x in list(prints) for _ in range(4)}
    signed = [x - (x >> 63 << 64) for x in prints]
    links = simhash.links(spark.createDataFrame([(x,) for x in signed], "f long")).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 3 for r in links)
    every = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    assert roots_of(signed, [(r.a, r.b) for r in links]) == roots_of(signed, every)


def test_pages(spark):
    link = '<link href="{}" rel=canonical>'
    pages = [
        (1, "https://a.Example.org/es/1#x", None), (2, "http://other.net/x", link.format("https://a.example.org/es/1/")),
        (3, "http://third.net/y?utm_source=q", '<meta http-equiv="refresh" content="0; url=http://www.other.net/x">'),
        (4, "http://other.net/free", link.format("/free2")), (5, None, None), (6, "no address", "<link rel=canonical href=x>"),
        (7, "http://fourth.net/z", link.format("http://b.org/ok")), (8, "http://fourth.net/z", None),
        (9, "http://x.example.org/en/17", None), (10, "http://my.com/fr/1", None), (11, "http://my.com/de/1", link.format("http://b.org/ok")),
        (12, "http://notexample.org.net/es/", None),
    ]
    got = by_id(url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")))
    verdicts = {i: (r.rule, r.verdict) for i, r in got.items()}
    assert verdicts == {
        1: ("example.org/es/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"),
        7: (None, "allow"), 8: (None, "allow"), 9: ("example.org/en/1", "block"), 10: ("com/fr/", "allow"), 11: ("com/de/", "block"),
        12: (None, "allow"),
    }
    assert (got[1].host, got[1].path, got[6].host, got[6].path, got[5].host) == ("a.example.org", "/es/1", "", "", "")


CHARACTERS = ["x" + chr(c) + "y " + chr(c) for c in range(0x2100)]


@pytest.mark.parametrize("common", [tokens.COMMON, 0.001, 2])
def test_token_counts_equal_the_library(spark, monkeypatch, common):
    monkeypatch.setattr(tokens, "COMMON", common)  # all pre-tokens are common, some, or none
    monkeypatch.setattr(tokens, "HELD", 1000)
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    texts = [*ODD_TEXTS, *CHARACTERS]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = by_id(tokens.token_counts(documents(spark, texts), path))
    assert [got[i].n_tokens for i in range(len(texts))] == want
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_token_counts_keep_every_row(spark):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    rows = [(1, "one two", 9), (1, "one two", 9), (None, "one", 9), (2, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row int").withColumn("word", F.lit("x"))
    got = [tuple(r) for r in tokens.token_counts(docs, path).collect()]
    assert sorted(got, key=str) == [(1, 7, 2), (1, 7, 2), (2, 0, 0), (None, 3, 1)]
    assert tokens.token_counts(docs.where("false"), path).collect() == []


@pytest.mark.parametrize("size", [4096, 64])
def test_packing_gives_every_token_one_place(spark, size):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    texts = [*ODD_TEXTS, *CHARACTERS[:600], *(prose(i, i) for i in range(200))]
    library = Tokenizer.from_file(path)
    rows = packing.pack(documents(spark, texts).coalesce(1), path, size=size).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == crc32(r.ids) and len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(ids for _, ids, _ in sorted(pieces[i])) == want
        assert {n for *_, n in pieces[i]} == {len(want) // 4}
    filled = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        filled.append(end)
    assert max(filled) <= size and sum(n < size for n in filled) <= 1


def test_packing_settles_when_too_many_sequences_are_open():
    packer = packing.Packer(size=100, max_open=8)
    for i in range(500):
        packer.add(i, bytes(4 * 51))  # no two of these fit together whole
        assert packer.count.sum() <= 8
    packer.close()
    assert len({p[4] for p in packer.done}) == 255


def test_languages_on_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.fit(docs.where(~held))
    found = languages.identify(docs, model).withColumnRenamed("lang_pred", "found").join(docs.where(held), "doc_id")
    right = found.where("found = lang").count() / found.where("lang IS NOT NULL").count()
    assert right >= 0.95
    odd = by_id(languages.identify(documents(spark), model))
    for i, text in enumerate(ODD_TEXTS):
        assert (odd[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= odd[i].score <= 1
    empty = languages.fit(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(documents(spark), empty).collect()} == {"und"}


def test_rare_languages_are_told_apart(spark):
    # Made up: words of three invented languages, the third known from a few short texts only.
    syllables = {"aa": ["ta", "ri", "mo", "len"], "bb": ["sku", "vey", "dho", "ix"], "cc": ["ngo", "pwa", "uke", "zi"]}
    rng = random.Random(4)
    words = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    known = [(lang, "12, " * 400 + words(lang, 300)) for lang in ("aa", "bb") for _ in range(70)] + [("cc", words("cc", 9)[:38]) for _ in range(8)]
    model = languages.fit(spark.createDataFrame(known, "lang string, text string"))
    assert [len(model.names), min(model.bits[:2]) > 13.9] == [3, True]
    want = [lang for lang in syllables for _ in range(20)]
    got = by_id(languages.identify(documents(spark, [words(lang, 60) for lang in want]), model))
    assert [got[i].lang_pred for i in range(60)] == want


def test_phrases_are_the_longest_matches():
    rng = random.Random(3)
    sample = bytes(rng.choices(b"abc ", k=300))
    model = languages.Languages({"x": sample})
    text = bytes(rng.choices(b"abcd ", weights=[5, 5, 5, 1, 2], k=200))
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    got = model.phrases(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert got.tolist() == [[count]]


def test_quality_on_held_out_texts(spark, small_dir):
    folder = os.path.dirname(small_dir) + "/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.fit(docs, labels.where(~held))
    scored = quality.score(docs, model).join(labels.where(held), "doc_id").toPandas()
    assert ((scored.score >= 0.7) == (scored.quality == 1)).mean() >= 0.93
    assert scored[scored.quality == 1].score.ge(0.7).mean() >= 0.97
    odd = documents(spark)
    assert quality.keep_good(odd, model, 0.0).count() == len(ODD_TEXTS)
    assert quality.score(odd, quality.fit(odd, labels.limit(0))).where("score = 0.5").count() == len(ODD_TEXTS)


def test_quality_keeps_all_documents_without_labels_of_both_classes(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(5, 0), (6, 0), (7, None)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        assert quality.keep_good(docs, quality.fit(docs, known)).count() == len(ODD_TEXTS)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 4))
    y = ((x[:, 1] > 0.4) != (x[:, 3] > 0.6)).astype(float)
    trees = boosting.fit(x[:2000], y[:2000])
    assert ((trees.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert boosting.fit(x[:5], np.ones(5)).predict(x).min() > 0.9
