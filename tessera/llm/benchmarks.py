"""Finding and removing benchmark passages in training documents.

Every run of ten words of a benchmark item is a window (an item with fewer words is one window of
its own length). The windows' hashes go to every task as a broadcast set; a task slides over the
words of its documents, looks each run up, and compares the words themselves for every hit.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import ALPHANUMERIC, LOWER, Words, byte_buffer, covered, find_words, run_hashes, sliced, word_hashes

WINDOW = 10
#: Windows sent to the tasks at a time (some 100 MB); a larger benchmark is matched in blocks of items.
MAX_WINDOWS = 500_000

HITS = "doc_id long, text_hash long, n_words long, spans array<struct<first:long,last:long>>, items array<string>"


class Windows:
    """The windows of one block of benchmark items: sorted hashes for the search, and the items of
    each window by its words for the check."""

    def __init__(self, rows: list[tuple[str | None, str | None]], length: int = WINDOW):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        if rows:
            words = _words(pa.array([text for _, text in rows], pa.large_string()))
            h = word_hashes(words)
            for (item, _), a, b in zip(rows, words.first[:-1], words.first[1:], strict=True):
                if a == b:
                    continue
                size = min(length, b - a)
                at, found = run_hashes(h[a:b], np.array([0, b - a]), size)
                hashes[size].append(found)
                for i in at + a:
                    self.items[_phrase(words, i, size)].update([] if item is None else [item])
        self.hashes = {size: np.unique(np.concatenate(found)) for size, found in hashes.items()}

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in a window, and the items found in each text."""
        h = word_hashes(words)
        hit, items = np.zeros(len(h), bool), [set() for _ in words.counts]
        text_of = words.text_of()
        for size, known in self.hashes.items():
            at, found = run_hashes(h, words.first, size)
            if not len(at):
                continue
            slots = np.zeros(1 << 20, bool)  # most runs end here, before the search
            slots[known >> np.uint64(44)] = True
            maybe = np.flatnonzero(slots[found >> np.uint64(44)])
            place = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
            starts = []
            for i in at[maybe[known[place] == found[maybe]]]:
                if (named := self.items.get(_phrase(words, i, size))) is not None:
                    starts.append(i)
                    items[text_of[i]] |= named
            if starts:
                hit |= covered(len(h), np.array(starts), size)
        return hit, items


def _words(texts: pa.Array) -> Words:
    data, bounds = byte_buffer(texts)
    return find_words(LOWER[data], bounds, ALPHANUMERIC)


def _phrase(words: Words, i: int, size: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[i : i + size], words.ends[i : i + size], strict=True))


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark without repeated rows, in blocks of whole items, each of about ``MAX_WINDOWS``
    windows or fewer."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    n_blocks = 1 + size // (4 * MAX_WINDOWS)
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k) for k in range(n_blocks)]


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """For every document, its word count, the spans of words (first, last) that lie in a
    benchmark window, and the ids of the items whose windows it holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. A null or empty text has no words, an item without words matches
    nothing, one without id is found but not named. A row gives one row, repeated rows included.
    """
    parts = [_scan(docs, _windows(block, length)) for block in _blocks(benchmark)]
    if len(parts) == 1:
        return parts[0].drop("text_hash")
    # Each row is there once for every block. Equal rows have equal finds, so sets keep them small.
    merged = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        _joined(F.array_sort(F.flatten(F.collect_set("spans")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        (F.count("*") / len(parts)).cast("int").alias("copies"),
    )
    return merged.select("doc_id", "n_words", "spans", "items", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def _joined(spans):
    """Sorted spans with those that touch or overlap made one."""

    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last.first.alias("first"), F.greatest(last.last, span.last).alias("last"))
        meets = (F.size(done) > 0) & (span.first <= F.try_element_at(done, F.lit(-1)).last + 1)
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.expr("cast(array() as array<struct<first:long,last:long>>)"), add)


def _scan(docs: DataFrame, windows: Windows) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(windows)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(batch.column("text"))
        hit, items = known.value.find(words)
        spans = [_runs(hit[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                batch.column("text_hash"),
                pa.array(words.counts),
                pa.array(
                    [[{"first": a, "last": b} for a, b in s] for s in spans],
                    pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])),
                ),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ],
            ["doc_id", "text_hash", "n_words", "spans", "items"],
        )

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(sliced(scan), HITS)


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of every run of true values."""
    if not hit.any():
        return []
    change = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return list(zip(change[::2].tolist(), (change[1::2] - 1).tolist(), strict=True))


def remove_passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW, drop_above: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: their words are cut out of the texts, and a document
    with more than ``drop_above`` of its words in such passages is dropped.

    All columns are kept; those of documents without a passage stay as they are. Null and empty
    texts are kept. With several blocks of items, the words found are noted beside each document
    until the last block is through, and then cut at once.
    """
    *others, last = _blocks(benchmark)
    columns, noted = docs.columns, "words_found"
    while noted in map(str.lower, columns):
        noted += "_"
    if others:
        docs = docs.withColumn(noted, F.lit(None).cast("binary"))
    for block in others:
        docs = _note(docs, noted, _windows(block, length)).checkpoint()
    return _cut(docs, noted if others else None, _windows(last, length), drop_above).select(*columns)


def _windows(block: DataFrame, length: int) -> Windows:
    return Windows([tuple(r) for r in block.collect()], length)


def _find(batch: pa.RecordBatch, column: int, noted: int | None, windows: Windows) -> tuple[Words, np.ndarray]:
    """The words of a batch, and which of them lie in a window of this block or of one before."""
    words = _words(batch.column(column))
    hit, _ = windows.find(words)
    for t, bits in enumerate(batch.column(noted).to_pylist() if noted is not None else ()):
        if bits:
            a, b = words.first[t], words.first[t + 1]
            hit[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
    return words, hit


def _note(docs: DataFrame, noted: str, windows: Windows) -> DataFrame:
    known, column, place = docs.sparkSession.sparkContext.broadcast(windows), docs.columns.index("text"), docs.columns.index(noted)

    def note(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, hit = _find(batch, column, place, known.value)
        found = [hit[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        field = batch.schema.field(place)
        bits = pa.array([np.packbits(h).tobytes() if h.any() else None for h in found], field.type)
        return batch.set_column(place, field, bits)

    return docs.mapInArrow(sliced(note, column), docs.schema)


def _cut(docs: DataFrame, noted: str | None, windows: Windows, drop_above: float) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(windows)
    column, place = docs.columns.index("text"), docs.columns.index(noted) if noted else None

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(column)
        words, hit = _find(batch, column, place, known.value)
        n_hit = words.per_text(hit)
        if not n_hit.any():
            return batch
        data, bounds = byte_buffer(texts)
        out = texts.to_pylist()
        for t in np.flatnonzero(n_hit):
            a, kept, at = words.first[t], [], bounds[t]
            for first, last in _runs(hit[a : words.first[t + 1]]):
                kept.append(data[at : words.starts[a + first]].tobytes())
                at = words.ends[a + last]
            out[t] = b"".join([*kept, data[at : bounds[t + 1]].tobytes()]).decode()
        clean = batch.set_column(column, batch.schema.field(column), pa.array(out, texts.type))
        return clean.filter(pa.array(n_hit <= drop_above * words.counts))

    return docs.mapInArrow(sliced(cut, column), docs.schema)
