"""Near-duplicate groups by SimHash fingerprints, found with a Golay code.

A fingerprint has 64 bits, taken as four segments of 16. When two fingerprints differ in at most
three bits, some segment is equal in both and the segment after it differs in at most two. The
equal segment is used as it is. The other one is read as a word of the perfect (23, 12) Golay
code, where every word has exactly one codeword within three bits: a segment's keys are the
codewords that it and its one-bit neighbours decode to, and two segments at most two bits apart
have a neighbour in common, so they share a key.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import LOWER, SPACE, byte_buffer, find_words, sliced

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints under one key from which comparing all of them costs more than listing neighbours.
DENSE_KEY = 256

_GENERATOR = 0xAE3  # of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainder(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - 11)), rest)
    return rest


@cache
def segment_keys() -> np.ndarray:
    """For every 16-bit segment, the indices of its codewords; unused places hold -1."""
    bits = 1 << np.arange(23)
    errors = np.concatenate(
        [[0], bits, [a | b for i, a in enumerate(bits) for b in bits[:i]],
         [a | b | c for i, a in enumerate(bits) for j, b in enumerate(bits[:i]) for c in bits[:j]]]
    )
    nearest = np.zeros(1 << 11, np.int64)
    nearest[_remainder(errors)] = errors
    segments = np.arange(1 << 16)
    around = segments[:, None] ^ np.concatenate([[0], bits[:16]])[None, :]
    index = np.sort((around ^ nearest[_remainder(around)]) >> 11, axis=1)
    index[:, 1:][index[:, 1:] == index[:, :-1]] = -1
    return -np.sort(-index, axis=1)[:, : (index >= 0).sum(axis=1).max()]


def _fingerprints(shingle: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = byte_buffer(batch.column("text"))
        words = find_words(LOWER[data], bounds, ~SPACE)
        flat, digest = words.data.tobytes(), xxhash.xxh64_intdigest
        hashes, first = [], [0]
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b > a:
                text = b" ".join(flat[words.starts[a] : words.ends[b - 1]].split())
                size = (words.ends[a:b] - words.starts[a:b] + 1).cumsum() - 1
                n = min(shingle, b - a)
                starts = [0, *(size[: b - a - n] + 1).tolist()]
                hashes += [digest(text[i:j], SEED) for i, j in zip(starts, size[n - 1 :].tolist(), strict=True)]
            first.append(len(hashes))
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"),
                pa.array(majority(np.array(hashes, np.uint64), np.array(first))),
            ],
            ["doc_id", "text_hash", "fingerprint"],
        )

    return work


def majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group of hashes, the 64-bit value whose bits are set in over half of them, as signed
    integers; zero for an empty group."""
    out = np.zeros(len(first) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        n, starts = np.diff(first)[filled], first[:-1][filled]
        for bit in range(64):
            ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), starts)
            out[filled] |= (2 * ones > n).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every document. ASCII capitals count as small letters;
    words are separated by ASCII white space. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint zero."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(sliced(_fingerprints(shingle)), "doc_id long, text_hash long, fingerprint long")


def _keyed(batches):
    table = segment_keys()
    for batch in batches:
        f = batch.column("f").to_numpy(zero_copy_only=False)
        parts = [(f >> (16 * i)) & 0xFFFF for i in range(4)]
        rows, keys = [], []
        for i in range(4):
            index = table[parts[(i + 1) % 4]]
            at, k = np.nonzero(index >= 0)
            rows.append(at)
            keys.append((i << 28) | (parts[i][at] << 12) | index[at, k])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(f[np.concatenate(rows)])], ["key", "f"])


def _neighbours(batches):
    """Every value within two bits of a fingerprint, and whether it is within one."""
    one = np.uint64(1) << np.arange(64, dtype=np.uint64)
    two = (one[:, None] | one[None, :])[np.triu_indices(64, 1)]
    flips = np.concatenate([[np.uint64(0)], one, two])
    near = np.arange(len(flips)) <= 64
    for batch in batches:
        f = batch.column("f").to_numpy(zero_copy_only=False).view(np.uint64)
        for some in np.array_split(f, 1 + len(f) // 256):
            around = (some[:, None] ^ flips[None, :]).ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(around), pa.array(np.repeat(some.view(np.int64), len(flips))), pa.array(np.tile(near, len(some)))],
                ["around", "f", "near"],
            )


def links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the same fingerprints (column ``f``, no value twice) as all
    pairs at most ``MAX_BITS`` apart would; every link is such a pair.

    Keys that few fingerprints share give pairs to compare. A key that many share, as thousands of
    near copies do, would give pairs by the square of their number. There each fingerprint lists
    the values within two bits instead: two fingerprints three bits apart have a value between
    them, one bit from the one and two from the other, so tying all fingerprints around a value to
    one that is a single bit away connects them at a fixed cost for each.
    """
    keyed = distinct.mapInArrow(_keyed, "key long, f long").checkpoint()
    size = keyed.groupBy("key").count().where("count > 1")
    shared = keyed.join(size, "key")
    sparse = shared.where(F.col("count") <= DENSE_KEY).select("key", F.col("f").alias("a"))
    other = sparse.withColumnRenamed("a", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = sparse.join(other, "key").where((F.col("a") < F.col("b")) & close).select("a", "b")

    dense = shared.where(F.col("count") > DENSE_KEY).select("f").distinct()
    around = dense.mapInArrow(_neighbours, "around long, f long, near boolean").groupBy("around")
    # A value has at most 2,081 fingerprints within two bits.
    tied = around.agg(F.min(F.when(F.col("near"), F.col("f"))).alias("a"), F.collect_list("f").alias("all"))
    tied = tied.where(F.col("a").isNotNull() & (F.size("all") > 1)).select("a", F.explode("all").alias("b"))
    return pairs.unionByName(tied.where("a <> b")).distinct()


def _classes(prints: DataFrame) -> DataFrame:
    """For every value of ``fingerprint``, its ``component_id``: the smallest ``doc_id`` among all
    fingerprints that can be reached from it; and ``root``, one of these fingerprints."""
    distinct = prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(links(distinct.select("f"))).select(F.col("node").alias("f"), "root")
    joined = distinct.join(roots, "f", "left").select("f", "least", F.coalesce("root", "f").alias("root"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    return joined.join(least, "root").select(F.col("f").alias("fingerprint"), "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id``, the smallest
    ``doc_id`` that can be reached over fingerprints at most three bits apart.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A row gives one row, repeated
    rows included. Null and empty texts share fingerprint zero and so one component. A null
    ``doc_id`` is never a component's id unless no other is there.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    return prints.join(_classes(prints), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept: that of the smallest
    ``doc_id``, where a row without ``doc_id`` comes last. Of equal rows one stays."""
    prints = fingerprints(docs, shingle).checkpoint()
    named = prints.join(_classes(prints).select("fingerprint", "root"), "fingerprint")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    rows = named.groupBy("root", order.alias("o")).agg(F.count("*").alias("n"))
    first = rows.groupBy("root").agg(F.min(F.struct("o", "n")).alias("s")).select("s.o.doc_id", "s.o.text_hash", "s.n").checkpoint()

    def rows_of(some: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(some["doc_id"]) & (F.xxhash64(docs["text"]) == some["text_hash"])
        return docs.join(some, same, "left_semi")

    return rows_of(first.where("n = 1")).unionByName(rows_of(first.where("n > 1")).dropDuplicates(["doc_id", "text"]))
