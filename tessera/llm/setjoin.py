"""Documents whose word shingles mostly agree, found with PartEnum signatures.

A document is the set of hashes of its shingles. The domain of the hashes is partitioned, and cut in
halves where a set has many elements, until a part holds a dozen at most. If two sets are similar
enough, they are so in some part where they have elements (not all parts can be below the average),
and with so few elements there they differ in one at most. So each part is partitioned once more in
three, and the subsets of two of these are its signatures: whichever third holds the difference,
the other two agree. Sets are only compared within a band of sizes.

Sets that share signatures, directly or over others, are then compared as a whole, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import LOWER, SPACE, byte_buffer, find_words, mixed, run_hashes, sliced, word_hashes

SHINGLE = 4
#: Least share of common shingles, in hundredths.
SIMILAR = 85
# What follows from SIMILAR: in a part with EQUAL elements or fewer, similar sets are equal; a set with up to
# LARGEST can have a similar one that isn't cut, and those differ in one element at most.
EQUAL, UNCUT, LARGEST = 5, 11, 12
#: Shingles in a block of sets that are compared with each other or with those of one other block.
BLOCK = 1_000_000
#: Sets that share a shingle up to which they are counted pair by pair; beyond it, by multiplying matrices.
RARE = 8

_TAG = np.uint64(0xA24BAED4963EE407)


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's distinct shingles, in order, and where each text's begin. Fewer words
    than a shingle has are one shingle. ASCII capitals count as small letters."""
    data, bounds = byte_buffer(texts)
    words = find_words(LOWER[data], bounds, ~SPACE)
    hashes, text_of, counts = word_hashes(words), words.text_of(), words.counts
    owners, values = [], []
    for n in range(1, length + 1):
        at, h = run_hashes(hashes, words.first, n)
        some = slice(None) if n == length else counts[text_of[at]] == n
        owners.append(text_of[at][some])
        values.append(h[some])
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.argsort(owner, kind="stable")  # texts with few words come first, the rest is in order
    owner, value = owner[order], value[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        value[start:stop].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def set_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return mixed(_sums(mixed(values), first) + np.diff(first).astype(np.uint64))


def bands(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A set is in the band of its size, from a power of two to the next, and in the next one if a set of
    that band can be similar: places in ``sizes``, and bands. Sets too small for any other are in none."""
    band = np.frexp(sizes.astype(float))[1]
    both = np.flatnonzero((sizes > EQUAL) & (100 * sizes >= SIMILAR * (1 << band.astype(np.int64))))
    one = np.flatnonzero(sizes > EQUAL)
    return np.concatenate([one, both]), np.concatenate([band[one], band[both] + 1])


def signatures(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the place of the set each belongs to."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    owners, found, depth = [], [], 0
    weight = mixed(values)
    while len(values):
        part = values >> np.uint64(64 - depth) if depth else np.zeros(len(values), np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        size = np.diff(np.append(starts, len(values)))
        cut = size > UNCUT
        small = np.flatnonzero(size <= LARGEST)
        if len(small):
            of, n = owner[starts[small]], size[small]
            w, first_of = weight[np.repeat(size <= LARGEST, size)], np.cumsum(n) - n
            third = (w >> np.uint64(20)) % np.uint64(3)
            inside = [np.add.reduceat((third == k).astype(np.int64), first_of) for k in range(3)]
            sums = [np.add.reduceat(np.where(third == k, w, np.uint64(0)), first_of) for k in range(3)]
            total, few = sums[0] + sums[1] + sums[2], n <= EQUAL
            # All elements in one third: two others agree on nothing, so the part is cut instead.
            lumped = np.maximum(np.maximum(*inside[:2]), inside[2]) == n
            apart = ~few & ~lumped
            cut[small[~few & lumped]] = True
            owners += [of[few], *[of[apart]] * 3]
            found.append(mixed(total[few] + np.uint64(4 * depth + 3)))
            found += [mixed((total - sums[k])[apart] + np.uint64(4 * depth + k)) for k in range(3)]
        cut = np.repeat(cut, size)
        values, weight, owner, depth = values[cut], weight[cut], owner[cut], depth + 1
    return np.concatenate(found or [np.zeros(0, np.uint64)]), np.concatenate(owners or [np.zeros(0, np.int64)])


def _members(hashes: np.ndarray, band: np.ndarray) -> np.ndarray:
    """One value for a set within a band."""
    return mixed(hashes + band.astype(np.uint64) * _TAG).view(np.int64)


def _described(batch: pa.RecordBatch) -> pa.RecordBatch:
    values, first = shingle_sets(batch.column("text"))
    hashes, sizes = set_hashes(values, first), np.diff(first)
    at, band = bands(sizes)
    order = np.argsort(at, kind="stable")
    members = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(at[order], np.arange(len(sizes) + 1)).astype(np.int32)), pa.array(_members(hashes[at], band)[order])
    )
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"), pa.array(sizes), pa.array(hashes.view(np.int64)), members],
        ["doc_id", "text_hash", "n_shingles", "set", "members"],
    )


def _signed(batch: pa.RecordBatch) -> pa.RecordBatch:
    values, first = shingle_sets(batch.column("text"))
    found, owner = signatures(values, first)
    at, band = bands(np.diff(first))
    member = _members(set_hashes(values, first)[at], band)
    # A set's signatures once for each of its bands.
    order = np.argsort(at, kind="stable")
    starts = np.searchsorted(at[order], np.arange(len(first)))
    out = []
    for k in range(2):
        some = np.diff(starts)[owner] > k
        which = order[starts[owner[some]] + k]
        out.append((mixed(found[some] + band[which].astype(np.uint64) * _TAG).view(np.int64), member[which]))
    signature, member = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(signature), pa.array(member)], ["signature", "member"])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order: pairs of different neighbours with the same signature; and, with their
    ``signature``, the first and last row, whose neighbours are in other partitions."""
    last = None
    give = lambda s, a, b: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (s, a, b)], ["signature", "a", "b"])
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, member = (batch.column(i).to_numpy() for i in range(2))
        if last is None:
            yield give([signature[0]], [member[0]], [member[0]])
        else:
            signature, member = np.append(last[0], signature), np.append(last[1], member)
        near = np.flatnonzero((signature[1:] == signature[:-1]) & (member[1:] != member[:-1]))
        pairs = np.unique(np.stack([member[near], member[near + 1]]), axis=1)
        yield give([None] * pairs.shape[1], *pairs)
        last = signature[-1], member[-1]
    if last is not None:
        yield give([last[0]], [last[1]], [last[1]])


def _candidates(docs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest one that shares signatures with it directly or over others, of
    all members that are not such a smallest one."""
    signed = docs.select("text").mapInArrow(sliced(_signed), "signature long, member long")
    # Ranges over both columns: a signature that very many have is dealt to several tasks.
    ordered = signed.repartitionByRange("signature", "member").sortWithinPartitions("signature", "member")
    near = ordered.mapInArrow(_neighbours, "signature long, a long, b long").distinct().checkpoint()
    borders = near.where("signature IS NOT NULL").select("signature", "a")  # two for each partition
    tied = borders.join(borders.groupBy("signature").agg(F.min("a").alias("b")), "signature")
    return connected_components(near.where("signature IS NULL").select("a", "b").unionByName(tied.select("a", "b")))


def similar_sets(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each of several sets the smallest place of a set it is tied to by similar ones."""
    n, sizes = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    ordered, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    count = np.diff(np.append(starts, len(ordered)))
    common = np.zeros(n * n, np.float32)
    for k in range(2, RARE + 1):
        at = starts[count == k]
        for i in range(k):
            for j in range(i):
                common += np.bincount(owner[at + i] * n + owner[at + j], minlength=n * n).astype(np.float32) if len(at) else 0
    common = common.reshape(n, n)
    common += common.T
    frequent, columns = starts[count > RARE], count[count > RARE]
    for some in range(0, len(frequent), 4096):
        at, size = frequent[some : some + 4096], columns[some : some + 4096]
        has = np.zeros((n, len(at)), np.float32)
        column = np.repeat(np.arange(len(at)), size)
        has[owner[np.arange(len(column)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(at, size)], column] = 1
        common += has @ has.T
    close = 100 * common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(close, True)
    tied = np.arange(n)
    while True:
        least = np.where(close, tied[None, :], n).min(axis=1)
        if (least == tied).all():
            return tied
        tied = least


def _by_unit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in the order of ``unit``, as one table for each of its values."""
    waiting: list[pa.Table] = []
    for batch in batches:
        unit = batch.column("unit").to_numpy()
        cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1), len(unit)]
        for start, stop in zip(cuts, cuts[1:]):
            if start < stop:
                if waiting and waiting[0].column("unit")[0].as_py() != unit[start]:
                    yield pa.concat_tables(waiting)
                    waiting = []
                waiting.append(pa.Table.from_batches([batch.slice(start, stop - start)]))
    if waiting:
        yield pa.concat_tables(waiting)


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _by_unit(batches):
        sets, which = np.unique(table.column("set").to_numpy(), return_index=True)
        if len(sets) > 1:
            tied = similar_sets(*shingle_sets(table.column("text").take(pa.array(which)).combine_chunks()))
            linked = np.flatnonzero(tied != np.arange(len(tied)))
            yield pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(sets[tied[linked]])], ["a", "b"])


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between values of ``set`` that connect the same ones as all similar pairs would."""
    row = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    one = sets.where("size(members) > 0").groupBy("set").agg(F.min(F.struct(row.alias("r"), "members", "n_shingles")).alias("s"))
    members = one.select("set", "s.r.doc_id", "s.r.text_hash", "s.n_shingles", F.explode("s.members").alias("node"))
    members = members.join(_candidates(docs), "node", "left").withColumn("root", F.coalesce("root", "node"))
    size = F.ceil(F.sum("n_shingles") / BLOCK).cast("int")
    blocks = members.groupBy("root").agg(size.alias("blocks"), F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # Each block meets each other one of its group in one unit of work.
    placed = members.join(blocks, "root").select("set", "doc_id", "text_hash", "root", block.alias("block"), other)
    unit = F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))
    placed = placed.select("set", "doc_id", "text_hash", unit.alias("unit")).checkpoint()
    same = docs["doc_id"].eqNullSafe(placed["doc_id"]) & (F.xxhash64(docs["text"]) == placed["text_hash"])
    texts = docs.select("doc_id", "text").join(placed, same).select("unit", "set", "text")
    return texts.repartition("unit").sortWithinPartitions("unit").mapInArrow(_compared, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest ``doc_id`` that can be
    reached over documents with at least ``SIMILAR`` hundredths of their shingles in common.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A row gives one row, repeated
    rows included. Null texts and texts without words are linked with nothing. A null ``doc_id`` is
    never a component's id unless no other is there.
    """
    docs = docs.select("doc_id", "text")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, n_shingles long, set long, members array<long>"
    sets = texts.mapInArrow(sliced(_described), schema).checkpoint()
    some = sets.where("n_shingles > 0")
    least = some.groupBy("set").agg(F.min("doc_id").alias("least"))
    roots = connected_components(_links(docs, some)).select(F.col("node").alias("set"), "root")
    named = least.join(roots, "set", "left").select("set", "least", F.coalesce("root", "set").alias("root"))
    classes = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set", "component_id")
    found = some.join(classes, "set").select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone)
