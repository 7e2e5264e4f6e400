"""Packing tokenized documents into training sequences of one length.

Documents are packed online, task by task, by the sum-of-squares rule: a document goes to the fill
level where it leaves the smallest sum of squared counts of partly filled sequences over all
levels. What fills a whole sequence is cut off first. Partly filled sequences are few: when there
are too many, and at the end of a task, the emptiest are cut up to fill the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.llm.bpe import ID_BYTES, REMEMBERED, WITHOUT_SPACE, WordEncoder, packed
from tessera.llm.texts import byte_buffer, count_bytes, sliced

SEQUENCE = 4096
END = 2
#: Partly filled sequences held open by a task.
MAX_OPEN = 512

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)

_BYTES = np.arange(256)
#: Bytes that send a text to the tokenizer as a whole: separators that Python takes for white space,
#: letters beyond U+017F, which Unicode normalization may change, and the lead byte of the dotted
#: capital I, whose small form is two characters.
_UNUSUAL = ((_BYTES >= 0x1C) & (_BYTES <= 0x1F)) | (_BYTES == 0xC4) | (_BYTES >= 0xC6)


class Encoder:
    """Token ids of texts, packed as little-endian 32-bit integers, for a tokenizer that works on
    small letters and merges nothing across white space. The ids of what stands between white space
    are looked up once and then remembered."""

    def __init__(self, definition: str):
        self.words = WordEncoder(definition, WITHOUT_SPACE)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text; none for a null."""
        unusual = count_bytes(*byte_buffer(column), _UNUSUAL) > 0
        if len(self.known) > REMEMBERED // 2:
            self.known, self.earlier = {}, self.known
        known, earlier, look, out = self.known, self.earlier, self.known.__getitem__, []
        for text, whole in zip(column.to_pylist(), unusual.tolist(), strict=True):
            text = text or ""
            if whole or any(s in text for s in self.words.special):
                out.append(packed(self.words.tokenizer.encode(text, add_special_tokens=False).ids))
                continue
            words = text.lower().split()
            for word in set(words).difference(known):
                known[word] = earlier.get(word) or self.words.ids(word)
            out.append(b"".join(map(look, words)))
        return out


@cache
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


class Packer:
    """Places documents into sequences of ``size`` tokens. Finished pieces are
    ``(doc, start, ids, doc_tokens, sequence, offset)``."""

    def __init__(self, size: int = SEQUENCE, max_open: int = MAX_OPEN, first: int = 0):
        self.size, self.max_open, self.next = size, max_open, first
        self.count = np.zeros(size + 1, np.int64)  # partly filled sequences by fill level
        self.levels: dict[int, list[list[tuple]]] = defaultdict(list)
        self.done: list[tuple] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self._finish([(doc, start, ids[start * ID_BYTES : (start + self.size) * ID_BYTES], total)])
        if total > whole:
            self._place((doc, whole, ids[whole * ID_BYTES :], total))
            if self.count.sum() > self.max_open:
                self.settle()

    def _place(self, piece: tuple) -> None:
        n = len(piece[2]) // ID_BYTES
        # Moving a sequence from level f to f + n changes the sum of squares by twice
        # count[f + n] - count[f] + 1; empty and full sequences are not counted.
        before, after = self.count[: self.size - n + 1], self.count[n:].astype(float)
        after[-1] = -0.5
        change = np.where(before > 0, after - before + 1, np.inf)
        change[0] = after[0] + 0.5
        level = len(change) - 1 - int(change[::-1].argmin())  # of equal ones the fullest
        sequence = self.levels[level].pop() if level else []
        self.count[level] -= level > 0
        self._keep([*sequence, piece], level + n)

    def _keep(self, sequence: list[tuple], fill: int) -> None:
        if fill == self.size:
            self._finish(sequence)
        else:
            self.levels[fill].append(sequence)
            self.count[fill] += 1

    def _finish(self, sequence: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in sequence:
            self.done.append((doc, start, ids, total, self.next, offset))
            offset += len(ids) // ID_BYTES
        self.next += 1

    def settle(self) -> None:
        """Cut up the emptiest sequences to fill the others; one at most stays partly filled."""
        waiting = [(fill, s) for fill in sorted(self.levels, reverse=True) for s in self.levels[fill]]
        self.levels.clear()
        self.count[:] = 0
        spare: list[tuple] = []
        low = len(waiting)
        for at, (fill, sequence) in enumerate(waiting):
            if at >= low:
                break
            while fill < self.size:
                if not spare:
                    low -= 1
                    if low <= at:
                        break
                    spare = waiting[low][1]
                doc, start, ids, total = spare.pop()
                cut = max(0, len(ids) - (self.size - fill) * ID_BYTES)
                if cut:
                    spare.append((doc, start, ids[:cut], total))
                sequence = [*sequence, (doc, start + cut // ID_BYTES, ids[cut:], total)]
                fill += (len(ids) - cut) // ID_BYTES
            self._keep(sequence, fill)
        if spare:
            self._keep(spare, sum(len(p[2]) for p in spare) // ID_BYTES)

    def close(self) -> None:
        self.settle()
        for sequences in self.levels.values():
            for sequence in sequences:
                self._finish(sequence)
        self.levels.clear()

    def take(self, with_ids: bool) -> pa.RecordBatch:
        done, self.done = self.done, []
        doc, start, ids, total, sequence, offset = zip(*done, strict=True) if done else ((),) * 6
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        numbers = [doc, start, [len(i) // ID_BYTES for i in ids], list(map(crc32, ids)), total, sequence, offset]
        arrays = [pa.array(v, pa.int64()) for v in numbers]
        return pa.RecordBatch.from_arrays(
            [*arrays, pa.array(ids if with_ids else [None] * len(ids), pa.binary())], names
        )


def pack(docs: DataFrame, path: str, size: int = SEQUENCE, end: int = END, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents, each with its place: ``sequence_id``, and its ``offset`` there.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, repeated rows are packed
    again. Each document's ids are followed by ``end``, so a null or empty text is one token. The
    pieces of a document cover its ids once; ``ids`` holds them as little-endian 32-bit integers
    (null without ``with_ids``). Every task fills sequences of its own, whose ids start with the
    task's number, and leaves one partly filled at most.
    """
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, first=TaskContext.get().partitionId() << 40)
        encoder = _encoder(definition.value)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = encoder.encode(batch.column("text"))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                packer.add(doc, ids + last)
            return packer.take(with_ids)

        yield from sliced(work)(batches)
        packer.close()
        yield packer.take(with_ids)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
