"""Texts of an Arrow column as flat arrays: where the words are, and hashes of words and of runs
of words. All texts of a slice share one byte buffer, so the work per word is vectorized."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20  # texts worked on at a time; a longer single text is a slice of its own
LONG_WORD = 256  # bytes from which a word is hashed on its own

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Digits, lower-case letters and every character beyond ASCII; the bytes of the latter are 128 and up.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def sliced(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str | int = "text", most: int = SLICE_BYTES) -> Callable:
    """A function for ``mapInArrow`` that hands ``work`` slices with some ``most`` bytes of text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(size.astype(np.int64)) // most
            cuts = np.flatnonzero(np.diff(group)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                yield work(batch.slice(start, stop - start))

    return run


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins (one entry more
    than there are texts). A null counts as an empty text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    flat = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = flat.buffers()
    bounds = np.frombuffer(offsets, np.int64)[flat.offset : flat.offset + len(flat) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of several texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the
    words ``first[t]`` up to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per word, by text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]


def find_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``is_word`` holds, never across two texts."""
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    size = words.ends - words.starts
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    h = mixed(size.astype(np.uint64) ^ mixed(eight[words.starts] & _MASKS[np.minimum(size, 8)]))
    at, more = 8, np.flatnonzero((size > 8) & (size <= LONG_WORD))
    while len(more):
        h[more] = mixed(h[more] * _STEP ^ (eight[words.starts[more] + at] & _MASKS[np.minimum(size[more] - at, 8)]))
        at += 8
        more = more[size[more] > at]
    for i in np.flatnonzero(size > LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(words.data[words.starts[i] : words.ends[i]].tobytes())
    return h


def run_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of ``length`` words within one text: the index of its first word, and a
    64-bit hash of the run."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(length):
        h = h * _STEP + hashes[k : k + n]
    whole = np.ones(n, bool)
    crossing = (first[1:-1, None] - np.arange(1, length)[None, :]).ravel()
    whole[crossing[(crossing >= 0) & (crossing < n)]] = False
    at = np.flatnonzero(whole)
    return at, mixed(h[at])


def covered(n_words: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Which words lie in any of the runs that begin at ``starts``."""
    change = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + length, minlength=n_words + 1)
    return np.cumsum(change)[:n_words] > 0


def repeated_runs(words: Words, hashes: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a run of ``length`` words that its text has twice or more."""
    at, h = run_hashes(hashes, words.first, length)
    keys = mixed(h + words.text_of()[at].astype(np.uint64) * _MIX) if len(at) else h
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(hashes), bool)
    found = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    return covered(len(hashes), at[found], length)


def count_bytes(data: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Per text, how many of its bytes are among ``which`` (a flag for each byte value)."""
    return np.diff(np.searchsorted(np.flatnonzero(which[data]), bounds))
