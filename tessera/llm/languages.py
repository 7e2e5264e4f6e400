"""Language identification by cross-parsing: a text is cut into the longest phrases that occur in
sample text of a language, and the language in which they take the fewest bits wins: a phrase is a
place in the sample or a byte that the sample lacks, so it costs less where the sample is short.

The phrases of a sample are the paths of its suffix automaton. Texts are parsed in pieces of
``PIECE`` letters, all pieces of a slice and all languages side by side, one letter at a step.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import hashed_sample
from tessera.llm.texts import LOWER, byte_buffer, sliced

#: Letters of sample text for each language, from passages of at most PASSAGE characters of SAMPLE_TEXTS
#: of its labelled texts, and of as many short ones (up to SHORT characters) where those do not fill it.
#: The model is fitted on these only; its size does not depend on the corpus.
SAMPLE_LETTERS = 16_000
SAMPLE_TEXTS = 64
PASSAGE = 1_000
SHORT = 40
PIECE = 256
UNKNOWN = "und"

_GAP = 32
_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with small letters only (ASCII and Latin-1), any run of other ASCII characters
    being one gap, and where each text begins."""
    low = LOWER[data]
    if len(low):
        capital = np.concatenate([[False], low[:-1] == 0xC3]) & (low >= 0x80) & (low <= 0x9E) & (low != 0x97)
        low[capital] += 0x20
    gap = ~_IS_LETTER[low]
    low[gap] = _GAP
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    place = np.concatenate([[0], np.cumsum(keep)])
    return low[keep], place[bounds]


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every part of ``sample``."""
    steps: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for byte in sample:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            target = steps[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(byte) == target:
                    steps[at][byte] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return steps


class Languages:
    """The suffix automata of several languages in one table: ``table[state * width + letter]`` is
    the next state, or -1 where a phrase ends."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = sorted(samples)
        known = sorted({b for s in samples.values() for b in s})
        self.letter = np.full(256, len(known), np.int32)
        self.letter[known] = np.arange(len(known))
        self.width = len(known) + 1
        self.bits = np.array([math.log2(len(samples[name]) + 256) for name in self.names])
        tables, roots, offset = [], [], 0
        for name in self.names:
            steps = suffix_automaton(samples[name])
            table = np.full((len(steps), self.width), -1, np.int32)
            for state, out in enumerate(steps):
                for byte, to in out.items():
                    table[state, self.letter[byte]] = to + offset
            tables.append(table)
            roots.append(offset)
            offset += len(steps)
        self.roots = np.array(roots, np.int32)
        # The last state has no way on: a letter that the sample lacks is a phrase of its own.
        self.table = np.concatenate([*tables, np.full((1, self.width), -1, np.int32)]).ravel()

    def phrases(self, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How many phrases each text (row) needs in each language (column)."""
        pieces = -(-np.diff(bounds) // PIECE)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        first = np.concatenate([[0], np.cumsum(pieces)])
        start = bounds[:-1][owner] + (np.arange(len(owner)) - first[owner]) * PIECE
        size = np.minimum(bounds[1:][owner] - start, PIECE)
        order = np.argsort(-size, kind="stable")  # so that the pieces still being read come first
        start, size = start[order], size[order]
        live = np.searchsorted(-size, -np.arange(PIECE), side="left")
        coded = self.letter[text]
        out = np.zeros((len(pieces), len(self.names)), np.int64)
        for k, root in enumerate(self.roots):
            again = self.table[root * self.width : (root + 1) * self.width]
            again = np.where(again < 0, len(self.table) // self.width - 1, again)
            state, count = np.full(len(start), root, np.int32), np.ones(len(start), np.int32)
            for step in range(PIECE):
                n = live[step]
                if not n:
                    break
                letter = coded[start[:n] + step]
                to = self.table[state[:n] * self.width + letter]
                ended = to < 0
                count[:n] += ended
                state[:n] = np.where(ended, again[letter], to)
            out[:, k] = np.bincount(owner[order], count, len(pieces))
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how far ahead of the next one it is (0 to 1)."""
        data, bounds = byte_buffer(texts)
        names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.names:
            return names, score
        text, bounds = letters(data, bounds)
        need = self.phrases(text, bounds) * self.bits
        best = need.argmin(axis=1)
        if len(self.names) > 1:
            two = np.partition(need, 1, axis=1)
            score = (two[:, 1] - two[:, 0]) / np.maximum(two[:, 1], 1)
        has_letter = np.add.reduceat(np.append(text != _GAP, False).astype(np.int64), bounds[:-1]) > 0
        has_letter &= np.diff(bounds) > 0
        plain = np.diff(np.searchsorted(np.flatnonzero((text != _GAP) & (text < 128)), bounds)) > 0
        for i in np.flatnonzero(has_letter):
            if plain[i] or any(map(str.isalpha, texts[i].as_py())):
                names[i] = self.names[best[i]]
        return names, np.where([n == UNKNOWN for n in names], 0.0, score)


def fit(labelled: DataFrame) -> Languages:
    """Learn the languages of ``labelled`` (``text``, ``lang``) from a bounded sample of each, with
    passages from anywhere in its texts. Rows without language or letters are left out."""
    text = F.col("text")
    known = labelled.select("lang", F.regexp_replace("text", r"[\x00-@\[-`{-\x7f]+", " ").alias("text")).where("lang IS NOT NULL AND trim(text) != ''")
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    passages = known.select("lang", (F.length(text) <= SHORT).alias("short"), F.substring(text, start, F.lit(PASSAGE)).alias("text"))
    rows = hashed_sample(passages, SAMPLE_TEXTS, "text", "lang", "short").collect()
    samples: dict[str, bytes] = {}
    for lang in {r.lang for r in rows}:
        texts = [r.text for r in sorted((r for r in rows if r.lang == lang), key=lambda r: (r.short, r.h))]
        flat, _ = letters(*byte_buffer(pa.array(texts, pa.large_string())))
        samples[lang] = flat[:SAMPLE_LETTERS].tobytes()
    return Languages(samples)


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs`` (``doc_id``, ``text``;
    other columns are ignored), repeated rows included. A text that is null or has no letter is
    ``und`` with score 0; of languages that need equally few bits the first by name wins."""
    model = docs.sparkSession.sparkContext.broadcast(languages)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score = model.value.predict(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(score, pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )

    return docs.select("doc_id", "text").mapInArrow(sliced(work), "doc_id long, lang_pred string, score double")
