"""A quality classifier: boosted trees over statistics of a document's text.

Only the labelled sample that the trees are fitted on comes to Spark's driver, as numbers; scoring
runs where the documents are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import boosting
from tessera.llm.columns import hashed_sample
from tessera.llm.texts import SPACE, byte_buffer, count_bytes, find_words, repeated_runs, sliced, word_hashes

#: Labelled rows that the trees are fitted on at most.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.7


def _among(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


#: Each is a feature: how often such characters occur for each character of the text.
CHARACTERS = {
    "capitals": _among(bytes(range(65, 91))),
    "digits": _among(b"0123456789"),
    "exclamations": _among(b"!?"),
    "stops": _among(b".,;:"),
    "symbols": _among(b"#*$%&<>@=~^_\\/+"),
    "bars": _among(b"|"),
    "brackets": _among(b"()[]{}\"'"),
    "spaces": _among(b" \t\r"),
    "lines": _among(b"\n"),
    "beyond_ascii": np.arange(256) >= 128,
}
FEATURES = ("n_words", "word_length", "distinct_words", "same_as_previous", "repeated_words", *CHARACTERS)


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all zero for a null or empty one."""
    data, bounds = byte_buffer(texts)
    words = find_words(data, bounds, ~SPACE)
    hashes, text_of = word_hashes(words), words.text_of()
    n, size = np.maximum(words.counts, 1), np.maximum(np.diff(bounds), 1)
    order = np.lexsort((hashes, text_of))
    ordered, owner = hashes[order], text_of[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    columns = [
        words.counts,
        words.per_text(words.ends - words.starts) / n,
        np.bincount(owner[new], minlength=len(n)) / n,
        words.per_text(same) / n,
        words.per_text(repeated_runs(words, hashes, 5)) / n,
        *(count_bytes(data, bounds, which) / size for which in CHARACTERS.values()),
    ]
    return np.stack(columns, axis=1).astype(np.float64)


def fit(docs: DataFrame, labels: DataFrame) -> boosting.Trees:
    """Learn from documents with a label: ``docs`` has ``doc_id`` and ``text``, ``labels`` has
    ``doc_id`` and ``quality`` (1: good, 0: bad). Rows without id or label are left out."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    sample = hashed_sample(known, SAMPLE_ROWS, "doc_id").select("doc_id", "quality")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = features(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("quality").cast(pa.int32()), pa.array(list(rows), pa.list_(pa.float64()))], ["quality", "x"]
        )

    # The sample has at most SAMPLE_ROWS rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality")
    rows = rows.mapInArrow(sliced(measure), "quality int, x array<double>").collect()
    rows.sort(key=lambda r: (r.quality, r.x))
    x = np.array([r.x for r in rows]).reshape(-1, len(FEATURES))
    return boosting.fit(x, np.array([r.quality for r in rows], np.float64))


def score(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """``doc_id`` and ``score``, the chance that its text is good, for every row of ``docs``,
    repeated rows and null or empty texts included; other columns are ignored."""
    trees = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        chance = trees.value.predict(features(batch.column("text")))
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(chance)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(sliced(work), "doc_id long, score double")


def keep_good(docs: DataFrame, model: boosting.Trees, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns. A model that
    saw no labels, or those of one class only, can't tell texts apart: then all rows stay."""
    if not len(model.feature):
        return docs
    trees, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(trees.value.predict(features(batch.column(column))) >= threshold))

    return docs.mapInArrow(sliced(work, column), docs.schema)
