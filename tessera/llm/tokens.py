"""Token counts of documents under a byte-level BPE tokenizer.

Such a tokenizer first cuts a text into pre-tokens and never merges across them, so a text's count
is a sum over its pre-tokens; those between two stretches of white space are taken as one here.
The pieces of each distinct pre-token of the corpus are counted once. Those counts are joined with
how often each document holds the pre-token, and summed; token ids of a text are never built up.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import ID_BYTES, WITH_SPACE, WordEncoder
from tessera.llm.texts import byte_buffer, sliced
from tessera.session import run_folder

#: Unicode's white space; Python's own class has four separators more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A byte-level tokenizer gives a space to the word after it, and cuts other white space before the last.
_PRE_TOKENS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall

#: A pre-token is common if it makes up this share of all. So there are two million of them at most,
#: some hundred thousand in prose, however large the corpus is: every task gets their counts. The
#: others are joined by a shuffle, where none of them can be a hot key.
COMMON = 1 / 2_000_000
#: Distinct pre-tokens that a task holds before it passes their frequencies on.
HELD = 500_000


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _special_tokens(definition: str) -> str:
    """A pattern for the strings that are one token wherever they stand; no pre-token reaches across them."""
    strings = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
    return "|".join(map(re.escape, strings)) or r"(?!)"


def _frequencies(special: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, total = re.compile(special).split, Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "times"])

        for batch in batches:
            for text in batch.column("text"):
                for part in split(text.as_py() or ""):
                    total.update(_PRE_TOKENS(part))
                if len(total) > HELD:
                    yield passed_on()
                    total.clear()
        yield passed_on()

    return work


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition, WITH_SPACE)


def _distinct_words(texts: DataFrame, definition: str, special: str) -> DataFrame:
    """Every pre-token of the corpus (``word``), its frequency (``times``) and its number of ``pieces``."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _encoder(shared.value).ids
        for batch in batches:
            pieces = [len(ids(word)) // ID_BYTES for word in batch.column("word").to_pylist()]
            yield batch.append_column("pieces", pa.array(pieces, pa.int64()))

    found = texts.select("text").mapInArrow(_frequencies(special), "word string, times long")
    distinct = found.groupBy("word").agg(F.sum("times").alias("times"))
    return distinct.mapInArrow(count, "word string, times long, pieces long")


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs`` (an integer ``doc_id``,
    ``text``; other columns are ignored), repeated rows included. ``path`` is a byte-level
    tokenizer's file; it is read here and sent to the tasks. A null text counts as empty.

    The distinct pre-tokens and what each document holds of rare ones are written to the shared folder."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "token_counts")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    special, texts = _special_tokens(definition), docs.select("doc_id", "text")
    _distinct_words(texts, definition, special).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    least = (words.agg(F.sum("times")).first()[0] or 0) * COMMON
    table = words.where(F.col("times") >= least).select("word", "pieces").toArrow()
    common = spark.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in table.columns), strict=True)))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        split, known = re.compile(special).split, common.value
        _, bounds = byte_buffer(batch.column("text"))
        totals, owner, rare, times = [], [], [], []
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
            parts = split(text or "")
            total = len(parts) - 1
            frequency = Counter(_PRE_TOKENS(parts[0]))
            for part in parts[1:]:
                frequency.update(_PRE_TOKENS(part))
            for word, n in frequency.items():
                pieces = known.get(word)
                if pieces is None:
                    owner.append(row)
                    rare.append(word)
                    times.append(n)
                else:
                    total += n * pieces
            totals.append(total)
        of_texts = [batch.column("row"), batch.column("doc_id").cast(pa.int64()), pa.array(bounds[1:] - bounds[:-1]), pa.array(totals, pa.int64())]
        of_words = [pa.array(owner, pa.int64()), *(pa.nulls(len(rare), pa.int64()) for _ in range(2)), pa.array(times, pa.int64())]
        columns = [pa.concat_arrays(c) for c in zip(of_texts, of_words, strict=True)]
        word = pa.concat_arrays([pa.nulls(len(totals), pa.string()), pa.array(rare, pa.string())])
        return pa.RecordBatch.from_arrays([*columns, word], ["row", "doc_id", "n_bytes", "n", "word"])

    # A row for each text with what its common pre-tokens come to, and one for each rare pre-token in it.
    counted = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        sliced(work), "row long, doc_id long, n_bytes long, n long, word string"
    )
    counted.write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    rare = counted.where("word IS NOT NULL").join(words.where(F.col("times") < least).select("word", "pieces"), "word")
    rare = rare.select("row", "doc_id", "n_bytes", (F.col("n") * F.col("pieces")).alias("n"))
    both = counted.where("word IS NULL").drop("word").unionByName(rare)
    sums = both.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
    return sums.drop("row")
