"""From raw documents to packed training sequences.

``STAGES`` are applied one after another. A stage takes the session, the documents that the one
before kept, and the folder of the input tables; its result is written and read again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import benchmarks, packing, pii, quality, simhash, tokens
from tessera.session import run_folder
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from those with a label."""
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, data_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that are mostly such passages."""
    return _sized(benchmarks.remove_passages(docs, read_table(spark, data_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return _sized(pii.redact(docs, pii.fit(docs)))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces placed into sequences of one length."""
    return packing.pack(docs, tokens.tokenizer_path("word_bpe_49k.json"))


def _sized(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; the results of the stages are kept in a new
    folder under the session's shared checkpoint folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
