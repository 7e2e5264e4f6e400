"""The corpus operators applied to the tables of a folder: ``documents``, ``labels``, ``benchmark``
and ``pages``. Each job reads whole tables and returns one row for each document, page or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, benchmarks, languages, licenses, packing, pii, quality, repetition, setjoin, simhash, tokens, url_filter
from tessera.session import run_folder
from tessera.sources.tables import read_table

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
MAX_TOKENS = 512


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names, and where."""
    return licenses.license_summary(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those with a language tag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    found = languages.identify(docs, languages.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How repetitive each document is, and whether it is kept."""
    return repetition.repetition(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its address and those it is known under."""
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = _fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT
    scored = quality.score(docs, quality.fit(docs, labels.where(~held_out)))
    good = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", good.alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of each document under a byte-level tokenizer."""
    counts = tokens.token_counts(read_table(spark, data_dir, "documents"), tokens.tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, tokens.tokenizer_path("word_bpe_49k.json"), with_ids=False).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are in benchmark passages, and of which items."""
    found = benchmarks.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.last - s.first + 1)
    items = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data, and of which kinds."""
    docs = read_table(spark, data_dir, "documents")
    found, base = pii.find_personal_data(docs, pii.fit(docs)), F.filter("found", lambda s: s["base"])
    count = lambda rank: F.size(F.filter("found", lambda s: s["base"] & (s["rank"] == rank))).cast("long")
    return found.select(
        "doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(pii.BASE_KINDS)),
        F.sha2(pii.span_list(base), 256).alias("base_sha256"), pii.span_list(F.col("found")).alias("spans"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual its matches are."""
    paths = map(tokens.tokenizer_path, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align(read_table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = run_folder(spark, "token_alignment")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    counted = stored.drop("pairs", "times").join(alignment.link_counts(stored), "row", "left").fillna(0, ["n_best", "count_sum"])
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that each document shares most of its word shingles with."""
    return setjoin.similar_documents(read_table(spark, data_dir, "documents"))
