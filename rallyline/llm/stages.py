"""Pipeline stages that turn a raw corpus into training tokens.

Each stage takes a session, the previous stage's documents and the data directory, from which it may
read labels and benchmarks. Filters preserve the input columns, regardless of their names. See each
operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size, struct

from rallyline.llm import bpe, queries
from rallyline.llm.decontamination import Decontaminator
from rallyline.llm.frames import text_or_empty
from rallyline.llm.near_duplicates import NearDuplicateDetector


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and very short texts."""
    model = queries.train_quality_model(
        docs, queries.read_table(spark, data_dir, "labels")
    )
    return _filter_by_verdict(docs, model.judge, "kept")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no labels, all documents are kept.

    The model trains on labelled documents in ``data_dir``, including those earlier stages dropped.
    """
    corpus, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _filter_by_verdict(
        docs, queries.train_toxicity_model(corpus, labels).classify, "predicted = 0"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per cluster of exact and near duplicates."""
    return NearDuplicateDetector().keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    decontaminator = Decontaminator(queries.read_table(spark, data_dir, "benchmark"))
    return _filter_by_verdict(docs, decontaminator.flag, "NOT contaminated")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and whether decoding restores its text."""
    vocabulary = queries.load_multilingual_vocabulary()
    texts = docs.select(
        "doc_id", "text", sha2(text_or_empty("text"), 256).alias("digest")
    )
    return bpe.encode(texts, vocabulary, and_decode=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("digest")).alias("round_trips"),
    )


def _filter_by_verdict(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter on the classifier's output, nesting input rows in a struct to avoid name collisions."""
    classified = classify(docs.select("doc_id", "text", struct("*").alias("original")))
    return classified.filter(condition).select("original.*")
