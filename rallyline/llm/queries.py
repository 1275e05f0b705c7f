"""Queries that run each corpus operator on a data directory and return one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from rallyline.llm import bpe
from rallyline.llm.decontamination import Decontaminator
from rallyline.llm.frames import attach
from rallyline.llm.language import LanguageModel
from rallyline.llm.near_duplicates import NearDuplicateDetector
from rallyline.llm.quality import QualityModel
from rallyline.llm.sharding import assign_shards
from rallyline.llm.style_tree import StyleTree
from rallyline.llm.token_files import TokenFiles
from rallyline.llm.token_ids import Encoder
from rallyline.llm.toxicity import ToxicityModel, sample_labelled_documents
from rallyline.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from rallyline.sources.folders import Workspace

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SHARDS = 40
END_ID = 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _evaluation_fold(3) == 1
    model = LanguageModel.fit(documents.filter(~is_held_out))
    return model.identify(documents).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, and_decode=True
    )
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by its matching rule, falling back to its path template."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's closest match."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    flagged = decontaminator.flag(read_table(spark, data_dir, "documents"))
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of roughly equal byte size.

    ``law`` is the balancing metric. ``grown_shard`` is null: adding a shard moves every boundary.
    """
    documents = read_table(spark, data_dir, "documents")
    with_crc = documents.withColumn("text_crc32", crc32(coalesce("text", lit(""))))
    shard_exprs = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return assign_shards(with_crc, SHARDS).selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest document id."""
    clustered = NearDuplicateDetector().classify(
        read_table(spark, data_dir, "documents")
    )
    return clustered.select("doc_id", "class_id")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = StyleTree().extract(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as a token stream and read back their offsets, lengths and checksums."""
    files = TokenFiles(spark, Workspace(spark, "tokens").root)
    encoder = Encoder.read(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))
    files.write(read_table(spark, data_dir, "documents"), encoder, END_ID)
    return files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` fifth from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _evaluation_fold(5) == 0
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.classify(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules and likelihood-ratio check."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return model.judge(documents.select("doc_id", "text")).drop("text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a likelihood-ratio model of documents labelled high quality against the full corpus."""
    trusted = labels.filter("quality = 1").selectExpr(
        "doc_id AS key", "true AS trusted"
    )
    doc_id = col("doc_id")
    texts = documents.select("doc_id", "text")
    training_df = attach(texts, doc_id, trusted.distinct(), doc_id, trusted.count())
    return QualityModel.fit(training_df, col("trusted"))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier on a sample of the labelled documents."""
    return ToxicityModel.fit(sample_labelled_documents(documents, labels))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE ranks. The directory defaults to $TOKENIZER_DIR."""
    return bpe.Vocabulary.read(
        _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _evaluation_fold(num_folds: int) -> Column:
    """A document's fold for evaluation; null, and so never learned from, if it has no id."""
    return crc32(col("doc_id").cast("string")) % num_folds
