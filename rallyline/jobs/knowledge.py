"""Build and refresh the document collection used for context retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    format_string,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rallyline.functions.text import has_words
from rallyline.models.embedding import Embedder
from rallyline.operators.players import player_records
from rallyline.operators.retrieval import with_embedding
from rallyline.operators.rows import first_per_group
from rallyline.schemas import KNOWLEDGE_ARTICLES, KNOWLEDGE_DOCS
from rallyline.sources.batch_tables import UpsertTable
from rallyline.sources.folders import materialise

COLLECTION_COLUMNS = KNOWLEDGE_ARTICLES.columns | KNOWLEDGE_DOCS.columns


def open_collection(spark: SparkSession, path: str) -> UpsertTable:
    """Open the collection table, which has one row per ``doc_id`` with its text and embedding."""
    return UpsertTable(spark, path, COLLECTION_COLUMNS, ["doc_id"])


def get_latest_articles(articles: DataFrame) -> DataFrame:
    """Return each article's latest non-blank revision, breaking ties by descending ``doc_text``."""
    latest_first = [desc_nulls_last("revised_at"), desc("doc_text")]
    return first_per_group(
        articles.filter(has_words("doc_text")), ["doc_id"], latest_first
    )


def build(collection: UpsertTable, articles: DataFrame, embedder: Embedder) -> None:
    """Overwrite the collection with the latest articles, embedded without chunking."""
    collection.replace(
        with_embedding(get_latest_articles(articles), "doc_text", embedder)
    )


def overwrite_collection(collection: UpsertTable, documents: DataFrame) -> None:
    """Overwrite the collection with documents that have precomputed embeddings."""
    collection.replace(documents.withColumn("revised_at", lit(None)))


def upsert_articles(collection: UpsertTable, articles: DataFrame) -> DataFrame:
    """Upsert new and revised articles with null embeddings, leaving other documents unchanged.

    Returns:
        The updated collection, with each document's ``action``: ``inserted``, ``updated``,
        ``unchanged`` if its source article has the same text, or ``kept`` if it has no article.
    """
    existing_docs = collection.read().select(
        "doc_id", struct("doc_text").alias("stored")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored.doc_text") == col("doc_text"), "unchanged")
        .otherwise("updated")
    )
    latest_articles = (
        get_latest_articles(articles)
        .join(existing_docs, "doc_id", "left")
        .withColumn("action", action)
    )
    changed_articles = latest_articles.filter(col("action") != "unchanged")
    collection.upsert(changed_articles.withColumn("embedding", lit(None)))
    actions = latest_articles.select("doc_id", "action")
    return collection.read().join(actions, "doc_id", "left").fillna({"action": "kept"})


def embed_pending(collection: UpsertTable, embedder: Embedder) -> None:
    """Compute the embeddings that ``upsert_articles`` left null."""
    pending_docs = collection.read().filter(
        col("embedding").isNull() & col("doc_text").isNotNull()
    )
    collection.upsert(with_embedding(pending_docs, "doc_text", embedder))


def upsert_player_records(
    collection: UpsertTable, events: DataFrame, embedder: Embedder
) -> DataFrame:
    """Upsert one document of serve records per player, so every player has retrieval context.

    ``doc_id`` is a negative 63-bit hash of the player name, so reruns replace the same document.

    Returns:
        The player records joined with their stored document text and embeddings.
    """
    doc_id = -1 - shiftrightunsigned(xxhash64("player"), 1)
    records = materialise(
        player_records(events).withColumn("doc_id", doc_id), "player-records"
    )
    ace_counts_text = format_string(
        "%s has a serve record of %d aces in %d matches, and at best %d in one.",
        *("player", "aces", "matches", "best_match_aces"),
    )
    fastest_ace_text = format_string(
        "The fastest ace in the history of %s reached %s km/h, in the %s.",
        *("player", "fastest_ace", "fastest_ace_tournament"),
    )
    doc_text = concat_ws(
        " ", ace_counts_text, when(col("fastest_ace").isNotNull(), fastest_ace_text)
    )
    documents = records.select(
        "doc_id", lit(None).alias("revised_at"), doc_text.alias("doc_text")
    )
    collection.upsert(with_embedding(documents, "doc_text", embedder))
    records_with_docs = records.join(collection.read(), "doc_id")
    return records_with_docs.select(*records.columns, "doc_text", "embedding")
