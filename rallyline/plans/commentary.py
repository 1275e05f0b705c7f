"""Queries for the knowledge base, vector search and retrieval-augmented commentary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rallyline.jobs import commentary as commentary_jobs
from rallyline.jobs import knowledge
from rallyline.models.embedding import HashingEmbedder
from rallyline.models.vector_index import VectorIndex
from rallyline.operators import commentary, commentary_audit, highlights, retrieval
from rallyline.operators.neighbours import explode_ranked_hits
from rallyline.plans import AS_OF
from rallyline.plans.inputs import build_offline_commentator
from rallyline.schemas import (
    AI_COMMENTARY,
    KNOWLEDGE_ARTICLES,
    KNOWLEDGE_DOCS,
    RETRIEVAL_REQUESTS,
    TENNIS_EVENTS,
)
from rallyline.sources.batch_tables import BatchLog
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import read_table


def build_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document collection from the latest text of each article and its embedding."""
    collection = knowledge.open_collection(spark, Workspace(spark, "collection").root)
    knowledge.build(
        collection, read_table(spark, data_dir, KNOWLEDGE_ARTICLES), HashingEmbedder()
    )
    return collection.read()


def refresh_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending articles into a copy of the collection and flag those that need embedding."""
    collection = knowledge.open_collection(spark, Workspace(spark, "collection").root)
    knowledge.overwrite_collection(
        collection, read_table(spark, data_dir, KNOWLEDGE_DOCS)
    )
    merged = knowledge.upsert_articles(
        collection, read_table(spark, data_dir, KNOWLEDGE_ARTICLES)
    )
    is_changed = col("action").isin("inserted", "updated")
    return merged.select(
        "doc_id", "doc_text", "action", is_changed.alias("needs_embedding")
    )


def seed_player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-player record documents into a copy of the collection and return them."""
    collection = knowledge.open_collection(spark, Workspace(spark, "collection").root)
    embedder = HashingEmbedder()
    documents = read_table(spark, data_dir, KNOWLEDGE_DOCS)
    # Re-embed existing documents: vectors are comparable only if they come from the same model.
    knowledge.overwrite_collection(
        collection, retrieval.with_embedding(documents, "doc_text", embedder)
    )
    events = read_table(spark, data_dir, TENNIS_EVENTS)
    return knowledge.upsert_player_records(collection, events, embedder)


def similarity_join(
    spark: SparkSession, data_dir: str, k: int = retrieval.NUM_CONTEXT_DOCUMENTS
) -> DataFrame:
    """Return the exact ``k`` nearest documents for each query embedding."""
    requests = read_table(spark, data_dir, RETRIEVAL_REQUESTS)
    search_results = retrieval.search_by_vector(
        requests, read_table(spark, data_dir, KNOWLEDGE_DOCS), k
    )
    return explode_ranked_hits(search_results, "query_id")


def approx_similarity_join(
    spark: SparkSession, data_dir: str, k: int = retrieval.NUM_CONTEXT_DOCUMENTS
) -> DataFrame:
    """Return approximate nearest documents for each query embedding, using a persisted index."""
    queries = retrieval.prepare_queries(read_table(spark, data_dir, RETRIEVAL_REQUESTS))
    return explode_ranked_hits(
        _build_index(spark, data_dir).search().with_hits(queries, k), "query_id"
    )


def index_recall(
    spark: SparkSession, data_dir: str, k: int = retrieval.NUM_CONTEXT_DOCUMENTS
) -> DataFrame:
    """Measure the index's overall recall against exact search, by number of cells probed."""
    queries = retrieval.prepare_queries(read_table(spark, data_dir, RETRIEVAL_REQUESTS))
    return _build_index(spark, data_dir).recall(queries, k)


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the documents retrieved for each request into a prompt context."""
    documents = read_table(spark, data_dir, KNOWLEDGE_DOCS)
    requests = read_table(spark, data_dir, RETRIEVAL_REQUESTS)
    search_results = retrieval.search_by_vector(requests, documents)
    return retrieval.with_context(search_results, documents).select(
        "query_id", "context", "docs_used"
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commentary prompt for each retrieval request whose event is in the event log."""
    prompts = commentary.build_request_prompts(
        read_table(spark, data_dir, RETRIEVAL_REQUESTS),
        read_table(spark, data_dir, TENNIS_EVENTS),
        read_table(spark, data_dir, KNOWLEDGE_DOCS),
    )
    return prompts.select(
        "query_id", "event_id", "player", "context", "system_prompt", "user_prompt"
    )


def retrieve_event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve context documents for each notable ace using a text query."""
    aces = highlights.notable_aces(read_table(spark, data_dir, TENNIS_EVENTS))
    search_results = build_offline_commentator(spark, data_dir).with_hits(aces)
    hits = explode_ranked_hits(search_results, "event_id", "query_text")
    return hits.select("event_id", "hit_rank", "query_text", "doc_id", "distance")


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who need articles: their notable aces retrieve no document mentioning them."""
    aces = highlights.notable_aces(read_table(spark, data_dir, TENNIS_EVENTS))
    return commentary_audit.knowledge_gaps(
        build_offline_commentator(spark, data_dir).with_context(aces)
    )


def generate_commentary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one grounded commentary line per notable ace, with the model's latency."""
    aces = highlights.notable_aces(read_table(spark, data_dir, TENNIS_EVENTS))
    lines = build_offline_commentator(spark, data_dir).with_lines(aces)
    return lines.select(*commentary.LINE_COLUMNS, "ace_count", "speed_kmh").drop(
        "created_at"
    )


def commentary_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill missing commentary for notable aces into a copy of the commentary table."""
    table = BatchLog(spark, Workspace(spark, "commentary").root, AI_COMMENTARY.columns)
    table.append(read_table(spark, data_dir, AI_COMMENTARY))
    events = read_table(spark, data_dir, TENNIS_EVENTS)
    backfilled = commentary_jobs.backfill(
        table, events, build_offline_commentator(spark, data_dir), as_of
    )
    retrieval_columns = ("event_id", "player", "query_text", "rag_docs_used")
    return backfilled.select(
        *retrieval_columns, "created_at", "commentary_text", "model_name", "latency_ms"
    )


def commentary_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue a notification for each stored commentary line and return the outbox contents."""
    outbox = commentary_jobs.open_outbox(spark, Workspace(spark, "outbox").root)
    lines = read_table(spark, data_dir, AI_COMMENTARY)
    commentary_jobs.enqueue_announcements(
        outbox, lines, read_table(spark, data_dir, TENNIS_EVENTS)
    )
    return outbox.read().select(
        "event_id", "created_at", "commentary_text", "channel", "player", "payload"
    )


def commentary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commentary coverage and timeliness for notable aces per tournament and day."""
    return commentary_audit.coverage(
        read_table(spark, data_dir, TENNIS_EVENTS),
        read_table(spark, data_dir, AI_COMMENTARY),
    )


def commentary_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored line meets the word limit and cites the requested statistic."""
    return commentary_audit.audit_commentary_rules(
        read_table(spark, data_dir, AI_COMMENTARY),
        read_table(spark, data_dir, TENNIS_EVENTS),
    )


def commentary_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of generation latency per model and day."""
    return commentary_audit.latency_histogram(
        read_table(spark, data_dir, AI_COMMENTARY)
    )


def _build_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    documents = retrieval.filter_searchable_documents(
        read_table(spark, data_dir, KNOWLEDGE_DOCS)
    )
    return VectorIndex.build(
        documents, retrieval.STORED_EMBEDDING_DIMENSION, Workspace(spark, "index").root
    )
