"""RAG pipeline for event commentary: retrieval, context assembly, prompting and LLM completion."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, current_timestamp, lit

from rallyline.functions.tennis import retrieval_query
from rallyline.models import narration
from rallyline.models.embedding import Embedder, HashingEmbedder
from rallyline.models.narration import Narrator, TemplateNarrator
from rallyline.operators.retrieval import TextSearch, search_by_vector, with_context
from rallyline.operators.rows import lookup_join
from rallyline.operators.wire import encode_event_json
from rallyline.schemas import TENNIS_FEED

# Columns and types stored for each generated commentary line.
LINE_COLUMNS = {
    "event_id": "string",
    "player": "string",
    "query_text": "string",
    "rag_docs_used": "int",
    "commentary_text": "string",
    "model_name": "string",
    "latency_ms": "int",
    "created_at": "timestamp",
}


def with_prompts(events: DataFrame) -> DataFrame:
    """Add ``system_prompt`` and ``user_prompt`` to tennis events with a ``context`` column."""
    user_prompt = concat(
        lit(narration.EVENT_HEADING),
        encode_event_json(TENNIS_FEED),
        lit(narration.CONTEXT_HEADING),
        "context",
        lit(narration.PROMPT_SUFFIX),
    )
    return events.withColumns(
        {"system_prompt": lit(narration.SYSTEM_PROMPT), "user_prompt": user_prompt}
    )


def build_request_prompts(
    requests: DataFrame, events: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build prompts for embedded requests, dropping those with no matching event in the log."""
    search_results = search_by_vector(
        lookup_join(
            requests, events.select(*TENNIS_FEED.columns), "event_id", how="inner"
        ),
        documents,
    )
    return with_prompts(with_context(search_results, documents))


def with_completion(
    prompts: DataFrame,
    narrator: Narrator,
    temperature: float = narration.TEMPERATURE,
    max_tokens: int = narration.MAX_TOKENS,
) -> DataFrame:
    """Call the model for each row and add ``commentary_text``, ``model_name`` and ``latency_ms``.

    Calls run concurrently; see ``narration.complete_all``. Sampling is nondeterministic, so
    materialise the result before reusing it.
    """
    sampling_params = {"temperature": temperature, "max_tokens": max_tokens}
    arrow_type = pa.struct(
        zip(narration.Completion._fields, (pa.string(), pa.int32(), pa.string()))
    )

    @arrow_udf("commentary_text string, latency_ms int, model_name string")
    def complete_prompts(system_prompts: pa.Array, user_prompts: pa.Array) -> pa.Array:
        texts = system_prompts.to_pylist(), user_prompts.to_pylist()
        return pa.array(
            narration.complete_all(narrator, *texts, **sampling_params), arrow_type
        )

    completion = complete_prompts.asNondeterministic()("system_prompt", "user_prompt")
    return prompts.withColumn("_reply", completion).select(*prompts.columns, "_reply.*")


class Commentator:
    """Generates RAG commentary for tennis events. Create one instance and reuse it across batches.

    Args:
        documents: The document corpus, with ``doc_id`` and ``doc_text`` columns.
        embedder: The text embedding model. Defaults to the offline ``HashingEmbedder``.
        narrator: The language model. Defaults to the offline ``TemplateNarrator``.
        reuse_vectors: Whether to reuse the stored embeddings, which must come from ``embedder``.
    """

    def __init__(
        self,
        documents: DataFrame,
        embedder: Embedder | None = None,
        narrator: Narrator | None = None,
        reuse_vectors: bool = False,
    ):
        self._documents = documents
        self._search = TextSearch(
            documents, embedder or HashingEmbedder(), reuse_vectors
        )
        self._narrator = narrator or TemplateNarrator()

    def with_hits(self, events: DataFrame) -> DataFrame:
        """Add each event's ``query_text`` and its search results as ``hits``."""
        queries = events.withColumn("query_text", retrieval_query())
        return self._search.with_hits(queries, "query_text")

    def with_context(self, events: DataFrame) -> DataFrame:
        """Add each event's ``query_text``, retrieved ``context`` and ``docs_used``."""
        return with_context(self.with_hits(events), self._documents)

    def with_lines(self, events: DataFrame) -> DataFrame:
        """Add ``LINE_COLUMNS`` to every event. Filter first: each row costs two model calls."""
        prompts = with_prompts(self.with_context(events))
        return (
            with_completion(prompts, self._narrator)
            .withColumnRenamed("docs_used", "rag_docs_used")
            .withColumn("created_at", current_timestamp())
            .drop("context", "system_prompt", "user_prompt")
        )
