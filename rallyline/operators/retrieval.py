"""Retrieve background documents by vector or text and concatenate them into a context."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, arrow_udf, col, get, size

from rallyline.models.embedding import Embedder, SparkEmbedder
from rallyline.operators import vectors
from rallyline.operators.neighbours import NeighbourSearch, valid_vector_or_null
from rallyline.operators.rows import repartition_evenly

# Number of documents retrieved as context for each commentary line.
NUM_CONTEXT_DOCUMENTS = 3

# Dimension of the precomputed embeddings in the served collection and its search requests.
STORED_EMBEDDING_DIMENSION = 64


def with_embedding(df: DataFrame, text_col: str, embedder: Embedder) -> DataFrame:
    """Add an ``embedding`` column for ``text_col``. Null text gives a null embedding.

    Python embedders receive untruncated texts one Arrow batch at a time, deduplicated per batch.
    """
    if isinstance(embedder, SparkEmbedder):
        return embedder.transform(repartition_evenly(df), text_col)

    @arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        unique_texts = encoded.dictionary.to_pylist()
        shape = (len(unique_texts), embedder.dimension)
        matrix = np.asarray(
            embedder.embed(unique_texts) if unique_texts else np.empty(shape),
            np.float32,
        )
        if matrix.shape != shape or not np.isfinite(matrix).all():
            raise ValueError(
                f"The embedder must give {shape[1]} finite numbers for each text."
            )
        return vectors.to_vectors(matrix).take(encoded.indices)

    # Mark the UDF nondeterministic so Catalyst does not duplicate the model call in a filter.
    return repartition_evenly(df).withColumn(
        "embedding", embed.asNondeterministic()(text_col)
    )


def filter_searchable_documents(
    documents: DataFrame, dimension: int = STORED_EMBEDDING_DIMENSION
) -> DataFrame:
    """Keep only documents with a valid stored embedding."""
    return documents.filter(valid_vector_or_null("embedding", dimension).isNotNull())


def prepare_queries(
    requests: DataFrame, dimension: int = STORED_EMBEDDING_DIMENSION
) -> DataFrame:
    """Repartition search requests evenly and replace invalid embeddings with null."""
    return repartition_evenly(requests).withColumn(
        "embedding", valid_vector_or_null("embedding", dimension)
    )


def search_by_vector(
    requests: DataFrame,
    documents: DataFrame,
    k: int = NUM_CONTEXT_DOCUMENTS,
    dimension: int = STORED_EMBEDDING_DIMENSION,
) -> DataFrame:
    """Find each request's ``hits`` by exact nearest-neighbour search over stored embeddings."""
    search = NeighbourSearch(
        filter_searchable_documents(documents, dimension), dimension
    )
    return search.with_hits(prepare_queries(requests, dimension), k)


class TextSearch:
    """Embedding-based text search. Documents are embedded once, at construction.

    Args:
        documents: Rows with ``doc_id`` and ``doc_text``. Rows with null text are excluded.
        embedder: Embedding model for both documents and queries.
        reuse_vectors: Use the existing ``embedding`` column, which must come from the same model.
    """

    def __init__(
        self, documents: DataFrame, embedder: Embedder, reuse_vectors: bool = False
    ):
        documents = documents.filter(col("doc_text").isNotNull())
        if reuse_vectors:
            documents = filter_searchable_documents(documents, embedder.dimension)
        else:
            documents = with_embedding(
                documents.select("doc_id", "doc_text"), "doc_text", embedder
            )
        self._embedder = embedder
        self._search = NeighbourSearch(documents, embedder.dimension)

    def with_hits(
        self, df: DataFrame, text_col: str, k: int = NUM_CONTEXT_DOCUMENTS
    ) -> DataFrame:
        """Embed ``text_col`` and add up to ``k`` nearest documents as ``hits``."""
        return self._search.with_hits(with_embedding(df, text_col, self._embedder), k)


def with_context(
    df: DataFrame, documents: DataFrame, k: int = NUM_CONTEXT_DOCUMENTS
) -> DataFrame:
    """Replace ``hits`` with ``docs_used`` and ``context``, the full texts separated by blank lines.

    Joins once per rank to avoid exploding and regrouping rows. No text is shuffled as long as the
    collection is small enough for Spark to broadcast.
    """
    text_cols = [f"_text_{index}" for index in range(k)]
    for index, text_col in enumerate(text_cols):
        doc_lookup = documents.select(
            col("doc_id").alias("_doc"), col("doc_text").alias(text_col)
        )
        with_doc_id = df.withColumn("_doc", get("hits", index)["doc_id"])
        df = with_doc_id.join(doc_lookup, "_doc", "left").drop("_doc")
    context = array_join(
        F.slice(array(*text_cols), 1, size("hits")), "\n\n", null_replacement=""
    )
    return df.withColumns({"context": context, "docs_used": size("hits")}).drop(
        "hits", *text_cols
    )
