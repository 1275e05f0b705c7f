"""Nearest-neighbour join that finds the closest documents for each query vector."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rallyline.functions import ColumnOrName, as_column
from rallyline.functions.numbers import is_finite
from rallyline.operators import vectors
from rallyline.operators.rows import top_n_per_group
from rallyline.sources.folders import materialise

# Maximum size in bytes of the vectors and ids to broadcast.
BROADCAST_LIMIT = 64 << 20

# Approximate number of rows per side (queries and documents) in each tile of a non-broadcast search.
TILE_ROWS = 20_000

# Maps a query matrix and k to a (queries x cells) mask of the cells to search.
Router = Callable[[np.ndarray, int], np.ndarray]


def valid_vector_or_null(vector: ColumnOrName, dimension: int) -> Column:
    """Return the vector if it has exactly ``dimension`` elements, all finite, otherwise null."""
    return when(
        (size(vector) == dimension) & forall(vector, is_finite), as_column(vector)
    )


def normalize_embeddings(df: DataFrame) -> DataFrame:
    """L2-normalize each ``embedding``. Zero vectors become invalid (all elements null).

    Normalizing both queries and documents makes a search rank by cosine similarity. The reported
    distance is then twice the cosine distance.
    """
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    normalized = transform(
        "embedding", lambda x: try_divide(x, "_length").cast("float")
    )
    with_norm = df.withColumn("_length", sqrt(squared_norm))
    return with_norm.withColumn("embedding", normalized).drop("_length")


def explode_ranked_hits(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``hits`` into rows with a 1-based ``hit_rank``, ``doc_id`` and ``distance``."""
    return df.select(*keep_cols, posexplode("hits").alias("place", "hit")).select(
        *keep_cols, (col("place") + 1).alias("hit_rank"), "hit.doc_id", "hit.distance"
    )


def _route_to_single_cell(queries: np.ndarray, _k: int) -> np.ndarray:
    return np.ones((len(queries), 1), dtype=bool)


class NeighbourSearch:
    """Nearest-neighbour search by squared Euclidean distance, breaking ties by lowest ``doc_id``.

    The documents are counted once to choose a strategy. If they fit within ``broadcast_limit``,
    they are broadcast and the queries are not shuffled. Otherwise both sides are tiled and
    cogrouped. Both strategies return the same hits, and each task emits only the top ``k`` per
    query rather than all pairs.

    Args:
        documents: Rows with ``doc_id`` and a valid ``embedding`` (see ``valid_vector_or_null``).
            Must also include ``cell`` if a router is given.
        dimension: Length of every vector.
        router: Restricts each query to a subset of cells. If omitted, the search is exact.
        broadcast_limit: Maximum collection size in bytes to broadcast.
        tile_rows: Target number of rows on each side of a tile.
    """

    def __init__(
        self,
        documents: DataFrame,
        dimension: int,
        router: Router | None = None,
        broadcast_limit: int = BROADCAST_LIMIT,
        tile_rows: int = TILE_ROWS,
    ):
        self.dimension = dimension
        self._router = router or _route_to_single_cell
        self._tile_rows = tile_rows
        # Match the query-side type, or the cogroup would hash equal cells to different partitions.
        cell = col("cell").cast("int") if router else lit(0)
        documents = documents.select(cell.alias("cell"), "doc_id", "embedding")
        if documents.count() * (4 * dimension + 8) <= broadcast_limit:
            self._cells = self._broadcast(documents)
            self._documents = None
        else:
            self._cells = None
            self._documents = materialise(documents, "documents")

    def with_hits(self, queries: DataFrame, k: int) -> DataFrame:
        """Replace ``embedding`` with ``hits``: up to ``k`` (doc_id, distance) pairs, nearest first.

        Embeddings must be valid or null (see ``valid_vector_or_null``). Rows with a null embedding
        are kept with empty ``hits``.
        """
        search = (
            self._search_in_tiles if self._cells is None else self._search_broadcast
        )
        return search(queries, k).drop("embedding")

    def _broadcast(self, documents: DataFrame) -> Broadcast:
        table = documents.toArrow()
        cells = table["cell"].to_numpy()
        doc_ids = table["doc_id"].to_numpy()
        matrix = vectors.to_matrix(table["embedding"], self.dimension)
        docs_by_cell = {
            cell: (doc_ids[cells == cell], matrix[cells == cell])
            for cell in np.unique(cells)
        }
        return documents.sparkSession.sparkContext.broadcast(docs_by_cell)

    def _search_broadcast(self, queries: DataFrame, k: int) -> DataFrame:
        cells = self._cells
        router = self._router
        dimension = self.dimension

        @arrow_udf("array<struct<doc_id: bigint, distance: double>>")
        def find_nearest_documents(embeddings: pa.Array) -> pa.Array:
            query_matrix, inverse_indices = vectors.distinct(embeddings, dimension)
            cell_mask = router(query_matrix, k)
            candidates = []
            for cell, (doc_ids, doc_matrix) in cells.value.items():
                query_indices = np.flatnonzero(cell_mask[:, cell])
                pairs = vectors.nearest(
                    query_matrix[query_indices], doc_ids, doc_matrix, k
                )
                candidates.append(pairs._replace(rows=query_indices[pairs.rows]))
            rows, *hit_fields = vectors.best(candidates, k)
            hits = pa.StructArray.from_arrays(hit_fields, ["doc_id", "distance"])
            return vectors.to_list_array(rows, hits, len(query_matrix) + 1).take(
                inverse_indices
            )

        # Mark the UDF nondeterministic so Catalyst does not duplicate the search in a filter.
        return queries.withColumn(
            "hits", find_nearest_documents.asNondeterministic()("embedding")
        )

    def _search_in_tiles(self, queries: DataFrame, k: int) -> DataFrame:
        router, dimension = self._router, self.dimension

        @arrow_udf("array<int>")
        def route_to_cells(embeddings: pa.Array) -> pa.Array:
            rows, cells = np.nonzero(
                router(vectors.to_matrix(embeddings, dimension), k)
            )
            return vectors.to_list_array(
                rows, pa.array(cells, pa.int32()), len(embeddings)
            )

        def search_tile(query_tile: pa.Table, doc_tile: pa.Table) -> pa.Table:
            pairs = vectors.best([], k)
            if len(query_tile) and len(doc_tile):
                pairs = vectors.nearest(
                    vectors.to_matrix(query_tile["embedding"], dimension),
                    doc_tile["doc_id"].to_numpy(),
                    vectors.to_matrix(doc_tile["embedding"], dimension),
                    k,
                )
            query_ids = query_tile["_query"].take(pairs.rows)
            return pa.table(
                {
                    "_query": query_ids,
                    "doc_id": pairs.doc_ids,
                    "distance": pairs.distances,
                }
            )

        # Materialise so the generated ids stay stable across task retries.
        queries_with_id = materialise(
            queries.withColumn("_query", monotonically_increasing_id()), "queries"
        )
        routed_queries = queries_with_id.filter(col("embedding").isNotNull()).select(
            "_query", "embedding", explode(route_to_cells("embedding")).alias("cell")
        )
        query_tiles, document_tiles = self._tiles(routed_queries)
        candidates = query_tiles.cogroup(document_tiles).applyInArrow(
            search_tile, "_query bigint, doc_id bigint, distance double"
        )
        ranked_hit = struct("rank", struct("doc_id", "distance").alias("hit"))
        hits = (
            top_n_per_group(
                candidates, ["_query"], ["distance", "doc_id"], k, rank="rank"
            )
            .groupBy("_query")
            .agg(sort_array(collect_list(ranked_hit))["hit"].alias("hits"))
        )
        queries_with_hits = queries_with_id.join(hits, "_query", "left").drop("_query")
        return queries_with_hits.withColumn("hits", coalesce("hits", array()))

    def _tiles(self, routed_queries: DataFrame):
        """Group both sides into tiles, one per (query bucket, document bucket) pair in each cell.

        Bucket counts scale with row counts, so large or heavily queried cells get more tiles.
        """

        def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(count("*") / self._tile_rows).alias(output_col)
            )

        bucket_counts = materialise(
            count_buckets(routed_queries, "query_part").join(
                count_buckets(self._documents, "doc_part"), "cell"
            ),
            "tiles",
        )

        def group_by_tile(
            df: DataFrame, key: str, bucket_col: str, other_bucket_col: str
        ):
            return (
                df.join(bucket_counts, "cell")
                .withColumn(bucket_col, pmod(xxhash64(key), bucket_col))
                .withColumn(
                    other_bucket_col,
                    explode(sequence(lit(0), col(other_bucket_col) - 1)),
                )
                .groupBy("cell", "query_part", "doc_part")
            )

        return (
            group_by_tile(routed_queries, "_query", "query_part", "doc_part"),
            group_by_tile(self._documents, "doc_id", "doc_part", "query_part"),
        )
