"""Inverted-file (IVF) index: documents are grouped into k-means cells, and queries probe a few."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from rallyline.operators import vectors
from rallyline.operators.neighbours import NeighbourSearch, explode_ranked_hits
from rallyline.operators.rows import lookup_join

_CELLS_SCHEMA = "cell bigint, documents bigint, centroid array<float>"
_POSTINGS_SCHEMA = "cell bigint, doc_id bigint, embedding array<float>"
_TRAINING_ITERATIONS = 8
# By default, also probe cells within this multiple of the nearest centroid's squared distance.
_DISTANCE_MARGIN = 1.5


class VectorIndex:
    """A persisted IVF index: ``cells`` stores the centroids and ``postings`` the documents by cell.

    Every task holds all sqrt(n) centroids, about 50 MB for 10^10 documents with 64 dimensions.
    """

    def __init__(self, spark: SparkSession, path: str):
        cells = (
            spark.read.schema(_CELLS_SCHEMA)
            .parquet(f"{path}/cells")
            .toArrow()
            .sort_by("cell")
        )
        self.dimension = len(cells["centroid"][0])
        self.centroids = vectors.to_matrix(cells["centroid"], self.dimension).astype(
            np.float64
        )
        self.sizes = cells["documents"].to_numpy()
        self.postings = _read_postings(spark, path)

    @classmethod
    def build(
        cls, documents: DataFrame, dimension: int, path: str, seed: int = 0
    ) -> VectorIndex:
        """Index n documents with valid embeddings into about sqrt(n) cells, in a new directory."""
        spark = documents.sparkSession
        centroids = _train_centroids(documents, dimension, seed)
        assignments = NeighbourSearch(centroids, dimension).with_hits(
            documents.select("doc_id", "embedding", col("embedding").alias("vector")),
            k=1,
        )
        assignments.select(
            col("hits")[0]["doc_id"].alias("cell"),
            "doc_id",
            col("vector").alias("embedding"),
        ).sortWithinPartitions("cell").write.parquet(f"{path}/postings")
        sizes = (
            _read_postings(spark, path)
            .groupBy("cell")
            .agg(count("*").alias("documents"))
        )
        cells = centroids.toDF("cell", "centroid").join(sizes, "cell", "left")
        cells.fillna({"documents": 0}).write.parquet(f"{path}/cells")
        return cls(spark, path)

    def search(self, probes: int | None = None, **limits: int) -> NeighbourSearch:
        """Create a search over each query's ``probes`` nearest cells.

        More cells are probed if those contain fewer than k documents. Use ``recall`` to tune
        ``probes``. By default, a query probes sqrt(cell count) cells plus any cell nearly as close
        as the nearest, which widens the search where the data has no clear clusters.
        """
        margin = 0 if probes else _DISTANCE_MARGIN
        probes = probes or math.ceil(math.sqrt(len(self.sizes)))
        router = partial(_nearest_cells, self.centroids, self.sizes, probes, margin)
        return NeighbourSearch(self.postings, self.dimension, router, **limits)

    def recall(self, queries: DataFrame, k: int) -> DataFrame:
        """Compute recall@k against exact search, across all queries, by number of ``probes``.

        Returns one row per probe count that finds ``new_hits``, so at most one row per cell.
        """
        centroids = self.centroids
        dimension = self.dimension

        @arrow_udf("int")
        def probes_needed(query_vectors: pa.Array, cells: pa.Array) -> pa.Array:
            order = _squared_distances(
                centroids, vectors.to_matrix(query_vectors, dimension)
            ).argsort(axis=1)
            return pa.array(
                1 + (order == cells.to_numpy()[:, None]).argmax(axis=1), pa.int32()
            )

        query_df = queries.select("embedding", col("embedding").alias("query"))
        exact_results = NeighbourSearch(self.postings, self.dimension).with_hits(
            query_df, k
        )
        hits = explode_ranked_hits(exact_results, "query").select("query", "doc_id")
        hit_count = F.sum("new_hits")
        recall_at_k = hit_count.over(Window.orderBy("probes")) / hit_count.over(
            Window.partitionBy()
        )
        return (
            lookup_join(hits, self.postings.select("doc_id", "cell"), "doc_id")
            .groupBy(probes_needed("query", "cell").alias("probes"))
            .agg(count("*").alias("new_hits"))
            .withColumn("recall", recall_at_k)
        )


def _read_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings")


def _train_centroids(documents: DataFrame, dimension: int, seed: int) -> DataFrame:
    """Train centroids on all documents. The result uses the document schema so it is searchable."""
    num_cells = math.isqrt(documents.count())
    centroids = np.zeros((1, dimension))
    if num_cells > 1:
        kmeans = KMeans(
            k=num_cells, initMode="random", maxIter=_TRAINING_ITERATIONS, seed=seed
        )
        model = kmeans.fit(
            documents.select(array_to_vector("embedding").alias("features"))
        )
        centroids = np.array(model.clusterCenters())
    columns = {
        "doc_id": np.arange(len(centroids)),
        "embedding": vectors.to_vectors(centroids),
    }
    return documents.sparkSession.createDataFrame(pa.table(columns))


def _squared_distances(centroids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    queries = queries.astype(np.float64)
    squared_norms = (queries**2).sum(axis=1, keepdims=True) + (centroids**2).sum(axis=1)
    return (squared_norms - 2 * (queries @ centroids.T)).clip(0)


def _nearest_cells(
    centroids: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    margin: float,
    queries: np.ndarray,
    k: int,
) -> np.ndarray:
    distances = _squared_distances(centroids, queries)
    order = distances.argsort(axis=1)
    docs_in_nearer_cells = np.cumsum(sizes[order], axis=1) - sizes[order]
    is_probed = (np.arange(len(sizes)) < probes) | (docs_in_nearer_cells < k)
    mask = np.empty(order.shape, dtype=bool)
    np.put_along_axis(mask, order, is_probed, axis=1)
    return mask | (distances < margin * distances.min(axis=1, keepdims=True))
