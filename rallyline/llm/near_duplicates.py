"""Cluster near-duplicate documents using DartMinHash.

Two texts match if the Jaccard similarity of their word shingles, weighted by frequency, meets the
threshold. A cluster is a connected component of those matches.

1. Compute a signature for every text and collapse exact duplicates into one node.
2. Link nodes as candidates if they share an LSH band and enough of the remaining signature.
3. Verify the candidates in each connected component against their actual shingles.

Every match is therefore exact. The false negative rate at the threshold is below 1 in 10,000.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rallyline.llm import arrays, darts
from rallyline.llm.components import connected_components
from rallyline.llm.frames import (
    attach,
    unique_column_name,
    make_text_udf,
    text_or_empty,
)
from rallyline.llm.linking import JaccardLinker
from rallyline.sources.folders import Workspace, materialise

# Low bits of a sort key used for the shingle hash; the high bits hold the text index.
_HASH_BITS = 50
# Candidates' signature agreement may be this many standard deviations below the threshold.
_NUM_STDDEVS = 4.5


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Detects near-duplicates using shingles of lowercased, whitespace-delimited words.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    cluster. Keys may be null or duplicated: each row is clustered by its own text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_texts: int = 512

    def classify(
        self, df: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add the minimum key (``class_id``) and row count (``class_size``) of each row's cluster."""
        cluster_col = unique_column_name(df, "class")
        cluster = col(cluster_col)
        is_singleton = col(cluster_col).isNull()
        columns = {
            "class_id": when(is_singleton, col(key)).otherwise(cluster["key"]),
            "class_size": when(is_singleton, 1).otherwise(cluster["size"]),
        }
        return (
            self._with_class(df, key, text, cluster_col)
            .withColumns(columns)
            .drop(cluster_col)
        )

    def keep_one(
        self, df: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Deduplicate by keeping the row with the smallest key in each cluster, nulls last."""
        cluster_col = unique_column_name(df, "class")
        cluster = col(cluster_col)
        clustered_df = self._with_class(df, key, text, cluster_col)
        is_canonical = cluster["is_leading_text"] & col(key).eqNullSafe(cluster["key"])
        canonical_df = clustered_df.filter(is_canonical).dropDuplicates([cluster_col])
        return (
            clustered_df.filter(cluster.isNull())
            .unionByName(canonical_df)
            .drop(cluster_col)
        )

    def weighted_shingles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and count of each distinct shingle in a slice, in text order."""
        words = arrays.tokenize_whitespace(pc.utf8_lower(texts))
        shingle_starts, hashes = words.grams(range(self.shingle_words))
        short_ids = np.flatnonzero(words.counts < self.shingle_words)
        run_ids, positions = arrays.expand_runs(words.counts[short_ids])
        word_hashes = words.hashes[
            arrays.lengths_to_offsets(words.counts)[short_ids][run_ids] + positions
        ]
        short_hashes = np.zeros(len(short_ids), np.uint64)
        np.add.at(short_hashes, run_ids, arrays.combine_hashes(word_hashes, positions))
        text_ids = np.concatenate((words.owners[shingle_starts], short_ids)).view(
            np.uint64
        )
        keys = np.sort(
            text_ids << _HASH_BITS
            | np.concatenate((hashes, short_hashes)) >> 64 - _HASH_BITS
        )
        run_starts = arrays.find_run_starts(keys)
        distinct = keys[run_starts]
        counts = np.diff(run_starts, append=len(keys))
        return (
            (distinct >> _HASH_BITS).view(np.int64),
            distinct & (1 << _HASH_BITS) - 1,
            counts,
        )

    @property
    def _coordinates(self) -> int:
        return self.bands * self.band_rows

    def _with_class(
        self, df: DataFrame, key: str, text: str, cluster_col: str
    ) -> DataFrame:
        """Add a struct column describing the row's cluster, or null if it has no duplicates."""
        digest = _digest(text_or_empty(text))
        corpus_df = df.select(
            col(key).alias("id"),
            digest.alias("digest"),
            text_or_empty(text).alias("text"),
        )
        with Workspace(df.sparkSession, "near-duplicates") as workspace:
            nodes_df = workspace.materialise(self._nodes(corpus_df), "nodes")
            candidates_df = self._neighbourhoods(nodes_df, workspace)
            components_df = self._verified(
                corpus_df, nodes_df, candidates_df, workspace
            )
            clusters_df = materialise(
                _assign_duplicate_clusters(nodes_df, components_df).toDF(
                    "key", cluster_col
                ),
                "classes",
            )
        return attach(df, digest, clusters_df, col(key), clusters_df.count())

    def _nodes(self, corpus_df: DataFrame) -> DataFrame:
        """Return one node per distinct text, with its minimum ``id``, ``copies`` and signature."""

        def compute_sketches(texts: pa.Array) -> pa.StructArray:
            text_ids, shingles, counts = self.weighted_shingles(texts)
            values = darts.compute_minhash_signatures(
                text_ids, shingles, counts, len(texts), self._coordinates
            )
            return arrays.records(
                size=np.bincount(text_ids, counts).astype(np.int64),
                signature=arrays.to_binary_array(
                    values, np.arange(len(texts) + 1) * self._coordinates
                ),
            )

        sketch_udf = make_text_udf(
            corpus_df.sparkSession, compute_sketches, "size long, signature binary"
        )
        return (
            corpus_df.select("id", "digest", sketch_udf("text").alias("sketch"))
            .groupBy("digest", "sketch.size", "sketch.signature")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )

    def _neighbourhoods(self, nodes_df: DataFrame, workspace: Workspace) -> DataFrame:
        band_bytes = 4 * self.band_rows
        num_hashes = self._coordinates

        def extract_signature_features(
            signatures: pa.Array,
        ) -> tuple[np.ndarray, np.ndarray]:
            values = (
                arrays.byte_view(signatures)[0].view(np.uint32).reshape(-1, num_hashes)
            )
            return (
                np.full(len(values), num_hashes),
                (np.arange(num_hashes) << 32 | values).ravel(),
            )

        band = explode(lit(list(range(self.bands))))
        bucket = xxhash64(
            "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
        )
        members_df = nodes_df.withColumn("band", band).select(
            bucket.alias("group"), "node", lit(num_hashes).alias("size")
        )
        stddev = math.sqrt(self.threshold * (1 - self.threshold) / num_hashes)
        min_agreement = self.threshold - _NUM_STDDEVS * stddev
        linker = JaccardLinker(
            extract_signature_features,
            min_agreement / (2 - min_agreement),
            self.block_texts,
        )
        edges_df = linker.forest(
            members_df, nodes_df.selectExpr("node", "signature AS payload"), workspace
        )
        return connected_components(edges_df, workspace)

    def _verified(
        self,
        corpus_df: DataFrame,
        nodes_df: DataFrame,
        candidates_df: DataFrame,
        workspace: Workspace,
    ) -> DataFrame:
        def extract_shingle_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            """Number each shingle's occurrences to reduce weighted Jaccard to set Jaccard."""
            text_ids, shingles, counts = self.weighted_shingles(texts)
            run_ids, positions = arrays.expand_runs(counts)
            return np.bincount(text_ids[run_ids]), arrays.combine_hashes(
                shingles[run_ids], positions
            )

        join_key = struct("id", "digest")
        members_df = candidates_df.join(nodes_df, "node").select(
            join_key.alias("key"), col("component").alias("group"), "node", "size"
        )
        members_df = workspace.materialise(members_df, "neighbours")
        payloads_df = (
            attach(
                corpus_df,
                join_key,
                members_df.select("key", "node"),
                col("id"),
                members_df.count(),
            )
            .filter("node IS NOT NULL")
            .selectExpr("node", "text AS payload")
            .dropDuplicates(["node"])
        )
        linker = JaccardLinker(
            extract_shingle_features, self.threshold, self.block_texts
        )
        edges_df = linker.forest(members_df.drop("key"), payloads_df, workspace)
        return connected_components(edges_df, workspace)


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _assign_duplicate_clusters(
    nodes_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the digest and cluster of every text that has an exact or near duplicate."""
    duplicates_df = (
        nodes_df.join(components_df, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "node"))
    )
    canonical_df = duplicates_df.groupBy(col("component").alias("key")).agg(
        F.min(struct(isnull("id"), "id", "digest")).alias("leader"),
        F.sum("copies").alias("rows"),
    )
    cluster = struct(
        "component",
        col("leader.id").alias("key"),
        col("rows").alias("size"),
        (col("digest") == col("leader.digest")).alias("is_leading_text"),
    )
    joined_df = attach(
        duplicates_df, col("component"), canonical_df, col("node"), nodes_df.count()
    )
    return joined_df.select("digest", cluster)
