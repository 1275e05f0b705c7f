"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from rallyline.llm import arrays
from rallyline.llm.frames import attach
from rallyline.sources.folders import Workspace


def connected_components(
    edges: DataFrame, workspace: Workspace, task_edges: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in the materialized edges (a, b) with its ``component``.

    A component is identified by one of its nodes. Each iteration partitions the nodes and their
    edges into groups of about ``task_edges`` edges. Each partition maps its nodes to the connected
    node with the lowest hash, reseeded per iteration, and these mappings contract the graph. This
    takes O(log n) iterations on any graph (Bögeholz et al., 2020). Edges of high-degree nodes are
    split across partitions. Each iteration is checkpointed to the workspace, so losing an executor
    only reruns that executor's tasks.
    """
    scratch = Workspace(edges.sparkSession, "components", workspace.root)
    mappings: list[DataFrame] = []
    while True:
        iteration = len(mappings)
        num_partitions = math.ceil(edges.count() / task_edges)
        mapping = _compute_node_mapping(
            edges, iteration, max(num_partitions, 1), task_edges
        )
        mappings.append(scratch.materialise(mapping, f"moves-{iteration}"))
        if num_partitions <= 1:
            break
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a <> b")
        distinct_edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges = scratch.materialise(distinct_edges, f"edges-{iteration}")

    # Compose the mappings in reverse order, since later ones are smaller.
    labels = mappings.pop()
    for iteration, mapping in reversed(list(enumerate(mappings))):
        composed = _relabel_nodes(
            mapping.toDF("node", "component"), "component", labels
        )
        labels = scratch.materialise(
            composed.toDF("key", "target"), f"composed-{iteration}"
        )
    return labels.toDF("node", "component")


def label_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node index in its component."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _compute_node_mapping(
    edges: DataFrame, seed: int, num_partitions: int, task_edges: int
) -> DataFrame:
    """Map each node (``key``) to its representative (``target``) for one contraction iteration."""

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.stack((partition["a"].to_numpy(), partition["b"].to_numpy()))
        hashes = arrays.combine_hashes(endpoints.view(np.uint64), seed).view(np.int64)
        hashes, first_indices, (a, b) = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        sources = np.unique(a)
        nodes = endpoints.ravel()[first_indices]
        roots = label_local_components(len(nodes), a, b)[sources]
        return pa.table(
            {"key": nodes[sources], "target": nodes[roots], "turn": hashes[roots]}
        )

    directed_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    partition_key = col("a")
    if num_partitions > 1:
        degrees = directed_edges.groupBy(partition_key.alias("key")).agg(
            count("*").alias("degree")
        )
        hubs = degrees.filter(col("degree") > task_edges)
        directed_edges = attach(
            directed_edges, partition_key, hubs, col("b"), table_rows=2 * num_partitions
        )
        partition_key = when(col("degree").isNull(), partition_key).otherwise(col("b"))
    return (
        directed_edges.select(
            "a",
            "b",
            pmod(xxhash64(partition_key, lit(seed)), lit(num_partitions)).alias("part"),
        )
        .groupBy("part")
        .applyInArrow(contract_partition, "key long, target long, turn long")
        .groupBy("key")
        .agg(min_by("target", "turn").alias("target"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined = attach(df, col(node_col), mapping, xxhash64(*df.columns))
    return joined.withColumn(node_col, coalesce("target", node_col)).select(*df.columns)
