"""Tests for MinHash, connected components and near-duplicate clusters against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from rallyline.llm import darts, frames, queries
from rallyline.llm.components import connected_components
from rallyline.llm.near_duplicates import NearDuplicateDetector
from rallyline.sources.folders import Workspace
from tests.compare import values
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    stored,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return sorted((node, min(members)) for node, members in components.items())


def brute_force_clusters(rows):
    """Cluster documents by exact weighted Jaccard similarity over all pairs sharing a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = text.lower().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)

    def is_near_duplicate(a, b):
        intersection = (shingle_counts[a] & shingle_counts[b]).total()
        return 5 * intersection >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - intersection
        )

    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return reference_connected_components(
        shingle_counts, (pair for pair in candidate_pairs if is_near_duplicate(*pair))
    )


@pytest.mark.parametrize("size", [1, 3, 40, 20_000])
def test_minhash_signatures_estimate_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size, np.uint64)
    weights = rng.uniform(0.1, 3, (2, size))
    set_ids = np.repeat([0, 1], size)
    batch_signatures = darts.compute_minhash_signatures(
        set_ids, np.tile(elements, 2), weights.ravel(), 2, 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(batch_signatures[0] == batch_signatures[1]) == pytest.approx(
        similarity, abs=0.03
    )
    single_signature = darts.compute_minhash_signatures(
        set_ids[:size], elements, weights[0], 1, 4000
    )
    assert np.array_equal(single_signature[0], batch_signatures[0])


def test_connected_components_span_partitions_in_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(-(2**61), 2**61), 900)
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[301:700])]
    edges += [
        *zip(nodes[700:800], nodes[800:], strict=True),
        (nodes[5], nodes[5]),
        edges[0],
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["a", "b"])
    )
    actual = values(
        connected_components(edges_df, Workspace(spark, "graph"), task_edges=150)
    )
    assert (
        len(actual) == len(nodes) and len({component for _, component in actual}) == 102
    )
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, edges)


@pytest.mark.parametrize(("block_texts", "broadcast_rows"), [(512, 1000), (6, 0)])
def test_clusters_match_brute_force_for_large_groups_chains_and_shared_passages(
    spark, monkeypatch, block_texts, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    texts = [
        replace_random_words(generate_text(1, 200), n, n % 8) for n in range(80)
    ] + [generate_text(1, 200).upper()] * 30
    texts += [
        replace_random_words(text, -n, 1)
        for n, text in enumerate(texts[:80:3], start=100)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + n, 8 + n)}" for n in range(30)
    ]
    texts += [generate_text(3, 200), "again " * 50, "again " * 55, "again " * 200]
    for step in range(12):
        texts.append(replace_random_words(texts[-1 if step else -4], 200 + step, 3))
    rows = list(enumerate(random.Random(1).sample(texts, len(texts))))
    clustered_df = NearDuplicateDetector(block_texts=block_texts).classify(
        documents(spark, rows)
    )
    assert values(clustered_df, "doc_id", "class_id") == brute_force_clusters(rows)


def test_assigns_cluster_to_every_edge_case_row(spark):
    rows = collect_edge_case_results(
        NearDuplicateDetector().classify(make_edge_case_documents(spark)), "class_id"
    )
    duplicate_clusters = {
        0: (0, 3),
        1: (0, 3),
        2: (0, 3),
        10: (10, 2),
        11: (11, 2),
        12: (11, 2),
    }
    for row in rows:
        assert (row["class_id"], row["class_size"]) == duplicate_clusters.get(
            row["doc_id"], (row["doc_id"], 1)
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (None, text_a),
        (7, text_a),
        (5, replace_random_words(text_a, 1, 1)),
        (5, replace_random_words(text_a, 1, 1)),
    ]
    rows += [(None, text_b), (None, text_b), (7, text_c)]
    deduplicated = values(NearDuplicateDetector().keep_one(documents(spark, rows)))
    assert deduplicated == [(None, text_b), rows[2], (7, text_c)]


def test_corpus_clusters_match_brute_force(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(medium_dir, "documents")]
    assert values(
        queries.near_duplicate_classes(spark, medium_dir)
    ) == brute_force_clusters(rows)
