"""Tests for nearest-neighbour search against a brute-force baseline, and for approximate recall."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from rallyline.jobs import knowledge
from rallyline.models.embedding import HashingEmbedder
from rallyline.models.vector_index import VectorIndex
from rallyline.operators import retrieval, vectors
from rallyline.operators.commentary import Commentator
from rallyline.operators.neighbours import (
    NeighbourSearch,
    explode_ranked_hits,
    normalize_embeddings,
)
from rallyline.plans import commentary, commentary_sql
from rallyline.plans.shared_sql import EVENTS, IS_SIGNIFICANT, QUERY_TEXT
from rallyline.schemas import KNOWLEDGE_DOCS, RETRIEVAL_REQUESTS, TENNIS_EVENTS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    records,
    values,
)
from tests.samples import fast_ace, make_dataframe, read_rows

TILED_OPTIONS = {"broadcast_limit": 0, "tile_rows": 25}

_random = np.random.default_rng(5)
# Use small integers to produce many duplicate vectors and tied distances.
DOCUMENTS = _random.integers(0, 3, (120, 4)).astype(float)
QUERIES = np.vstack([_random.integers(0, 3, (40, 4)), np.ones((20, 4))])


def brute_force_top_k(queries, documents, k=3):
    hits = []
    for query_id, query in enumerate(queries):
        ranked = sorted(
            (float(((query - doc_vector) ** 2).sum()), n)
            for n, doc_vector in enumerate(documents)
        )
        hits += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], 1)
        ]
    return hits


def make_documents_df(spark, embeddings):
    rows = [{"doc_id": n, "embedding": vector} for n, vector in enumerate(embeddings)]
    return make_dataframe(spark, KNOWLEDGE_DOCS, rows[::-1])


def make_requests_df(spark, embeddings):
    rows = [{"query_id": n, "embedding": vector} for n, vector in enumerate(embeddings)]
    return make_dataframe(spark, RETRIEVAL_REQUESTS, rows)


@pytest.mark.parametrize("limits", [{}, TILED_OPTIONS], ids=["broadcast", "tiles"])
@pytest.mark.parametrize("stored", [2, 120])
@pytest.mark.usefixtures("as_if_large")
def test_exact_search_matches_brute_force(spark, limits, stored):
    search = NeighbourSearch(make_documents_df(spark, DOCUMENTS[:stored]), 4, **limits)
    result_df = search.with_hits(make_requests_df(spark, [*QUERIES, None]), k=3)
    assert values(explode_ranked_hits(result_df, "query_id")) == brute_force_top_k(
        QUERIES, DOCUMENTS[:stored]
    )
    assert values(result_df.filter("size(hits) = 0"), "query_id") == [(len(QUERIES),)]


def test_near_ties_rank_correctly_for_large_magnitude_vectors():
    documents = np.hstack([np.full((300, 1), 1e9), _random.random((300, 3))]).astype(
        np.float32
    )
    queries = documents[:40] + np.float32([0, 0.01, 0, 0])
    actual = vectors.nearest(queries, np.arange(300), documents, k=3)
    expected = brute_force_top_k(queries.astype(float), documents.astype(float))
    assert actual.doc_ids.tolist() == [doc_id for _, _, doc_id, _ in expected]


def test_normalized_vectors_rank_by_cosine_similarity(spark):
    documents_df = normalize_embeddings(
        make_documents_df(spark, [[1.0, 0.9], [100.0, 0.0], [0.0, 0.0]])
    )
    result_df = retrieval.search_by_vector(
        normalize_embeddings(make_requests_df(spark, [[2.0, 0.0]])), documents_df, 3, 2
    )
    assert values(explode_ranked_hits(result_df), "hit_rank", "doc_id") == [
        (1, 1),
        (2, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_saved_index_is_exact_with_all_probes_and_returns_k_hits_with_one(
    spark, tmp_path
):
    VectorIndex.build(make_documents_df(spark, DOCUMENTS), 4, str(tmp_path))
    index = VectorIndex(spark, str(tmp_path))

    def search_index(probes, k, **limits):
        result_df = index.search(probes, **limits).with_hits(
            make_requests_df(spark, QUERIES), k
        )
        return values(explode_ranked_hits(result_df, "query_id"))

    assert search_index(len(index.sizes), k=3) == brute_force_top_k(QUERIES, DOCUMENTS)
    single_probe_hits = search_index(1, k=40)
    assert len(single_probe_hits) == 40 * len(QUERIES)
    assert search_index(1, k=40, **TILED_OPTIONS) == single_probe_hits


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_similarity_join_recall_is_at_least_90_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_hits = sorted(
        connect_duckdb(data_dir).sql(commentary_sql.SIMILARITY_JOIN).fetchall()
    )
    approx_hits = values(commentary.approx_similarity_join(spark, data_dir))
    assert [hit[:2] for hit in approx_hits] == [hit[:2] for hit in exact_hits]
    max_distances = {query_id: distance for query_id, _, _, distance in exact_hits}
    assert (
        np.mean(
            [
                distance <= max_distances[query_id] + 1e-9
                for query_id, _, _, distance in approx_hits
            ]
        )
        >= 0.9
    )

    doc_vectors = {
        row["doc_id"]: row["embedding"] for row in read_rows(data_dir, KNOWLEDGE_DOCS)
    }
    query_vectors = {
        row["query_id"]: row["embedding"]
        for row in read_rows(data_dir, RETRIEVAL_REQUESTS)
    }
    for query_id, _, doc_id, distance in approx_hits:
        assert distance == pytest.approx(
            (np.subtract(query_vectors[query_id], doc_vectors[doc_id]) ** 2).sum()
        )


def test_default_search_maintains_recall_on_unclustered_vectors(spark, tmp_path):
    documents = _random.normal(size=(900, 32))
    queries = _random.normal(size=(60, 32))
    index = VectorIndex.build(make_documents_df(spark, documents), 32, str(tmp_path))
    hits_df = explode_ranked_hits(
        index.search().with_hits(make_requests_df(spark, queries), 3), "query_id"
    )
    exact_hits = {
        (query_id, doc_id)
        for query_id, _, doc_id, _ in brute_force_top_k(queries, documents)
    }
    assert len(
        exact_hits.intersection(values(hits_df, "query_id", "doc_id"))
    ) >= 0.9 * len(exact_hits)


def test_recall_curve_matches_measured_recall_per_probe_count(spark, tmp_path):
    documents = _random.random((400, 4))
    queries = _random.random((60, 4))
    index = VectorIndex.build(make_documents_df(spark, documents), 4, str(tmp_path))
    exact_hits = {
        (query_id, doc_id)
        for query_id, _, doc_id, _ in brute_force_top_k(queries, documents)
    }
    curve = values(
        index.recall(make_requests_df(spark, queries), 3), "probes", "recall"
    )
    assert curve[-1][1] == 1
    for probes, recall in curve[:2]:
        result_df = index.search(probes).with_hits(make_requests_df(spark, queries), 3)
        hits_df = explode_ranked_hits(result_df, "query_id")
        assert (
            len(exact_hits.intersection(values(hits_df, "query_id", "doc_id")))
            / len(exact_hits)
            == recall
        )


def notable_aces(data_dir):
    sql = f"SELECT event_id, {QUERY_TEXT}, player, tournament FROM {EVENTS} WHERE {IS_SIGNIFICANT}"
    return connect_duckdb(data_dir).sql(sql).fetchall()


def read_texts_by_id(data_dir):
    rows = sorted(
        (row["doc_id"], row["doc_text"]) for row in read_rows(data_dir, KNOWLEDGE_DOCS)
    )
    return {doc_id: text for doc_id, text in rows if text is not None}


def embed_texts(spark, texts):
    documents_df = make_dataframe(
        spark,
        KNOWLEDGE_DOCS,
        [{"doc_id": n, "doc_text": t} for n, t in enumerate(texts)],
    )
    embedded_rows = values(
        HashingEmbedder().transform(documents_df, "doc_text"), "doc_id", "embedding"
    )
    return np.array([vector for _, vector in embedded_rows])


def test_text_search_and_knowledge_gaps_match_brute_force(spark, odd_dir):
    aces = notable_aces(odd_dir)
    texts = read_texts_by_id(odd_dir)
    hits = brute_force_top_k(
        embed_texts(spark, [ace[1] for ace in aces]), embed_texts(spark, texts.values())
    )
    expected = [
        (aces[q][0], rank, aces[q][1], list(texts)[n], distance)
        for q, rank, n, distance in hits
    ]
    assert_same_rows(
        values(commentary.retrieve_event_context(spark, odd_dir)), expected
    )

    grounded_queries = {
        q for q, _, n, _ in hits if aces[q][2] in list(texts.values())[n]
    }
    ungrounded_players = [
        ace[2] for q, ace in enumerate(aces) if q not in grounded_queries
    ]
    gaps = values(commentary.knowledge_gaps(spark, odd_dir), "player", "ungrounded")
    assert dict(gaps) == {
        player: ungrounded_players.count(player) for player in ungrounded_players
    }


def test_retrieved_context_mentions_player_or_tournament(spark, medium_dir):
    texts = read_texts_by_id(medium_dir)
    contexts = defaultdict(str)
    hits_df = commentary.retrieve_event_context(spark, medium_dir)
    for event_id, doc_id in values(hits_df, "event_id", "doc_id"):
        contexts[event_id] += texts[doc_id]
    corpus = "\n".join(texts.values())
    is_relevant = [
        player in contexts[event_id] or tournament in contexts[event_id]
        for event_id, _, player, tournament in notable_aces(medium_dir)
        if player in corpus
    ]
    assert np.mean(is_relevant) >= 0.95


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_knowledge_base_has_one_deterministic_embedding_per_current_text(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    documents_df = commentary.build_knowledge_base(spark, data_dir)
    assert_matches_sql(
        documents_df.drop("embedding"), data_dir, commentary_sql.CURRENT_ARTICLES
    )
    texts, embeddings = zip(*values(documents_df, "doc_text", "embedding"), strict=True)
    assert np.array_equal(embeddings, embed_texts(spark, texts))
    assert len(set(map(tuple, embeddings))) == len(set(texts))


def test_embedder_does_not_truncate_long_text(spark):
    query, with_name, without_name = embed_texts(
        spark, ["Ada", "filler " * 50_000 + "Ada", "filler " * 50_000]
    )
    assert query @ with_name > 0.2 > query @ without_name


def test_non_finite_embedding_raises(spark):
    class NanEmbedder:
        dimension = 2

        def embed(self, texts):
            return [[1.0, float("nan")]] * len(texts)

    documents_df = make_dataframe(spark, KNOWLEDGE_DOCS, [{"doc_text": "x"}])
    with pytest.raises(PythonException, match="2 finite numbers"):
        retrieval.with_embedding(documents_df, "doc_text", NanEmbedder()).collect()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_seed_player_records_creates_one_document_per_player(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    seeded_df = commentary.seed_player_records(spark, data_dir)
    assert_matches_sql(
        seeded_df.select(seeded_df.columns[:6]), data_dir, commentary_sql.PLAYER_RECORDS
    )
    doc_ids = [row["doc_id"] for row in read_rows(data_dir, KNOWLEDGE_DOCS)]
    for row in records(seeded_df):
        facts = [row[name] for name in seeded_df.columns[:6] if row[name] is not None]
        assert all(str(fact) in row["doc_text"] for fact in facts)
        assert np.linalg.norm(row["embedding"]) == pytest.approx(1)
        doc_ids.append(row["doc_id"])
    assert len(set(doc_ids)) == len(doc_ids)


def test_upsert_replaces_player_records_used_in_commentary(spark, tmp_path):
    collection = knowledge.open_collection(spark, str(tmp_path))
    for ace_count in (1, 3):
        events_df = make_dataframe(
            spark, TENNIS_EVENTS, [fast_ace(n) for n in range(ace_count)]
        )
        knowledge.upsert_player_records(collection, events_df, HashingEmbedder())
    line = (
        Commentator(collection.read(), reuse_vectors=True).with_lines(events_df).first()
    )
    assert collection.read().count() == 1 and "record of 3 aces" in line.commentary_text
