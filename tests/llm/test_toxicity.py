"""Tests for FTRL against the published update rule, and toxicity accuracy on held-out documents."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rallyline.llm import queries
from rallyline.llm.toxicity import Ftrl, ToxicityModel, sample_labelled_documents
from tests.compare import values
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    stored,
)


def labelled(spark, make_phrase):
    """Build synthetic training examples, with every third one labelled toxic."""
    rows = [
        (
            n,
            f"{generate_text(n, 15)} {make_phrase(n, n % 3 == 0)} {generate_text(-n, 15)}",
        )
        for n in range(600)
    ]
    return documents(spark, rows, toxic=[int(n % 3 == 0) for n, _ in rows])


@pytest.mark.parametrize("monotone", [False, True])
def test_ftrl_weights_match_published_update_rule(monotone):
    rng = np.random.default_rng(1)
    learner = Ftrl(l1=0.5, epochs=2, positive_weight=1, monotone=monotone)
    examples = [rng.choice(12, 4, replace=False) for _ in range(40)]
    labels = np.array([int(3 in example) for example in examples])
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        if abs(z[i]) <= learner.l1 or (monotone and z[i] > 0):
            return 0
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return -(z[i] - math.copysign(learner.l1, z[i])) / denominator

    for example, label in [*zip(examples, labels, strict=True)] * 2:
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, example)))) - label
        for i in example:
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / learner.alpha
            z[i] += gradient - sigma * compute_weight(i)
            n[i] += gradient**2
    expected = {i: compute_weight(i) for i in range(12) if compute_weight(i)}
    actual = learner.fit(examples, labels, np.ones(12))
    assert dict(zip(*actual, strict=True)) == pytest.approx(expected, 1e-3)


def test_sharded_training_learns_sparse_model_independent_of_partitioning(spark):
    examples_df = labelled(spark, lambda n, is_toxic: "zork" if is_toxic else "")
    model, repartitioned_model = (
        ToxicityModel.fit(examples_df.repartition(n_partitions), shard_bytes=50_000)
        for n_partitions in (1, 5)
    )
    texts = pa.array([f"{generate_text(1000, 5000)} “ZORK!”", generate_text(1001, 30)])
    assert model.score(texts) == pytest.approx(repartitioned_model.score(texts))
    assert model.score(texts).round().tolist() == [1, 0]
    assert len(model.features) < 50

    for row in collect_edge_case_results(
        model.classify(make_edge_case_documents(spark)), "score"
    ):
        assert 0 <= row["score"] < 0.5 and row["predicted"] == 0


def test_learns_skip_gram_when_unigrams_are_uninformative(spark):
    def make_phrase(n, is_toxic):
        return f"you w{n} zork" if is_toxic else f"zork w{n} you"

    model = ToxicityModel.fit(labelled(spark, make_phrase))
    assert model.score(pa.array(["you new zork", "zork new you"])).round().tolist() == [
        1,
        0,
    ]


def test_padding_never_lowers_a_score(spark):
    model = ToxicityModel.fit(
        labelled(spark, lambda n, is_toxic: "zork" if is_toxic else "please")
    )
    unpadded_score, padded_score = model.score(
        pa.array(["zork", f"please {generate_text(7, 3000)} zork please"])
    )
    assert 0.5 < unpadded_score <= padded_score


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    examples_df = documents(
        spark, [(n, generate_text(n)) for n in range(20)], toxic=[label] * 20
    )
    assert ToxicityModel.fit(examples_df).score(
        pa.array([generate_text(99)])
    ).round().tolist() == [label]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    unlabelled_df = documents(spark, [(1, "text")], toxic=pa.nulls(1, pa.int32()))
    model = ToxicityModel.fit(unlabelled_df)
    assert values(model.classify(unlabelled_df), "score", "predicted") == [(0.0, 0)]
    assert model.classify(documents(spark, [])).isEmpty()


def test_training_sample_is_capped_at_max_examples(spark):
    examples_df = labelled(spark, lambda n, is_toxic: "")
    assert (
        sample_labelled_documents(examples_df, examples_df, max_examples=7).count() == 7
    )


def test_false_positive_rate_and_recall_on_held_out_documents(spark, medium_dir):
    results_by_id = {
        row[0]: row for row in values(queries.toxicity_scores(spark, medium_dir))
    }
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, *_ in results_by_id.values()
    )
    labels = [
        row for row in stored(medium_dir, "labels") if results_by_id[row["doc_id"]][1]
    ]
    predictions_by_label = [
        [results_by_id[row["doc_id"]][3] for row in labels if row["toxic"] == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.03
        and np.mean(predictions_by_label[1]) >= 0.5
    )
