"""Tests for PPM code lengths against a reference coder, and accuracy on held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rallyline.llm import queries
from rallyline.llm.language import LanguageModel
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    stored,
)

TRAINING_EXAMPLES = [
    (generate_text(1, 300), "aa"),
    (generate_text(2), "aa"),
    ("the cat sat on the mat, " * 9, "bb"),
]
TRAINING_EXAMPLES += [(None, "bb"), ("never learned", None)]


def normalize_and_pad(text, order):
    return b"\0" * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", (text or "").lower().encode()
    )


def reference_ppm_bits(text, examples, order, min_count):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (normalize_and_pad(example, order) for example in examples):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    bits, data = 0.0, normalize_and_pad(text, order)
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                b: n
                for b, n in context_counts[data[pos - length : pos]].items()
                if n >= min_count
            }
            total = sum(n for b, n in counts.items() if b not in excluded) + len(counts)
            if counts:
                bits -= math.log2(counts.get(data[pos], len(counts)) / total)
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit_language_model(spark, **fit_kwargs):
    texts, languages = zip(*TRAINING_EXAMPLES, strict=True)
    return LanguageModel.fit(
        documents(spark, list(enumerate(texts)), lang=languages), **fit_kwargs
    )


@pytest.mark.parametrize("node_budget", [10**6, 700])
def test_code_lengths_match_reference_ppm_coder(spark, node_budget):
    model = fit_language_model(spark, order=3, node_budget=node_budget)
    texts = [generate_text(5, 30), "", "a", "The MAT!!  sat; 日本", "  zzz qqq"]
    lengths = model.code_lengths(pa.array(texts))
    assert (
        sum(len(level.grams) for tree in model.trees.values() for level in tree.levels)
        <= node_budget
    )
    for column, language in enumerate(["aa", "bb"]):
        examples = [text for text, label in TRAINING_EXAMPLES if label == language]
        min_count = (
            sum(len(normalize_and_pad(text, 0)) for text in examples)
            * 2
            * 4
            / node_budget
        )
        expected = [reference_ppm_bits(text, examples, 3, min_count) for text in texts]
        assert lengths[:, column] == pytest.approx(expected)


def test_edge_case_rows_are_undetermined_only_without_letters(spark):
    for row in collect_edge_case_results(
        fit_language_model(spark).identify(make_edge_case_documents(spark)), "score"
    ):
        assert (
            (row["lang_pred"] == "und")
            == (row["text"] in EDGE_CASE_TEXTS[:4])
            == (row["score"] == 0)
        )
        assert 0 <= row["score"] <= 1


def test_ties_are_broken_alphabetically(spark):
    same_text_df = documents(spark, [(1, "same"), (2, "same")], lang=["y", "x"])
    predictions_df = LanguageModel.fit(same_text_df).identify(same_text_df)
    assert values(predictions_df, "lang_pred", "score") == [("x", 0.5)] * 2


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = LanguageModel.fit(make_edge_case_documents(spark))
    assert set(
        values(model.identify(make_edge_case_documents(spark)), "lang_pred")
    ) == {("und",)}
    assert model.identify(documents(spark, [])).isEmpty()


def test_accuracy_on_held_out_documents(spark, medium_dir):
    ground_truth = stored(medium_dir, "documents")
    predictions = values(
        queries.language_predictions(spark, medium_dir).drop("score", "code_bits")
    )
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, is_held_out, _ in predictions
    )
    is_correct = [
        lang_pred == row["lang"]
        for (_, is_held_out, lang_pred), row in zip(
            predictions, ground_truth, strict=True
        )
        if is_held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97
