"""Tests for text statistics against a Python reference, and quality filtering against labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    lit,
    split,
    transform,
    upper,
)

from rallyline.llm import queries
from rallyline.llm.quality import (
    QualityModel,
    hash_ngrams_to_buckets,
    compute_text_stats,
)
from tests.compare import values
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    stored,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(text):
    n_words, *_, n_repeat_words = counted(text)
    return n_words < 20 or 100 * n_repeat_words > 30 * n_words


text_fragments = st.sampled_from(
    ["a ", "a ", "a\n", "é\t", "#", "\r\n", "\x1c", "\xa0", "long-long-word "]
)
short_texts = st.lists(text_fragments, max_size=60).map("".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(short_texts, min_size=1, max_size=4), st.integers(1, 3))
def test_text_stats_match_reference(texts, n_repeats):
    texts = [text * n_repeats for text in texts]
    stats = compute_text_stats(pa.array(["before", *texts])[1:])
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS), strict=True)) == list(
        map(counted, texts)
    )


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials(spark):
    texts = [generate_text(1), generate_text(2), "BUY!! NOW!! " * 30, None]
    trusted = [True, None, False, True]
    corpus_df = documents(spark, list(enumerate(texts)), trusted=trusted)
    model = QualityModel.fit(corpus_df, col("trusted"), buckets=64, prior_count=0.5)

    ngram_buckets = [
        hash_ngrams_to_buckets(pa.array([text or ""]), 64)[1] for text in texts
    ]
    frequencies = np.bincount(np.concatenate(ngram_buckets), minlength=64) / sum(
        map(len, ngram_buckets)
    )
    histograms = np.bincount(ngram_buckets[0], minlength=64), frequencies * len(
        ngram_buckets[0]
    )
    target_probs, raw_probs = (
        (counts + 0.5) / (counts + 0.5).sum() for counts in histograms
    )
    expected = [
        np.log(target_probs[buckets] / raw_probs[buckets]).mean() if len(buckets) else 0
        for buckets in ngram_buckets
    ]
    actual = values(model.judge(corpus_df), "doc_id", "log_ratio")
    assert [ratio for _, ratio in actual] == pytest.approx(expected)


def test_only_base_rules_apply_without_trusted_text(spark):
    edge_case_df = make_edge_case_documents(spark)
    for row in collect_edge_case_results(
        QualityModel.fit(edge_case_df, lit(False)).judge(edge_case_df), "kept"
    ):
        assert tuple(row[name] for name in COUNT_COLUMNS) == counted(row["text"])
        assert row["base_failed"] == fails_base_rules(row["text"]) != row["kept"]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert QualityModel.fit(empty_df, lit(True)).judge(empty_df).isEmpty()


def test_drops_low_quality_and_keeps_high_quality_documents(spark, medium_dir):
    texts = [row["text"] for row in stored(medium_dir, "documents")]
    actual = values(queries.quality_verdicts(spark, medium_dir))
    assert [row[1:7] for row in actual] == [
        (*counted(text), fails_base_rules(text)) for text in texts
    ]

    labels_df = queries.read_table(spark, medium_dir, "labels")
    corpus_df = queries.read_table(spark, medium_dir, "documents")
    scored_df = queries.train_quality_model(
        corpus_df, labels_df.filter("doc_id % 2 = 0")
    ).judge(corpus_df)
    held_out_df = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    keep_rate_by_label = dict(
        values(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.15


def test_scores_text_column_derived_with_higher_order_function(spark):
    uppercase_text = array_join(
        transform(split("text", " "), lambda word: upper(word)), " "
    )
    corpus_df = spark.range(1).withColumn("text", concat_ws(" ", "id", lit("a b")))
    scored_df = QualityModel(np.zeros(8)).judge(
        corpus_df.select(uppercase_text.alias("text"))
    )
    assert values(scored_df, "n_words") == [(3,)]
