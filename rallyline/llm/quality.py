"""Quality filtering using count-based heuristics and a likelihood ratio against trusted text.

Token unigrams and bigrams are hashed into buckets. One multinomial is fitted on the whole raw
corpus and one on its trusted subset. A text's score is the mean log ratio of its n-gram
probabilities. Typical text scores about 0; text whose n-grams are rare in the trusted subset scores
much lower.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyline.llm import arrays
from rallyline.llm.frames import (
    limit_arrow_batches,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityModel:
    """Holds each hash bucket's log probability ratio of trusted text to raw text."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus_df: DataFrame,
        is_trusted: Column,
        text: str = "text",
        buckets: int = 1 << 14,
        prior_count: float = 5.0,
    ) -> QualityModel:
        """Fit both multinomials in one pass over all rows. A null ``is_trusted`` counts as false.

        Raw counts are scaled to the trusted total, then both are smoothed by adding ``prior_count``
        to every bucket. Log ratios are thus near 0 with little data, and 0 without trusted text.
        """
        limit_arrow_batches(corpus_df.sparkSession)
        counts = (
            corpus_df.select(
                text_or_empty(text).alias("text"),
                is_trusted.eqNullSafe(True).alias("trusted"),
            )
            .mapInArrow(
                lambda batches: _count_buckets(batches, buckets),
                "bucket long, raw long, trusted long",
            )
            .groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
            .toArrow()
        )
        raw_counts = counts["raw"].to_numpy()
        trusted_counts = counts["trusted"].to_numpy()
        scaled_counts = raw_counts / raw_counts.sum() * trusted_counts.sum()
        ratios = np.ones(buckets)
        ratios[counts["bucket"].to_numpy()] = (trusted_counts + prior_count) / (
            scaled_counts + prior_count
        )
        return cls(np.log(ratios))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log ratio per n-gram, or 0 if it has no n-grams."""
        text_ids, bucket_ids = hash_ngrams_to_buckets(texts, len(self.log_ratios))
        totals = np.bincount(text_ids, self.log_ratios[bucket_ids], len(texts))
        return totals / np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)

    def judge(
        self, df: DataFrame, text: str = "text", threshold: float = -0.3
    ) -> DataFrame:
        """Add the ``compute_text_stats`` columns, ``base_failed``, ``kept`` and ``log_ratio``.

        A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and
        empty texts) or over ``MAX_REPEAT_PERCENT`` of its words are in repeated n-grams. It is kept
        if it passes and its log ratio is at least ``threshold``. Identical texts get the same result.
        """

        def evaluate_quality(texts: pa.Array) -> pa.StructArray:
            stats = compute_text_stats(texts)
            scores = self.score(texts)
            word_counts = stats["n_words"]
            base_failed = (word_counts < MIN_WORDS) | (
                100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
            )
            passes_filter = ~base_failed & (scores >= threshold)
            return arrays.records(
                **stats, base_failed=base_failed, kept=passes_filter, log_ratio=scores
            )

        quality_udf = make_text_udf(df.sparkSession, evaluate_quality, _VERDICT_SCHEMA)
        return with_struct_fields(df, quality_udf(text_or_empty(text)))


def hash_ngrams_to_buckets(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unigram's and bigram's text index and bucket, preserving case and punctuation."""
    tokens = arrays.tokenize_with_punctuation(texts)
    bigram_starts, bigram_hashes = tokens.grams((0, 1))
    hashes = np.concatenate((tokens.hashes, bigram_hashes))
    text_ids = np.concatenate((tokens.owners, tokens.owners[bigram_starts]))
    return text_ids, ((hashes >> 32) * buckets >> 32).view(np.int64)


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts per text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any window of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    words = arrays.tokenize_whitespace(texts)
    data, offsets = arrays.byte_view(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    word_byte_offsets = arrays.lengths_to_offsets(words.ends - words.starts)[
        arrays.lengths_to_offsets(words.counts)
    ]
    return {
        "n_words": words.counts,
        "word_chars": np.diff(word_byte_offsets) - count_per_text(data & 0xC0 == 0x80),
        "n_symbols": count_per_text(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    non_blank = np.flatnonzero(
        pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy()
    )
    text_ids = (
        pc.list_parent_indices(lines_per_text).to_numpy()[non_blank].astype(np.int64)
    )
    keys = np.sort(
        text_ids << 32 | pc.dictionary_encode(lines).indices.to_numpy()[non_blank]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: arrays.Tokens) -> np.ndarray:
    """Count words in repeated windows, finding candidates by hash and verifying them exactly."""
    starts, hashes = words.grams(range(REPEAT_WINDOW))
    starts = starts[_is_duplicated(hashes + words.owners[starts].view(np.uint64))]
    candidate_indices = _window_coverage(starts, len(words.owners))
    spans = np.column_stack(
        (words.starts[candidate_indices], words.ends[candidate_indices])
    ).ravel()
    words_and_gaps = arrays.to_binary_array(
        words.data, np.append(spans, len(words.data))
    )
    encoded_words = pc.dictionary_encode(
        words_and_gaps.take(np.arange(0, len(spans), 2))
    )
    positions = np.searchsorted(candidate_indices, starts)[:, None] + np.arange(
        REPEAT_WINDOW
    )
    windows = np.column_stack(
        (words.owners[starts], encoded_words.indices.to_numpy()[positions])
    )
    packed = arrays.to_binary_array(
        windows.ravel(), np.arange(len(starts) + 1) * windows.shape[1]
    )
    window_ids = pc.dictionary_encode(packed).indices.to_numpy()
    repeated_indices = _window_coverage(
        starts[np.bincount(window_ids)[window_ids] > 1], len(words.owners)
    )
    return np.bincount(words.owners[repeated_indices], minlength=len(words.counts))


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = pa.array(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    return pc.is_in(values, duplicates).to_numpy(zero_copy_only=False)


def _window_coverage(starts: np.ndarray, word_count: int) -> np.ndarray:
    """Return the indices of the words covered by the windows beginning at ``starts``."""
    is_covered = np.zeros(word_count, bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _count_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = {is_trusted: np.zeros(buckets, np.int64) for is_trusted in (False, True)}
    for batch in batches:
        for is_trusted, totals in counts.items():
            for texts in arrays.iter_text_slices(
                batch["text"].filter(pc.equal(batch["trusted"], is_trusted))
            ):
                totals += np.bincount(
                    hash_ngrams_to_buckets(texts, buckets)[1], minlength=buckets
                )
    raw_counts = counts[False] + counts[True]
    bucket_ids = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": bucket_ids,
            "raw": raw_counts[bucket_ids],
            "trusted": counts[True][bucket_ids],
        }
    )
