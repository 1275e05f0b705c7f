"""Benchmark contamination detection using only native Spark expressions.

1. Select enough of each item's highest-weight shingles as anchors that every match must contain at
   least one, regardless of truncation or edits. Compute SimHash fingerprints of their bigrams over
   windows that fit within an anchor.
2. Fingerprint documents at the same window sizes, and use a multi-index to find every window within
   the Hamming radius of an anchor window. A document containing an anchor always has a window at
   distance 0.
3. Verify each candidate document against the item by exact shingle matching.

The corpus is scanned once, or up to three times if some items have fewer than 5 words. It is then
reread to fetch candidate texts, and is shuffled only if there are too many candidate keys to
broadcast.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from rallyline.llm.frames import attach, text_or_empty
from rallyline.llm.simhash import HammingIndex, window_fingerprints
from rallyline.sources.folders import Workspace, materialise

# Window sizes, in features. Longer anchors are covered by all their windows of the largest size.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 39, 47)

_SIMILARITY_DIGITS = 9
_WORD_HASHES = "transform(words, word -> xxhash64(word))"
_PAIR_HASHES = (
    "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
)


@dataclass(frozen=True)
class _ScanConfig:
    """Corpus scan settings for anchors with at least ``least_words`` words."""

    least_words: int
    hashes: str
    stride: int


# Each anchor uses the last config whose minimum length it meets, so short anchors do not affect how
# others are found. Unigrams are used only when there are no bigrams, because common words make
# windows look alike.
_SCAN_CONFIGS = (
    _ScanConfig(1, _WORD_HASHES, 1),
    _ScanConfig(2, _PAIR_HASHES, 1),
    _ScanConfig(5, _PAIR_HASHES, 2),
)


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a benchmark table of item keys and texts.

    Texts are tokenized into lowercase alphanumeric words. Similarity is weighted containment: the
    weighted fraction of an item's distinct shingles that appear in the document. A shingle's weight
    is 1 / the number of distinct item texts containing it, which downweights shared question
    templates. An item shorter than a shingle is treated as one shingle; an item with no words never
    matches.

    At most about ``max_entries`` index rows are broadcast at once; larger indexes are searched in
    blocks.
    """

    benchmark: DataFrame
    item_key: str = "item_id"
    item_text: str = "text"
    threshold: float = 0.8
    shingle_words: int = 5
    index: HammingIndex = field(default_factory=HammingIndex)
    max_entries: int = 2_000_000

    def matches(
        self, documents: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return unique (document key, item key, ``similarity``) rows that meet the threshold."""
        matches = self._matches(documents, key_col, text_col)
        group_keys = (
            col("document.key").alias(key_col),
            col("item").alias(self.item_key),
        )
        return matches.groupBy(*group_keys).agg(F.max("similarity").alias("similarity"))

    def flag(
        self, documents: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``contaminated``, ``n_items``, and the key and ``similarity`` of the closest item.

        Ties are broken by the smallest item key. Uncontaminated rows, including those with null or
        empty text, get a null item key and similarity 0. Each row is evaluated on its own text,
        even when keys are null or duplicated.
        """
        matches = self._matches(documents, key_col, text_col)
        summary = matches.groupBy(col("document").alias("key")).agg(
            count("*").alias("n_items"),
            F.min(struct(-col("similarity"), "item"))["item"].alias(self.item_key),
            F.max("similarity").alias("similarity"),
        )
        return (
            attach(
                documents,
                _record_identity(key_col, text_col),
                summary,
                col(key_col),
                matches.count(),
            )
            .withColumn("contaminated", col("n_items").isNotNull())
            .fillna(0, ["n_items", "similarity"])
        )

    def _matches(self, documents: DataFrame, key_col: str, text_col: str) -> DataFrame:
        corpus = documents.select(
            _record_identity(key_col, text_col).alias("document"),
            col(text_col).alias("text"),
        )
        texts = (
            self.benchmark.select(
                col(self.item_key).alias("item"), _tokenize(self.item_text)
            )
            .filter("size(words) > 0")
            .groupBy("words")
            .agg(collect_set(struct("item")).alias("items"))
            .withColumn("key", xxhash64("words"))
        )
        with Workspace(documents.sparkSession, "benchmark") as workspace:
            texts = workspace.materialise(texts, "texts")
            shingles = workspace.materialise(self._weighted_shingles(texts), "shingles")
            anchors = workspace.materialise(self._anchors(shingles), "anchors")
            pairs = workspace.materialise(
                self._candidates(corpus, anchors, workspace), "pairs"
            )
            verified = workspace.materialise(
                self._verified(corpus, pairs, shingles), "verified"
            )
            matches = attach(
                verified, col("key"), texts.select("key", "items"), col("document")
            )
            matches = matches.select("document", inline("items"), "similarity")
            return materialise(matches, "benchmark-matches")

    def _weighted_shingles(self, texts: DataFrame) -> DataFrame:
        """Return distinct shingles per item text with ``width`` and normalized weight ``share``."""
        width = least(F.size("words"), lit(self.shingle_words))
        shingles = texts.withColumn("width", width).select(
            "key", "width", explode(array_distinct(_shingles())).alias("shingle")
        )
        weights = shingles.groupBy(col("shingle").alias("key")).agg(
            (1 / count("*")).alias("weight")
        )
        normalized_weight = col("weight") / F.sum("weight").over(
            Window.partitionBy("key")
        )
        weighted = attach(shingles, col("shingle"), weights, col("key"))
        return weighted.select(*shingles.columns, normalized_weight.alias("share"))

    def _anchors(self, shingles: DataFrame) -> DataFrame:
        """Select anchor shingles by prefix filtering and return their ``words``.

        Drops each item's lowest-weight shingles whose cumulative weight is below the threshold.
        """
        # On equal weights, keep longer shingles since they are less likely to match by chance.
        weight_window = Window.partitionBy("key").orderBy(
            "share", length("shingle"), "shingle"
        )
        return (
            shingles.withColumn("reached", F.sum("share").over(weight_window))
            .filter(col("reached") >= self.threshold - 10**-_SIMILARITY_DIGITS)
            .select("key", split("shingle", " ").alias("words"))
        )

    def _candidates(
        self, corpus: DataFrame, anchors: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return (document, item text ``key``) pairs where the document may contain an anchor."""
        corpus = corpus.select("document", _tokenize("text"))
        scan_id_expr = sum(
            (F.size("words") >= scan.least_words).cast("int")
            for scan in _SCAN_CONFIGS[1:]
        )
        candidate_dfs = []
        for (scan_id,) in anchors.select(scan_id_expr).distinct().collect():
            scan = _SCAN_CONFIGS[scan_id]
            hashed = anchors.filter(scan_id_expr == scan_id).withColumn(
                "hashes", expr(scan.hashes)
            )
            anchor_windows = workspace.materialise(
                _anchor_windows(hashed, scan.stride), f"windows-{scan_id}"
            )
            candidate_dfs += self._near_windows(corpus, anchor_windows, scan)
        if not candidate_dfs:
            return corpus.select("document", lit(0).cast("long").alias("key")).limit(0)
        return functools.reduce(DataFrame.union, candidate_dfs).distinct()

    def _near_windows(
        self, corpus: DataFrame, anchor_windows: DataFrame, scan: _ScanConfig
    ) -> Iterator[DataFrame]:
        """Yield, per index block, the candidate pairs with windows within the Hamming radius."""
        counts_by_size = dict(anchor_windows.groupBy("size").count().collect())
        num_entries = (
            sum(counts_by_size.values()) * self.index.blocks * len(self.index.variants)
        )
        num_blocks = math.ceil(num_entries / self.max_entries)

        corpus = corpus.select("document", expr(scan.hashes).alias("hashes"))
        corpus_windows = window_fingerprints(corpus, list(counts_by_size), scan.stride)
        block_id = pmod(xxhash64(*anchor_windows.columns), lit(num_blocks))
        for block in range(num_blocks):
            block_entries = broadcast(
                self.index.entries(anchor_windows.filter(block_id == block))
            )
            yield self.index.search(corpus_windows, block_entries).select(
                "document", "key"
            )

    def _verified(
        self, corpus: DataFrame, pairs: DataFrame, shingles: DataFrame
    ) -> DataFrame:
        """Compute exact ``similarity`` for candidate pairs and keep those meeting the threshold."""
        shingles_by_item = shingles.groupBy("key", "width").agg(
            collect_list(struct("shingle", "share")).alias("wanted")
        )
        document = col("document")
        pair_shingles = attach(pairs, col("key"), shingles_by_item, document).select(
            "document", "key", "width", inline("wanted")
        )
        # Shingle each document once per width, regardless of how many candidate items it has.
        target_shingles = pair_shingles.groupBy("document", "width").agg(
            collect_set("shingle").alias("sought")
        )
        candidate_docs = pairs.selectExpr(
            "document AS key", "true AS is_suspect"
        ).distinct()
        matched_shingles = (
            attach(corpus, document, candidate_docs, document, pairs.count())
            .filter("is_suspect")
            .join(target_shingles, "document")
            .select("document", "width", "sought", _tokenize("text"))
            .select("document", explode(array_intersect(_shingles(), "sought")))
            .toDF("document", "shingle")
        )
        # Sum in sorted order so the floating-point result is deterministic.
        similarity = aggregate(
            sort_array(collect_list("share")), lit(0.0), lambda acc, x: acc + x
        )
        return (
            pair_shingles.join(matched_shingles, ["document", "shingle"], "left_semi")
            .groupBy("document", "key")
            .agg(F.round(similarity, _SIMILARITY_DIGITS).alias("similarity"))
            .filter(col("similarity") >= self.threshold)
        )


def _record_identity(key_col: str, text_col: str) -> Column:
    return struct(col(key_col).alias("key"), xxhash64(text_col).alias("digest"))


def _tokenize(text_col: str) -> Column:
    pattern = lit(r"[\p{L}\p{M}\p{N}]++")
    return regexp_extract_all(lower(text_or_empty(text_col)), pattern, 0).alias("words")


def _shingles() -> Column:
    """Build shingles of ``width`` consecutive tokens from the ``words`` column."""
    starts = expr("sequence(1, greatest(size(words) - width + 1, 1))")
    return transform(
        starts, lambda start: array_join(F.slice("words", start, "width"), " ")
    )


def _anchor_windows(anchors: DataFrame, stride: int) -> DataFrame:
    """Return the distinct window fingerprints of each item text's anchors.

    Window sizes are chosen so that a document scanned at ``stride`` has a full window inside every
    occurrence of the anchor.
    """
    valid_sizes = F.filter(
        lit(list(WINDOW_SIZES)), lambda n: n + stride - 1 <= F.size("hashes")
    )
    sized_anchors = anchors.select(
        "key", "hashes", array_max(valid_sizes).alias("own_size")
    )
    sizes = [size for (size,) in sized_anchors.select("own_size").distinct().collect()]
    return (
        window_fingerprints(sized_anchors, sizes, 1)
        .filter("size = own_size")
        .select("key", "size", "fingerprint")
        .distinct()
    )
