"""Toxicity classifier: logistic regression over hashed n-grams, trained with FTRL-proximal.

Features are the words, word bigrams and skip-bigrams present in a text, each scaled by its
association with the toxic class (after Wang and Manning, 2012). Per-coordinate learning rates let
rare slurs be learned in few steps, and L1 regularisation keeps all but a few hundred weights at
exactly zero. Feature weights are non-negative, so padding a text cannot lower its score. Training
rows are partitioned into bounded-size shards, each task fits one, and the weights are averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from rallyline.llm import arrays
from rallyline.llm.frames import (
    broadcast_model,
    limit_arrow_batches,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from rallyline.sources.folders import Workspace

# Words and word pairs hash into separate ranges, so the many pairs cannot collide with words.
_NUM_HASH_BUCKETS = 1 << 22
_INTERCEPT_INDEX = 2 * _NUM_HASH_BUCKETS
_WORD_PAIR_OFFSETS = ((0, 1), (0, 2))
# Maximum feature values for words, pairs and the intercept. Most pairs occur once and would
# overfit, so they need more evidence than a word to overcome the L1 penalty.
_FEATURE_SCALES = np.array([1.0, 0.25, 3.0], np.float32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimiser (McMahan et al., 2013).

    The per-coordinate learning rate is alpha / (beta + L2 norm of past gradients). With
    ``monotone``, all weights except the intercept are constrained to be non-negative.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 4
    positive_weight: float = 2.5
    monotone: bool = True

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on the examples in order. Each is an array of feature indices into ``values``.

        Returns the features with a non-zero weight and their contributions to the log odds.
        """
        features = np.flatnonzero(values)
        examples = [
            np.searchsorted(features, active[values[active] != 0])
            for active in examples
        ]
        values, (z, norms) = values[features], np.zeros((2, len(features)), np.float32)
        for _ in range(self.epochs):
            for active, label in zip(examples, labels.tolist(), strict=True):
                old_z, old_norms = z[active], norms[active]
                weights = self._weights(features[active], old_z, old_norms)
                error = float(_sigmoid((weights * values[active]).sum())) - label
                gradient = values[active] * (
                    error * self.positive_weight if label else error
                )
                new_norms = norms[active] = np.sqrt(old_norms**2 + gradient**2)
                z[active] = (
                    old_z + gradient - (new_norms - old_norms) / self.alpha * weights
                )
        contributions = self._weights(features, z, norms) * values
        return features[contributions != 0], contributions[contributions != 0].astype(
            float
        )

    def _weights(
        self, features: np.ndarray, z: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        weights = (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + norms) / self.alpha + self.l2
        )
        if self.monotone:
            weights[(weights < 0) & (features != _INTERCEPT_INDEX)] = 0
        return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse log-odds weights by feature. Hashing limits the model to 2^23 + 1 features."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text: str = "text",
        label: str = "toxic",
        learner: Ftrl | None = None,
        shard_bytes: int = 24 << 20,
    ) -> ToxicityModel:
        """Train on all rows with a non-null label (0 or 1).

        Examples are deduplicated, then sharded and ordered by hash, so the model does not depend
        on input partitioning. With no training examples, the model scores every text 0.
        """
        spark, learner = examples.sparkSession, learner or Ftrl()
        limit_arrow_batches(spark)
        labelled_df = examples.select(
            text_or_empty(text).alias("text"), col(label).cast("int").alias("label")
        )

        def fit_shard(shard: pa.Table) -> pa.Table:
            rows = [
                row
                for chunk in shard["text"].chunks
                for texts in arrays.iter_text_slices(chunk)
                for row in _feature_rows(texts)
            ]
            order = pc.sort_indices(shard["place"]).to_numpy()
            rows, labels = [rows[index] for index in order], shard["label"].to_numpy()[
                order
            ]
            features, weights = learner.fit(
                rows, labels, compute_feature_values(rows, labels)
            )
            return pa.table({"feature": features, "weight": weights * len(rows)})

        with Workspace(spark, "toxicity") as workspace:
            labelled_df = workspace.materialise(
                labelled_df.dropna().distinct(), "examples"
            )
            count, total_bytes = labelled_df.agg(
                F.count("*"), F.sum(octet_length("text") + 100)
            ).first()
            if not count:
                return cls(np.array([_INTERCEPT_INDEX]), np.array([-np.inf]))
            num_shards = math.ceil(total_bytes / shard_bytes)
            averaged = (
                labelled_df.withColumn("place", xxhash64("text", "label"))
                .withColumn("shard", pmod("place", lit(num_shards)).cast("int"))
                .repartitionById(num_shards, "shard")
                .groupBy("shard")
                .applyInArrow(fit_shard, "feature long, weight double")
                .groupBy("feature")
                .agg((F.sum("weight") / count).alias("weight"))
                .toArrow()
            )
        return cls(averaged["feature"].to_numpy(), averaged["weight"].to_numpy())

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, features = extract_text_features(texts)
        positions = (
            pc.index_in(features, pa.array(self.features)).fill_null(-1).to_numpy()
        )
        keys = np.unique(text_indices[positions >= 0] << 32 | positions[positions >= 0])
        return _sigmoid(
            np.bincount(keys >> 32, self.weights[keys & 0xFFFFFFFF], len(texts))
        )

    def classify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        Null and empty texts get the intercept-only score.
        """
        spark = documents.sparkSession
        model_broadcast = broadcast_model(spark, self)

        def predict_batch(texts: pa.Array) -> pa.StructArray:
            scores = model_broadcast.value.score(texts)
            return arrays.records(
                score=scores, predicted=(scores >= 0.5).astype(np.int32)
            )

        predict_udf = make_text_udf(spark, predict_batch, "score double, predicted int")
        return with_struct_fields(documents, predict_udf(text_or_empty(text)))


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 40_000,
) -> DataFrame:
    """Return the text and label for up to ``max_examples`` labelled keys, sampled by key hash."""
    sample_df = (
        labels.select(key, label)
        .dropna()
        .orderBy(xxhash64(key), label)
        .limit(max_examples)
    )
    return documents.select(key, text).join(broadcast(sample_df), key).drop(key)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text and feature indices for every word, pair and intercept, including duplicates."""
    words = arrays.tokenize_alphanumeric(pc.utf8_lower(texts))
    text_indices = [words.owners, np.arange(len(texts))]
    features = [
        words.hashes.view(np.int64) & _NUM_HASH_BUCKETS - 1,
        np.full(len(texts), _INTERCEPT_INDEX),
    ]
    for offsets in _WORD_PAIR_OFFSETS:
        starts, hashes = words.grams(offsets)
        text_indices.append(words.owners[starts])
        features.append(
            hashes.view(np.int64) & _NUM_HASH_BUCKETS - 1 | _NUM_HASH_BUCKETS
        )
    return np.concatenate(text_indices), np.concatenate(features)


def compute_feature_values(
    examples: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Compute each feature's value from the smoothed toxic rate of the examples containing it.

    The value is 0 at or below the base rate across all features, and approaches the feature's
    maximum as the rate approaches 1.
    """
    counts = np.zeros(_INTERCEPT_INDEX + 1, np.int32)
    for active in compress(examples, labels != 0):
        counts[active] += 1
    toxic_features = np.flatnonzero(counts)
    toxic_counts = counts[toxic_features]
    for active in compress(examples, labels == 0):
        counts[active] += 1
    base_rate = toxic_counts.sum() / (counts.sum() + 1)
    association = ((toxic_counts - 0.5) / (counts[toxic_features] + 1) - base_rate) / (
        1 - base_rate
    )
    del counts
    values = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
    values[toxic_features] = (
        association.clip(min=0) * _FEATURE_SCALES[toxic_features // _NUM_HASH_BUCKETS]
    )
    values[_INTERCEPT_INDEX] = _FEATURE_SCALES[-1]
    return values


def _feature_rows(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct feature indices for each text."""
    text_indices, features = extract_text_features(texts)
    keys = np.sort(text_indices << 32 | features)
    keys = keys[arrays.find_run_starts(keys)]
    return np.split(keys.astype(np.int32), arrays.find_run_starts(keys >> 32)[1:])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
