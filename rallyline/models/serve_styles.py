"""Serve style clustering: k-means on standardised speed, ace rate and fault rate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from rallyline.functions.numbers import is_finite, share
from rallyline.functions.tennis import is_ace, is_fault, is_serve
from rallyline.operators.rows import once
from rallyline.sources.folders import materialise

STYLE_FEATURES = ("avg_speed", "ace_rate", "fault_rate")

# The grid summary used to initialise the centroids has at most (_GRID_STEPS + 1) ** 3 rows.
_GRID_STEPS = 32
_SEED_TRIALS = 40
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3


def performances(events: DataFrame) -> DataFrame:
    """Aggregate serve statistics per match and player, using only serves with a finite speed."""
    serves = events.filter(is_serve() & is_finite("speed_kmh"))
    return (
        once(serves, "match_id", "player", "outcome", "speed_kmh")
        .groupBy("match_id", "player")
        .agg(
            avg("speed_kmh").alias("avg_speed"),
            share(is_ace()).alias("ace_rate"),
            share(is_fault()).alias("fault_rate"),
        )
    )


def with_styles(
    serve_stats: DataFrame, num_styles: int = 4, seed: int = 0
) -> DataFrame:
    """Add a ``style`` cluster id to ``performances`` output, numbered from 0 by ascending speed.

    Rows based on very few serves are outliers that trap a single k-means run in a local optimum.
    Multiple initialisations are therefore tried on a bounded-size grid summary, and only the best
    is refined on the full dataset.
    """
    serve_stats = materialise(serve_stats, "performances")
    feature_stats = serve_stats.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x), F.max(x)) for x in STYLE_FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return serve_stats.withColumn("style", lit(0))
    z_scores, bins = zip(
        *map(_standardise_and_bin, STYLE_FEATURES, feature_stats), strict=True
    )
    summary = serve_stats.groupBy(array(*bins)).agg(count("*"), *map(avg, z_scores))
    grid = np.array(sorted(row[1:] for row in summary.collect()))
    centroids = _init_centroids(
        grid[:, 1:], grid[:, 0], num_styles, np.random.default_rng(seed)
    )
    centroids = _refine_centroids(serve_stats, z_scores, centroids.tolist())
    return serve_stats.withColumn(
        "style", _nearest_centroid(z_scores, sorted(centroids))["style"]
    )


def _standardise_and_bin(
    trait: str, spread: tuple[float, ...]
) -> tuple[Column, Column]:
    """Return a feature's z-score and bin index. Bins widen with distance from the mean."""
    mean, stddev, min_value, max_value = spread
    if min_value == max_value or not stddev > 0:
        return lit(0.0), lit(0)
    z_score = (col(trait) - mean) / stddev
    low, high = np.arcsinh((np.array([min_value, max_value]) - mean) / stddev).tolist()
    return z_score, floor((asinh(z_score) - low) / (high - low) * _GRID_STEPS + 0.5)


def _nearest_centroid(
    z_scores: tuple[Column, ...], centroids: list[list[float]]
) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and index (``style``)."""
    candidates = []
    for style, centroid in enumerate(centroids):
        distance = sum(
            (z - coord) ** 2 for z, coord in zip(z_scores, centroid, strict=True)
        )
        candidates.append(struct(distance.alias("distance"), lit(style).alias("style")))
    return array_min(array(*candidates))


def _refine_centroids(
    df: DataFrame, z_scores: tuple[Column, ...], centroids: list[list[float]]
) -> list[list[float]]:
    """Run Lloyd's algorithm on all rows, one aggregation per iteration, stopping on convergence."""
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            df.withColumn("nearest", _nearest_centroid(z_scores, centroids))
            .groupBy("nearest.style")
            .agg(count("*"), F.sum("nearest.distance"), array(*map(avg, z_scores)))
            .collect()
        )
        cost = improvement = 0.0
        for style, size, cluster_cost, mean in clusters:
            cost += cluster_cost
            improvement += size * np.sum(np.subtract(mean, centroids[style]) ** 2)
            centroids[style] = mean
        if improvement <= _CONVERGENCE_TOLERANCE * max(cost, 1.0):
            break
    return centroids


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of the best weighted k-means++ run (Arthur and Vassilvitskii, 2007)."""
    if len(points) <= k:
        return points

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            membership = (
                np.eye(k)[squared_distances(centroids).argmin(axis=1)].T * weights
            )
            sizes = membership.sum(axis=1, keepdims=True)
            new_centroids = np.divide(
                membership @ points, sizes, out=centroids.copy(), where=sizes > 0
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids

    runs = (run_kmeans() for _ in range(_SEED_TRIALS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
