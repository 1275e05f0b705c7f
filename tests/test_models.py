"""Tests comparing fitted models with NumPy reference implementations on holdout data."""

import numpy as np
import pytest

from rallyline.models import lap_time, ratings, serve_styles
from rallyline.plans import racing, tennis, tennis_sql
from rallyline.plans.shared_sql import EVENTS, HOLDOUT_TIMESTAMP, LAPS
from rallyline.schemas import F1_TELEMETRY, TENNIS_EVENTS
from rallyline.sources.tables import read_table
from tests.compare import assert_matches_sql, connect_duckdb, values
from tests.samples import make_event, make_dataframe, lap


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_ace_probabilities_match_reference_logistic_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    serves = (
        connect_duckdb(data_dir)
        .sql(
            f"""SELECT event_id, outcome = 'ace' AS is_ace, event_time < {HOLDOUT_TIMESTAMP} AS is_past,
            1 AS one, speed_kmh, is_first_serve
        FROM {EVENTS} WHERE event_type = 'serve' AND outcome IS NOT NULL
            AND is_first_serve IS NOT NULL AND isfinite(speed_kmh) ORDER BY event_id"""
        )
        .df()
    )
    features = serves[["one", "speed_kmh", "is_first_serve"]].to_numpy(float)
    x_train = features[serves.is_past]
    weights = np.zeros(3)
    for _ in range(25):
        train_probs = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (serves.is_ace[serves.is_past] - train_probs)
        weights += np.linalg.solve(
            (x_train.T * train_probs * (1 - train_probs)) @ x_train, gradient
        )

    ids, labels, probs = zip(
        *values(tennis.ace_probability_model(spark, data_dir)), strict=True
    )
    holdout = serves[~serves.is_past]
    assert (list(ids), list(labels)) == (
        holdout.event_id.tolist(),
        holdout.is_ace.tolist(),
    )
    assert probs == pytest.approx(
        1 / (1 + np.exp(-features[~serves.is_past] @ weights)), abs=1e-3
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_lap_times_match_least_squares_with_per_circuit_intercepts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    laps = (
        connect_duckdb(data_dir)
        .sql(f"""SELECT *, event_time < {HOLDOUT_TIMESTAMP} AS is_past FROM {LAPS}
        WHERE lap_time_seconds > 0 AND isfinite(lap_time_seconds) AND isfinite(tyre_temp_celsius)
            AND isfinite(battery_pct) AND drs_active IS NOT NULL
        QUALIFY bool_or(is_past) OVER (PARTITION BY circuit) ORDER BY event_id""")
        .df()
    )
    circuit_one_hot = laps.circuit.to_numpy()[:, None] == laps.circuit.unique()
    design_matrix = np.hstack(
        [laps[list(lap_time.FEATURES)].to_numpy(float), circuit_one_hot]
    )
    weights = np.linalg.lstsq(
        design_matrix[laps.is_past], laps.lap_time_seconds[laps.is_past]
    )[0]

    actual = racing.lap_time_model(spark, data_dir).orderBy("event_id").toPandas()
    assert actual.event_id.tolist() == laps.event_id[~laps.is_past].tolist()
    assert np.allclose(actual.predicted_seconds, design_matrix[~laps.is_past] @ weights)
    assert np.allclose(
        actual.residual_seconds, actual.lap_time_seconds - actual.predicted_seconds
    )


def test_predicts_circuit_mean_when_features_are_constant(spark, tmp_path):
    training_laps = make_dataframe(
        spark,
        F1_TELEMETRY,
        [lap(1, lap_time_seconds=88.0), lap(2, lap_time_seconds=92.0)],
    )
    lap_time.LapTimeModel.fit(
        lap_time.get_valid_laps(training_laps), str(tmp_path / "model")
    )
    laps = make_dataframe(
        spark, F1_TELEMETRY, [lap(3, battery_pct=5.0), lap(4, circuit="Unseen")]
    )
    scored = lap_time.LapTimeModel.load(spark, str(tmp_path / "model")).score(laps)
    assert values(scored, "predicted_seconds") == [(90.0,)]


@pytest.mark.usefixtures("as_if_large")
def test_ratings_match_reference_sql_without_broadcast(spark, odd_dir):
    actual = ratings.strength_ratings(read_table(spark, odd_dir, TENNIS_EVENTS))
    assert_matches_sql(actual, odd_dir, tennis_sql.PLAYER_STRENGTH_RATINGS)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in set(labels)
    )


def reference_kmeans(points, centroids):
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == n].mean(axis=0) for n in set(labels)])
    return labels


def assert_compact_style_clusters(clustered):
    features = clustered[list(serve_styles.STYLE_FEATURES)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    rng = np.random.default_rng(1)
    initial_centroids = (rng.choice(points, 4, replace=False) for _ in range(30))
    best_wcss = min(
        within_cluster_sum_of_squares(points, reference_kmeans(points, centroids))
        for centroids in initial_centroids
    )
    assert set(clustered["style"]) == {0, 1, 2, 3}
    assert (
        within_cluster_sum_of_squares(points, clustered["style"].to_numpy())
        <= 1.02 * best_wcss
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_style_clustering_cost_is_close_to_best_reference_kmeans(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    clustered = tennis.serve_style_clusters(spark, data_dir)
    sql = f"""SELECT match_id, player, avg(speed_kmh) AS avg_speed,
            count(*) FILTER (outcome = 'ace') / count(*) AS ace_rate,
            count(*) FILTER (outcome = 'fault') / count(*) AS fault_rate
        FROM {EVENTS} WHERE event_type = 'serve' AND isfinite(speed_kmh) GROUP BY ALL"""
    assert_matches_sql(clustered.drop("style"), data_dir, sql)
    assert_compact_style_clusters(clustered.toPandas())


@pytest.mark.parametrize(
    ("speeds", "styles"), [([180.1] * 5, [0] * 5), ([150.0, 150.0, 200.0], [0, 0, 1])]
)
def test_identical_features_map_to_same_cluster(spark, speeds, styles):
    serves = [
        make_event(n, match_id=f"m{n}", speed_kmh=speed)
        for n, speed in enumerate(speeds)
    ]
    clustered = serve_styles.with_styles(
        serve_styles.performances(make_dataframe(spark, TENNIS_EVENTS, serves))
    )
    assert [style for _, style in values(clustered, "match_id", "style")] == styles
