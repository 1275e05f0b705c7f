"""Tests for report outputs, report parameters and the accuracy of approximate aggregations."""

import json
import math
from collections import defaultdict
from datetime import timedelta

import pytest

from rallyline.jobs.snapshot import NoLiveData, SnapshotStore
from rallyline.operators import (
    dashboard,
    feed_audit,
    match_progress,
    players,
    racing,
    serve_stats,
    traffic,
)
from rallyline.plans import monitoring, tennis
from rallyline.plans.shared_sql import EVENTS, REQUESTS, utc_date
from rallyline.schemas import (
    AI_COMMENTARY,
    API_REQUESTS,
    F1_TELEMETRY,
    PROCESSED_STATS,
    TENNIS_EVENTS,
    TENNIS_MESSAGES,
)
from tests.compare import assert_same_rows, connect_duckdb, records, values
from tests.samples import (
    at,
    make_event,
    event_id,
    make_dataframe,
    lap,
    message,
    make_revision,
)


def test_window_end_is_exclusive_and_nulls_count_only_toward_serve_total(spark):
    events = [
        make_event(1, 0, outcome="ace", speed_kmh=210.0),
        make_event(2, 29, outcome="fault", speed_kmh=190.0),
        make_event(3, 30, is_first_serve=False, speed_kmh=None),
        make_event(4, 120, outcome="ace", is_first_serve=None, speed_kmh=170.0),
    ]
    stats_df = serve_stats.rolling_serve_stats(
        make_dataframe(spark, TENNIS_EVENTS, events)
    )
    assert values(stats_df.drop("window_end", "player", "match_id")) == [
        (at(-90), 200.0, 1, 2, 2, 100.0),
        *((at(start), 200.0, 1, 3, 2, 66.7) for start in (-60, -30, 0)),
        (at(30), 170.0, 1, 2, 0, 0.0),
        *((at(start), 170.0, 1, 1, 0, 0.0) for start in (60, 90, 120)),
    ]


def test_momentum_weight_has_thirty_second_half_life(spark):
    events_df = make_dataframe(
        spark,
        TENNIS_EVENTS,
        [make_event(1, 0, outcome="fault"), make_event(2, 30, outcome="ace")],
    )
    scores = dict(
        values(serve_stats.momentum_scores(events_df), "window_start", "momentum_score")
    )
    assert (scores[at(-90)], scores[at(0)], scores[at(30)]) == pytest.approx(
        (-1, 1 / 3, 1)
    )


@pytest.mark.parametrize(("length", "slide"), [(120, 30), (100, 40)])
def test_pane_aggregation_matches_direct_window_aggregation(spark, length, slide):
    window_spec = serve_stats.SlidingWindowSpec(
        timedelta(seconds=length), timedelta(seconds=slide)
    )
    repeated_times = [600] * 300
    serves = [
        (t, n % 3 == 0)
        for n, t in enumerate([*range(540, 760, 7), 599.5, *repeated_times])
    ]
    rows = [
        make_event(
            n,
            t,
            outcome="ace" if is_ace else "fault",
            speed_kmh=150.0 + n if n % 4 else None,
        )
        for n, (t, is_ace) in enumerate(serves)
    ]
    events_df = make_dataframe(spark, TENNIS_EVENTS, rows)
    deduplicated_df = serve_stats.deduplicated_serve_stats(
        events_df.union(events_df), window_spec
    )
    assert_same_rows(
        values(deduplicated_df),
        values(serve_stats.rolling_serve_stats(events_df, window_spec)),
    )

    weights = defaultdict(list)
    for t, is_ace in serves:
        for start in range(0, 800, slide):
            if start <= t < start + length:
                weights[at(start)].append(
                    (1 if is_ace else -1) * 2 ** ((t - start) / 30)
                )
    scores = values(
        serve_stats.momentum_scores(events_df, window_spec),
        "window_start",
        "momentum_score",
    )
    assert_same_rows(
        scores, [(start, sum(w) / sum(map(abs, w))) for start, w in weights.items()]
    )


def test_streak_spans_time_gaps_and_ends_on_lost_point(spark):
    winners = {
        0: "A",
        1: "B",
        2: "A",
        599: "A",
        600: "A",
        5000: "A",
        5001: "B",
        5002: "A",
        9000: "A",
    }
    events = [
        make_event(time, time, outcome="ace", player=name)
        for time, name in winners.items()
    ]
    streaks_df = match_progress.point_streaks(
        make_dataframe(spark, TENNIS_EVENTS, events)
    )
    assert values(streaks_df) == [("m1", "A", 7, 4, 2), ("m1", "B", 2, 1, 0)]


def test_ace_counter_audit_includes_aces_with_null_count(spark):
    readings = [
        ("ace", 1),
        ("ace", None),
        ("ace", None),
        ("fault", 3),
        ("ace", 3),
        ("ace", 6),
        ("ace", 1),
    ]
    events = [
        make_event(n, n * 400, outcome=outcome, ace_count=count)
        for n, (outcome, count) in enumerate(readings)
    ]
    audit_df = match_progress.audit_ace_counter(
        make_dataframe(spark, TENNIS_EVENTS, events)
    )
    assert values(audit_df, "event_id", "expected_count", "finding") == [
        (event_id(4), 4, "stall"),
        (event_id(5), 4, "jump"),
        (event_id(6), 7, "reset"),
    ]


def test_holds_and_breaks_use_most_recent_server(spark):
    bo_fields = {"player": "Bo", "opponent": "Ada"}
    events = [
        make_event(1, 1),
        make_event(2, 2, event_type="game_end"),
        make_event(3, 3, **bo_fields),
        make_event(4, 4000, event_type="game_end"),
        make_event(5, 4001, event_type="game_end", **bo_fields),
    ]
    result_df = players.holds_and_breaks(make_dataframe(spark, TENNIS_EVENTS, events))
    assert values(result_df) == [("Ada", 1, 1, 1, 1), ("Bo", 1, 0, 1, 0)]


def test_stats_history_uses_latest_revisions_in_chronological_order(spark):
    revisions = [
        make_revision(
            start, batch, avg_serve_speed=200.0 + 5 * batch, ace_count=batch + 1
        )
        for start in (0, -60, -30)
        for batch in (1, 2, 0)
    ]
    history = records(
        dashboard.stats_history(
            make_dataframe(spark, PROCESSED_STATS, revisions), as_of=at(0)
        )
    )
    actual = [(row["bucket"], row["avg_speed"], row["aces"]) for row in history]
    assert actual == [(at(-30), 210.0, 3), (at(0), 210.0, 3)]


def test_player_history_filters_by_exact_name_and_applies_limit(spark):
    revisions_df = make_dataframe(
        spark,
        PROCESSED_STATS,
        [make_revision(30 * n) for n in range(3)] + [make_revision(90, player="Bo")],
    )
    history_df = dashboard.player_history(revisions_df, "Ada", limit=2)
    assert values(history_df, "recency", "window_start") == [(1, at(60)), (2, at(30))]
    assert dashboard.player_history(revisions_df, "ada").isEmpty()


def test_lap_chart_sorts_by_lap_and_recent_laps_rank_by_recency(spark):
    crossings = [("Cy", 2, 181), ("Di", 1, 91), ("Di", 2, 180), ("Cy", 1, 90)]
    rows = [
        lap(time, time, driver=name, lap=number) for name, number, time in crossings
    ]
    laps_df = make_dataframe(spark, F1_TELEMETRY, [*rows, lap(9, 500, race_id="r2")])
    chart = (
        racing.build_lap_chart(laps_df, "r1")
        .select("lap", "driver", "places_gained")
        .collect()
    )
    assert chart == [(1, "Cy", None), (1, "Di", None), (2, "Di", 1), (2, "Cy", -1)]
    recent_df = racing.recent_laps(laps_df, "Cy", limit=2)
    assert values(recent_df, "recency", "event_time") == [(1, at(500)), (2, at(181))]


def test_snapshot_store_raises_when_empty_and_ignores_stale_updates(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snapshot"))
    with pytest.raises(NoLiveData):
        store.get()
    store.offer(make_dataframe(spark, PROCESSED_STATS, [make_revision(30, 0)]))
    store.offer(
        make_dataframe(
            spark,
            PROCESSED_STATS,
            [make_revision(30, 1, avg_serve_speed=200.25, ace_count=None)],
        )
    )
    store.offer(
        make_dataframe(
            spark,
            PROCESSED_STATS,
            [make_revision(0, 2), make_revision(30, 2, player="Bo")],
        )
    )
    assert store.get() == {
        "player": "Ada",
        "avg_serve_speed": 200.3,
        "ace_count": 0,
        "first_serve_pct": 50.0,
        "updated_at": "2025-06-30 00:02:30",
    }


def get_live_update_payload(spark, revisions, lines):
    snapshot_df = dashboard.to_snapshot(
        dashboard.latest_window(make_dataframe(spark, PROCESSED_STATS, revisions))
    )
    update_df = dashboard.live_update(
        snapshot_df, make_dataframe(spark, AI_COMMENTARY, lines), now=at(9)
    )
    ((payload,),) = dashboard.serialize_update(update_df).collect()
    return json.loads(payload)


def test_live_update_payload_with_empty_inputs(spark):
    assert get_live_update_payload(spark, [], []) == {
        "type": "update",
        "stats": {},
        "commentary": [],
        "server_time": "2025-06-30T00:00:09.000000+00:00",
    }


def test_live_update_payload_has_snapshot_and_latest_three_lines(spark):
    lines = [
        {"event_id": "e", "created_at": at(n), "commentary_text": f'"{n}"'}
        for n in (1, 4, 2, 3)
    ]
    payload = get_live_update_payload(
        spark, [make_revision(0, avg_serve_speed=187.65)], lines
    )
    assert (payload["stats"]["player"], payload["stats"]["avg_serve_speed"]) == (
        "Ada",
        187.7,
    )
    assert payload["commentary"] == [
        {"text": f'"{n}"', "timestamp": f"2025-06-30T00:00:0{n}.000000+00:00"}
        for n in (4, 3, 2)
    ]


def assert_near_quantile(estimate, population, quantile):
    if not population:
        assert estimate is None
        return
    size = len(population)
    min_rank = max(math.floor((quantile - 0.005) * size), 1)
    max_rank = math.ceil((quantile + 0.005) * size)
    assert estimate in sorted(population)[min_rank - 1 : max_rank]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_speed_quantile_rank_error_is_within_half_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT tournament, is_first_serve, list(speed_kmh) FROM {EVENTS}
        WHERE event_type = 'serve' AND isfinite(speed_kmh) GROUP BY ALL"""
    )
    groups = {
        (tournament, is_first): speeds
        for tournament, is_first, speeds in exact.fetchall()
    }
    for row in tennis.serve_speed_quantiles(spark, data_dir).collect():
        speeds = groups.pop((row.tournament, row.is_first_serve))
        assert (row.serves, row.fast_serves) == (
            len(speeds),
            sum(speed >= 210 for speed in speeds),
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, speeds, quantile)
    assert not groups


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_traffic_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT {utc_date("started_at")}, endpoint, count(*), count(DISTINCT viewer_id),
        list(latency_seconds) FILTER (isfinite(latency_seconds)) FROM {REQUESTS} GROUP BY ALL"""
    )
    groups = {row[:2]: row[2:] for row in exact.fetchall()}
    for row in monitoring.api_traffic_estimates(spark, data_dir).collect():
        request_count, viewer_count, latencies = groups.pop((row.day, row.endpoint))
        assert row.requests == request_count
        assert row.viewers == pytest.approx(viewer_count, rel=0.05, abs=2)
        assert_near_quantile(row.p50_seconds, latencies, 0.5)
        assert_near_quantile(row.p99_seconds, latencies, 0.99)
    assert not groups


def test_duplicate_pit_lap_with_different_id_counts_as_one_stop(spark):
    lap_times = [90.0, 92.0, 115.0, 89.0, 91.0]
    laps = [
        lap(n, 100 * n, lap=n, lap_time_seconds=seconds)
        for n, seconds in enumerate(lap_times)
    ]
    laps.append(laps[2] | {"event_id": event_id(9), "tyre_temp_celsius": 99.0})
    assert values(
        racing.summarize_stints(make_dataframe(spark, F1_TELEMETRY, laps)).drop(
            "race_id", "driver"
        )
    ) == [
        (1, at(0), 3, 91.0, 99.0, 24.0),
        (2, at(300), 2, 90.0, 85.0, None),
    ]


def test_race_highlights_require_strictly_faster_lap_or_new_leader(spark):
    lap_data = [
        ("Cy", 90.0, 0.0),
        ("Di", 90.0, 1.0),
        ("Di", 89.0, 0.0),
        ("Di", -1.0, 0.0),
    ]
    laps = [
        lap(n, 700 * n, driver=driver, lap_time_seconds=seconds, gap_to_leader_sec=gap)
        for n, (driver, seconds, gap) in enumerate(lap_data)
    ]
    highlights_df = racing.find_race_highlights(
        make_dataframe(spark, F1_TELEMETRY, laps)
    )
    assert values(
        highlights_df, "event_id", "reason", "previous_driver", "previous_seconds"
    ) == [
        (event_id(2), "fastest_lap", "Cy", 90.0),
        (event_id(2), "lead_change", "Cy", None),
    ]


def test_break_points_take_server_from_latest_serve_at_or_before_rally(spark):
    bo_wins = {
        "event_type": "point",
        "outcome": "winner",
        "player": "Bo",
        "opponent": "Ada",
    }
    events = [
        make_event(1, 0, point_score="0-40", **bo_wins),
        make_event(2, 10, point_score="40-AD", **bo_wins),
        make_event(3, 10),
        make_event(4, 20, point_score="30-40", outcome="ace"),
        make_event(5, 30, point_score="15-40", outcome="fault"),
    ]
    actual = values(
        match_progress.break_points(make_dataframe(spark, TENNIS_EVENTS, events))
    )
    assert actual == [("m1", "Ada", 2, 1, 0, 0), ("m1", "Bo", 0, 0, 2, 1)]


def test_serve_accuracy_counts_successful_serves(spark):
    serves = [
        (True, "ace"),
        (True, "fault"),
        (True, "fault"),
        (True, None),
        (None, "fault"),
    ]
    serves += [(False, "in_play"), (False, "fault")]
    events = [
        make_event(n, is_first_serve=is_first, outcome=outcome)
        for n, (is_first, outcome) in enumerate(serves)
    ]
    actual = values(
        players.serve_accuracy(
            make_dataframe(spark, TENNIS_EVENTS, events + events[:1])
        )
    )
    assert actual == [("m1", "Ada", 3, 1, 2, 1, 33.3, 50.0)]


def test_higher_allowed_lateness_drops_fewer_contributions(spark):
    # The second event's windows end at 30, 60, 90 and 120 seconds.
    messages = [
        message(0, make_event(0, 120), arrival=120),
        message(1, make_event(1, 10), arrival=130),
    ]
    result_df = feed_audit.lateness_tradeoff(
        make_dataframe(spark, TENNIS_MESSAGES, messages), [0, 31, 91]
    )
    assert values(result_df) == [(0, 8, 4, 0.5), (31, 8, 2, 0.25), (91, 8, 0, 0.0)]


def test_null_and_empty_endpoints_share_one_metric_series(spark):
    requests = [
        {
            "request_id": n,
            "http_method": "GET",
            "endpoint": endpoint,
            "latency_seconds": seconds,
        }
        for n, (endpoint, seconds) in enumerate([(None, 0.25), ("", 3.0)])
    ]
    samples = values(
        traffic.metric_samples(make_dataframe(spark, API_REQUESTS, requests))
    )
    assert len(samples) == len(dict(samples)) == 18
    assert dict(samples).items() >= {
        ('api_requests_total{method="GET",endpoint=""}', 2),
        ('api_request_latency_seconds_bucket{endpoint="",le="0.1"}', 0),
        ('api_request_latency_seconds_bucket{endpoint="",le="0.25"}', 1),
        ('api_request_latency_seconds_bucket{endpoint="",le="+Inf"}', 2),
        ('api_request_latency_seconds_sum{endpoint=""}', 3.25),
    }
