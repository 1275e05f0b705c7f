"""Tests for physical plan properties that determine query performance on large, skewed tables."""

import re

import pytest

from rallyline.jobs.history import load_history
from rallyline.models.embedding import HashingEmbedder
from rallyline.operators import wire
from rallyline.operators.retrieval import with_embedding
from rallyline.plans import commentary, dashboard, feeds, monitoring, racing, tennis
from rallyline.schemas import FEEDS, KNOWLEDGE_DOCS, TENNIS_MESSAGES
from rallyline.sources.tables import read_table
from tests.compare import get_query_plan


def test_rolling_stats_read_six_columns_and_shuffle_once(spark, small_dir):
    result_df = tennis.rolling_serve_stats(spark, small_dir)
    assert get_query_plan(result_df).count("Exchange") == 1
    assert "partial_avg" in get_query_plan(result_df)
    assert (
        re.search(r"ReadSchema: (.*)", get_query_plan(result_df, "formatted"))[1].count(
            ":"
        )
        == 6
    )


def test_significance_filter_is_pushed_down(spark, small_dir):
    plan = get_query_plan(tennis.significant_events(spark, small_dir), "formatted")
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert "EqualTo(outcome,ace)" in pushed_filters
    assert "GreaterThanOrEqual(speed_kmh,210.0)" in pushed_filters


def test_range_queries_prune_old_day_partitions(spark, odd_dir, tmp_path):
    load_history(spark, odd_dir, str(tmp_path))
    for query in (dashboard.stats_history, tennis.player_recent_events):
        result_df = query(spark, str(tmp_path))
        assert re.search(
            r"PartitionFilters: .*day#\d+ >= 2025-05-31",
            get_query_plan(result_df, "formatted"),
        )
        assert result_df.count() == query(spark, odd_dir).count()


@pytest.mark.parametrize(
    ("query", "topics"),
    [(feeds.decode_tennis_messages, 1), (feeds.feed_quality_report, 2)],
)
def test_json_is_parsed_once_per_topic(spark, small_dir, query, topics):
    assert get_query_plan(query(spark, small_dir).dropna()).count("from_json") == topics


@pytest.mark.parametrize("feed", FEEDS.values(), ids=FEEDS)
def test_decoder_codegen_stays_under_jit_method_size_limit(spark, small_dir, feed):
    validated_df = wire.validate_messages(
        read_table(spark, small_dir, TENNIS_MESSAGES), feed
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(validated_df, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    "query",
    [
        tennis.running_ace_count,
        tennis.ace_counter_audit,
        tennis.last_ten_serve_speed,
        tennis.point_streaks,
        tennis.serve_speed_records,
        tennis.holds_and_breaks,
        racing.lap_numbers,
        racing.race_stints,
        feeds.lost_offset_ranges,
        monitoring.outage_episodes,
        monitoring.component_availability,
        monitoring.requests_by_health_status,
        monitoring.concurrent_viewers,
    ],
)
def test_row_level_windows_are_partitioned_by_slice(spark, small_dir, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_query_plan(query(spark, small_dir)),
    )
    row_level_windows = [
        window for window in windows if re.search(r"(time|msg_offset)#", window)
    ]
    assert row_level_windows
    assert all("slice#" in window for window in row_level_windows)


@pytest.mark.parametrize(
    "query",
    [dashboard.player_history, dashboard.speed_series, racing.driver_recent_laps],
)
def test_top_n_per_group_is_limited_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(query(spark, small_dir))
    )


def test_build_prompts_semi_joins_events_before_shuffle(spark, small_dir):
    plan = get_query_plan(commentary.build_prompts(spark, small_dir))
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[[^]]*court_position", plan).start()
    ]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange")[2]


def test_default_embedder_uses_no_python_udfs(spark, small_dir):
    documents_df = read_table(spark, small_dir, KNOWLEDGE_DOCS)
    plan = get_query_plan(with_embedding(documents_df, "doc_text", HashingEmbedder()))
    assert not re.search("Python|Arrow|Pandas", plan)


def test_latest_commentary_takes_top_n_without_shuffle(spark, small_dir):
    plan = get_query_plan(dashboard.latest_commentary(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        commentary.similarity_join,
        commentary.build_prompts,
        dashboard.live_update,
        monitoring.health_report,
        monitoring.requests_by_health_status,
        feeds.late_event_audit,
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, small_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_query_plan(query(spark, small_dir))
    )
