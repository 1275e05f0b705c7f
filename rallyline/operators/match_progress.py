"""Match progress metrics, computed in event order over the deduplicated event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from rallyline.functions.numbers import finite
from rallyline.functions.tennis import is_ace, is_serve, point_winner
from rallyline.functions.times import micros_between
from rallyline.operators import ordered
from rallyline.operators.rows import once
from rallyline.schemas import TENNIS_FEED

PLAYER_IN_MATCH = ("match_id", "player")
PLAY_ORDER = ("event_time", "event_id")

# Scores (server first) at which the returner is one point from winning the game.
BREAK_POINT_SCORES = ("0-40", "15-40", "30-40", "40-AD")


def running_ace_count(events: DataFrame) -> DataFrame:
    """Compute the running ace count per match and player, including the current event."""
    running_counts = ordered.with_running_aggregates(
        once(events, *PLAYER_IN_MATCH, "event_time", is_ace().alias("is_ace")),
        PLAYER_IN_MATCH,
        PLAY_ORDER,
        {"running_aces": ordered.count(col("is_ace"))},
    )
    return running_counts.select(
        "event_id", *PLAYER_IN_MATCH, "event_time", "running_aces"
    )


def audit_ace_counter(events: DataFrame) -> DataFrame:
    """Find events whose ``ace_count`` differs from the previous count plus the aces recorded since.

    The ``finding`` is ``reset`` if the counter decreased, ``jump`` if it is higher than expected
    and ``stall`` otherwise.
    """
    reported, aces = col("ace_count"), col("aces")
    has_count = reported.isNotNull()
    relevant_events = events.filter(has_count | is_ace())
    ace_increment = when(is_ace(), 1).otherwise(0).alias("aces")
    with_previous = ordered.with_running_aggregates(
        once(relevant_events, *PLAYER_IN_MATCH, "event_time", reported, ace_increment),
        PLAYER_IN_MATCH,
        PLAY_ORDER,
        {
            "previous_count": ordered.latest(reported).before(),
            "readings_before": ordered.count(has_count).before(),
            "follows_reading": ordered.latest(has_count).before(),
        },
    ).fillna({"previous_count": 0, "follows_reading": True})
    previous = col("previous_count")
    expected = col("expected_count")
    # Most counts are consistent with the preceding row's count and are filtered out early. The rest
    # are grouped with any immediately preceding aces that have a null count.
    is_consistent = has_count & col("follows_reading") & (reported == previous + aces)
    finding = (
        when(reported < previous, "reset")
        .when(reported > expected, "jump")
        .otherwise("stall")
    )
    return (
        with_previous.filter(~is_consistent)
        .groupBy(*PLAYER_IN_MATCH, "readings_before", previous)
        .agg(
            F.max(when(has_count, col("event_id"))).alias("event_id"),
            F.max(reported).alias("ace_count"),
            (previous + F.sum(aces)).alias("expected_count"),
        )
        .filter(reported != expected)
        .select(
            "event_id",
            *PLAYER_IN_MATCH,
            reported,
            previous,
            expected,
            finding.alias("finding"),
        )
    )


def recent_serve_speed(events: DataFrame, serves: int = 10) -> DataFrame:
    """Compute the rolling average speed over the last ``serves`` serves per match and player."""
    numbered_serves = ordered.with_running_aggregates(
        once(events.filter(is_serve()), *PLAYER_IN_MATCH, "event_time", "speed_kmh"),
        PLAYER_IN_MATCH,
        PLAY_ORDER,
        {"serve_number": ordered.count()},
    )
    rolling_averages = ordered.with_trailing_aggregates(
        numbered_serves,
        PLAYER_IN_MATCH,
        "serve_number",
        frame=(1 - serves, 0),
        aggregates={"avg_speed": avg(finite("speed_kmh"))},
    )
    return rolling_averages.select(
        "event_id",
        *PLAYER_IN_MATCH,
        "event_time",
        least("serve_number", lit(serves)).cast("int").alias("serves_in_frame"),
        "avg_speed",
    )


def point_streaks(events: DataFrame) -> DataFrame:
    """Compute points won, longest streak and current streak per match and point winner.

    Streaks are pre-aggregated within time slices. Only a slice's first and last streaks can cross
    its boundaries, so the match-level window processes a few rows per slice instead of every point.
    """
    winner = col("winner")
    scoring_events = events.filter(point_winner().isNotNull())
    partial_streaks = _streaks_within_slices(
        once(scoring_events, "match_id", "event_time", point_winner().alias("winner"))
    )
    # Sort interior streaks first so that the boundary streaks of consecutive slices are adjacent.
    match_window = Window.partitionBy("match_id").orderBy(
        asc_nulls_first("end_run"), winner
    )
    is_same_winner = (
        lag(when(col("end_run").isNotNull(), winner)).over(match_window) == winner
    )
    new_streak_flag = when(is_same_winner & (col("end_run.run") == 0), 0).otherwise(1)
    return (
        partial_streaks.withColumns(
            {
                "begins": new_streak_flag,
                "is_last": lead(winner).over(match_window).isNull(),
            }
        )
        .withColumn("streak", F.sum("begins").over(match_window))
        .groupBy("match_id", winner, "streak")
        .agg(
            F.sum("points").alias("points"),
            F.sum("longest").alias("length"),
            bool_or("is_last").alias("is_last"),
        )
        .groupBy("match_id", winner)
        .agg(
            F.sum("points").alias("points_won"),
            F.max("length").alias("longest_streak"),
            F.max(when(col("is_last"), col("length")).otherwise(0)).alias(
                "current_streak"
            ),
        )
    )


def break_points(events: DataFrame) -> DataFrame:
    """Count break points faced, saved, earned and converted per match and player.

    A rally's last shot does not identify the server, so the server is forward-filled from the
    match's latest serve at or before that shot. Break points with no such serve are excluded.
    """
    is_break_point = (
        col("point_score").isin(*BREAK_POINT_SCORES) & point_winner().isNotNull()
    )
    server_and_returner = when(is_serve(), array("player", "opponent")).alias("sides")
    winner = when(is_break_point, point_winner()).alias("winner")
    relevant_events = once(
        events.filter(is_serve() | is_break_point),
        "match_id",
        "event_time",
        server_and_returner,
        winner,
    )
    with_server = ordered.with_running_aggregates(
        relevant_events.withColumn("is_rally", col("sides").isNull()),
        ["match_id"],
        ["event_time", "is_rally", "event_id"],
        {"server_and_returner": ordered.latest("sides")},
    )
    is_server = col("side") == 0
    is_saved = col("winner") == col("server_and_returner")[0]
    return (
        with_server.filter(col("winner").isNotNull())
        .select("*", posexplode("server_and_returner").alias("side", "player"))
        .groupBy(*PLAYER_IN_MATCH)
        .agg(
            count_if(is_server).alias("faced"),
            count_if(is_server & is_saved).alias("saved"),
            count_if(~is_server).alias("chances"),
            count_if(~is_server & ~is_saved).alias("converted"),
        )
    )


def with_play_order(events: DataFrame) -> DataFrame:
    """Return each event's feed columns with its sequence number and elapsed match microseconds."""
    numbered = ordered.with_running_aggregates(
        events.select(*TENNIS_FEED.columns).distinct(),
        ["match_id"],
        PLAY_ORDER,
        {"replay_seq": ordered.count(), "began": ordered.lowest("event_time")},
    )
    return numbered.withColumn(
        "elapsed_us", micros_between("began", "event_time")
    ).drop("began")


def _streaks_within_slices(points: DataFrame) -> DataFrame:
    """Return one row per slice-boundary streak and one per match and winner for interior streaks."""
    slice_window = Window.partitionBy("match_id", "slice").orderBy(*PLAY_ORDER)
    winner, streak_id = col("winner"), col("run")
    is_boundary_streak = (streak_id == 0) | bool_or("ends_slice")
    return (
        ordered.with_slice_columns(points, ["match_id"], PLAY_ORDER)
        .withColumn("slice", struct(*ordered.SLICE_COLUMNS))
        .withColumns(
            {
                "turned": winner != lag(winner).over(slice_window),
                "ends_slice": lead(winner).over(slice_window).isNull(),
            }
        )
        .withColumn("run", count_if("turned").over(slice_window))
        .groupBy("match_id", "slice", streak_id, winner)
        .agg(
            count("*").alias("length"),
            when(is_boundary_streak, struct("slice", streak_id)).alias("end_run"),
        )
        .groupBy("match_id", winner, "end_run")
        .agg(F.sum("length").alias("points"), F.max("length").alias("longest"))
    )
