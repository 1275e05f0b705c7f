"""Dashboard queries over the statistics revision log and the commentary table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    get,
    lit,
    parse_json,
    sort_array,
    struct,
    unix_micros,
)

from rallyline.functions.numbers import finite
from rallyline.functions.text import to_json_string
from rallyline.functions.times import floor_time, seconds_between, format_utc_timestamp
from rallyline.operators.rows import (
    first_per_group,
    filter_by_values,
    top_n_per_group,
    filter_trailing_range,
)
from rallyline.operators.serve_stats import get_latest_revisions

SNAPSHOT_COLUMNS = (
    "player",
    "avg_serve_speed",
    "ace_count",
    "first_serve_pct",
    "updated_at",
)


def latest_window(revisions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest revision of the most recent window, overall or per ``group_cols`` group.

    Ties are broken by player, then match ID, ascending, so arrival order cannot affect the result.
    """
    order_by = [desc("window_start"), "player", "match_id", desc("batch_id")]
    return (
        first_per_group(revisions, group_cols, order_by)
        if group_cols
        else revisions.orderBy(*order_by).limit(1)
    )


def to_snapshot(stats: DataFrame) -> DataFrame:
    """Round speed to one decimal, fill missing metrics with 0 and add ``updated_at`` for display."""
    return stats.withColumns(
        {
            "avg_serve_speed": coalesce(
                F.round(finite("avg_serve_speed"), 1), lit(0.0)
            ),
            "ace_count": coalesce("ace_count", lit(0)).cast("bigint"),
            "first_serve_pct": coalesce(finite("first_serve_pct"), lit(0.0)),
            "updated_at": format_utc_timestamp("window_end"),
        }
    )


def stats_history(
    revisions: DataFrame,
    as_of: datetime,
    range_seconds: Collection[int] = (60,),
    bucket_size: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Aggregate mean speed and aces per trailing range, time bucket and player, oldest first.

    Overlapping windows count an ace in several buckets, so compute totals from the events instead.
    """
    recent_revisions = filter_trailing_range(
        revisions, "window_start", as_of, timedelta(seconds=max(range_seconds))
    )
    return (
        get_latest_revisions(recent_revisions)
        .withColumn("range_seconds", explode(lit(sorted(set(range_seconds)))))
        .filter(seconds_between("window_start", lit(as_of)) < col("range_seconds"))
        .groupBy(
            "range_seconds",
            floor_time("window_start", bucket_size).alias("bucket"),
            "player",
        )
        .agg(
            avg(finite("avg_serve_speed")).alias("avg_speed"),
            F.sum("ace_count").alias("aces"),
        )
        .orderBy("range_seconds", "bucket", "player")
    )


def player_history(
    revisions: DataFrame, player: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the latest windows across matches for each player or ``player`` (empty if unknown)."""
    latest_windows = top_n_per_group(
        get_latest_revisions(filter_by_values(revisions, player=player)),
        ["player"],
        [desc("window_start"), "match_id"],
        limit,
        rank="recency",
    )
    metric_cols = ("avg_serve_speed", "ace_count", "first_serve_pct")
    return latest_windows.select(
        "player", "recency", "window_start", "match_id", *metric_cols
    )


def speed_series(revisions: DataFrame, max_points: int = 30) -> DataFrame:
    """Return the latest finite, nonzero chart speeds per match and player, numbered oldest first."""
    keys = ["match_id", "player"]
    valid_points = (
        get_latest_revisions(revisions)
        .withColumn("speed", F.round(finite("avg_serve_speed"), 1))
        .filter(col("speed") != 0)
    )
    latest_points = top_n_per_group(
        valid_points, keys, [desc("window_start")], max_points, rank="recency"
    )
    numbered = top_n_per_group(
        latest_points, keys, ["window_start"], max_points, rank="point_number"
    )
    return numbered.select(
        *keys, "point_number", col("window_end").alias("point_time"), "speed"
    )


def latest_commentary(commentary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest lines, ranked from 1. Each partition emits only its top ``limit`` rows."""
    order_by = [
        desc("created_at"),
        "event_id",
        "commentary_text",
        asc_nulls_last("latency_ms"),
    ]
    latest_lines = commentary.orderBy(*order_by).limit(limit)
    ranked = top_n_per_group(latest_lines, [], order_by, limit, rank="feed_rank")
    return ranked.select(
        "feed_rank", "created_at", "event_id", "commentary_text", "latency_ms"
    )


def live_update(
    snapshot: DataFrame, commentary: DataFrame, now: datetime, max_lines: int = 3
) -> DataFrame:
    """Build the dashboard update message as exactly one row, even if the inputs are empty.

    ``stats`` is the snapshot as a struct, or null; ``commentary`` lists the newest lines first.
    """
    line = struct(
        col("commentary_text").alias("text"), col("created_at").alias("timestamp")
    )
    message_parts = snapshot.select(
        struct(*SNAPSHOT_COLUMNS).alias("stats")
    ).unionByName(
        latest_commentary(commentary, max_lines).select(
            struct("feed_rank", line.alias("line")).alias("ranked")
        ),
        allowMissingColumns=True,
    )
    return message_parts.agg(
        lit("update").alias("type"),
        first("stats", ignorenulls=True).alias("stats"),
        sort_array(collect_list("ranked"))["line"].alias("commentary"),
        lit(now).alias("server_time"),
    )


def flatten_update(update: DataFrame, max_lines: int = 3) -> DataFrame:
    """Flatten a live update into columns, with nulls for missing statistics or commentary lines."""
    return update.select(
        col("type").alias("message_type"),
        "server_time",
        "stats.*",
        *(
            get("commentary", index)[field].alias(f"{prefix}_{index + 1}")
            for index in range(max_lines)
            for prefix, field in (("text", "text"), ("time", "timestamp"))
        ),
    )


def serialize_update(update: DataFrame) -> DataFrame:
    """Serialize a live update to a JSON ``payload``. Missing statistics become an empty object."""
    stats = parse_json(coalesce(to_json_string(col("stats")), lit("{}"))).alias("stats")
    message = struct("type", stats, "commentary", "server_time")
    return update.select(to_json_string(message).alias("payload"))


def panels(
    revisions: DataFrame, commentary: DataFrame, as_of: datetime, range_seconds: int
) -> DataFrame:
    """Union the history chart, live statistics and commentary feed, tagging rows by ``panel``."""
    history_panel = stats_history(revisions, as_of, [range_seconds]).selectExpr(
        "'history' AS panel", "bucket AS window_start", "player", "avg_speed", "aces"
    )
    live_panel = latest_window(revisions).selectExpr(
        "'live'", "window_start", "player", "coalesce(avg_serve_speed, 0)", "ace_count"
    )
    commentary_panel = latest_commentary(commentary).selectExpr(
        "'commentary' AS panel",
        "feed_rank",
        "event_id",
        "created_at",
        "commentary_text",
    )
    return history_panel.union(live_panel).unionByName(
        commentary_panel, allowMissingColumns=True
    )


def match_board(revisions: DataFrame, commentary: DataFrame) -> DataFrame:
    """Return each match's latest statistics, commentary line count and latest line."""
    sort_key = struct(-unix_micros("event_time"), "event_id", "commentary_text")
    valid_commentary = commentary.dropna(subset=["event_time", "player"])
    commentary_summary = valid_commentary.groupBy("match_id").agg(
        count("*").alias("lines"), F.min(sort_key).alias("latest")
    )
    return (
        latest_window(revisions, "match_id")
        .join(commentary_summary, "match_id", "left")
        .select(
            "match_id",
            "window_start",
            "player",
            coalesce("avg_serve_speed", lit(0.0)).alias("avg_serve_speed"),
            col("ace_count").cast("bigint"),
            coalesce("lines", lit(0)).alias("commentary_lines"),
            col("latest.event_id").alias("latest_event_id"),
            col("latest.commentary_text").alias("latest_text"),
        )
    )


def consumer_totals(revisions: DataFrame, commentary: DataFrame) -> DataFrame:
    """Total the stored output of the statistics and commentary consumers per match and player."""
    keys = ["match_id", "player"]
    window_totals = (
        get_latest_revisions(revisions)
        .groupBy(*keys)
        .agg(count("*").alias("windows"), F.sum("total_serves").alias("window_events"))
    )
    commentary_counts = commentary.groupBy(*keys).agg(
        count("*").alias("commentary_lines")
    )
    return window_totals.join(commentary_counts, keys, "left").fillna(
        {"commentary_lines": 0}
    )
