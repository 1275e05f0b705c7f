"""Sessionization of match events based on an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from rallyline.functions.tennis import is_ace
from rallyline.functions.times import to_micros, micros_between, time_bucket_index

SESSION_GAP = timedelta(minutes=10)

SESSION_COLUMNS = {
    "match_id": "string",
    "first_time": "timestamp",
    "last_time": "timestamp",
    "event_count": "bigint",
    "aces": "bigint",
}


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events to one row per match and time bucket of width ``gap``.

    No gap within a bucket is long enough to end a session, so even a high-volume feed reduces to
    a few rows per hour before any shuffle or sort.
    """
    partial_sessions = events.groupBy(
        "match_id", time_bucket_index("event_time", gap)
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("event_count"),
        count_if(is_ace()).alias("aces"),
    )
    return partial_sessions.select(*SESSION_COLUMNS)


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a match's partial or existing sessions that overlap or are at most ``gap`` apart."""
    match_window = Window.partitionBy("match_id").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        sessions.withColumn(
            "resumes", micros_between(max_previous_end, "first_time") > to_micros(gap)
        )
        .withColumn("session", count_if("resumes").over(match_window))
        .groupBy("match_id", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("event_count").alias("event_count"),
            F.sum("aces").alias("aces"),
        )
    )
    return merged.select(*SESSION_COLUMNS)
