"""Sessionization of match events from the live tennis topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rallyline.operators import wire
from rallyline.operators.sessions import (
    SESSION_COLUMNS,
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from rallyline.schemas import TENNIS_FEED
from rallyline.sources.batch_tables import UpsertTable
from rallyline.streaming.job import StreamJob


class FeedSessionsJob(StreamJob):
    """Groups tennis events into sessions per match, including sessions that are still open.

    Each batch is merged into the stored sessions for its matches, so a late event can still extend
    a session or merge two. Spark's built-in session window emits a session only after it closes,
    and sorts all of a match's events in a single task.
    """

    name = "feed_sessions"

    def __init__(self, spark: SparkSession, target: str, gap: timedelta = SESSION_GAP):
        self.gap = gap
        self.sessions = UpsertTable(
            spark, f"{target}/sessions", SESSION_COLUMNS, ["match_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return wire.decode_events(
            stream, TENNIS_FEED, ["event_time", "match_id"], ["outcome"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_df = build_partial_sessions(batch_df, self.gap)
        stored_df = self.sessions.read(before=batch_id).join(
            partial_df, "match_id", "left_semi"
        )
        self.sessions.upsert(
            merge_sessions(partial_df.unionByName(stored_df), self.gap), batch_id
        )

    def outputs(self) -> list[UpsertTable]:
        return [self.sessions]

    def read(self) -> DataFrame:
        """Return all stored sessions."""
        return self.sessions.read()
