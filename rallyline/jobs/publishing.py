"""Publish stored events to a topic, and split recorded messages into valid and invalid rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rallyline.operators import wire
from rallyline.operators.match_progress import PLAY_ORDER, with_play_order
from rallyline.operators.rows import filter_by_values, filter_time_range
from rallyline.schemas import TENNIS_FEED, Feed
from rallyline.sources.batch_tables import BatchLog
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.tables import cached
from rallyline.sources.topics import Topic

# Sent with every replayed message so that consumers can order and pace a match's events.
REPLAY_HEADERS = {"replay_seq": "bigint", "elapsed_us": "bigint"}


def publish(events: DataFrame, feed: Feed, topic: Topic) -> None:
    """Publish one JSON message per row, keyed by event ID."""
    topic.send(wire.encode(events, feed))


def replay(
    events: DataFrame,
    topic: Topic,
    start: datetime | None = None,
    end: datetime | None = None,
    match_id: str | None = None,
) -> None:
    """Replay archived tennis events to a topic, deduplicated and in play order.

    Optionally filter by match and by event time, from ``start`` (inclusive) to ``end`` (exclusive).
    """
    filtered_events = filter_time_range(
        filter_by_values(events, match_id=match_id), "event_time", start, end
    )
    ordered_events = with_play_order(filtered_events).orderBy(*PLAY_ORDER)
    topic.send(wire.encode(ordered_events, TENNIS_FEED, REPLAY_HEADERS))


def route_messages(
    messages: DataFrame, feed: Feed, table: DayPartitionedTable, quarantine: BatchLog
) -> None:
    """Decode messages once, append valid rows to the feed's table and quarantine invalid ones."""
    with cached(wire.validate_messages(messages, feed)) as validated_messages:
        quarantine.append(wire.refused(validated_messages))
        table.append(wire.accepted(validated_messages))
