"""Backfill missing commentary and enqueue notifications for stored commentary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rallyline.operators.commentary import LINE_COLUMNS, Commentator
from rallyline.operators.highlights import notable_aces
from rallyline.operators.notifications import (
    OUTBOX_COLUMNS,
    with_commentary_notification,
)
from rallyline.operators.rows import lookup_join
from rallyline.schemas import AI_COMMENTARY
from rallyline.sources.batch_tables import BatchLog
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.folders import materialise

_LINE_KEY = ["event_id", "created_at", "commentary_text"]


def backfill(
    table: DayPartitionedTable | BatchLog,
    events: DataFrame,
    commentator: Commentator,
    created_at: datetime,
) -> DataFrame:
    """Append commentary for each notable ace that has none, and return the appended rows."""
    existing_event_ids = table.read().select("event_id").distinct()
    pending_aces = notable_aces(events).join(
        existing_event_ids, "event_id", "left_anti"
    )
    commentary = commentator.with_lines(pending_aces).withColumn(
        "created_at", lit(created_at)
    )
    new_lines = materialise(commentary.select(*LINE_COLUMNS), "backfilled-lines")
    table.append(new_lines)
    return new_lines


def open_outbox(spark: SparkSession, path: str) -> BatchLog:
    """Open an outbox that stores each notification with its source commentary line."""
    key_columns = {name: AI_COMMENTARY.columns[name] for name in _LINE_KEY}
    return BatchLog(spark, path, key_columns | {"player": "string"} | OUTBOX_COLUMNS)


def enqueue_announcements(
    outbox: BatchLog, commentary: DataFrame, events: DataFrame
) -> None:
    """Append a notification for each distinct commentary line not already in the outbox."""
    new_lines = (
        commentary.select(*_LINE_KEY)
        .distinct()
        .join(outbox.read(), _LINE_KEY, "left_anti")
    )
    lines_with_player = lookup_join(
        new_lines, events.select("event_id", "player"), "event_id"
    )
    outbox.append(with_commentary_notification(lines_with_player))
