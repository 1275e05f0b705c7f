"""Change notifications for dashboards. Jobs append these messages to an outbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct

from rallyline.functions.text import to_json_string

# The subject (a batch id or event id) is used as the message key on the topic.
OUTBOX_COLUMNS = {"channel": "string", "subject": "string", "payload": "string"}

# Channels that dashboards subscribe to.
STATS_CHANNEL = "stats_updated"
COMMENTARY_CHANNEL = "commentary_channel"
CHANNELS = (STATS_CHANNEL, COMMENTARY_CHANNEL)


def stats_updated(spark: SparkSession, batch_id: int) -> DataFrame:
    """Build a single-row notification that a batch has updated the statistics."""
    return with_stats_notification(
        spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch_id")
    )


def with_stats_notification(batches: DataFrame) -> DataFrame:
    """Add outbox columns with a stats update notification for each ``batch_id``."""
    return batches.selectExpr(
        "*",
        f"'{STATS_CHANNEL}' AS channel",
        "string(batch_id) AS subject",
        "'1' AS payload",
    )


def with_commentary_notification(commentary: DataFrame) -> DataFrame:
    """Add outbox columns with a JSON payload for each commentary line."""
    message = struct(
        lit("commentary").alias("type"),
        col("commentary_text").alias("text"),
        "player",
        col("created_at").alias("timestamp"),
    )
    columns = {"channel": lit(COMMENTARY_CHANNEL), "subject": col("event_id")}
    return commentary.withColumns(columns | {"payload": to_json_string(message)})


def parse_commentary_payload(payload_col: str) -> Column:
    """Parse a JSON commentary payload into a (timestamp, text, player) struct for subscribers."""
    return from_json(payload_col, "timestamp timestamp, text string, player string")
