"""Live commentary: route significant aces, generate commentary and monitor its latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lower, sequence
from pyspark.sql.streaming import StreamingQuery

from rallyline.functions.tennis import DEFAULT_SIGNIFICANCE_RULE, SignificanceRule
from rallyline.functions.text import is_uuid
from rallyline.functions.times import (
    format_interval,
    to_micros,
    micros_between,
    time_bucket_index,
)
from rallyline.operators import notifications, wire
from rallyline.operators.commentary import LINE_COLUMNS, Commentator
from rallyline.operators.commentary_audit import DELAY_TARGET
from rallyline.operators.feed_audit import BATCH_INTERVAL
from rallyline.operators.ordered import SLICE_WIDTH
from rallyline.operators.rows import deduplicate_within_batches
from rallyline.schemas import AI_COMMENTARY, MESSAGE_COLUMNS, TENNIS_FEED
from rallyline.sources.batch_tables import BatchLog
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.jdbc import JdbcTable
from rallyline.sources.topics import Topic
from rallyline.streaming.job import StreamJob, WatermarkedJob, start_query


def start_routing(
    messages: DataFrame,
    target: Topic,
    checkpoint: str,
    interval: timedelta | None = BATCH_INTERVAL,
    rule: SignificanceRule = DEFAULT_SIGNIFICANCE_RULE,
) -> StreamingQuery:
    """Forward significant aces to ``target``, keyed by event ID and with the payload unchanged."""
    significant_aces = (
        wire.prefilter_by_keyword(messages, "ace")
        .transform(
            wire.decode, TENNIS_FEED, ["event_id", "outcome", "ace_count", "speed_kmh"]
        )
        .filter(rule.holds())
        .withColumn("msg_key", col("event_id"))
        .select(*MESSAGE_COLUMNS)
    )
    return start_query(
        target.stream_writer(significant_aces), "routing", checkpoint, interval
    )


class CommentaryJob(StreamJob):
    """Writes one commentary line and notification per significant ace with a valid UUID.

    Lines are first logged with their source offset and match ID. The day-partitioned commentary
    table and the notifications are derived from that log. Its batches are immutable, so a restart
    neither repeats paid model calls nor sends text that differs from what was stored.
    """

    name = "commentary"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        commentator: Commentator,
        rule: SignificanceRule = DEFAULT_SIGNIFICANCE_RULE,
        database: JdbcTable | None = None,
    ):
        self.commentator = commentator
        self.rule = rule
        self.database = database
        offset_schema = {"msg_partition": "bigint", "msg_offset": "bigint"}
        schema = (
            offset_schema
            | LINE_COLUMNS
            | {"match_id": "string", "event_time": "timestamp"}
        )
        self.lines = BatchLog(spark, f"{target}/commentary", schema)
        self.table = DayPartitionedTable.under(spark, target, AI_COMMENTARY)
        self.outbox = BatchLog(
            spark, f"{target}/commentary_outbox", notifications.OUTBOX_COLUMNS
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = wire.decode_events(wire.prefilter_by_keyword(stream, "ace"))
        significant_aces = events.filter(self.rule.holds() & is_uuid("event_id"))
        return significant_aces.withColumn("event_id", lower("event_id"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.lines.has(batch_id):
            self.lines.append(self.commentator.with_lines(batch_df), batch_id)
        logged_lines = self.lines.read([batch_id])
        self.table.append_batch(logged_lines, batch_id)
        if self.database and not self.outbox.has(batch_id):
            self.database.append(logged_lines)
        self.outbox.append(
            notifications.with_commentary_notification(logged_lines), batch_id
        )

    def outputs(self) -> list[BatchLog]:
        return [self.lines]

    def read(self) -> DataFrame:
        """Read all commentary lines with their source partition, offset and match ID."""
        return self.lines.read()


class CommentaryDelayJob(WatermarkedJob):
    """Measures commentary latency with a stream-stream join of events and their ``lines``.

    Either side may arrive first. A line matches if it was created within ``horizon`` after its
    event. Once the backlog is processed, both streams use a watermark delay of ``lateness``, and
    rows that can no longer match are evicted from state.
    """

    name = "commentary_delay"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        lines: DataFrame,
        horizon: timedelta = timedelta(seconds=30),
        lateness: timedelta = timedelta(hours=3),
    ):
        self.lines = lines
        self.horizon = horizon
        self.lateness = lateness
        schema = {
            "event_id": "string",
            "created_at": "timestamp",
            "match_id": "string",
            "player": "string",
            "event_time": "timestamp",
            "delay_us": "bigint",
            "within_target": "boolean",
        }
        self.delays = BatchLog(spark, f"{target}/commentary_delays", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._matched(*self._sides(stream))

    def transform_live(self, stream: DataFrame, backlog_end: Column) -> DataFrame:
        events, lines = self._sides(stream)
        watermark_delay = format_interval(self.lateness)
        events = events.withWatermark("event_time", watermark_delay)
        return self._matched(events, lines.withWatermark("created_at", watermark_delay))

    def _sides(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        event_time = col("event_time")
        deadline = col("event_time") + self.horizon
        # Add a time bucket to the join key to reduce skew from events with very many lines.
        buckets = sequence(
            time_bucket_index(event_time, SLICE_WIDTH),
            time_bucket_index(deadline, SLICE_WIDTH),
        )
        events = deduplicate_within_batches(
            stream.select("event_id", "match_id", "player", event_time)
        )
        lines = deduplicate_within_batches(self.lines.select("event_id", "created_at"))
        return (
            events.withColumn("slice", explode(buckets)),
            lines.withColumn("slice", time_bucket_index("created_at", SLICE_WIDTH)),
        )

    def _matched(self, events: DataFrame, lines: DataFrame) -> DataFrame:
        event_time = col("event_time")
        deadline = col("event_time") + self.horizon
        delay = micros_between(event_time, "created_at")
        # Deduplicate before the join, where duplicates would multiply the output rows.
        return (
            events.dropDuplicates()
            .join(lines.dropDuplicates(), ["event_id", "slice"])
            .filter((col("created_at") >= event_time) & (col("created_at") <= deadline))
            .withColumns(
                {"delay_us": delay, "within_target": delay <= to_micros(DELAY_TARGET)}
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.delays.append(batch_df, batch_id)

    def outputs(self) -> list[BatchLog]:
        return [self.delays]

    def read(self) -> DataFrame:
        """Read all matched event-commentary pairs with their latency."""
        return self.delays.read()
