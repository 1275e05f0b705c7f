"""Queries that publish, decode, archive and audit the raw topics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rallyline.jobs import publishing
from rallyline.operators import feed_audit, wire
from rallyline.plans import AS_OF
from rallyline.plans.inputs import open_recorded_topic
from rallyline.schemas import (
    LAP_FEED,
    SIGNIFICANT_EVENTS_TOPIC,
    TENNIS_EVENTS,
    TENNIS_FEED,
    Feed,
)
from rallyline.sources.batch_tables import BatchLog
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import read_table, repartition_if_small, table_path
from rallyline.sources.topics import FolderTopic
from rallyline.streaming.archive import ArchiveJob
from rallyline.streaming.commentary import start_routing


def publish_tennis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tennis event log to its topic and read the messages back."""
    output_columns = ["event_time", "match_id", "tournament", "player", "outcome"]
    output_columns += ["is_first_serve", "speed_kmh", "set_num"]
    messages = _publish_feed(spark, data_dir, TENNIS_FEED, output_columns)
    return messages.withColumn("is_first_serve", col("is_first_serve") == "true")


def publish_lap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored laps to their topic and read the messages back."""
    output_columns = ["event_time", "race_id", "circuit", "driver", "lap"]
    output_columns += ["lap_time_seconds", "gap_to_leader_sec", "drs_active"]
    return _publish_feed(spark, data_dir, LAP_FEED, output_columns)


def replay_matches(
    spark: SparkSession,
    data_dir: str,
    start: datetime = AS_OF - TENNIS_EVENTS.max_age,
    end: datetime = AS_OF,
    match_id: str | None = None,
) -> DataFrame:
    """Replay archived events to a topic for the streaming jobs.

    The time range defaults to the full retention period.
    """
    topic = FolderTopic(TENNIS_FEED.topic, Workspace(spark, "replay").root)
    publishing.replay(
        read_table(spark, data_dir, TENNIS_EVENTS), topic, start, end, match_id
    )
    output_columns = ["match_id", "event_time"]
    decoded = wire.decode(
        topic.read(spark, publishing.REPLAY_HEADERS), TENNIS_FEED, output_columns
    )
    return decoded.select(
        "msg_key", *output_columns, *publishing.REPLAY_HEADERS, "msg_value"
    )


def decode_tennis_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all tennis messages into typed columns, flagging corrupt records."""
    return _decode_feed(spark, data_dir, TENNIS_FEED)


def decode_lap_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all lap messages into typed columns, flagging corrupt records."""
    return _decode_feed(spark, data_dir, LAP_FEED)


def tennis_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tennis messages to a table or quarantine and return the rejects with reasons."""
    return _rejects(spark, data_dir, TENNIS_FEED)


def lap_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route lap messages to a table or quarantine and return the rejects with reasons."""
    return _rejects(spark, data_dir, LAP_FEED)


def archive_tennis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tennis topic into a copy of the event log, deduplicating events."""
    return _archive_feed(spark, data_dir, TENNIS_FEED)


def ingest_lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lap topic into a copy of the lap table, deduplicating events."""
    return _archive_feed(spark, data_dir, LAP_FEED)


def route_significant_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream significant aces from the tennis topic to the commentary engine's topic."""
    workspace = Workspace(spark, "routing")
    target = FolderTopic(
        SIGNIFICANT_EVENTS_TOPIC, workspace.path(SIGNIFICANT_EVENTS_TOPIC)
    )
    messages = open_recorded_topic(data_dir, TENNIS_FEED).stream(spark)
    start_routing(
        messages, target, workspace.path("checkpoint"), interval=None
    ).awaitTermination()
    return target.read(spark).select(
        "msg_partition", "msg_offset", "topic", "msg_key", "msg_value"
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput, malformed messages, redeliveries and delays for both topics."""
    tennis, laps = (
        feed_audit.feed_quality(open_recorded_topic(data_dir, feed).read(spark), feed)
        for feed in (TENNIS_FEED, LAP_FEED)
    )
    return tennis.union(laps)


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in both topics, which the streaming jobs silently skip."""
    tennis, laps = (
        feed_audit.find_offset_gaps(read_table(spark, data_dir, feed.recording), feed)
        for feed in (TENNIS_FEED, LAP_FEED)
    )
    return tennis.union(laps)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tennis events that would be late in a streaming run and count their missed windows."""
    return feed_audit.late_events(
        open_recorded_topic(data_dir, TENNIS_FEED).read(spark)
    )


def lateness_tradeoff(
    spark: SparkSession,
    data_dir: str,
    limits_seconds: tuple[int, ...] = (0, 10, 30, 60, 300, 1800, 3600, 10800),
) -> DataFrame:
    """Compare dropped window contributions across watermark delays to help choose one."""
    messages = open_recorded_topic(data_dir, TENNIS_FEED).read(spark)
    return feed_audit.lateness_tradeoff(messages, limits_seconds)


def stats_revision_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the recorded topic to rebuild the statistics revisions a streaming run would write."""
    return feed_audit.simulate_revision_log(
        open_recorded_topic(data_dir, TENNIS_FEED).read(spark)
    )


def _publish_feed(
    spark: SparkSession, data_dir: str, feed: Feed, shown: list[str]
) -> DataFrame:
    topic = FolderTopic(feed.topic, Workspace(spark, feed.topic).root)
    events = read_table(spark, data_dir, feed.table)
    events = repartition_if_small(events, table_path(data_dir, feed.table))
    publishing.publish(events, feed, topic)
    decoded = wire.decode(topic.read(spark), feed, shown)
    return decoded.select("topic", "msg_key", "msg_value", *shown)


def _decode_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    events = wire.decode(open_recorded_topic(data_dir, feed).read(spark), feed)
    return events.select("msg_partition", "msg_offset", *feed.columns, "is_corrupt")


def _rejects(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    workspace = Workspace(spark, "conformed")
    table = DayPartitionedTable.under(spark, workspace.root, feed.table)
    quarantine = BatchLog(spark, workspace.path("rejects"), wire.REJECT_COLUMNS)
    publishing.route_messages(
        open_recorded_topic(data_dir, feed).read(spark), feed, table, quarantine
    )
    return quarantine.read()


def _archive_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    workspace = Workspace(spark, "archive")
    job = ArchiveJob(spark, workspace.root, feed)
    job.seed(read_table(spark, data_dir, feed.table))
    job.drain(
        open_recorded_topic(data_dir, feed).stream(spark), workspace.path("checkpoint")
    )
    return job.read()
