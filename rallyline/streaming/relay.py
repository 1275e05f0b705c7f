"""Publish notifications to their topics so that subscribers do not need to poll."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rallyline.operators import notifications
from rallyline.operators.rows import lookup_join, filter_by_values
from rallyline.sources.batch_tables import BatchLog, BatchPublisher
from rallyline.sources.tables import cached
from rallyline.sources.topics import FolderTopic, Topic
from rallyline.streaming.once import DeduplicationJob


def stream_outboxes(spark: SparkSession, target: str) -> DataFrame:
    """Read the statistics and commentary outboxes under ``target`` as a single stream."""
    stats_df, commentary_df = (
        BatchLog(spark, f"{target}/{job}_outbox", notifications.OUTBOX_COLUMNS).stream()
        for job in ("stats", "commentary")
    )
    return stats_df.union(commentary_df)


def union_stored_results(stats_df: DataFrame, commentary_df: DataFrame) -> DataFrame:
    """Union the statistics and commentary table streams as input for ``StoredResultsRelay``."""
    columns = ("event_id", "created_at", "commentary_text")
    return stats_df.select("batch_id").unionByName(
        commentary_df.select(*columns), allowMissingColumns=True
    )


class OutboxRelay(DeduplicationJob):
    """Deduplicates outbox messages and publishes each one to its channel's topic."""

    name = "outbox_relay"
    identity = tuple(notifications.OUTBOX_COLUMNS)

    def __init__(self, spark: SparkSession, topics: Mapping[str, Topic]):
        self.spark = spark
        self.topics = topics

    def decode(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.identity)

    def store(self, new_df: DataFrame, batch_id: int) -> None:
        messages = new_df.selectExpr(
            "channel", "subject AS msg_key", "payload AS msg_value"
        )
        with cached(messages):
            for channel, topic in self.topics.items():
                topic.send_batch(
                    filter_by_values(messages, channel=channel).drop("channel"),
                    batch_id,
                )

    def outputs(self) -> list[BatchPublisher]:
        return [
            BatchPublisher(self.spark, topic.path) for topic in self._folder_topics()
        ]

    def read(self) -> DataFrame:
        """Read the messages published to folder topics, adding parsed commentary fields."""
        messages, *other_dfs = (
            topic.read(self.spark) for topic in self._folder_topics()
        )
        for other_df in other_dfs:
            messages = messages.union(other_df)
        commentary = notifications.parse_commentary_payload("msg_value")
        return messages.withColumn("line", commentary).selectExpr(
            "topic",
            "msg_key",
            "msg_value",
            "line.timestamp AS created_at",
            "line.text AS commentary_text",
            "line.player",
        )

    def _folder_topics(self) -> list[FolderTopic]:
        return [
            topic for topic in self.topics.values() if isinstance(topic, FolderTopic)
        ]


class StoredResultsRelay(OutboxRelay):
    """Publishes notifications for stored results, regardless of which job wrote them.

    The player for each commentary line is looked up in ``events``.
    """

    name = "results_relay"
    identity = ("batch_id", "event_id", "created_at", "commentary_text")

    def __init__(
        self, spark: SparkSession, topics: Mapping[str, Topic], events: DataFrame
    ):
        super().__init__(spark, topics)
        self.players = events.select("event_id", "player")

    def store(self, new_df: DataFrame, batch_id: int) -> None:
        with cached(new_df):
            stats_df = notifications.with_stats_notification(
                new_df.filter("batch_id IS NOT NULL")
            )
            enriched_df = lookup_join(
                new_df.filter("batch_id IS NULL"), self.players, "event_id"
            )
            commentary_df = notifications.with_commentary_notification(
                enriched_df
            ).drop("player")
            super().store(stats_df.unionByName(commentary_df), batch_id)
