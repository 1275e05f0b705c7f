"""Streaming jobs for platform monitoring: request counters and health alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from rallyline.operators import health, ordered, wire
from rallyline.operators.traffic import request_counts
from rallyline.schemas import HEALTH_FEED
from rallyline.sources.batch_tables import BatchLog, BatchPublisher, UpsertTable
from rallyline.streaming.job import StreamJob
from rallyline.streaming.once import DeduplicationJob
from rallyline.streaming.running_log import RunningAggregateLog

_HEARTBEAT_KEY = ["component", "beat_time"]
_HEARTBEAT_COLUMNS = {
    "component": "string",
    "beat_time": "timestamp",
    "status": "string",
    "severity": "string",
}
_ALERT_COLUMNS = _HEARTBEAT_COLUMNS | {"previous_severity": "string"}


def decode_heartbeats(messages: DataFrame) -> DataFrame:
    """Decode health topic messages and return the valid heartbeats for ``HealthAlertsJob``."""
    return wire.accepted(wire.validate_messages(messages, HEALTH_FEED))


class RequestCountsJob(DeduplicationJob):
    """Counts distinct requests per method and endpoint, regardless of how late they arrive."""

    name = "request_counts"
    identity = ("request_id",)

    def __init__(self, spark: SparkSession, target: str):
        self._labels = ["metric", "http_method", "endpoint"]
        columns = dict.fromkeys(self._labels, "string") | {"total": "bigint"}
        self.counters = UpsertTable(
            spark, f"{target}/request_counts", columns, self._labels
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "http_method", "endpoint")

    def store(self, new_df: DataFrame, batch_id: int) -> None:
        counts_df = request_counts(new_df).unionByName(
            self.counters.read(before=batch_id)
        )
        self.counters.replace(
            counts_df.groupBy(*self._labels).agg(F.sum("total").alias("total")),
            batch_id,
        )

    def outputs(self) -> list[UpsertTable]:
        return [self.counters]

    def read(self) -> DataFrame:
        """Return the current request counts."""
        return self.counters.read()


class HealthAlertsJob(StreamJob):
    """Writes an alert to an outbox whenever a component's heartbeat severity changes.

    Alerts are emitted without waiting for late data. If a late heartbeat changes an alert's
    previous severity, the alert is re-emitted, either corrected or marked ``withdrawn``.
    """

    name = "health_alerts"

    def __init__(self, spark: SparkSession, target: str):
        self.colours = RunningAggregateLog(
            spark,
            f"{target}/health_colours",
            _HEARTBEAT_COLUMNS,
            ["component"],
            ["beat_time"],
            {"previous_severity": ordered.latest("severity").before()},
        )
        outbox_columns = _ALERT_COLUMNS | {"withdrawn": "boolean"}
        self.outbox = BatchLog(spark, f"{target}/health_alerts", outbox_columns)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("component", "beat_time", "status", "message_count")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        heartbeats_df = health.heartbeats(batch_df).withColumn(
            "severity", health.severity()
        )
        changed_df = self.colours.add(heartbeats_df, batch_id, prefer=["status"])
        is_alert = _is_alert(struct("severity", "previous_severity"))
        alerts_df = changed_df.filter(is_alert).select(*_ALERT_COLUMNS)
        withdrawn_df = changed_df.filter(~is_alert & _is_alert(col("replaced")))
        withdrawn_df = withdrawn_df.select("replaced.*").select(
            *_ALERT_COLUMNS, lit(True)
        )
        self.outbox.append(
            alerts_df.withColumn("withdrawn", lit(False)).union(withdrawn_df), batch_id
        )

    def outputs(self) -> list[BatchPublisher]:
        return [self.colours.batches]

    def read(self) -> DataFrame:
        """Return the latest version of each alert, excluding withdrawn alerts."""
        return (
            self.outbox.read_latest(_HEARTBEAT_KEY)
            .filter("NOT withdrawn")
            .drop("withdrawn")
        )


def _is_alert(heartbeat: Column) -> Column:
    return heartbeat["severity"] != coalesce(
        heartbeat["previous_severity"], lit("green")
    )
