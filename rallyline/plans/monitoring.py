"""Queries that monitor platform health and API traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rallyline.jobs import publishing
from rallyline.operators import health, traffic
from rallyline.plans import AS_OF
from rallyline.schemas import API_REQUESTS, HEALTH_FEED, SYSTEM_HEALTH
from rallyline.session import get_parallelism
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import read_table, stream_table
from rallyline.sources.topics import FolderTopic
from rallyline.streaming.archive import ArchiveJob
from rallyline.streaming.monitoring import HealthAlertsJob, RequestCountsJob


def health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each component's status and severity, along with overall platform health."""
    return health.health_report(read_table(spark, data_dir, SYSTEM_HEALTH), as_of)


def health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall platform health per minute."""
    return health.health_timeline(read_table(spark, data_dir, SYSTEM_HEALTH))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each component's outages and whether it recovered within 30 seconds."""
    return health.outage_episodes(read_table(spark, data_dir, SYSTEM_HEALTH))


def component_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily availability, longest heartbeat gap and message count per component."""
    return health.component_availability(read_table(spark, data_dir, SYSTEM_HEALTH))


def requests_by_health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors and latency by serving instance health to show the impact on viewers."""
    return health.requests_by_health(
        read_table(spark, data_dir, API_REQUESTS),
        read_table(spark, data_dir, SYSTEM_HEALTH),
    )


def api_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative request latency histogram for each endpoint."""
    return traffic.latency_histogram(read_table(spark, data_dir, API_REQUESTS))


def api_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving layer's counters and latency histograms as Prometheus-style samples."""
    return traffic.metric_samples(read_table(spark, data_dir, API_REQUESTS))


def api_traffic_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests per endpoint, with approximate unique clients and tail latency."""
    return traffic.traffic_estimates(read_table(spark, data_dir, API_REQUESTS))


def concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent WebSocket connections per minute across the platform."""
    return traffic.concurrent_viewers(read_table(spark, data_dir, API_REQUESTS))


def api_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log into stored counters per method and endpoint."""
    workspace = Workspace(spark, "request-counts")
    job = RequestCountsJob(spark, workspace.root)
    job.drain(stream_table(spark, data_dir, API_REQUESTS), workspace.path("checkpoint"))
    return job.read()


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream heartbeats into an alert outbox, with one alert per component severity change."""
    workspace = Workspace(spark, "health-alerts")
    job = HealthAlertsJob(spark, workspace.root)
    job.drain(
        stream_table(spark, data_dir, SYSTEM_HEALTH), workspace.path("checkpoint")
    )
    return job.read()


def ingest_heartbeats(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Publish heartbeats to their topic and stream them into a deduplicated health table."""
    workspace = Workspace(spark, "heartbeats")
    files_per_batch = get_parallelism(spark)
    topic = FolderTopic(
        HEALTH_FEED.topic, workspace.path("topic"), files_per_batch=files_per_batch
    )
    heartbeats = read_table(spark, data_dir, SYSTEM_HEALTH).repartition(
        batches * files_per_batch
    )
    publishing.publish(heartbeats, HEALTH_FEED, topic)
    job = ArchiveJob(spark, workspace.root, HEALTH_FEED)
    job.drain(topic.stream(spark), workspace.path("checkpoint"))
    return job.read()
