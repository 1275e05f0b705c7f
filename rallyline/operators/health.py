"""Platform health metrics derived from component heartbeats."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit, when

from rallyline.functions.numbers import finite, share
from rallyline.functions.times import MINUTE, floor_time, seconds_between, utc_day
from rallyline.operators import ordered
from rallyline.operators.rows import first_per_group, once

RECOVERY_TARGET = timedelta(seconds=30)


def severity() -> Column:
    """Map ``status`` to green if healthy, amber if degraded and red otherwise, including unknown."""
    status = col("status")
    return (
        when(status == "healthy", "green")
        .when(status == "degraded", "amber")
        .otherwise("red")
    )


def heartbeats(heartbeat_log: DataFrame) -> DataFrame:
    """Deduplicate by component and timestamp, keeping the min status and the max message count."""
    return heartbeat_log.groupBy("component", "beat_time").agg(
        F.min("status").alias("status"), F.max("message_count").alias("message_count")
    )


def latest_heartbeats(heartbeat_log: DataFrame, *group_cols: str) -> DataFrame:
    """Return each component's latest heartbeat, overall or per ``group_cols`` group."""
    statuses = heartbeat_log.select(*group_cols, "component", "beat_time", "status")
    return first_per_group(
        statuses, [*group_cols, "component"], [desc("beat_time"), "status"]
    )


def health_rollup(statuses: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate overall health, which is degraded if any status is neither healthy nor unknown."""
    failing_count = count_if(~col("status").isin("healthy", "unknown"))
    return statuses.groupBy(*group_cols).agg(
        count("*").alias("components"),
        count_if(col("status") == "unknown").alias("unknown_count"),
        failing_count.alias("failing_count"),
        when(failing_count == 0, "healthy").otherwise("degraded").alias("overall"),
    )


def health_report(heartbeat_log: DataFrame, as_of: datetime) -> DataFrame:
    """Report each component's status and severity at ``as_of``, with overall platform health."""
    heartbeats_as_of = heartbeat_log.filter(col("beat_time") <= as_of)
    overall = (
        health_rollup(latest_heartbeats(heartbeats_as_of)).select("overall").scalar()
    )
    return latest_heartbeats(heartbeats_as_of).withColumns(
        {"severity": severity(), "overall": overall}
    )


def health_timeline(heartbeat_log: DataFrame) -> DataFrame:
    """Compute overall health per minute from each component's latest heartbeat in that minute."""
    by_minute = heartbeat_log.withColumn(
        "minute_start", floor_time("beat_time", MINUTE)
    )
    return health_rollup(latest_heartbeats(by_minute, "minute_start"), "minute_start")


def outage_episodes(
    heartbeat_log: DataFrame, recovery_target: timedelta = RECOVERY_TARGET
) -> DataFrame:
    """Group each component's consecutive unhealthy heartbeats into outages and check recovery time.

    Unknown statuses and missing heartbeats neither start nor end an outage.
    """
    is_healthy = col("status") == "healthy"
    healthy_at = when(is_healthy, col("beat_time"))
    # Group by the previous healthy timestamp, which an outage shares with its recovery heartbeat.
    outages = (
        ordered.with_running_aggregates(
            heartbeats(heartbeat_log).filter(col("status") != "unknown"),
            ["component"],
            ["beat_time"],
            {"last_healthy": ordered.running_max(healthy_at).before()},
        )
        .groupBy("component", "last_healthy")
        .agg(
            F.min("beat_time").alias("started_at"),
            count_if(~is_healthy).alias("bad_beats"),
            F.min(healthy_at).alias("recovered_at"),
        )
        .filter(col("bad_beats") > 0)
    )
    recovery_seconds = seconds_between("started_at", "recovered_at")
    return outages.drop("last_healthy").withColumns(
        {
            "recovery_seconds": recovery_seconds,
            "within_target": coalesce(
                recovery_seconds < recovery_target.total_seconds(), lit(False)
            ),
        }
    )


def component_availability(heartbeat_log: DataFrame) -> DataFrame:
    """Compute healthy heartbeat ratio, longest gap and messages processed per component and day.

    The message counter is cumulative. A decrease is treated as a reset, so its new value is added.
    """
    current = col("message_count")
    previous = col("previous_count")
    increment = when(current >= previous, current - previous).when(
        current < previous, current
    )
    return (
        ordered.with_running_aggregates(
            heartbeats(heartbeat_log),
            ["component"],
            ["beat_time"],
            {
                "previous_beat": ordered.running_max("beat_time").before(),
                "previous_count": ordered.latest(current).before(),
            },
        )
        .groupBy("component", utc_day("beat_time").alias("day"))
        .agg(
            count("*").alias("beats"),
            share(col("status") == "healthy").alias("healthy_share"),
            F.max(seconds_between("previous_beat", "beat_time")).alias(
                "longest_gap_seconds"
            ),
            F.sum(increment.otherwise(0)).alias("messages_handled"),
        )
    )


def requests_by_health(requests: DataFrame, heartbeat_log: DataFrame) -> DataFrame:
    """Aggregate errors and latency by endpoint and the serving instance's status at request time.

    The as-of join avoids row fan-out: requests and heartbeats are unioned and sorted by time per
    component, with heartbeats first on ties, and the status is forward-filled.
    """
    heartbeat_rows = heartbeats(heartbeat_log).select(
        "component",
        col("beat_time").alias("time"),
        lit(False).alias("is_request"),
        "status",
    )
    request_cols = ("endpoint", "status_code", "latency_seconds")
    request_rows = once(
        requests, "component", "started_at", *request_cols, key="request_id"
    ).select(
        "component",
        col("started_at").alias("time"),
        lit(True).alias("is_request"),
        *request_cols,
    )
    return (
        ordered.with_running_aggregates(
            heartbeat_rows.unionByName(request_rows, allowMissingColumns=True),
            ["component"],
            ["time", "is_request"],
            {"health_status": ordered.latest("status")},
        )
        .filter("is_request")
        .groupBy("health_status", "endpoint")
        .agg(
            count("*").alias("requests"),
            count_if(col("status_code") >= 500).alias("server_errors"),
            avg(finite("latency_seconds")).alias("avg_latency_seconds"),
        )
    )
