"""Traffic metrics for the serving layer, computed from its request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    max_by,
    percentile_approx,
    regexp_replace,
    replace,
    struct,
    when,
)

from rallyline.functions.numbers import finite, is_finite
from rallyline.functions.times import MINUTE, floor_time, utc_day
from rallyline.operators import ordered
from rallyline.operators.histogram import cumulative_histogram
from rallyline.operators.rows import once

# The http_method value logged for WebSocket connections.
WEBSOCKET_METHOD = "WS"

# Upper bounds of the request latency buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def request_counts(requests: DataFrame) -> DataFrame:
    """Count requests per method and endpoint, labelled with the counter's metric name."""
    is_websocket = col("http_method") == WEBSOCKET_METHOD
    metric = when(is_websocket, "ws_connections_total").otherwise("api_requests_total")
    totals = requests.groupBy("http_method", "endpoint").agg(count("*").alias("total"))
    return totals.select(metric.alias("metric"), "*")


def latency_histogram(
    requests: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute a cumulative latency histogram per endpoint over deduplicated requests."""
    timed_requests = requests.filter(is_finite("latency_seconds"))
    return cumulative_histogram(
        once(timed_requests, "endpoint", "latency_seconds", key="request_id"),
        ["endpoint"],
        "latency_seconds",
        bounds,
        sum_name="sum_seconds",
    )


def metric_samples(requests: DataFrame) -> DataFrame:
    """Return the request counters and latency histograms as ``series`` and ``value`` columns.

    Joined by a space, the two form a line in the Prometheus text exposition format. That format
    has no null labels, so null and empty endpoints map to the same series.
    """
    requests = requests.fillna({"endpoint": ""})
    counters = request_counts(
        once(requests, "http_method", "endpoint", key="request_id")
    ).select(
        _format_series_name(col("metric"), method="http_method", endpoint="endpoint"),
        col("total").cast("double").alias("value"),
    )

    def build_sample(suffix: str, value_col: str, **labels: str) -> Column:
        name = lit(f"api_request_latency_seconds_{suffix}")
        return struct(
            _format_series_name(name, **labels),
            col(value_col).cast("double").alias("value"),
        )

    bucket_sample = build_sample("bucket", "bucket_count", endpoint="endpoint", le="le")
    count_sample = build_sample("count", "total_count", endpoint="endpoint")
    sum_sample = build_sample("sum", "sum_seconds", endpoint="endpoint")
    is_last_bucket = col("le") == "+Inf"
    samples = when(
        is_last_bucket, array(bucket_sample, count_sample, sum_sample)
    ).otherwise(array(bucket_sample))
    return counters.union(latency_histogram(requests).select(inline(samples)))


def traffic_estimates(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct viewers and latency percentiles per day and endpoint."""
    percentiles = percentile_approx(finite("latency_seconds"), [0.5, 0.99])
    return (
        once(
            requests,
            "started_at",
            "endpoint",
            "viewer_id",
            "latency_seconds",
            key="request_id",
        )
        .groupBy(utc_day("started_at").alias("day"), "endpoint")
        .agg(
            count("*").alias("requests"),
            hll_sketch_estimate(hll_sketch_agg("viewer_id", _SKETCH_BITS)).alias(
                "viewers"
            ),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p99_seconds"),
        )
    )


def concurrent_viewers(requests: DataFrame) -> DataFrame:
    """Count WebSocket opens and closes per minute, with peak and end-of-minute concurrency.

    A connection is open over ``[started_at, closed_at)``, or indefinitely if ``closed_at`` is null.
    """
    started_at = col("started_at")
    closed_at = col("closed_at")
    connections = requests.filter(col("http_method") == WEBSOCKET_METHOD).filter(
        closed_at.isNull() | (closed_at > started_at)
    )
    changes = (
        once(connections, started_at, closed_at, key="request_id")
        .unpivot([], ["started_at", "closed_at"], "change", "time")
        .groupBy("time")
        .agg(
            count_if(col("change") == "started_at").alias("opened"),
            count_if(col("change") == "closed_at").alias("closed"),
        )
    )
    net_change = col("opened") - col("closed")
    running_counts = ordered.with_running_aggregates(
        changes, [], ["time"], {"level": ordered.total(net_change)}
    )
    minute = floor_time("time", MINUTE)
    open_count = col("level")
    # The count before a change also applies to this minute, unless the change is at its very start.
    previous_open_count = when(col("time") > minute, open_count - net_change)
    return running_counts.groupBy(minute.alias("minute_start")).agg(
        F.sum("opened").alias("opened"),
        F.sum("closed").alias("closed"),
        F.max(greatest(open_count, previous_open_count)).alias("peak_open"),
        max_by(open_count, "time").alias("open_at_end"),
    )


def _format_series_name(name: Column, **labels: str) -> Column:
    """Format ``name{label="value",...}``, escaping values and writing nulls as empty strings."""
    pairs = []
    for label, column in labels.items():
        value = regexp_replace(coalesce(column, lit("")), r'[\\"]', r"\\$0")
        pairs.append(
            format_string(f'{label}="%s"', replace(value, lit("\n"), lit(r"\n")))
        )
    return format_string("%s{%s}", name, concat_ws(",", *pairs)).alias("series")
