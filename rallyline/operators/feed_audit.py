"""Quality checks for a recorded topic: malformed records, offset gaps, duplicates and late data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    timestamp_micros,
    try_divide,
    unhex,
    unix_micros,
    when,
)

from rallyline.functions.numbers import finite, floor_div
from rallyline.functions.tennis import is_ace
from rallyline.functions.times import (
    HOUR,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
)
from rallyline.operators import ordered, wire
from rallyline.operators.serve_stats import SERVE_WINDOWS, SlidingWindowSpec
from rallyline.schemas import WINDOW_KEY, Feed
from rallyline.sources.folders import materialise

BATCH_INTERVAL = timedelta(seconds=2)

_OFFSETS_PER_SLICE = 100_000


def feed_quality(
    messages: DataFrame,
    feed: Feed,
    allowed_lateness: timedelta = SERVE_WINDOWS.lateness,
) -> DataFrame:
    """Report throughput and malformed, duplicate, null-timestamp and late counts per arrival hour.

    Grouping sets aggregate by second and by the SHA-256 digest of the message value in one pass.
    An hour's redelivery count is its well-formed records minus the digests first seen in that hour.
    """
    is_malformed = col("is_broken")
    digest = col("digest")
    records = wire.decode(messages, feed, ["event_time"]).select(
        "broker_time",
        floor_time("broker_time", SECOND).alias("second"),
        when(~is_malformed, unhex(sha2("msg_value", 256))).alias("digest"),
        is_malformed,
        (~is_malformed & col("event_time").isNull()).alias("is_untimed"),
        (
            micros_between("event_time", "broker_time") > to_micros(allowed_lateness)
        ).alias("is_delayed"),
    )
    group_counts = records.groupingSets(
        [["second"], ["digest"]], "second", "digest"
    ).agg(
        floor_time(F.min("broker_time"), HOUR).alias("hour_start"),
        count("*").alias("records"),
        count_if(is_malformed).alias("broken"),
        count_if("is_untimed").alias("untimed"),
        count_if("is_delayed").alias("delayed"),
    )
    per_second = {
        name: when(col("second").isNotNull(), col(name))
        for name in ("records", "broken", "untimed", "delayed")
    }
    total_count = F.sum(per_second["records"])
    malformed_count = F.sum(per_second["broken"])
    hourly_metrics = group_counts.groupBy("hour_start").agg(
        total_count.alias("messages"),
        F.max(per_second["records"]).alias("peak_per_second"),
        malformed_count.alias("broken"),
        (total_count - malformed_count - count(digest)).alias("redelivered"),
        F.sum(per_second["untimed"]).alias("untimed"),
        F.sum(per_second["delayed"]).alias("delayed"),
    )
    return hourly_metrics.select(lit(feed.topic).alias("topic"), "*")


def find_offset_gaps(messages: DataFrame, feed: Feed) -> DataFrame:
    """Find missing offset ranges between consecutive records in each topic partition."""
    offset = col("msg_offset")
    previous_offset = col("before_offset")
    with_previous = ordered.with_running_aggregates(
        messages.select("msg_partition", offset, "broker_time"),
        ["msg_partition"],
        ["msg_offset"],
        {
            "before_offset": ordered.running_max(offset).before(),
            "before_time": ordered.latest("broker_time").before(),
        },
        slice_by=floor_div(offset, _OFFSETS_PER_SLICE),
    )
    return with_previous.filter(offset > previous_offset + 1).select(
        lit(feed.topic).alias("topic"),
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        "before_time",
        col("broker_time").alias("after_time"),
    )


def late_events(
    messages: DataFrame,
    window_spec: SlidingWindowSpec = SERVE_WINDOWS,
    batch_interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Find tennis messages that arrived behind the watermark and count the windows each missed."""
    output_cols = ("msg_partition", "msg_offset", "event_id", "match_id", "event_time")
    watermark = col("watermark_time")
    events = wire.decode_windowable_events(messages, ["event_id"])
    return (
        _with_watermarks(events, output_cols, window_spec.lateness, batch_interval)
        .filter(col("event_time") < watermark)
        .withColumn("window", window_spec.of("event_time"))
        .groupBy(*output_cols, watermark)
        .agg(count_if(col("window.end") <= watermark).cast("int").alias("windows_lost"))
    )


def lateness_tradeoff(
    messages: DataFrame,
    thresholds_seconds: Collection[int],
    window_spec: SlidingWindowSpec = SERVE_WINDOWS,
    batch_interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Count the (event, window) pairs that each candidate lateness threshold would drop.

    A higher threshold drops fewer but keeps more windows in state. All are evaluated in one pass.
    """
    lateness_us = micros_between("window.end", "watermark_time")
    threshold_metrics = (
        struct(
            lit(threshold).alias("lateness_seconds"),
            count("*").alias("contributions"),
            count_if(lateness_us >= threshold * to_micros(SECOND)).alias("lost"),
        )
        for threshold in thresholds_seconds
    )
    return (
        _with_watermarks(
            wire.decode_windowable_events(messages, []),
            ["event_time"],
            timedelta(0),
            batch_interval,
        )
        .withColumn("window", window_spec.of("event_time"))
        .agg(array(*threshold_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .filter(col("contributions") > 0)
        .withColumn("lost_share", col("lost") / col("contributions"))
    )


def simulate_revision_log(
    messages: DataFrame,
    window_spec: SlidingWindowSpec = SERVE_WINDOWS,
    batch_interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Compute the revision log that a streaming run would write, for all micro-batches at once.

    Each micro-batch that adds an event to an open window emits a row with that window's cumulative
    totals. Running totals are computed over rows pre-aggregated by batch, not individual events.
    """
    events = wire.decode_windowable_events(messages, ["outcome", "speed_kmh"])
    event_cols = ("event_time", "player", "match_id", "outcome", "speed_kmh")
    watermark = col("watermark_time")
    speed = finite("speed_kmh")
    batch_increments = (
        _with_watermarks(events, event_cols, window_spec.lateness, batch_interval)
        .withColumn("window", window_spec.of("event_time"))
        .filter(watermark.isNull() | (col("window.end") > watermark))
        .groupBy(
            "batch_start",
            col("window.start").alias("window_start"),
            "player",
            "match_id",
        )
        .agg(
            count("*").alias("events"),
            count_if(is_ace()).alias("aces"),
            F.sum(speed).alias("speed_sum"),
            count(speed).alias("speeds"),
        )
    )
    cumulative_window = Window.partitionBy(*WINDOW_KEY).orderBy("batch_start")
    totals = {
        name: F.sum(name).over(cumulative_window)
        for name in ("events", "aces", "speed_sum", "speeds")
    }
    return batch_increments.select(
        "batch_start",
        *WINDOW_KEY,
        totals["events"].alias("total_serves"),
        totals["aces"].alias("ace_count"),
        try_divide(totals["speed_sum"], totals["speeds"]).alias("avg_serve_speed"),
    )


def _with_watermarks(
    events: DataFrame,
    columns: Collection[str],
    allowed_lateness: timedelta,
    batch_interval: timedelta,
) -> DataFrame:
    """Add each event's ``batch_start`` and the ``watermark_time`` derived from earlier batches."""
    batch_start = floor_time("broker_time", batch_interval).alias("batch_start")
    # Both sides of the join read the events, and materialising is far cheaper than decoding twice.
    batched_events = materialise(events.select(batch_start, *columns), "decoded-events")
    batches = ordered.with_running_aggregates(
        batched_events.groupBy("batch_start").agg(F.max("event_time").alias("newest")),
        [],
        ["batch_start"],
        {"newest_before": ordered.running_max("newest").before()},
    )
    watermark = timestamp_micros(
        unix_micros("newest_before") - to_micros(allowed_lateness)
    )
    watermarks = batches.select("batch_start", watermark.alias("watermark_time"))
    return batched_events.join(watermarks, "batch_start")
