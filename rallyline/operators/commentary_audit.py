"""Quality checks for stored commentary: coverage, latency and compliance with the prompt rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    size,
    when,
)

from rallyline.functions.numbers import finite
from rallyline.functions.tennis import DEFAULT_SIGNIFICANCE_RULE, SignificanceRule
from rallyline.functions.text import extract_numbers, word_count
from rallyline.functions.times import to_micros, micros_between, utc_day
from rallyline.models.narration import MAX_WORDS
from rallyline.operators.histogram import cumulative_histogram
from rallyline.operators.rows import lookup_join, once

# End-to-end latency target, from an event to its commentary being displayed.
DELAY_TARGET = timedelta(seconds=3.5)

# Upper bounds of the commentary latency buckets, in milliseconds.
LATENCY_BOUNDS = (500, 750, 1000, 2500, 5000, 7500, 10000)

_SPEED_TOLERANCE_KMH = 0.5


def coverage(
    events: DataFrame,
    commentary: DataFrame,
    rule: SignificanceRule = DEFAULT_SIGNIFICANCE_RULE,
    delay_target: timedelta = DELAY_TARGET,
) -> DataFrame:
    """Compute coverage of significant aces and delay to first commentary per tournament and day."""
    first_lines = commentary.groupBy("event_id").agg(
        F.min("created_at").alias("first_line_at")
    )
    delay_us = micros_between("event_time", "first_line_at")
    return (
        once(events.filter(rule.holds()), "tournament", "event_time")
        .join(first_lines, "event_id", "left")
        .groupBy("tournament", utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("significant"),
            count(delay_us).alias("covered"),
            count_if(delay_us <= to_micros(delay_target)).alias("on_time"),
            (avg(delay_us) / 1e6).alias("avg_delay_seconds"),
            (F.max(delay_us) / 1e6).alias("max_delay_seconds"),
        )
    )


def audit_commentary_rules(
    commentary: DataFrame, events: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Check each distinct line's word count and whether it cites its event's ace count or speed.

    ``cites_event`` is null for a line with no matching event in the log.
    """
    enriched_lines = lookup_join(
        commentary.select("event_id", "commentary_text").distinct(),
        events.select(
            "event_id",
            "ace_count",
            finite("speed_kmh").alias("speed"),
            lit(True).alias("known"),
        ),
        "event_id",
    )
    num_words = word_count("commentary_text")
    cited_numbers = extract_numbers("commentary_text")
    cites_event = exists(
        cited_numbers,
        lambda number: (number == col("ace_count"))
        | (F.abs(number - col("speed")) <= _SPEED_TOLERANCE_KMH),
    )
    return enriched_lines.select(
        "event_id",
        "commentary_text",
        num_words.alias("word_count"),
        (num_words > max_words).alias("too_long"),
        (size(cited_numbers) > 0).alias("has_figure"),
        when(col("known"), coalesce(cites_event, lit(False))).alias("cites_event"),
    )


def knowledge_gaps(events_with_context: DataFrame) -> DataFrame:
    """Find players missing from their events' retrieved ``context`` and count those events."""
    is_ungrounded = ~col("context").contains(col("player"))
    return (
        events_with_context.groupBy("player")
        .agg(
            count("*").alias("notable_aces"),
            count_if(is_ungrounded).alias("ungrounded"),
            F.max(when(is_ungrounded, col("event_time"))).alias("last_ungrounded_at"),
        )
        .filter(col("ungrounded") > 0)
    )


def latency_histogram(
    commentary: DataFrame, bounds: Sequence[int] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a cumulative generation latency histogram per model and day from deduplicated rows."""
    distinct_lines = commentary.filter(col("latency_ms").isNotNull()).distinct()
    return cumulative_histogram(
        distinct_lines.withColumn("day", utc_day("created_at")),
        ["day", "model_name"],
        "latency_ms",
        bounds,
        sum_name="sum_ms",
    )
