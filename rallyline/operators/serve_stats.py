"""Serve statistics and momentum per player and match, and the revision log that stores them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    max_by,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    window,
)

from rallyline.functions.numbers import finite, percentage
from rallyline.functions.tennis import is_ace, momentum_delta
from rallyline.functions.times import (
    format_interval,
    to_micros,
    micros_between,
    time_bucket_index,
)
from rallyline.operators.ordered import SLICE_WIDTH, with_trailing_aggregates
from rallyline.operators.rows import once
from rallyline.schemas import SERVE_MEASURE_COLUMNS, WINDOW_KEY

# Event columns required to compute the serve measures.
SERVE_INPUT_COLUMNS = ("outcome", "is_first_serve", "speed_kmh")

MOMENTUM_HALF_LIFE = timedelta(seconds=30)
_MOMENTUM_EPSILON = 1e-9


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Configuration for epoch-aligned, end-exclusive sliding windows.

    Attributes:
        length: Window duration.
        slide: Interval between consecutive window starts.
        lateness: Watermark delay that streaming jobs allow for late events.
    """

    length: timedelta = timedelta(minutes=2)
    slide: timedelta = timedelta(seconds=30)
    lateness: timedelta = timedelta(seconds=30)

    @property
    def pane(self) -> timedelta:
        """Pane width: the GCD of length and slide, so no pane crosses a window boundary."""
        return timedelta(
            microseconds=math.gcd(to_micros(self.length), to_micros(self.slide))
        )

    def of(self, time_col: str) -> Column:
        """Return a ``window`` struct that expands each row into every window containing it."""
        return window(
            time_col, format_interval(self.length), format_interval(self.slide)
        )


SERVE_WINDOWS = SlidingWindowSpec()


def serve_aggregates() -> list[Column]:
    """Return the aggregate expressions for the serve measures of a group of events.

    ``total_serves`` counts events of any type, and ``first_serve_pct`` is the percentage of them
    flagged as first serves, including faults. It is not the percentage of first serves that land in.
    """
    total_serves = count("*")
    first_serves = count_if("is_first_serve")
    return [
        avg(finite("speed_kmh")).alias("avg_serve_speed"),
        count_if(is_ace()).alias("ace_count"),
        total_serves.alias("total_serves"),
        first_serves.alias("first_serves"),
        percentage(first_serves, total_serves).alias("first_serve_pct"),
    ]


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``."""
    return df.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *(name for name in df.columns if name != "window"),
    )


def rolling_serve_stats(
    events: DataFrame, windows: SlidingWindowSpec = SERVE_WINDOWS
) -> DataFrame:
    """Compute serve measures per window, player and match. Batch or streaming; no deduplication."""
    grouped = events.groupBy(windows.of("event_time"), "player", "match_id")
    return flatten_window(grouped.agg(*serve_aggregates()))


def deduplicated_serve_stats(
    events: DataFrame, windows: SlidingWindowSpec = SERVE_WINDOWS
) -> DataFrame:
    """Compute the same measures as ``rolling_serve_stats`` over the deduplicated event log."""
    deduplicated = once(
        events, "event_time", "player", "match_id", *SERVE_INPUT_COLUMNS
    )
    speed = finite("speed_kmh")
    panes = _group_by_pane(deduplicated, windows).agg(
        F.sum(speed).alias("speed_sum"),
        count(speed).alias("speeds"),
        *serve_aggregates(),
    )
    count_columns = ("ace_count", "total_serves", "first_serves")
    return _aggregate_panes_by_window(
        panes,
        windows,
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_serve_speed"),
        *(F.sum(name).alias(name) for name in count_columns),
    ).withColumn(
        "first_serve_pct", percentage(col("first_serves"), col("total_serves"))
    )


def match_totals(events: DataFrame) -> DataFrame:
    """Compute serve measures per match and player. Batch or streaming; no deduplication."""
    return events.groupBy("match_id", "player").agg(*serve_aggregates())


def momentum_aggregate(
    delta: Column, half_life: timedelta = MOMENTUM_HALF_LIFE
) -> Column:
    """Return an aggregate for the weighted mean momentum delta of a ``window``, from -1 to +1.

    Weights decay exponentially, halving for every ``half_life`` between event and window end.
    """
    weight = _decay_factor("event_time", "window.end", half_life)
    return _momentum_score(F.sum(delta * weight), F.sum(weight))


def momentum_scores(
    events: DataFrame,
    windows: SlidingWindowSpec = SERVE_WINDOWS,
    half_life: timedelta = MOMENTUM_HALF_LIFE,
) -> DataFrame:
    """Compute each player's momentum per window of the event log; see ``momentum_aggregate``."""
    deduplicated = once(
        events, "event_time", "player", "match_id", momentum_delta().alias("worth")
    )
    event_decay = _decay_factor("event_time", "pane_last", half_life)
    panes = _group_by_pane(deduplicated, windows).agg(
        count("*").alias("events"),
        F.sum(col("worth") * event_decay).alias("worth"),
        F.sum(event_decay).alias("weight"),
    )
    pane_decay = _decay_factor("pane_last", "window.end", half_life)
    return _aggregate_panes_by_window(
        panes,
        windows,
        F.sum("events").alias("event_count"),
        _momentum_score(
            F.sum(col("worth") * pane_decay), F.sum(col("weight") * pane_decay)
        ),
    )


def momentum_swings(
    scores: DataFrame, windows: SlidingWindowSpec = SERVE_WINDOWS
) -> DataFrame:
    """Return the windows where momentum changes sign from the immediately preceding window."""
    score = col("score")
    with_previous = with_trailing_aggregates(
        scores.select(*WINDOW_KEY, col("momentum_score").alias("score")).filter(
            score != 0
        ),
        ["player", "match_id"],
        time_bucket_index("window_start", windows.slide),
        frame=(-1, -1),
        aggregates={"previous_score": F.max(score)},
    )
    return with_previous.filter(score * col("previous_score") < 0).select(
        *WINDOW_KEY,
        "previous_score",
        "score",
        when(score > 0, "up").otherwise("down").alias("direction"),
    )


def get_latest_revisions(revisions: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return each window's latest revision by batch, preserving nulls, plus ``extra_aggregates``.

    A batch writes one value per window, so per-column ``max_by`` yields a consistent row. Unlike
    aggregating a struct, it runs as a hash aggregate and allows column pruning.
    """
    measures = ("window_end", *SERVE_MEASURE_COLUMNS)
    return revisions.groupBy(*WINDOW_KEY).agg(
        F.max("batch_id").alias("batch_id"),
        *(max_by(name, "batch_id").alias(name) for name in measures),
        *extra_aggregates,
    )


def get_latest_revisions_with_momentum(revisions: DataFrame) -> DataFrame:
    """Apply ``get_latest_revisions`` to the statistics table, including ``momentum_score``."""
    return get_latest_revisions(
        revisions, max_by("momentum_score", "batch_id").alias("momentum_score")
    )


def _decay_factor(start_col: str, end_col: str, half_life: timedelta) -> Column:
    return F.pow(0.5, micros_between(start_col, end_col) / to_micros(half_life))


def _momentum_score(weighted_sum: Column, total_weight: Column) -> Column:
    score = weighted_sum / total_weight
    return (
        when(F.abs(score) < _MOMENTUM_EPSILON, 0.0)
        .otherwise(score)
        .alias("momentum_score")
    )


def _group_by_pane(events: DataFrame, windows: SlidingWindowSpec) -> GroupedData:
    """Group events by player, match and pane, keyed by the pane's last microsecond, ``pane_last``.

    Partial aggregation means each task shuffles one row per group, even when a burst or a stuck
    clock skews events into a single pane.
    """
    pane_end = (time_bucket_index("event_time", windows.pane) + 1) * to_micros(
        windows.pane
    )
    with_pane = events.withColumn("pane_last", timestamp_micros(pane_end - 1))
    return with_pane.groupBy("player", "match_id", "pane_last")


def _aggregate_panes_by_window(
    panes: DataFrame, windows: SlidingWindowSpec, *aggregates: Column
) -> DataFrame:
    """Roll up pane aggregates per window, player and match.

    Sparse panes do not combine map-side, so expanding them into windows first would shuffle each
    pane four times with the default spec. Instead, each pane is shuffled to the time slices in
    which its windows start (usually one) and expanded there.
    """
    earliest_start = timestamp_micros(
        unix_micros("pane_last") - to_micros(windows.length) + 1
    )
    slices = sequence(
        time_bucket_index(earliest_start, SLICE_WIDTH),
        time_bucket_index("pane_last", SLICE_WIDTH),
    )
    return flatten_window(
        panes.withColumn("slice", explode(slices))
        .repartition("player", "match_id", "slice")
        .withColumn("window", windows.of("pane_last"))
        .filter(time_bucket_index("window.start", SLICE_WIDTH) == col("slice"))
        .groupBy("window", "player", "match_id", "slice")
        .agg(*aggregates)
        .drop("slice")
    )
