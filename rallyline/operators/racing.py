"""Race reports built from stored laps. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    when,
)

from rallyline.functions.numbers import finite, is_finite, positive
from rallyline.operators import ordered
from rallyline.operators.rows import (
    first_per_group,
    lookup_join,
    filter_by_values,
    once,
    top_n_per_group,
)
from rallyline.sources.folders import materialise

DRIVER_IN_RACE = ("race_id", "driver")
LAP_ORDER = ("event_time", "event_id")

PIT_LAP_RATIO = 1.15


def lap_numbers(laps: DataFrame) -> DataFrame:
    """Number each driver's recorded laps in a race from 1; ``feed_lap`` keeps the feed's number."""
    numbered_laps = ordered.with_running_aggregates(
        once(laps, *DRIVER_IN_RACE, "event_time", col("lap").alias("feed_lap")),
        DRIVER_IN_RACE,
        LAP_ORDER,
        {"lap_number": ordered.count()},
    )
    return numbered_laps.select(
        "event_id", *DRIVER_IN_RACE, "event_time", "feed_lap", "lap_number"
    )


def recent_laps(
    laps: DataFrame, driver: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the latest ``limit`` laps per driver across races, optionally for one ``driver``."""
    output_cols = (
        "event_time",
        "race_id",
        "lap",
        "lap_time_seconds",
        "tyre_temp_celsius",
        "battery_pct",
    )
    latest_laps = top_n_per_group(
        once(filter_by_values(laps, driver=driver), "driver", *output_cols),
        ["driver"],
        [desc("event_time"), "event_id"],
        limit,
        rank="recency",
    )
    return latest_laps.select("driver", "recency", "event_id", *output_cols)


def build_lap_chart(laps: DataFrame, race_id: str | None = None) -> DataFrame:
    """Compute each driver's position per lap and the places gained since the previous lap.

    Laps are deduplicated by keeping the earliest record. If ``race_id`` is given, only that race
    is returned, sorted by lap and position.
    """
    keys = ["race_id", "lap", "driver"]
    output_cols = ["event_time", "lap_time_seconds", "gap_to_leader_sec"]
    unique_laps = first_per_group(
        filter_by_values(laps, race_id=race_id), keys, LAP_ORDER
    )
    lap_window = Window.partitionBy("race_id", "lap").orderBy("event_time", "driver")
    positions = unique_laps.select(
        *keys, *output_cols, row_number().over(lap_window).alias("race_position")
    )
    chart = ordered.with_trailing_aggregates(
        positions,
        DRIVER_IN_RACE,
        "lap",
        (-1, -1),
        {"position_before": F.max("race_position")},
    ).select(
        *positions.columns,
        (col("position_before") - col("race_position")).alias("places_gained"),
    )
    return chart if race_id is None else chart.orderBy("lap", "race_position")


def summarize_races(laps: DataFrame) -> DataFrame:
    """Summarize each driver's race.

    Includes lap count, best and median lap times, best-lap rank, maximum tyre temperature and
    final battery level.
    """
    unique_laps = once(
        laps.filter(col("race_id").isNotNull() & col("driver").isNotNull()),
        *DRIVER_IN_RACE,
        "event_time",
        positive("lap_time_seconds").alias("lap_seconds"),
        "tyre_temp_celsius",
        "battery_pct",
    )
    # Materialise because the totals and both passes of the median reuse these rows.
    unique_laps = materialise(unique_laps, "recorded-laps")
    battery_sort_key = when(is_finite("battery_pct"), struct(*LAP_ORDER))
    totals = unique_laps.groupBy(*DRIVER_IN_RACE).agg(
        count("*").alias("laps"),
        F.min("lap_seconds").alias("best_lap_seconds"),
        F.max(finite("tyre_temp_celsius")).alias("max_tyre_temp"),
        max_by("battery_pct", battery_sort_key).alias("final_battery_pct"),
    )
    medians = ordered.exact_median(
        unique_laps, DRIVER_IN_RACE, "lap_seconds", "median_lap_seconds"
    )
    best_lap = col("best_lap_seconds")
    rank = F.rank().over(
        Window.partitionBy("race_id").orderBy(best_lap.asc_nulls_last())
    )
    return totals.join(medians, list(DRIVER_IN_RACE), "left").select(
        *DRIVER_IN_RACE,
        "laps",
        best_lap,
        "median_lap_seconds",
        when(best_lap.isNotNull(), rank).alias("best_lap_rank"),
        "max_tyre_temp",
        "final_battery_pct",
    )


def summarize_stints(laps: DataFrame, pit_ratio: float = PIT_LAP_RATIO) -> DataFrame:
    """Split each driver's race at pit stops and report pace and tyre temperature per stint.

    The feed does not flag pit stops, so any lap slower than ``pit_ratio`` times the driver's race
    median is treated as a pit lap. A pit lap ends its stint and is excluded from the pace. Laps
    without a valid time are dropped, and laps sent under multiple ids are deduplicated.
    """
    lap_time = col("lap_time_seconds")
    is_pit = col("is_pit")
    timed_laps = (
        laps.filter(positive(lap_time).isNotNull())
        .groupBy(*DRIVER_IN_RACE, "event_time", "lap")
        .agg(
            F.min(lap_time).alias("lap_time_seconds"),
            F.max(finite("tyre_temp_celsius")).alias("tyre_temp_celsius"),
        )
    )
    medians = ordered.exact_median(
        timed_laps, DRIVER_IN_RACE, "lap_time_seconds", "median"
    )
    with_median = materialise(
        lookup_join(timed_laps, medians, *DRIVER_IN_RACE), "timed-laps"
    )
    with_stops = ordered.with_running_aggregates(
        with_median.withColumn("is_pit", lap_time > pit_ratio * col("median")),
        DRIVER_IN_RACE,
        ["event_time", "lap"],
        {"stops_before": ordered.count(is_pit).before()},
    )
    return with_stops.groupBy(
        *DRIVER_IN_RACE, (col("stops_before") + 1).alias("stint")
    ).agg(
        F.min("event_time").alias("first_lap_at"),
        count("*").alias("laps"),
        avg(when(~is_pit, lap_time)).alias("pace_seconds"),
        F.max("tyre_temp_celsius").alias("max_tyre_temp"),
        F.max(when(is_pit, lap_time - col("median"))).alias("pit_loss_seconds"),
    )


def find_race_highlights(laps: DataFrame) -> DataFrame:
    """Find laps that beat the race's fastest lap so far or mark a lead change.

    Each row includes the previous record holder or leader. Fastest laps also include the previous
    best time.
    """
    lap_time = positive("lap_time_seconds")
    is_leader = (col("gap_to_leader_sec") == 0).alias("leads")
    timed_lap = when(
        lap_time.isNotNull(), struct(lap_time.alias("seconds"), *LAP_ORDER, "driver")
    )
    with_previous = ordered.with_running_aggregates(
        once(laps, *DRIVER_IN_RACE, "event_time", "lap_time_seconds", is_leader),
        ["race_id"],
        LAP_ORDER,
        {
            "fastest": ordered.lowest(timed_lap).before(),
            "leader": ordered.latest(when(col("leads"), col("driver"))).before(),
        },
    )
    is_fastest_lap = lap_time < col("fastest.seconds")
    is_lead_change = col("leads") & (col("driver") != col("leader"))
    reasons = stack(
        lit(2),
        *(lit("fastest_lap"), is_fastest_lap, "fastest.driver", "fastest.seconds"),
        *(lit("lead_change"), is_lead_change, "leader", lit(None)),
    )
    previous_cols = ("previous_driver", "previous_seconds")
    return (
        with_previous.select("*", reasons.alias("reason", "applies", *previous_cols))
        .filter("applies")
        .select(
            "event_id",
            "reason",
            *DRIVER_IN_RACE,
            "event_time",
            "lap_time_seconds",
            *previous_cols,
        )
    )
