"""Statistics table maintenance: revision compaction and repair from the event log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, lit

from rallyline.jobs import history
from rallyline.operators.serve_stats import (
    get_latest_revisions,
    deduplicated_serve_stats,
    get_latest_revisions_with_momentum,
)
from rallyline.schemas import PROCESSED_STATS, SERVE_MEASURE_COLUMNS, WINDOW_KEY
from rallyline.sources.day_table import DayPartitionedTable


def _get_stats_column_types(*names: str) -> dict[str, str]:
    return {name: PROCESSED_STATS.columns[name] for name in names}


COMPACTED_STATS = replace(
    PROCESSED_STATS,
    name="compacted_stats",
    columns=_get_stats_column_types(
        *WINDOW_KEY, "window_end", "batch_id", *SERVE_MEASURE_COLUMNS
    )
    | {"revisions": "bigint"},
)

# ``action`` records whether a row was kept from the live log, or replaced or inserted by a repair.
REPAIRED_STATS = replace(
    PROCESSED_STATS,
    name="repaired_stats",
    columns=_get_stats_column_types(*WINDOW_KEY, "window_end")
    | SERVE_MEASURE_COLUMNS
    | {"action": "string"},
    required=(*WINDOW_KEY, "window_end"),
)


def compact(revisions: DataFrame, path: str) -> DayPartitionedTable:
    """Write each window's latest revision and revision count to a day-partitioned table."""
    table = DayPartitionedTable(revisions.sparkSession, path, COMPACTED_STATS).create()
    table.load(
        get_latest_revisions(revisions, countDistinct("batch_id").alias("revisions"))
    )
    return table


def compact_in_place(table: DayPartitionedTable, before: date = date.max) -> None:
    """Keep only each window's latest revision in the partitions the live job has appended to.

    The job can resume afterwards, or keep running if it no longer writes to partitions earlier
    than ``before``. An interrupted compaction is completed by the next run.
    """
    table.recover()
    if days := [day for day in table.days_with_batches() if day < before]:
        table.rewrite(get_latest_revisions_with_momentum(table.read_days(days)))


def compact_and_expire(
    table: DayPartitionedTable,
    as_of: datetime,
    delete_fn: Callable[[str], None],
    max_age: timedelta = PROCESSED_STATS.max_age,
) -> DataFrame:
    """Compact the live job's table and expire its old windows; see ``history.sweep``.

    Returns:
        Daily counts of retained and expired windows, and of events and aces in retained windows.
    """
    compact_in_place(table)
    retention_report = history.sweep(
        [table], as_of, delete_fn, {table.spec.name: max_age}
    )
    count_cols = ["total_serves", "ace_count"]
    totals = (
        table.read()
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    window_counts = retention_report.selectExpr(
        "day", "kept_rows", "dropped_rows AS expired_keys"
    )
    return window_counts.join(totals, "day", "left").fillna(0, count_cols)


def copy_for_repair(revisions: DataFrame, path: str) -> DayPartitionedTable:
    """Create a target table for ``repair`` from the latest revisions in the live log."""
    table = DayPartitionedTable(revisions.sparkSession, path, REPAIRED_STATS).create()
    table.load(get_latest_revisions(revisions).withColumn("action", lit("kept")))
    return table


def repair(table: DayPartitionedTable, events: DataFrame) -> None:
    """Recompute and upsert the windows affected by ``events``, leaving other windows unchanged.

    ``events`` must contain every event in the affected windows, for example complete matches.
    """
    table.upsert(
        deduplicated_serve_stats(events).withColumn("action", lit("inserted")),
        WINDOW_KEY,
        when_matched={"action": lit("replaced")},
    )
