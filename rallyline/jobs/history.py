"""Load the time-series tables and enforce their retention periods."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from rallyline.schemas import HISTORY_TABLES
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.folders import materialise
from rallyline.sources.tables import read_table

# Retention periods by table name, overriding those in the table specs. None disables expiry.
RetentionPeriods = Mapping[str, timedelta | None]


def open_history_tables(spark: SparkSession, root: str) -> list[DayPartitionedTable]:
    """Open the five time-series tables under ``root``, creating any that do not exist."""
    return [DayPartitionedTable.under(spark, root, spec) for spec in HISTORY_TABLES]


def load_history(
    spark: SparkSession, data_dir: str, root: str
) -> list[DayPartitionedTable]:
    """Run an idempotent full load of the five tables into day-partitioned storage."""
    tables = open_history_tables(spark, root)
    _run_concurrently(
        lambda table: table.load(read_table(spark, data_dir, table.spec)), tables
    )
    return tables


def summarize_partitions(tables: Iterable[DayPartitionedTable]) -> DataFrame:
    """Return the row count and the earliest and latest timestamps per table and day."""
    timestamp_dfs = (
        table.read().select(
            lit(table.spec.name).alias("table_name"),
            "day",
            col(table.spec.time_column).alias("time"),
        )
        for table in tables
    )
    return (
        reduce(DataFrame.unionByName, timestamp_dfs)
        .groupBy("table_name", "day")
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def get_retention_cutoff(
    table: DayPartitionedTable,
    as_of: datetime,
    overrides: RetentionPeriods | None = None,
) -> datetime | None:
    """Return the earliest UTC timestamp a table retains, or ``None`` if retention is unlimited."""
    retention = (overrides or {}).get(table.spec.name, table.spec.max_age)
    return None if retention is None else as_of.astimezone(UTC) - retention


def list_expired_partitions(
    table: DayPartitionedTable,
    as_of: datetime,
    overrides: RetentionPeriods | None = None,
) -> list[str]:
    """List the paths of day partitions entirely before the cutoff, without scanning any data."""
    cutoff = get_retention_cutoff(table, as_of, overrides)
    return [
        table.day_path(day) for day in table.days() if cutoff and day < cutoff.date()
    ]


def sweep(
    tables: Sequence[DayPartitionedTable],
    as_of: datetime,
    delete_partition: Callable[[str], None],
    overrides: RetentionPeriods | None = None,
) -> DataFrame:
    """Delete rows past each table's retention period and return kept and dropped counts per day.

    Expired partitions are dropped entirely and only the partition containing the cutoff is
    rewritten. An interrupted run is safe to retry.

    Args:
        tables: The tables to apply retention to.
        as_of: The reference time used to compute the cutoffs.
        delete_partition: Callback that deletes an expired partition directory. Use
            ``Workspace.remove`` for workspace tables; for persistent tables, supply your own.
        overrides: Retention periods that override those in the table specs.
    """

    def apply_retention(table: DayPartitionedTable) -> None:
        for partition_path in list_expired_partitions(table, as_of, overrides):
            delete_partition(partition_path)
        cutoff = get_retention_cutoff(table, as_of, overrides)
        if cutoff and cutoff.date() in table.days():
            _trim_cutoff_partition(table, cutoff, delete_partition)

    _run_concurrently(DayPartitionedTable.recover, tables)
    count_columns = ("table_name", "day", "row_count")
    counts_before = materialise(
        summarize_partitions(tables).select(*count_columns), "inventory"
    )
    _run_concurrently(apply_retention, tables)
    counts_after = (
        summarize_partitions(tables)
        .select(*count_columns)
        .withColumnRenamed("row_count", "left")
    )
    kept_count = coalesce("left", lit(0))
    dropped_count = col("row_count") - kept_count
    action = (
        when(dropped_count == 0, "kept")
        .when(kept_count == 0, "dropped")
        .otherwise("trimmed")
    )
    return counts_before.join(counts_after, ["table_name", "day"], "left").select(
        "table_name",
        "day",
        kept_count.alias("kept_rows"),
        dropped_count.alias("dropped_rows"),
        action.alias("action"),
    )


def _trim_cutoff_partition(
    table: DayPartitionedTable,
    cutoff: datetime,
    delete_partition: Callable[[str], None],
) -> None:
    partition_df = table.read_days([cutoff.date()])
    is_retained = col(table.spec.time_column) >= cutoff
    retained_count, expired_count = partition_df.agg(
        count_if(is_retained), count_if(~is_retained)
    ).first()
    if not retained_count:
        delete_partition(table.day_path(cutoff.date()))
    elif expired_count:
        table.rewrite(partition_df.filter(is_retained))


def _run_concurrently(
    func: Callable[[DayPartitionedTable], None], tables: Sequence[DayPartitionedTable]
) -> None:
    """Run ``func`` on all tables concurrently so that small jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(table.spark)(func), table)
            for table in tables
        ]
    for future in futures:
        future.result()
