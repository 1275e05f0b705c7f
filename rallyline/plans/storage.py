"""Table loading, retention, compaction and backfill. Each query works on its own table copies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rallyline.jobs import history, stats_upkeep
from rallyline.plans import AS_OF
from rallyline.schemas import PROCESSED_STATS, TENNIS_EVENTS
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import read_table


def load_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five time-series tables, partitioned by day, and summarize each partition."""
    tables = history.load_history(spark, data_dir, Workspace(spark, "history").root)
    return history.summarize_partitions(tables)


def retention_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply each table's retention period and report dropped and retained row counts per day."""
    ws = Workspace(spark, "retention")
    return history.sweep(
        history.load_history(spark, data_dir, ws.root), as_of, ws.remove
    )


def compact_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the statistics log to the latest revision of each window."""
    revisions = read_table(spark, data_dir, PROCESSED_STATS)
    return (
        stats_upkeep.compact(revisions, Workspace(spark, "compacted").root)
        .read()
        .drop("day")
    )


def stats_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stale and missing windows in the statistics table from the event log."""
    revisions = read_table(spark, data_dir, PROCESSED_STATS)
    table = stats_upkeep.copy_for_repair(revisions, Workspace(spark, "repaired").root)
    stats_upkeep.repair(table, read_table(spark, data_dir, TENNIS_EVENTS))
    return table.read().drop("day")
