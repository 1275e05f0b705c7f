"""Dashboard queries over the statistics log and the commentary table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rallyline.jobs.snapshot import SnapshotStore
from rallyline.operators import dashboard
from rallyline.plans import AS_OF
from rallyline.schemas import AI_COMMENTARY, PROCESSED_STATS
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import read_table

_SECONDS_KEPT = int(PROCESSED_STATS.max_age.total_seconds())


def live_stats_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest window across all players as the live panel's snapshot and read it back."""
    store = SnapshotStore(spark, Workspace(spark, "snapshot").root)
    store.offer(read_table(spark, data_dir, PROCESSED_STATS))
    return store.read()


def stats_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_seconds: tuple[int, ...] = (60, _SECONDS_KEPT),
) -> DataFrame:
    """Return chart history per time bucket and player.

    The default ranges are the last minute and the full retention period.
    """
    revisions = read_table(spark, data_dir, PROCESSED_STATS)
    return dashboard.stats_history(revisions, as_of, range_seconds)


def player_history(
    spark: SparkSession, data_dir: str, player: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the latest statistics windows for ``player``, or for each player if omitted."""
    return dashboard.player_history(
        read_table(spark, data_dir, PROCESSED_STATS), player, limit
    )


def speed_series(spark: SparkSession, data_dir: str, points: int = 30) -> DataFrame:
    """Return the data points of the rolling speed chart per player and match."""
    return dashboard.speed_series(read_table(spark, data_dir, PROCESSED_STATS), points)


def latest_commentary(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest lines for the commentary feed."""
    return dashboard.latest_commentary(
        read_table(spark, data_dir, AI_COMMENTARY), limit
    )


def live_update(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dashboard update as one row: the snapshot and three latest commentary lines."""
    return dashboard.flatten_update(_build_live_update(spark, data_dir, as_of))


def live_update_payload(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dashboard update as the JSON payload pushed to clients."""
    return dashboard.serialize_update(_build_live_update(spark, data_dir, as_of))


def _build_live_update(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    latest_window = dashboard.latest_window(
        read_table(spark, data_dir, PROCESSED_STATS)
    )
    commentary = read_table(spark, data_dir, AI_COMMENTARY)
    return dashboard.live_update(
        dashboard.to_snapshot(latest_window), commentary, as_of
    )
