"""Analysis of the stored race laps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rallyline.models import lap_time
from rallyline.operators import racing
from rallyline.plans import HOLDOUT_START
from rallyline.schemas import F1_TELEMETRY
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import read_table


def lap_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the laps per race and driver, keeping the feed's lap counter for comparison."""
    return racing.lap_numbers(read_table(spark, data_dir, F1_TELEMETRY))


def driver_recent_laps(
    spark: SparkSession, data_dir: str, driver: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the most recent laps per driver, optionally filtered to one driver."""
    return racing.recent_laps(read_table(spark, data_dir, F1_TELEMETRY), driver, limit)


def race_lap_chart(
    spark: SparkSession, data_dir: str, race_id: str | None = None
) -> DataFrame:
    """Return positions and places gained per lap, optionally filtered to one race."""
    return racing.build_lap_chart(read_table(spark, data_dir, F1_TELEMETRY), race_id)


def race_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lap count, pace, tyre temperature and final battery level per race and driver."""
    return racing.summarize_races(read_table(spark, data_dir, F1_TELEMETRY))


def race_stints(
    spark: SparkSession, data_dir: str, pit_ratio: float = racing.PIT_LAP_RATIO
) -> DataFrame:
    """Summarize each driver's stints: length, pace, tyre temperature and pit stop time loss."""
    return racing.summarize_stints(read_table(spark, data_dir, F1_TELEMETRY), pit_ratio)


def race_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find race highlights for commentary: new fastest laps and lead changes."""
    return racing.find_race_highlights(read_table(spark, data_dir, F1_TELEMETRY))


def lap_time_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit and save a model on pre-holdout laps, then return holdout predictions and residuals."""
    laps = lap_time.get_valid_laps(read_table(spark, data_dir, F1_TELEMETRY))
    is_training = col("event_time") < holdout_start
    model = lap_time.LapTimeModel.fit(
        laps.filter(is_training), Workspace(spark, "lap-model").root
    )
    return model.score(laps.filter(~is_training)).select(
        "event_id",
        "circuit",
        "lap_time_seconds",
        "predicted_seconds",
        "residual_seconds",
    )
