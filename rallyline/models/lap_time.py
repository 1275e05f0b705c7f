"""Linear regression of lap time on tyre temperature, battery and DRS, with circuit intercepts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit

from rallyline.functions.numbers import is_finite
from rallyline.operators.rows import once
from rallyline.schemas import to_ddl
from rallyline.sources.folders import materialise

FEATURES = ("tyre_temp_celsius", "battery_pct", "drs_active")
TARGET = "lap_time_seconds"

_MODEL_COLUMNS = {"circuit": "string", "intercept": "double"} | {
    f"per_{x}": "double" for x in FEATURES
}


def get_valid_laps(laps: DataFrame) -> DataFrame:
    """Return deduplicated laps with a positive, finite time and no null or non-finite features."""
    is_valid = (
        (col(TARGET) > 0)
        & is_finite(TARGET)
        & is_finite("tyre_temp_celsius")
        & is_finite("battery_pct")
        & col("drs_active").isNotNull()
    )
    return once(laps.filter(is_valid), "event_time", "circuit", TARGET, *FEATURES)


@dataclass(frozen=True)
class LapTimeModel:
    """Regression coefficients with one row per circuit: its intercept and the shared slopes."""

    coefficients: DataFrame

    @classmethod
    def fit(cls, laps: DataFrame, path: str) -> LapTimeModel:
        """Fit on the output of ``get_valid_laps`` in one pass and save to a new directory.

        The slopes solve a 3 x 3 system of within-circuit co-moments. This is equivalent to a
        regression with one indicator column per circuit, but costs the same for any number of
        circuits.
        """
        columns = {name: col(name).cast("double") for name in (*FEATURES, TARGET)}
        comoments = {
            f"{x}_with_{y}": covar_pop(columns[x], columns[y]) * count("*")
            for x in FEATURES
            for y in columns
        }
        circuit_stats = laps.groupBy("circuit").agg(
            *(avg(column).alias(name) for name, column in columns.items()),
            *(comoment.alias(name) for name, comoment in comoments.items()),
        )
        circuit_stats = materialise(circuit_stats, "circuit-moments")
        pooled = circuit_stats.agg(*map(F.sum, comoments)).first()
        system = np.reshape(
            [total or 0.0 for total in pooled], (len(FEATURES), len(columns))
        )
        solution = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=None)[0]
        slopes = dict(zip(FEATURES, solution.tolist(), strict=True))
        linear_term = sum(slope * col(name) for name, slope in slopes.items())
        circuit_stats.select(
            "circuit",
            (col(TARGET) - linear_term).alias("intercept"),
            *(lit(slope).alias(f"per_{name}") for name, slope in slopes.items()),
        ).write.parquet(path)
        return cls.load(laps.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LapTimeModel:
        """Load a saved model."""
        return cls(spark.read.schema(to_ddl(_MODEL_COLUMNS)).parquet(path))

    def score(self, laps: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` and ``residual_seconds``, dropping laps on unknown circuits."""
        prediction = col("intercept") + sum(
            col(f"per_{name}") * col(name).cast("double") for name in FEATURES
        )
        return laps.join(self.coefficients, "circuit").select(
            *laps.columns,
            prediction.alias("predicted_seconds"),
            (col(TARGET) - prediction).alias("residual_seconds"),
        )
