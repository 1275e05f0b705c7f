"""Incremental running aggregates that remain exact when rows arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rallyline.functions.times import DAY, HOUR, time_bucket_index
from rallyline.operators.ordered import RunningAggregate, with_running_aggregates
from rallyline.operators.rows import first_per_group
from rallyline.schemas import to_ddl
from rallyline.sources import folders
from rallyline.sources.batch_tables import BatchPublisher, UpsertTable
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import cached, empty_dataframe


class RunningAggregateLog:
    """A table of rows with per-key running aggregates, partitioned by day and hour.

    Per-key streaming state would send a hot key through one task and buffer rows until the
    watermark passes. Instead, each batch is aggregated immediately, in slices, by
    ``with_running_aggregates``, seeded from each key's latest row. A late row also triggers
    recomputation of its key's later stored rows, reading only the affected hourly partitions.
    Rows whose aggregates change are written as new versions, and readers use the latest version.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        columns: Input column names and types, excluding the aggregates.
        keys: The columns to group by.
        order: Sort columns within a key, timestamp first. With ``keys``, they identify a row.
        aggregates: The running aggregates to compute, by output column name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        keys: Sequence[str],
        order: Sequence[str],
        aggregates: dict[str, RunningAggregate],
    ):
        self.spark = spark
        self.columns = columns
        self.keys = list(keys)
        self.order = list(order)
        self._measures = aggregates
        agg_df = empty_dataframe(spark, columns).agg(
            *(agg.fold(agg.value).alias(name) for name, agg in aggregates.items())
        )
        agg_columns = {
            name + suffix: dtype
            for name, dtype in agg_df.dtypes
            for suffix in ("", "_before")
        }
        self._stamped = columns | agg_columns
        self._version = {
            "replaced": f"struct<{to_ddl(self._stamped)}>",
            "version": "bigint",
        }
        self._rows = f"{path}/rows"
        self._scratch = f"{path}/scratch"
        self._last_rows = UpsertTable(spark, f"{path}/last_rows", self._stamped, keys)
        self.batches = BatchPublisher(spark, self._rows)

    def read(self) -> DataFrame:
        """Return the latest version of each row with its running aggregates."""
        folders.make_directory(self.spark, self._rows)
        return self._current(self._versions([self._rows])).select(
            *self.columns, *self._measures
        )

    def add(
        self, new_df: DataFrame, batch_id: int, prefer: Sequence[str] = ()
    ) -> DataFrame:
        """Compute running aggregates for a batch of distinct rows and write the result.

        If incoming rows can duplicate stored rows, pass ``prefer``: the row with the lowest
        values in those columns is kept.

        Returns:
            The inserted and updated rows, with the previous version, if any, in ``replaced``.
        """
        if not self.batches.has(batch_id):
            # Materialize intermediate results because each step reads its input several times.
            with Workspace(self.spark, "batch", parent=self._scratch) as scratch:
                df = scratch.materialise(self._as_versions(new_df), "fresh")
                if self.batches.last(before=batch_id) >= 0:
                    with cached(self._lasts_of(df, batch_id)) as latest_df:
                        df = scratch.materialise(
                            self._with_past(df, latest_df, prefer), "all"
                        )
                with cached(self._stamp(df)) as aggregated_df:
                    self._stage(aggregated_df, batch_id)
        return self._versions(self.batches.publish(batch_id))

    def _as_versions(self, new_df: DataFrame) -> DataFrame:
        """Add null ``replaced`` (previous version) and ``past`` (aggregate seed) columns."""
        null_exprs = (
            f"CAST(NULL AS {self._version['replaced']}) AS {n}"
            for n in ("replaced", "past")
        )
        return new_df.selectExpr(*self.columns, *null_exprs)

    def _lasts_of(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each incoming key's latest stored row and earliest new timestamp (``start``)."""
        starts_df = new_df.groupBy(*self.keys).agg(F.min(self.order[0]).alias("start"))
        return starts_df.join(self._last_rows.read(before=batch_id), self.keys)

    def _with_past(
        self, new_df: DataFrame, latest_df: DataFrame, prefer: Sequence[str]
    ) -> DataFrame:
        """Add stored rows affected by late data and a seed row per key summarizing earlier rows."""
        time_col = self.order[0]
        needs_recompute = col(time_col) >= col("start")
        seed_exprs = {f"{name}_before": self._with_own(name) for name in self._measures}
        history_df = latest_df.filter(~needs_recompute).withColumns(seed_exprs)
        df = new_df
        late_keys_df = latest_df.filter(needs_recompute)
        hour_bounds = (
            time_bucket_index("start", HOUR),
            time_bucket_index(time_col, HOUR),
        )
        if (
            hour_ranges := late_keys_df.groupBy(*hour_bounds)
            .agg(F.min(unix_micros("start")))
            .collect()
        ):
            min_start = timestamp_micros(lit(min(start for *_, start in hour_ranges)))
            stored_df = self._versions(
                self._hour_folders([row[:2] for row in hour_ranges])
            )
            stored_df = stored_df.filter(col(time_col) >= min_start)
            starts_df = late_keys_df.select(*self.keys, "start")
            affected_df = self._current(
                starts_df.join(stored_df, self.keys).filter(needs_recompute)
            )
            first_affected_df = first_per_group(affected_df, self.keys, self.order)
            history_df = history_df.union(first_affected_df.select(*history_df.columns))
            df = df.union(
                affected_df.select(*self.columns, struct(*self._stamped), lit(None))
            )
        if prefer:
            preferred_row = min_by(struct(*self.columns), struct(*prefer)).alias("best")
            merged_df = df.groupBy(*self.keys, *self.order).agg(
                preferred_row, F.max("replaced").alias("old")
            )
            df = merged_df.selectExpr("best.*", "old AS replaced", "NULL AS past")
        seed_df = history_df.withColumn(
            time_col, timestamp_micros(unix_micros("start") - 1)
        )
        return df.union(
            seed_df.select(*self.columns, lit(None), struct(*self._stamped))
        )

    def _stamp(self, df: DataFrame) -> DataFrame:
        seed = col("past")
        exclusive_aggs = {
            f"{name}_before": replace(
                agg.before(),
                value=when(seed.isNull(), agg.value).otherwise(seed[f"{name}_before"]),
            )
            for name, agg in self._measures.items()
        }
        agg_exprs = {
            name: self._with_own(name) if agg.inclusive else col(f"{name}_before")
            for name, agg in self._measures.items()
        }
        running_df = with_running_aggregates(
            df, self.keys, self.order, exclusive_aggs
        ).filter(seed.isNull())
        return running_df.withColumns(agg_exprs).select(*self._stamped, "replaced")

    def _with_own(self, name: str) -> Column:
        agg = self._measures[name]
        return agg.merge(col(f"{name}_before"), agg.value)

    def _stage(self, aggregated_df: DataFrame, batch_id: int) -> None:
        newest_first = [desc(name) for name in self.order]
        self._last_rows.upsert(
            first_per_group(aggregated_df, self.keys, newest_first), batch_id
        )
        time_col = self.order[0]
        partition_cols = {
            "day": time_bucket_index(time_col, DAY),
            "hour": time_bucket_index(time_col, HOUR),
        }
        changed_df = aggregated_df.filter(
            ~struct(*self._stamped).eqNullSafe(col("replaced"))
        )
        versions_df = changed_df.withColumns(
            partition_cols | {"version": lit(batch_id).cast("bigint")}
        )
        writer = folders.writer_with_success_marker(
            versions_df.hint("rebalance", "hour")
        )
        self.batches.stage(writer.partitionBy(*partition_cols), batch_id)

    def _hour_folders(self, hour_ranges: Sequence[tuple[int, int]]) -> list[str]:
        """Return the hourly partition paths within ``hour_ranges``, without listing other days."""

        def list_partitions(path: str, column: str, hours: int) -> list[str]:
            parts = (
                name.partition("=") for name in folders.child_names(self.spark, path)
            )
            return [
                f"{path}/{column}={value}"
                for name, _, value in parts
                if name == column
                and any(
                    lo // hours <= int(value) <= hi // hours for lo, hi in hour_ranges
                )
            ]

        return [
            hour
            for day in list_partitions(self._rows, "day", 24)
            for hour in list_partitions(day, "hour", 1)
        ]

    def _versions(self, paths: Sequence[str]) -> DataFrame:
        columns = self._stamped | self._version
        if not paths:
            return empty_dataframe(self.spark, columns)
        return (
            self.spark.read.schema(to_ddl(columns)).parquet(*paths).selectExpr(*columns)
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return first_per_group(versions_df, self.keys + self.order, [desc("version")])
