"""Time-series tables: Parquet, partitioned by UTC day."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from rallyline.functions.times import utc_day
from rallyline.schemas import TableSpec, to_ddl
from rallyline.session import get_parallelism
from rallyline.sources import folders
from rallyline.sources.batch_tables import BATCH_FILE_PREFIX, BatchPublisher
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import (
    conform_to_schema,
    cached,
    empty_dataframe,
    table_path,
)

_LOOKUP_VALUES_PER_ROW_GROUP = 20_000


class DayPartitionedTable:
    """A Parquet table partitioned by UTC day. Concurrent writers are not supported.

    Range reads scan only the matching partitions. Within a partition, rows are clustered by the
    spec's lookup columns, so Parquet statistics and Bloom filters can be used for data skipping.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._columns = spec.columns | {"day": "date"}
        self._staging = f"{path}/_staged"
        self._layout = ["day", *spec.lookup_columns, spec.time_column]
        self.live_batches = BatchPublisher(spark, path)

    @classmethod
    def under(
        cls, spark: SparkSession, data_dir: str, spec: TableSpec
    ) -> DayPartitionedTable:
        """Open or create the table in ``data_dir``, at the path the named queries read from."""
        return cls(spark, table_path(data_dir, spec), spec).create()

    def create(self) -> DayPartitionedTable:
        """Create the table if it does not exist. An empty table reads with its declared schema."""
        folders.make_directory(self.spark, self.path)
        return self

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the session catalog for SQL access."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(self._columns)}) "
            "USING parquet PARTITIONED BY (day) LOCATION :path",
            args={"name": name, "path": self.path},
        )
        self.spark.sql(
            "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name}
        )

    def days(self) -> list[date]:
        """List the partition dates in ascending order."""
        names = folders.child_names(self.spark, self.path)
        # A window around the first instant of year 1 starts before Python's minimum date.
        day_dirs = (
            name
            for name in names
            if name.startswith("day=") and name >= f"day={date.min}"
        )
        return [date.fromisoformat(name[4:]) for name in day_dirs]

    def days_with_batches(self) -> list[date]:
        """List the partitions that ``append_batch`` has written to since their last overwrite."""
        return [
            day
            for day in self.days()
            if any(
                name.startswith(BATCH_FILE_PREFIX)
                for name in folders.child_names(self.spark, self.day_path(day))
            )
        ]

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates of the rows in ``df``."""
        return [
            day
            for (day,) in df.select(utc_day(self.spec.time_column)).distinct().collect()
        ]

    def day_path(self, day: date) -> str:
        """Return the partition directory for ``day``."""
        return f"{self.path}/day={day.isoformat()}"

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in ``[start, end)``, including the ``day`` partition column."""
        if start is None and end is None:
            return self.spark.read.schema(to_ddl(self._columns)).parquet(self.path)
        start_day = start.astimezone(UTC).date() if start else date.min
        end_day = end.astimezone(UTC).date() if end else date.max
        df = self.read_days(day for day in self.days() if start_day <= day <= end_day)
        time_col = col(self.spec.time_column)
        df = df.filter(time_col >= start) if start else df
        return df.filter(time_col < end) if end else df

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_days = sorted(set(days).intersection(self.days()))
        if not existing_days:
            return empty_dataframe(self.spark, self._columns)
        reader = self.spark.read.schema(to_ddl(self._columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self.day_path, existing_days))

    def append(self, df: DataFrame) -> None:
        """Append rows. A null in a required column fails the whole write."""
        self.recover()
        self._write(df, "append")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch idempotently, without a shuffle."""
        self.recover()
        self.live_batches.stage(self._writer(self._dated(df)), batch_id)
        self.live_batches.publish(batch_id)

    def load(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be read from this table."""
        self.recover()
        self._write(df, "overwrite")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions as ``load`` does, with rows that were read from this table.

        Spark's partition overwrite is not atomic, so the rows go to a staging directory first.
        If the overwrite is interrupted, ``recover`` completes it from the staged data.
        """
        if self._unfinished():
            raise RuntimeError(
                f"Call recover() on {self.path} before reading rows to rewrite."
            )
        staging = Workspace(self.spark, "rewrite", parent=self._staging)
        folders.writer_with_success_marker(self._checked(df)).parquet(
            staging.path("rows")
        )
        self._publish(staging.root)
        staging.remove(staging.path("rows"))
        staging.remove(staging.root)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        when_matched: Mapping[str, Column] | None = None,
    ) -> None:
        """Insert rows, replacing existing rows with the same keys.

        Only the partitions present in ``df`` are read and rewritten.

        Args:
            df: Source rows, unique by ``keys``.
            keys: Merge key columns, which must include the time column.
            when_matched: Column overrides applied to source rows that match an existing row.
        """
        self.recover()
        value_cols = [name for name in self.spec.columns if name not in keys]
        old, new = col("old"), col("new")
        updated_row = new
        for name, value in (when_matched or {}).items():
            updated_row = updated_row.withField(name, value)
        merged_row = (
            when(old.isNull(), new).when(new.isNull(), old).otherwise(updated_row)
        )
        with cached(conform_to_schema(df, self.spec.columns)) as source_df:
            target_df = self.read_days(self.days_of(source_df))
            joined_df = target_df.select(*keys, struct(*value_cols).alias("old")).join(
                source_df.select(*keys, struct(*value_cols).alias("new")),
                list(keys),
                "full",
            )
            self.rewrite(joined_df.withColumn("row", merged_row).select(*keys, "row.*"))

    def recover(self) -> None:
        """Complete a rewrite that an earlier run staged but did not finish."""
        for staging_dir in self._unfinished():
            self._publish(staging_dir)

    def _unfinished(self) -> list[str]:
        names = folders.child_names(self.spark, self._staging)
        return [
            staging_dir
            for staging_dir in (f"{self._staging}/{name}" for name in names)
            if folders.is_committed(self.spark, f"{staging_dir}/rows")
            and not folders.exists(self.spark, f"{staging_dir}/published")
        ]

    def _publish(self, staging_dir: str) -> None:
        staged_df = self.spark.read.schema(to_ddl(self.spec.columns)).parquet(
            f"{staging_dir}/rows"
        )
        self._write(staged_df, "overwrite")
        folders.make_directory(self.spark, f"{staging_dir}/published")

    def _checked(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.spec.columns).withColumns(
            {
                name: coalesce(
                    name, raise_error(f"{self.spec.name}.{name} must not be null")
                )
                for name in self.spec.required
            }
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return self._checked(df).withColumn("day", utc_day(self.spec.time_column))

    def _write(self, df: DataFrame, mode: str) -> None:
        # An append may be tiny, so let Spark coalesce its partitions to avoid small files.
        num_partitions_arg = [] if mode == "append" else [get_parallelism(self.spark)]
        # Range partitioning spreads a skewed day or player across tasks. The source partition ID
        # breaks ties between duplicate rows.
        clustered_df = (
            self._dated(df)
            .withColumn("_origin", spark_partition_id())
            .repartitionByRange(*num_partitions_arg, *self._layout, "_origin")
            .drop("_origin")
        )
        writer = self._writer(clustered_df).option("partitionOverwriteMode", "dynamic")
        writer.mode(mode).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = folders.writer_with_success_marker(
            df.sortWithinPartitions(*self._layout)
        )
        # Min/max statistics cover the leading lookup column; the others need a Bloom filter.
        for name in self.spec.lookup_columns[1:]:
            writer = writer.option(
                f"parquet.bloom.filter.expected.ndv#{name}",
                _LOOKUP_VALUES_PER_ROW_GROUP,
            )
        return writer.partitionBy("day")
