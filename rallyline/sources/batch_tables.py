"""Idempotent Parquet sinks for ``foreachBatch``, which may deliver a batch more than once.

Each batch is written to its own directory and becomes visible only after it is committed. A
committed batch is never rewritten, so retries are no-ops. Each table has a single writer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import dropwhile, takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, rank

from rallyline.schemas import to_ddl
from rallyline.sources import folders
from rallyline.sources.tables import conform_to_schema, empty_dataframe

# Name prefix of the files that a ``BatchPublisher`` adds to a table.
BATCH_FILE_PREFIX = "batch-"

_BATCH_COLUMN = "log_batch"
# Nested partition levels, as (partition column, batches per partition).
_PARTITION_LEVELS = (("log_era", 1 << 16), ("log_run", 1 << 8), (_BATCH_COLUMN, 1))


class BatchDirectories:
    """One directory per batch, nested so that finding the latest stays cheap as the table grows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, batch_id: int) -> str:
        """Return the output directory for a batch."""
        return "/".join(
            [
                self.path,
                *(f"{name}={batch_id // span}" for name, span in _PARTITION_LEVELS),
            ]
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return folders.is_committed(self.spark, self.folder(batch_id))

    def newest_first(self, before: int | None = None) -> Iterator[int]:
        """Lazily list committed batch IDs, newest first, optionally only those below ``before``."""

        def walk(path: str, depth: int) -> Iterator[int]:
            level, span = _PARTITION_LEVELS[depth]
            parts = (
                name.partition("=") for name in folders.child_names(self.spark, path)
            )
            for value in sorted(
                (int(n) for name, _, n in parts if name == level), reverse=True
            ):
                if before is None or value * span < before:
                    yield from (
                        walk(f"{path}/{level}={value}", depth + 1)
                        if span > 1
                        else [value]
                    )

        # Batches are written in order, so only the latest can be uncommitted.
        return dropwhile(lambda batch_id: not self.has(batch_id), walk(self.path, 0))

    def last(self, before: int | None = None) -> int:
        """Return the latest committed batch ID (below ``before``, if given), or -1 if none."""
        return next(self.newest_first(before), -1)

    def batches(self) -> list[int]:
        """Return all committed batch IDs in ascending order."""
        return sorted(self.newest_first())


class BatchPublisher(BatchDirectories):
    """Appends one streaming job's batches exactly once to a Parquet table, partitioned or not.

    A batch is committed to a hidden staging directory in the table, then its files are moved into
    place. A retry moves only the remaining files, even if the table has since been rewritten.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        super().__init__(spark, f"{table_path}/_batches")
        self.table_path = table_path

    def stage(self, batch_writer: DataFrameWriter, batch_id: int) -> None:
        """Write a batch to its staging directory unless it is already committed."""
        if not self.has(batch_id):
            # This can only overwrite an incomplete write of the same batch.
            writer = batch_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(self.folder(batch_id))

    def publish(self, batch_id: int) -> list[str]:
        """Move a staged batch into the table and return a glob for its files in each partition."""

        def move_files(partition: str) -> Iterator[str]:
            staging_dir = self.folder(batch_id) + partition
            target_dir = self.table_path + partition
            folders.make_directory(self.spark, target_dir)
            names = folders.child_names(self.spark, staging_dir)
            for name in names:
                if "=" in name:
                    yield from move_files(f"{partition}/{name}")
                elif name.endswith(".parquet"):
                    target_path = f"{target_dir}/{BATCH_FILE_PREFIX}{batch_id}-{name}"
                    folders.move_file(self.spark, f"{staging_dir}/{name}", target_path)
            if partition and not any("=" in name for name in names):
                yield f"{target_dir}/{BATCH_FILE_PREFIX}{batch_id}-*"

        return list(move_files(""))


class BatchLog(BatchDirectories):
    """An append-only table, partitioned by the batch that wrote each row."""

    def __init__(self, spark: SparkSession, path: str, columns: dict[str, str]):
        super().__init__(spark, path)
        self.columns = columns

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write a batch (by default the next) unless it is already committed, and return its ID."""
        batch_id = self.last() + 1 if batch_id is None else batch_id
        if not self.has(batch_id):
            writer = folders.writer_with_success_marker(
                conform_to_schema(df, self.columns)
            )
            # This can only overwrite an incomplete write of the same batch.
            writer.mode("overwrite").parquet(self.folder(batch_id))
        return batch_id

    def stream(self) -> DataFrame:
        """Read the log as an at-least-once stream; an interrupted batch may be redelivered."""
        folders.make_directory(self.spark, self.path)
        reader = self.spark.readStream.schema(to_ddl(self.columns))
        return reader.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        ).parquet(self.path)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        return self._tagged(self.batches() if batch_ids is None else batch_ids).drop(
            _BATCH_COLUMN
        )

    def read_latest(
        self, keys: Sequence[str], batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest batch that contains that key.

        Filters on the key columns are pushed down to the file scan.
        """
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if len(batch_ids) <= 1:
            return self.read(batch_ids)
        key_window = Window.partitionBy(*keys).orderBy(desc(_BATCH_COLUMN))
        ranked = self._tagged(batch_ids).withColumn("_age", rank().over(key_window))
        return ranked.filter(col("_age") == 1).drop("_age", _BATCH_COLUMN)

    def _tagged(self, batch_ids: Sequence[int]) -> DataFrame:
        columns = self.columns | {_BATCH_COLUMN: "bigint"}
        if not batch_ids:
            return empty_dataframe(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids)).selectExpr(*columns)


class UpsertTable:
    """A table that supports upserts: a batch replaces all existing rows for the keys it contains.

    Each upsert writes only a delta. After ``merge_every`` upserts the table is compacted into a
    full snapshot, so a read never opens more than that many directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        keys: Sequence[str],
        merge_every: int = 30,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = list(keys)
        self.merge_every = merge_every
        self._wholes = BatchLog(spark, f"{path}/whole", columns)
        self._changes = BatchLog(spark, f"{path}/changes", columns)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the batch IDs of the latest snapshot and subsequent deltas, in order."""
        snapshot_ids, delta_ids = self._parts(before)
        return snapshot_ids + delta_ids

    def last(self) -> int:
        """Return the latest applied batch ID, or -1 if none."""
        return max(self._wholes.last(), self._changes.last())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        snapshot_ids, delta_ids = self._parts(before)
        snapshot = self._wholes.read(snapshot_ids).alias("merged")
        deltas = self._changes.read_latest(self.keys, delta_ids).alias("changed")
        if not (snapshot_ids and delta_ids):
            return deltas if delta_ids else snapshot
        join_on = [
            col(f"merged.{key}").eqNullSafe(col(f"changed.{key}")) for key in self.keys
        ]
        return snapshot.join(deltas, join_on, "left_anti").unionByName(deltas)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch (by default the next) unless it has already been applied."""
        applied_ids = self.batches()
        next_batch_id = max(applied_ids, default=-1) + 1
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id:
            return
        self._changes.append(df, batch_id)
        if len(applied_ids) >= self.merge_every:
            self._wholes.append(self.read(), batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``df`` as of a batch (by default the next)."""
        self._wholes.append(df, self.last() + 1 if batch_id is None else batch_id)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_id = self._wholes.last(before)
        delta_ids = takewhile(
            lambda batch_id: batch_id > snapshot_id, self._changes.newest_first(before)
        )
        return [snapshot_id] if snapshot_id >= 0 else [], sorted(delta_ids)
