"""Parquet readers that use explicit schemas instead of schema inference."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rallyline.schemas import TableSpec, to_ddl
from rallyline.session import get_parallelism
from rallyline.sources import folders

# Parquet splits are rarely smaller than the first size; below the second, task overhead dominates.
_MIN_SPLIT_BYTES = 8 << 20
_MIN_TASK_BYTES = 128 << 10


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which is a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from ``data_dir``, including the ``day`` column if it is partitioned by day."""
    return spark.read.schema(to_ddl(spec.columns)).parquet(table_path(data_dir, spec))


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Stream a table from ``data_dir``: existing files first, then new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, spec), spec.columns)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, optionally partitioned by day, oldest file first."""
    reader = spark.readStream.schema(to_ddl(schema | {"day": "date"}))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path).select(*schema)


def stream_in_batches(rows: DataFrame, path: str, num_batches: int) -> DataFrame:
    """Write ``rows`` to a new directory and stream them in ``num_batches`` unordered batches."""
    files_per_batch = get_parallelism(rows.sparkSession)
    rows.repartition(num_batches * files_per_batch).write.parquet(path)
    return stream_parquet(rows.sparkSession, path, dict(rows.dtypes), files_per_batch)


def repartition_if_small(rows: DataFrame, path: str, *keys: str) -> DataFrame:
    """Repartition the rows read from ``path`` if the input is too small to give each core a split.

    Use this before parsing or writing JSON, which costs far more than the shuffle. Rows are
    hash-partitioned by ``keys``, or distributed round-robin if no keys are given.
    """
    parallelism = get_parallelism(rows.sparkSession)
    num_files, total_bytes = folders.get_file_count_and_size(rows.sparkSession, path)
    is_small = num_files < parallelism and total_bytes < parallelism * _MIN_SPLIT_BYTES
    num_tasks = min(parallelism, total_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks, *keys)
        if is_small and num_tasks > num_files
        else rows
    )


def empty_dataframe(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser recognises as empty."""
    null_cols = (
        lit(None).cast(sql_type).alias(name) for name, sql_type in schema.items()
    )
    return spark.range(1).select(*null_cols).limit(0)


def conform_to_schema(rows: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Partitions are recomputed on executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
