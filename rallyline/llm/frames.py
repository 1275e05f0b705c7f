"""Helpers for adding DataFrame columns while handling name collisions and data skew."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from rallyline.llm.arrays import iter_text_slices
from rallyline.session import get_parallelism

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls as empty and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def broadcast_model[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a bounded-size model with its code, so workers do not need it installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Wrap a kernel that operates on Arrow arrays as a UDF.

    The UDF is marked non-deterministic only to prevent re-evaluation when its result is filtered.
    """
    limit_arrow_batches(spark)

    def run(*columns: pa.Array) -> pa.Array:
        result = kernel(*columns)
        # Workers are reused across jobs, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(run, returns).asNondeterministic()


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column], Column]:
    """Wrap a text kernel with ``make_arrow_udf``, applying it to small slices of whole texts."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return make_arrow_udf(spark, apply_in_slices, returns)


def attach(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    spread: Column,
    table_rows: float = math.inf,
) -> DataFrame:
    """Left join a lookup table with one row per ``key``, adding its non-key columns.

    ``table_rows`` is the row count, or a known upper bound on it, of a narrow table. The table is
    broadcast if this is at most ``BROADCAST_ROWS``. Otherwise the join is salted with a hash of
    ``spread`` to distribute skewed keys across tasks, and each lookup row is replicated only for
    the salt values that occur with its key.
    """
    value_cols = [column for column in table.columns if column != "key"]
    key_col = unique_column_name(rows, "key")
    salt_col = unique_column_name(rows, "salt")
    salt = pmod(xxhash64(spread), lit(get_parallelism(rows.sparkSession)))
    salted = rows.withColumns({key_col: key, salt_col: salt}).drop(*value_cols)
    table = table.withColumnRenamed("key", key_col)
    if table_rows <= BROADCAST_ROWS:
        joined = salted.join(broadcast(table), key_col, "left")
    else:
        salted_lookup = salted.select(key_col, salt_col).distinct().join(table, key_col)
        joined = salted.join(salted_lookup, [key_col, salt_col], "left")
    return joined.drop(key_col, salt_col)
