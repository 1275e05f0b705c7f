"""Deduplication, filtering and join helpers for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, lit, pmod, row_number, xxhash64

from rallyline.functions import ColumnOrName
from rallyline.session import get_parallelism


def once(rows: DataFrame, *columns: ColumnOrName, key: str = "event_id") -> DataFrame:
    """Select ``key`` and ``columns`` and deduplicate to one row per key.

    Assumes rows that share a key are exact duplicates. Projecting first reduces the shuffle size,
    and duplicates within a partition are removed before the shuffle.
    """
    return rows.select(key, *columns).distinct()


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle or state.

    Streaming deduplication has no map-side step, so without this every duplicate of a row would
    be shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in column ``rank``.

    Spark also applies limits of up to 1,000 before the shuffle, so large groups shuffle few rows.
    """
    ranked = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def filter_by_values(rows: DataFrame, **filters: object) -> DataFrame:
    """Keep rows whose columns equal the given values. Filters set to ``None`` are ignored."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(col(name) == lit(value))
    return rows


def filter_time_range(
    rows: DataFrame,
    time_col: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Keep rows with ``time_col`` between ``start`` (inclusive) and ``end`` (exclusive).

    Tables partitioned by day have a ``day`` column, which is also filtered for partition pruning.
    """
    if "day" in rows.columns:
        start_date = start.astimezone(UTC).date() if start else date.min
        end_date = end.astimezone(UTC).date() if end else date.max
        rows = rows.filter(col("day").between(start_date, end_date))
    rows = rows.filter(col(time_col) >= start) if start else rows
    return rows.filter(col(time_col) < end) if end else rows


def filter_trailing_range(
    rows: DataFrame, time_col: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Keep rows strictly later than ``as_of - lookback``, with no upper bound."""
    return filter_time_range(
        rows, time_col, as_of.astimezone(UTC) - lookback + timedelta.resolution
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a large lookup table, deduplicated to one row per join key.

    A semi join first filters the lookup table to the required keys, avoiding a shuffle if Spark
    finds them small enough to broadcast. Rows are salted to spread hot keys across tasks, and each
    lookup row is replicated only for the salts that occur with its key.
    """
    keys = list(keys)
    num_salts = lit(get_parallelism(rows.sparkSession))
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), num_salts))
    filtered_lookup = lookup.join(rows.select(*keys), keys, "left_semi").dropDuplicates(
        keys
    )
    salted_lookup = filtered_lookup.join(
        salted_rows.select(*keys, "_salt").distinct(), keys
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition evenly across the cluster before compute-heavy work on small inputs."""
    return rows.repartition(get_parallelism(rows.sparkSession))


def evaluated_once(rows: DataFrame, costly: Column, name: str) -> DataFrame:
    """Add a column via a generator so Catalyst cannot inline and re-evaluate it downstream."""
    return rows.withColumn(name, explode(array(costly)))
