"""Split rows into shards of roughly equal byte size using histogram sort.

Rows are ordered by a 64-bit key. Each round computes exact cumulative sizes at candidate
boundaries, refining only the buckets where a splitter is still too far from its target. Each round
reads 16 bytes per row and returns a histogram; the full rows are shuffled once, at the end.
"""

from __future__ import annotations

import bisect
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)

from rallyline.llm.frames import unique_column_name
from rallyline.session import get_parallelism
from rallyline.sources.folders import Workspace

# A sort key's high bits hash the text; these low bits hash the id to distinguish duplicates.
_COPY_BITS = 24
_BITS_PER_ROUND = 8


@dataclass(frozen=True, order=True)
class Splitter:
    """A range boundary after the key ``last``, with the cumulative row count and byte size."""

    rows: int
    size: int
    last: int


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of keys sharing a prefix, with its lower and upper boundaries."""

    prefix: int
    below: Splitter
    above: Splitter
    is_one_key: bool


_MIN_SPLITTER = Splitter(0, 0, -(1 << 63))


def text_bytes(text_col: str = "text", overhead: int = 16) -> Column:
    """Return the row size: the text's UTF-8 byte length (0 if null) plus a fixed overhead."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + overhead


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    text_col: str = "text",
    size: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and contiguous zero-based ``slot`` within it.

    The order is pseudo-random but deterministic, with identical texts adjacent. Each boundary
    deviates from its target by at most ``tolerance`` of a shard or half the largest row, whichever
    is greater, and separates identical texts only when necessary. Rows with the same key and text
    share a shard but get distinct slots. Null keys and texts are treated as ordinary values.
    Small inputs may leave some shards empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = documents.sparkSession
    size = text_bytes(text_col) if size is None else greatest(size.cast("long"), lit(0))
    order_col = unique_column_name(documents, "order")
    range_col = unique_column_name(documents, "piece")
    keyed_df = documents.withColumns(
        {order_col: _order_key(key, text_col), "size": size}
    )

    # Subdivide shards into ranges to keep full parallelism when there are only a few large shards.
    ranges_per_shard = math.ceil(get_parallelism(spark) / num_shards)
    with Workspace(spark, "sharding") as workspace:
        sizes_df = workspace.materialise(
            keyed_df.select(col(order_col).alias("key"), "size"), "sizes"
        )
        splitters = find_splitters(
            sizes_df, num_shards * ranges_per_shard, tolerance * ranges_per_shard
        )
    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(order_col, key)
    )
    return (
        _with_range_id(keyed_df, order_col, range_col, splitters)
        .repartitionById(num_shards * ranges_per_shard, range_col)
        .withColumn("shard", floor(col(range_col) / ranges_per_shard).cast("int"))
        .withColumn(
            "slot", _long_array_literal(slot_offsets)[col(range_col)] + row_number - 1
        )
        .drop(order_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard, without another shuffle.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes_df: DataFrame, num_ranges: int, tolerance: float
) -> list[Splitter]:
    """Find ``num_ranges - 1`` boundaries that split (key, size) rows into byte-balanced ranges."""
    total_size, max_row_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
    if not total_size:
        return [_MIN_SPLITTER] * (num_ranges - 1)
    tolerance_bytes = tolerance * total_size / num_ranges
    targets = [total_size * i / num_ranges for i in range(1, num_ranges)]
    splitters, buckets_to_refine, shift = [], None, 64
    while targets:
        shift -= _BITS_PER_ROUND
        buckets = _build_key_histogram(sizes_df, shift, buckets_to_refine)
        cumulative_sizes = [bucket.above.size for bucket in buckets]
        # Refining past _COPY_BITS separates identical texts, so accept up to half a row of error.
        max_error = (
            max(tolerance_bytes, max_row_size / 2)
            if shift == _COPY_BITS
            else tolerance_bytes
        )
        remaining_targets, buckets_to_refine = [], {}
        for target in targets:
            bucket = buckets[bisect.bisect_right(cumulative_sizes, target)]
            error, nearest = min(
                (abs(bound.size - target), bound)
                for bound in (bucket.below, bucket.above)
            )
            if error <= max_error or bucket.is_one_key:
                splitters.append(nearest)
            else:
                remaining_targets.append(target)
                buckets_to_refine[bucket.prefix] = bucket.below
        targets = remaining_targets
    return sorted(splitters)


def _build_key_histogram(
    sizes_df: DataFrame, shift: int, parent_bounds: dict[int, Splitter] | None
) -> list[_Bucket]:
    """Return the non-empty buckets of ``key >> shift``, limited to the parent buckets if given.

    At most 256 rows are collected per parent bucket, regardless of table size.
    """
    if parent_bounds:
        parent_prefix_expr = shiftright("key", shift + _BITS_PER_ROUND)
        sizes_df = sizes_df.filter(parent_prefix_expr.isin(list(parent_bounds)))
    histogram_df = sizes_df.groupBy(shiftright("key", shift)).agg(
        count("*"), F.sum("size"), F.min("key"), F.max("key")
    )
    buckets = []
    running_bounds = dict(parent_bounds or {None: _MIN_SPLITTER})
    for prefix, row_count, size, min_key, max_key in sorted(histogram_df.collect()):
        parent = prefix >> _BITS_PER_ROUND if parent_bounds else None
        lower = running_bounds[parent]
        upper = running_bounds[parent] = Splitter(
            lower.rows + row_count, lower.size + size, max_key
        )
        buckets.append(_Bucket(prefix, lower, upper, min_key == max_key))
    return buckets


def _order_key(key: str, text_col: str) -> Column:
    """Build the sort key. It is odd, so never equals the minimum long, the lower-bound sentinel."""
    low_bits_mask = (1 << _COPY_BITS) - 1
    tiebreaker = xxhash64(key).bitwiseAND(low_bits_mask).bitwiseOR(1)
    return xxhash64(text_col).bitwiseAND(~low_bits_mask).bitwiseOR(tiebreaker)


def _with_range_id(
    df: DataFrame, key: str, range_col: str, splitters: list[Splitter]
) -> DataFrame:
    """Add a range id (the number of splitters below the key) using an unrolled binary search."""
    num_steps = len(splitters).bit_length()
    padding = [(1 << 63) - 1] * ((1 << num_steps) - len(splitters))
    bounds = _long_array_literal([splitter.last for splitter in splitters] + padding)
    df = df.withColumn(range_col, lit(0))
    for step in (1 << power for power in reversed(range(num_steps))):
        is_above = col(key) > bounds[col(range_col) + (step - 1)]
        df = df.withColumn(range_col, col(range_col) + is_above.cast("int") * step)
    return df


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
