"""Window functions that never put a whole key into one task.

A plain window sorts all rows of a key in one task, and a feed that never renews its match id can
hold a third of a table. These operators cut every key into slices, run the window inside each
slice, and pass between slices only the little that the next one needs. The results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    pmod,
    rint,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rallyline.functions import ColumnOrName, as_column
from rallyline.functions.numbers import floor_div
from rallyline.functions.times import time_bucket_index
from rallyline.session import get_parallelism

# A key then has 144 slices for each day that it spans, and a few more where its rows crowd.
SLICE_WIDTH = timedelta(minutes=10)
SLICE_COLUMNS = ("_slice", "_piece")

_SPLITS_PER_TASK = 8
_POSITIONS_PER_BLOCK = 4096


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A measure over all rows so far. Nulls in ``value`` are skipped.

    Attributes:
        value: What each row contributes.
        fold: The window aggregate over values in order.
        summarise: The same as a group aggregate, given each value's place in the order.
        merge: Combines the results of an earlier and a later stretch of rows; either may be null.
        inclusive: Whether a row's own value counts.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True

    def before(self) -> RunningAggregate:
        """The same measure over strictly earlier rows."""
        return replace(self, inclusive=False)


def total(value: ColumnOrName) -> RunningAggregate:
    """The sum so far, from 0."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda values, _place: F.sum(values),
        lambda earlier, later: coalesce(earlier, lit(0)) + coalesce(later, lit(0)),
    )


def count(condition: Column | None = None) -> RunningAggregate:
    """The number of rows so far, or of those that meet a condition."""
    return total(lit(1) if condition is None else condition.cast("int"))


def lowest(value: ColumnOrName) -> RunningAggregate:
    """The least value so far."""
    return RunningAggregate(
        as_column(value), F.min, lambda values, _place: F.min(values), least
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """The greatest value so far."""
    return RunningAggregate(
        as_column(value), F.max, lambda values, _place: F.max(values), greatest
    )


def latest(value: ColumnOrName) -> RunningAggregate:
    """The last value so far. Its ``before()`` is a lag that skips nulls."""
    return RunningAggregate(
        as_column(value),
        lambda values: last(values, ignorenulls=True),
        lambda values, place: max_by(values, when(values.isNotNull(), place)),
        lambda earlier, later: coalesce(later, earlier),
    )


def with_slice_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``SLICE_COLUMNS``, which cut each key's rows into consecutive stretches of bounded size.

    Fixed slices alone would leave a burst, or a stuck clock, in one task. So a few rows per task
    are drawn by hash, and each cuts its slice once more at its own place in the order. No stretch
    then holds more than about a task's share of all rows. The arguments are as in ``with_running``.
    """
    if slice_by is None:
        slice_by = time_bucket_index(order[0], SLICE_WIDTH)
    slice_key = [*keys, "_slice"]
    # Joins infer this filter for one branch only. Stating it for all keeps the branches alike, so
    # that they share any shuffle that made ``rows``.
    is_placed = " AND ".join(f"`{name}` IS NOT NULL" for name in [*slice_key, order[0]])
    sliced = rows.withColumn("_slice", slice_by).filter(is_placed)

    steps = (_SPLITS_PER_TASK * get_parallelism(rows.sparkSession) - 1).bit_length()
    place = f"struct({', '.join(f'`{name}`' for name in order)})"
    cuts = (
        sliced.select(*slice_key, expr(place).alias("_place"))
        .withColumn("_draw", xxhash64("*"))
        .orderBy("_draw", *slice_key, "_place")
        .limit((1 << steps) - 1)
        .groupBy(*slice_key)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
    )
    sliced = sliced.join(broadcast(cuts), slice_key, "left").withColumn(
        "_piece", lit(0)
    )
    # An unrolled binary search for the number of cuts before the row.
    for step in (1 << power for power in reversed(range(steps))):
        beyond = f"_piece + if(get(_cuts, _piece + {step - 1}) < {place}, {step}, 0)"
        sliced = sliced.withColumn("_piece", expr(beyond))
    return sliced.drop("_cuts")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, RunningAggregate],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add running measures over each key's rows.

    Every slice is reduced to one summary row. A window over those few rows gives what each slice
    inherits, and that is merged with the window inside the slice.

    Args:
        rows: The input. Rows with a null key or a null first order column are left out.
        keys: What the measures run within; none makes them run over the whole table.
        order: The ascending order of a key's rows.
        measures: The columns to add.
        slice_by: Names a row's slice and must never fall along ``order``. By default the first
            order column is taken to be an instant and is cut every ``SLICE_WIDTH``.
    """
    slice_key = [*keys, *SLICE_COLUMNS]
    sliced = with_slice_columns(rows, keys, order, slice_by)
    place = struct(*order) if len(order) > 1 else col(order[0])
    summaries = sliced.groupBy(*slice_key).agg(
        *(
            measure.summarise(measure.value, place).alias(name)
            for name, measure in measures.items()
        )
    )
    by_slice = Window.partitionBy(*keys).orderBy(*SLICE_COLUMNS)
    earlier_slices = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    inherited = summaries.select(
        *slice_key,
        *(
            measure.fold(col(name)).over(earlier_slices).alias(f"_inherited_{name}")
            for name, measure in measures.items()
        ),
    )

    in_slice = Window.partitionBy(*slice_key).orderBy(*order)
    # Without this, rows that are already partitioned by key would stay that way.
    local = sliced.repartition(*slice_key).withColumns(
        {
            name: measure.fold(measure.value).over(
                in_slice.rowsBetween(
                    Window.unboundedPreceding, 0 if measure.inclusive else -1
                )
            )
            for name, measure in measures.items()
        }
    )
    merged = local.join(inherited, slice_key, "left").withColumns(
        {
            name: measure.merge(col(f"_inherited_{name}"), col(name))
            for name, measure in measures.items()
        }
    )
    return merged.drop(*SLICE_COLUMNS, *(f"_inherited_{name}" for name in measures))


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: ColumnOrName,
    frame: tuple[int, int],
    aggregates: dict[str, Column],
    block: int = _POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Add aggregates over the rows whose integer position lies a fixed distance back.

    Positions are cut into blocks, and the last rows of each block are lent to the next.

    Args:
        rows: The input.
        keys: What a frame stays within.
        position: An integer that orders a key's rows; it may have gaps.
        frame: First and last position of the frame relative to the row's own, such as ``(-9, 0)``.
        aggregates: The columns to add.
        block: How many positions of a key one task sorts.
    """
    reach = -frame[0]
    block = max(block, reach)
    own_block = floor_div("_position", block)
    is_lent = pmod("_position", lit(block)) >= block - reach
    blocks = when(is_lent, array(own_block, own_block + 1)).otherwise(array(own_block))
    window = (
        Window.partitionBy(*keys, "_block").orderBy("_position").rangeBetween(*frame)
    )
    return (
        rows.withColumn("_position", as_column(position).cast("bigint"))
        .withColumn("_block", explode(blocks))
        .repartition(*keys, "_block")
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("_block") == own_block)
        .drop("_position", "_block")
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Each key's median of a column of finite numbers and nulls, without gathering its values.

    A histogram with bins one unit wide shows where the middle lies. Only the one or two bins that
    hold it are then ranked, with equal values counted together.
    """
    keys = list(keys)
    binned = rows.select(*keys, value, rint(value).alias("_bin"))
    size = col("_size")
    upto = col("_upto")
    copies = col("_copies")
    holds_middle = (2 * upto >= size) & (2 * (upto - copies) <= size)

    by_bin = Window.partitionBy(*keys).orderBy("_bin")
    all_bins = by_bin.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    middle_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.count(value).alias("_copies"))
        .withColumns(
            {"_upto": F.sum(copies).over(by_bin), "_size": F.sum(copies).over(all_bins)}
        )
        .filter(holds_middle)
        .select(*keys, "_bin", size, (upto - copies).alias("_below"))
    )
    by_value = Window.partitionBy(*keys, "_bin").orderBy(value)
    return (
        binned.join(middle_bins, [*keys, "_bin"])
        .groupBy(*keys, "_bin", size, "_below", value)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_upto", col("_below") + F.sum(copies).over(by_value))
        .filter(holds_middle)
        .groupBy(*keys)
        .agg(avg(value).alias(name))
    )
