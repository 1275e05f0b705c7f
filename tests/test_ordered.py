"""Tests comparing sliced window operators and row helpers with pure-Python reference results."""

import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rallyline.functions.numbers import floor_div
from rallyline.operators import ordered, rows
from rallyline.schemas import TENNIS_EVENTS
from tests.compare import assert_same_rows, values
from tests.samples import at, make_event, make_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

_random = random.Random(3)
POINTS = [
    (_random.choice("aaaabc"), position, _random.choice([None, None, *range(-4, 5)]))
    for position in sorted(_random.sample(range(-150, 150), 200))
]
SCHEMA = "key string, position bigint, value bigint"


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_are_independent_of_slice_width(spark, keys, slice_width):
    aggregates = {
        "count": ordered.count(),
        "sum_before": ordered.total("value").before(),
        "lowest": ordered.lowest("value"),
        "highest_before": ordered.running_max("value").before(),
        "latest_before": ordered.latest("value").before(),
    }
    df = spark.createDataFrame(POINTS[::-1], SCHEMA)
    actual = ordered.with_running_aggregates(
        df, keys, ["position"], aggregates, floor_div("position", slice_width)
    )

    expected = []
    for index, point in enumerate(POINTS):
        preceding = [
            value for key, _, value in POINTS[:index] if not keys or key == point[0]
        ]
        preceding_non_null = [value for value in preceding if value is not None]
        including_current = preceding_non_null + [point[2]] * (point[2] is not None)
        min_max = (
            min(including_current, default=None),
            max(preceding_non_null, default=None),
        )
        expected.append(
            (
                *point,
                len(preceding) + 1,
                sum(preceding_non_null),
                *min_max,
                [None, *preceding_non_null][-1],
            )
        )
    assert_same_rows(values(actual, "key", "position", "value", *aggregates), expected)


@pytest.mark.parametrize("block", [1, 10, 4096])
@pytest.mark.parametrize("frame_bounds", [(-9, 0), (-1, -1)])
def test_trailing_frames_span_block_boundaries(spark, frame_bounds, block):
    df = spark.createDataFrame(POINTS, SCHEMA)
    actual = ordered.with_trailing_aggregates(
        df, ["key"], "position", frame_bounds, {"sum": F.sum("value")}, block
    )

    start, end = frame_bounds
    expected = []
    for key, position, value in POINTS:
        frame_values = [
            v
            for k, p, v in POINTS
            if k == key and start <= p - position <= end and v is not None
        ]
        expected.append(
            (key, position, value, sum(frame_values) if frame_values else None)
        )
    assert_same_rows(values(actual), expected)


def test_hot_key_in_single_partition_is_distributed_across_tasks(spark):
    skewed_df = (
        spark.range(4000)
        .selectExpr("string(id div 4000) AS key", "id")
        .repartition("key")
    )
    running_counts = ordered.with_running_aggregates(
        skewed_df, ["key"], ["id"], {"count": ordered.count()}, floor_div("id", 10)
    )
    partition_sizes = Counter(
        partition
        for _, partition in values(running_counts.select("count", spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 4000 / 5


@pytest.mark.parametrize("micros_apart", [0, 1000], ids=["stuck-clock", "burst"])
def test_hot_key_burst_in_single_slice_is_distributed_across_tasks(spark, micros_apart):
    timestamp_expr = f"timestamp_micros(id * {micros_apart}) AS t"
    skewed_df = spark.range(8000).selectExpr("'m' AS key", timestamp_expr, "id")
    running_counts = ordered.with_running_aggregates(
        skewed_df, ["key"], ["t", "id"], {"count": ordered.count()}
    )
    actual = values(running_counts.select("id", "count", spark_partition_id()))
    assert all(count == row_id + 1 for row_id, count, _ in actual)
    assert max(Counter(partition for *_, partition in actual).values()) < 8000 / 3


def test_exact_median(spark):
    groups = {
        size: [_random.randrange(-12, 40) / 4 for _ in range(size)]
        for size in range(30)
    }
    readings = [
        (size, value) for size, group in groups.items() for value in [*group, None]
    ]
    df = spark.createDataFrame(readings, "key int, value double")
    expected = [
        (size, statistics.median(group)) for size, group in groups.items() if group
    ]
    assert values(ordered.exact_median(df, ["key"], "value", "median")) == expected


def test_lookup_join_does_not_drop_or_duplicate_hot_key_rows(spark):
    left_rows = [("hot", n) for n in range(100)] + [
        ("hot", 0),
        ("cold", 1),
        ("absent", 2),
        (None, 3),
    ]
    lookup_rows = [("hot", "H")] * 50 + [("cold", "C"), ("unasked", "U")]
    actual = rows.lookup_join(
        spark.createDataFrame(left_rows, "key string, n int"),
        spark.createDataFrame(lookup_rows, "key string, label string"),
        "key",
    )
    assert_same_rows(
        values(actual), [(key, n, dict(lookup_rows).get(key)) for key, n in left_rows]
    )


def test_deduplicates_rows_within_single_partition(spark):
    duplicate_rows = [make_event(1), make_event(1, outcome=None), make_event(2)] * 40
    events = make_dataframe(spark, TENNIS_EVENTS, duplicate_rows).coalesce(1)
    assert values(rows.deduplicate_within_batches(events)) == values(events.distinct())


def test_trailing_range_has_exclusive_lower_bound_and_no_upper_bound(spark):
    events = make_dataframe(
        spark,
        TENNIS_EVENTS,
        [make_event(1, -60), make_event(2, -59.999999), make_event(3, 999)],
    )
    filtered = rows.filter_trailing_range(
        events, "event_time", at(0), timedelta(seconds=60)
    )
    assert values(filtered, "event_time") == [(at(-59.999999),), (at(999),)]


def test_filter_by_values_matches_exactly_and_prevents_sql_injection(spark):
    names = ["Ada", "ada", "Ada ", "x' OR '1'='1"]
    events = make_dataframe(
        spark,
        TENNIS_EVENTS,
        [make_event(n, player=name) for n, name in enumerate(names)],
    )
    for name in names:
        assert values(rows.filter_by_values(events, player=name), "player") == [(name,)]
