"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, lit, transform

from rallyline.functions import numbers, text, times
from rallyline.functions.tennis import DEFAULT_SIGNIFICANCE_RULE, retrieval_query
from rallyline.schemas import TENNIS_EVENTS
from tests.compare import records, values
from tests.samples import make_event, make_dataframe


@pytest.fixture
def evaluate(spark):
    return lambda column: records(spark.range(1).select(column.alias("value")))[0][
        "value"
    ]


def test_percentage_rounds_exact_quotient_half_up(spark):
    fractions = [(part, whole) for whole in range(1, 161) for part in range(whole + 1)]
    df = spark.createDataFrame(fractions, "part bigint, whole bigint")
    rounded = df.withColumn("pct", numbers.percentage("part", "whole"))
    for part, whole, actual in rounded.collect():
        assert actual == float(
            (Decimal(100 * part) / whole).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )


def test_percentage_returns_null_for_zero_denominator(evaluate):
    assert evaluate(numbers.percentage(lit(0), lit(0))) is None


def test_floor_div_is_exact_for_large_and_negative_numbers(evaluate):
    dividends = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    actual = evaluate(array(*(numbers.floor_div(lit(x), 7) for x in dividends)))
    assert actual == [x // 7 for x in dividends]


def test_finite_and_positive_replace_invalid_values_with_null(evaluate):
    readings = [math.nan, math.inf, -math.inf, -1.0, 0.0, 2.5]
    assert evaluate(transform(lit(readings), numbers.finite)) == [None] * 3 + [
        -1.0,
        0.0,
        2.5,
    ]
    assert evaluate(transform(lit(readings), numbers.positive)) == [None] * 5 + [2.5]


@pytest.mark.parametrize(
    "instant",
    [
        datetime(2025, 6, 30, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
        # This wall-clock time falls in a DST gap in the session time zone.
        datetime(2025, 9, 28, 3, 0, tzinfo=UTC),
    ],
)
def test_time_functions_use_utc(evaluate, instant):
    assert evaluate(times.utc_day(lit(instant))) == date(*instant.timetuple()[:3])
    assert (
        evaluate(times.format_utc_timestamp(lit(instant)))
        == f"{instant:%Y-%m-%d %H:%M:%S}"
    )
    floored = evaluate(times.floor_time(lit(instant), timedelta(hours=1)))
    assert floored == instant.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize(
    "spelled",
    [
        "2025-06-30T12:00:01.000007+00:00",
        "2025-06-30T12:00:01Z",
        "2025-06-30T12:00:01",
        "2025-06-30T12:00",
        "2025-06-30T01:00:01,5-05",
        "20250630T120001+0530",
        "2025-06-30T12:00:01.1234569Z",
    ],
)
def test_parse_instant_accepts_iso_8601_timestamps(evaluate, spelled):
    parsed = datetime.fromisoformat(spelled)
    expected = parsed.replace(tzinfo=parsed.tzinfo or UTC)
    assert evaluate(times.parse_instant(lit(spelled))) == expected


def test_parse_instant_returns_null_for_invalid_timestamps(evaluate):
    inputs = [
        "",
        "now",
        "2025",
        "2025-06-30",
        "12:00:00",
        "2025-02-30T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "9999-12-31T23:00:00-05:00",
        " 2025-06-30T12:00",
    ]
    assert evaluate(transform(lit(inputs), times.parse_instant)) == [None] * len(inputs)


def test_counts_words_and_extracts_numbers(evaluate):
    line = lit("No.\t7 at 210.5km/h,\r\n1.2.3 ٥")
    assert evaluate(text.word_count(line)) == 5
    assert evaluate(text.extract_numbers(line)) == [7.0, 210.5, 1.2, 3.0]


@pytest.mark.parametrize(
    ("outcome", "count", "speed", "is_kept"),
    [
        ("ace", 5, 150.0, True),
        ("ace", 25, None, True),
        ("ace", 6, 210.0, True),
        ("ace", None, 215.0, True),
        ("ace", 6, 209.9, False),
        ("ace", 30, 200.0, False),
        ("ace", 6, math.nan, False),
        ("ace", None, math.inf, False),
        ("ACE", 5, 225.0, False),
        ("fault", 5, 225.0, False),
    ],
)
def test_significance_rule_selects_milestone_or_fast_aces(
    spark, outcome, count, speed, is_kept
):
    events = make_dataframe(
        spark,
        TENNIS_EVENTS,
        [make_event(1, outcome=outcome, ace_count=count, speed_kmh=speed)],
    )
    assert events.filter(DEFAULT_SIGNIFICANCE_RULE.holds()).count() == is_kept


def test_retrieval_query_preserves_separators_for_null_fields(spark):
    events = make_dataframe(
        spark,
        TENNIS_EVENTS,
        [make_event(1, outcome="ace", player=None, ace_count=None)],
    )
    assert values(events.select(retrieval_query())) == [
        (" ace ace  Harbour Open serve record history",)
    ]
