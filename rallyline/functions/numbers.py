"""Arithmetic on sensor readings, which may be NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, count, count_if, lit, nullif, when

from rallyline.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return when(is_finite(value), as_column(value))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return when(
        (as_column(value) > 0) & (as_column(value) < math.inf), as_column(value)
    )


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "int"
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` rounded half-up to one decimal place.

    Rounding uses integer arithmetic: in floating point, 23 out of 80 is slightly below 28.75.
    """
    part, total = as_column(part), as_column(total)
    return floor_div(2000 * part + total, nullif(2 * total, lit(0))) / 10.0


def share(condition: Column) -> Column:
    """Return the fraction of rows in a group that match a condition, treating null as false."""
    return count_if(condition) / count("*")
