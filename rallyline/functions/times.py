"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from rallyline.functions import ColumnOrName
from rallyline.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 calendar timestamps: first the format that producers use, then all accepted formats.
_COMMON_TIMESTAMP_PATTERN = (
    r"\A[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_GENERAL_TIMESTAMP_PATTERN = (
    # Reject timestamps that could fall outside the years 1 to 9999 in UTC.
    r"\A(?!0000|0001-?01-?01T.*\+.*[1-9]|9999-?12-?31T.*-.*[1-9])"
    r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(?:Z|([+-]\d\d(?::?\d\d)?))?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def time_bucket_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the number of whole intervals from the epoch to a timestamp."""
    return floor_div(unix_micros(timestamp), to_micros(interval))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to an epoch-aligned interval boundary."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return to_utc_timestamp_ntz(floor_time(timestamp, SECOND)).cast("string")


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset. Return null if invalid.

    A plain cast would also accept year-only or time-only strings and assume the session time zone.
    """
    # "$70" is group 7 (fractional seconds) plus a literal zero, so a missing fraction becomes ".0".
    with_zone = regexp_replace(
        text, _GENERAL_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$70 UTC$8"
    )
    with_seconds = replace(with_zone, lit(":."), lit(":00."))
    normalised = when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        text.rlike(_GENERAL_TIMESTAMP_PATTERN), with_seconds
    )
    return normalised.try_cast("timestamp")
