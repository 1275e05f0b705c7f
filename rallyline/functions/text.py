"""String expressions and the project's standard JSON serialisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_extract_all, to_json

from rallyline.functions import ColumnOrName, as_column

_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
_WORD_PATTERN = r"[^ \t\r\n]+"
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def is_uuid(text: ColumnOrName) -> Column:
    """Check whether the entire string is a UUID (8-4-4-4-12 hex digits, case-insensitive)."""
    return as_column(text).rlike(_UUID_PATTERN)


def has_words(text: ColumnOrName) -> Column:
    """Check whether the string contains anything other than spaces, tabs and line breaks."""
    return as_column(text).rlike(_WORD_PATTERN)


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by spaces, tabs or line breaks."""
    return regexp_count(text, lit(_WORD_PATTERN))


def extract_numbers(text: ColumnOrName) -> Column:
    """Extract the unsigned decimal numbers from a string, in order of appearance."""
    matches = regexp_extract_all(text, lit(_NUMBER_PATTERN), 0)
    return matches.cast("array<double>")


def to_json_string(value: Column) -> Column:
    """Serialise to JSON, keeping null fields and using microsecond timestamps with a UTC offset."""
    return to_json(value, _JSON_WRITE_OPTIONS)
