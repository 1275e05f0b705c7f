"""JSON encoding and decoding of feed messages, and validation against the feed's table schema."""

from __future__ import annotations

import re
import secrets
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    when,
)

from rallyline.functions.numbers import finite
from rallyline.functions.text import is_uuid, to_json_string
from rallyline.functions.times import parse_instant
from rallyline.operators.rows import evaluated_once
from rallyline.schemas import ARRIVAL_ORDER, TENNIS_FEED, Feed, WireField

REJECT_COLUMNS = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "reason": "string",
    "field_name": "string",
    "msg_value": "string",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_TOKEN = secrets.token_hex(8)
_TYPES_PARSED_AS_STRING = ("string", "timestamp")
# For each remaining SQL type, the variant types of the JSON literals that it accepts.
_JSON_TYPES = {
    "double": ("DECIMAL", "BIGINT", "DOUBLE"),
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "boolean": ("BOOLEAN",),
}
_SMALLINT_RANGE = (-32768, 32767)


def encode_event_json(feed: Feed) -> Column:
    """Serialize an event as the feed's JSON. Nulls are kept, and non-finite numbers become null."""
    fields = (
        (finite if field.sql_type == "double" else col)(field.column).alias(field.name)
        for field in feed.fields
    )
    return to_json_string(struct(*fields))


def encode(events: DataFrame, feed: Feed, headers: Collection[str] = ()) -> DataFrame:
    """Encode each row as a message with the feed's key, passing through the ``headers`` columns."""
    return events.select(
        col(feed.identity[0]).alias("msg_key"),
        encode_event_json(feed).alias("msg_value"),
        *headers,
    )


def decode(
    messages: DataFrame, feed: Feed, columns: Collection[str] | None = None
) -> DataFrame:
    """Add the feed's decoded fields under their table column names. Never fails on bad messages.

    ``is_broken`` flags a value that is not exactly one well-formed JSON object; all its fields are
    null. Otherwise, only missing or mistyped fields become null. ``is_corrupt`` flags messages that
    are malformed or have a mistyped field.

    Args:
        messages: Batch or streaming DataFrame with a ``msg_value`` column.
        feed: The wire format.
        columns: The fields to decode. Defaults to all; the parser skips any not listed.
    """
    fields = [
        field for field in feed.fields if columns is None or field.column in columns
    ]
    parsed = _with_parsed_body(messages, fields)
    typed = evaluated_once(
        parsed,
        struct(*(_typed(field).alias(field.column) for field in fields)),
        "_typed",
    )
    is_corrupt = col("_body").isNull()
    for field in fields:
        if field.sql_type != "string":
            is_corrupt |= _is_present(field) & col("_typed")[field.column].isNull()
    return typed.select(
        *messages.columns,
        "_typed.*",
        col("_body").isNull().alias("is_broken"),
        is_corrupt.alias("is_corrupt"),
    )


def decode_events(
    messages: DataFrame,
    feed: Feed = TENNIS_FEED,
    required: Collection[str] = (),
    optional: Collection[str] | None = None,
) -> DataFrame:
    """Decode messages into events in their stored representation, with arrival metadata.

    Messages missing a ``required`` column are dropped. ``optional`` lists the other columns to
    decode and defaults to all.
    """
    columns = feed.columns if optional is None else [*required, *optional]
    events = decode(messages, feed, columns)
    for name in required:
        events = events.filter(col(name).isNotNull())
    return events.select(
        *ARRIVAL_ORDER, *(_to_stored_value(name, feed).alias(name) for name in columns)
    )


def decode_windowable_events(
    messages: DataFrame, optional: Collection[str] | None = None
) -> DataFrame:
    """Decode the tennis events that have the time, player and match required for windowing."""
    return decode_events(
        messages, TENNIS_FEED, ("event_time", "player", "match_id"), optional
    )


def prefilter_by_keyword(messages: DataFrame, keyword: str) -> DataFrame:
    """Keep messages that may contain a plain ASCII keyword as a JSON string, without parsing them.

    The string either appears verbatim or has at least one Unicode-escaped character.
    """
    value = col("msg_value")
    escape_prefixes = sorted({f"\\u{ord(char) >> 4:03x}" for char in keyword})
    return messages.filter(
        reduce(or_, map(value.contains, [f'"{keyword}"', *escape_prefixes]))
    )


def validate_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Validate messages against the feed's table constraints; see ``accepted`` and ``refused``.

    An invalid message gets the first applicable ``reason`` (``broken``, ``missing_field``,
    ``bad_uuid`` or ``out_of_range``) and the wire name of the offending field.
    """
    table = feed.table
    checks = [("broken", None, col("is_broken"))]
    checks += [
        ("missing_field", field.name, col(field.column).isNull())
        for field in feed.fields
        if field.column in table.required
    ]
    if "event_id" in table.columns:
        checks += [("bad_uuid", "event_id", ~is_uuid("event_id"))]
    checks += [
        ("out_of_range", field.name, ~col(field.column).between(*_SMALLINT_RANGE))
        for field in feed.fields
        if table.columns[field.column] == "smallint"
    ]
    first_error = coalesce(
        *(
            when(failed, array(lit(reason), lit(name)))
            for reason, name, failed in checks
        )
    )
    values = {name: _to_stored_value(name, feed) for name in feed.columns}
    values["event_id"] = lower("event_id")
    return (
        decode(messages, feed)
        .withColumn("_fault", first_error)
        .select(
            *ARRIVAL_ORDER,
            col("_fault")[0].alias("reason"),
            col("_fault")[1].alias("field_name"),
            when(col("_fault").isNotNull(), col("msg_value")).alias("msg_value"),
            *(
                values.get(name, lit(None)).try_cast(sql_type).alias(name)
                for name, sql_type in table.columns.items()
            ),
        )
    )


def accepted(conformed: DataFrame) -> DataFrame:
    """Return the messages that passed validation as table rows, with arrival metadata."""
    return conformed.filter(col("reason").isNull()).drop(
        "reason", "field_name", "msg_value"
    )


def refused(conformed: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw payload and rejection reason."""
    return conformed.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def _with_parsed_body(messages: DataFrame, fields: list[WireField]) -> DataFrame:
    """Add ``_body``: the message's raw fields, or null if it is malformed.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect that,
    the message is parsed as the first element of an array whose second element holds a random
    sentinel. The sentinel is found in that position only if the message is one complete value.
    """
    fields_ddl = ", ".join(
        f"`{field.name}`: {'string' if field.sql_type in _TYPES_PARSED_AS_STRING else 'variant'}"
        for field in fields
    )
    wrapped = concat(
        lit("["),
        _sanitize_json_values(fields),
        lit(f',{{"_seal":"{_SENTINEL_TOKEN}"}}]'),
    )
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: string>>", _STRICT_JSON_OPTIONS
    )
    elements = col("_elements")
    is_well_formed = (size(elements) == 2) & (
        get(elements, 1)["_seal"] == _SENTINEL_TOKEN
    )
    return evaluated_once(messages, parsed, "_elements").withColumn(
        "_body", when(is_well_formed, get(elements, 0))
    )


def _sanitize_json_values(fields: list[WireField]) -> Column:
    """Rewrite the message, substituting a string for each value Spark's parser would mishandle.

    The parser reformats decimals in string fields and treats an object with duplicate keys in any
    other field as missing. The former become quoted literals and the latter "", a type mismatch.
    The original value moves to an unused key, so the rewrite does not affect JSON validity.
    """

    def build_key_pattern(is_string: bool) -> str:
        names = (
            re.escape(f.name)
            for f in fields
            if (f.sql_type in _TYPES_PARSED_AS_STRING) == is_string
        )
        return rf'(?:{"|".join(names)})"\s*+:\s*+'

    decimal_lookahead = r"(?=(-?\d++[.eE][-+.\deE]*+|-0))"
    container_lookahead = r"(?=[{\[])"
    pattern = f'"(?:{build_key_pattern(True)}{decimal_lookahead}|{build_key_pattern(False)}{container_lookahead})'
    return regexp_replace("msg_value", pattern, '$0"$1","_":')


def _typed(field: WireField) -> Column:
    raw = col("_body")[field.name]
    if field.sql_type == "string":
        return raw
    if field.sql_type == "timestamp":
        return parse_instant(raw)
    json_type = substring_index(schema_of_variant(raw), "(", 1)
    return when(
        json_type.isin(*_JSON_TYPES[field.sql_type]), raw.try_cast(field.sql_type)
    )


def _is_present(field: WireField) -> Column:
    raw = col("_body")[field.name]
    if field.sql_type in _TYPES_PARSED_AS_STRING:
        return raw.isNotNull()
    return raw.isNotNull() & ~is_variant_null(raw)


def _to_stored_value(column: str, feed: Feed) -> Column:
    """Convert a decoded column for storage. For booleans sent as strings, only ``true`` is true."""
    is_boolean = feed.table.columns[column] == "boolean"
    return col(column).cast("string") == "true" if is_boolean else col(column)
