"""Tests that decoding matches Python's JSON parser and that encoding round-trips exactly.

The malformed messages are synthetic test data.
"""

import json
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rallyline.operators import wire
from rallyline.plans import feeds
from rallyline.schemas import LAP_FEED, TENNIS_FEED, TENNIS_MESSAGES
from tests import odd_data
from tests.compare import assert_same_rows, records, values
from tests.samples import make_event, event_id, make_dataframe, message, read_rows

FIELD_VALIDATORS = {
    "driver": lambda value: isinstance(value, str),
    "lap": lambda value: type(value) is int and -(2**31) <= value < 2**31,
    "battery_pct": lambda value: type(value) in (int, float),
    "drs_active": lambda value: isinstance(value, bool),
}

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    " \n{}\t",
    '[{"lap": 1}]',
    '{"lap": 1} trailing',
    '{"lap": 1}{"lap": 2}',
    '{"lap": 1},{"lap": 2}',
    '{"lap": 1},{"_seal": "0"}]',
    '{"lap": 1}}',
    '{"lap": 1,}',
    "{'lap': 1}",
    '{"lap": 01}',
    '{"battery_pct": NaN}',
    '{"battery_pct": "NaN", "lap": "3", "drs_active": "true"}',
    '{"lap": 3.0, "battery_pct": 3, "drs_active": 1}',
    '{"lap": 1e2, "battery_pct": 1e2}',
    '{"lap": 2147483648, "battery_pct": 123456789012345678901234567890}',
    '{"lap": 1, "lap": "x"}',
    '{"lap": "x", "lap": 1}',
    '{"lap": 1, "lap": null}',
    '{"LAP": 1, "other": {"lap": 2, "lap": 3}, "_seal": [1]}',
    '{"lap": [1, {"driver": "inner"}], "driver": "outer"}',
    '{"driver": {"a": [1, true]}}',
    '{"driver": "raw\ttab"}',
    '{"lap": "x", "driver": "cut',
    '{"battery_pct": {"a": 1, "a": 2}}',
    '{"lap": 1, "lap" : [{"a": 1, "a": 2}]}',
    '{"driver": 1.e5}',
    '{"driver": "said \\"lap\\": [ and \\"driver\\": 1.0"}',
]


def decode_with_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return (None,) * len(FIELD_VALIDATORS) + (True, True)
    if not isinstance(body.get("driver"), str | None):
        body["driver"] = json.dumps(body["driver"], separators=(",", ":"))
    fields = {
        name: body[name]
        for name, is_valid in FIELD_VALIDATORS.items()
        if is_valid(body.get(name))
    }
    is_corrupt = any(
        body.get(name) is not None for name in FIELD_VALIDATORS.keys() - fields.keys()
    )
    if "battery_pct" in fields:
        fields["battery_pct"] = float(fields["battery_pct"])
    return (*map(fields.get, FIELD_VALIDATORS), False, is_corrupt)


def assert_decodes_like_python(spark, payloads):
    messages_df = make_dataframe(
        spark,
        TENNIS_MESSAGES,
        [message(n, payload) for n, payload in enumerate(payloads)],
    )
    actual = values(
        wire.decode(messages_df, LAP_FEED, FIELD_VALIDATORS),
        "msg_offset",
        *FIELD_VALIDATORS,
        "is_broken",
        "is_corrupt",
    )
    assert actual == [
        (n, *decode_with_python(payload)) for n, payload in enumerate(payloads)
    ]


def test_edge_case_messages_decode_like_python(spark):
    assert_decodes_like_python(spark, EDGE_CASE_PAYLOADS)


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    literals = ["1e2", "12345678901234567890.123", "1.50", "-0", "-0.0", "2E-999", "7"]
    messages = [
        message(n, f'{{"player" : {literal}}}') for n, literal in enumerate(literals)
    ]
    decoded_df = wire.decode(
        make_dataframe(spark, TENNIS_MESSAGES, messages), TENNIS_FEED
    )
    assert values(decoded_df, "msg_offset", "player") == list(enumerate(literals))


non_float_scalars = st.none() | st.booleans() | st.integers() | st.text()
json_scalars = non_float_scalars | st.floats(allow_nan=False, allow_infinity=False)
bodies = st.fixed_dictionaries(
    {},
    optional=dict.fromkeys(FIELD_VALIDATORS, json_scalars)
    | {"driver": non_float_scalars},
)
complete_or_truncated_json = st.builds(
    lambda body, end: json.dumps(body)[:end], bodies, st.none() | st.integers(0, 60)
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(complete_or_truncated_json, min_size=30, max_size=60))
def test_generated_messages_decode_like_python(spark, payloads):
    assert_decodes_like_python(spark, payloads)


def test_flag_is_true_only_for_lowercase_true(spark):
    flags = [True, "true", "True", 1, False, None]
    messages = [
        message(n, make_event(n, is_first_serve=flag)) for n, flag in enumerate(flags)
    ]
    events_df = wire.decode_events(make_dataframe(spark, TENNIS_MESSAGES, messages))
    actual = [flag for _, flag in values(events_df, "msg_offset", "is_first_serve")]
    assert actual == [True, True, False, False, False, None]


def test_prefilter_keeps_plain_and_unicode_escaped_keywords(spark):
    outcomes = ["ace", r"\u0061ce", r"a\u0063\u0065", "fault"]
    messages = [
        message(n, f'{{"outcome": "{outcome}", "ace_count": 5}}')
        for n, outcome in enumerate(outcomes)
    ]
    filtered_df = wire.prefilter_by_keyword(
        make_dataframe(spark, TENNIS_MESSAGES, messages), "ace"
    )
    assert values(wire.decode(filtered_df, TENNIS_FEED), "outcome") == [("ace",)] * 3


def test_every_message_is_either_accepted_or_rejected(spark):
    validated_df = wire.validate_messages(
        make_dataframe(spark, TENNIS_MESSAGES, odd_data.TENNIS_MESSAGES), TENNIS_FEED
    )
    output_offsets = [
        values(filter_fn(validated_df), "msg_partition", "msg_offset")
        for filter_fn in (wire.accepted, wire.refused)
    ]
    assert all(output_offsets)
    input_offsets = [
        (row["msg_partition"], row["msg_offset"]) for row in odd_data.TENNIS_MESSAGES
    ]
    assert sorted(output_offsets[0] + output_offsets[1]) == sorted(input_offsets)


def test_validation_reports_first_applicable_rejection_reason(spark):
    payloads = [
        "{",
        make_event(1, event_id="nope", opponent=None, match_id=None),
        make_event(2, event_id=event_id(2) + "\n", set_num=40000),
        make_event(3, set_num=-32768, game_num=32768),
        make_event(4, event_id=event_id(4).upper(), player="", speed_kmh="fast"),
    ]
    messages_df = make_dataframe(
        spark,
        TENNIS_MESSAGES,
        [message(n, payload) for n, payload in enumerate(payloads)],
    )
    validated_df = wire.validate_messages(messages_df, TENNIS_FEED)
    assert values(wire.refused(validated_df), "msg_offset", "reason", "field_name") == [
        (0, "broken", None),
        (1, "missing_field", "match_id"),
        (2, "bad_uuid", "event_id"),
        (3, "out_of_range", "game"),
    ]
    assert values(wire.accepted(validated_df), "event_id", "speed_kmh") == [
        (event_id(4), None)
    ]


@pytest.mark.parametrize(
    ("publish", "feed"),
    [(feeds.publish_tennis_events, TENNIS_FEED), (feeds.publish_lap_events, LAP_FEED)],
)
def test_published_messages_round_trip_to_source_rows(spark, odd_dir, publish, feed):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    decoded_rows = []
    for row in records(publish(spark, odd_dir)):
        body = json.loads(row["msg_value"])
        assert list(body) == [field.name for field in feed.fields]
        body["timestamp"] = datetime.fromisoformat(body["timestamp"])
        fields = dict(zip(feed.columns, body.values(), strict=True))
        assert (row["topic"], row["msg_key"]) == (feed.topic, fields["event_id"])
        assert all(row[name] == fields[name] for name in row.keys() & fields.keys())
        decoded_rows.append(tuple(fields.values()))
    source_rows = read_rows(odd_dir, feed.table)
    assert_same_rows(
        decoded_rows,
        [
            tuple(nullify_non_finite(row[name]) for name in feed.columns)
            for row in source_rows
        ],
    )
