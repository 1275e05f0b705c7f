"""Small edge-case datasets for every table: nulls, duplicates, ties, NaN and boundary values.

All data is synthetic, including the deliberately malformed messages.
"""

from __future__ import annotations

import json
import math
import random

from rallyline import schemas
from rallyline.schemas import LAP_FEED, TENNIS_FEED, Feed
from tests.samples import (
    DAY,
    START,
    at,
    make_event,
    event_id,
    lap,
    make_revision,
    to_wire_fields,
)

_random = random.Random(7)
_NOON = DAY // 2
_NAMES = [
    "Ada",
    "Ada",
    "Ada",
    "Bo",
    "Bo",
    "ada ",
    "Zoé",
    "Zoe\N{COMBINING ACUTE ACCENT}",
]
# The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
_NAMES += ['O\'Hé, "Cy"', "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "🎾", ""]
_NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "[]",
    "null",
    "7",
    '{"event_id": "cut',
    '{"player": "Ada"} x',
    "{}",
]


def _pick(*choices):
    return _random.choice(choices)


def _random_seconds(*bases: int, spread: int = 1500) -> float:
    """Return a time near one of the bases, often on or a microsecond before a window boundary."""
    step = _pick(1, 15, 30, 600)
    aligned_seconds = _pick(*bases) + _random.randrange(-spread, spread) // step * step
    return aligned_seconds + _pick(0, 0, -1e-6, 0.25)


def _with_duplicates(rows: list[dict]) -> list[dict]:
    rows = rows + _random.choices(rows, k=len(rows) // 8) + rows[:1] * 10
    return _random.sample(rows, len(rows))


def _random_event(number: int, seconds: float) -> dict:
    return make_event(
        number,
        seconds,
        match_id=_pick("m1", "m1", "m1", "M1", "m2", ""),
        tournament=_pick(
            "Harbour Open", "Harbour Open", "harbour open", "Very " * 40 + "Long Cup"
        ),
        player=_pick(*_NAMES),
        opponent=_pick(*_NAMES, "Absent"),
        event_type=_pick(
            "serve", "serve", "serve", "point", "game_end", "set_end", "Serve"
        ),
        outcome=_pick(
            "ace", "ace", "ace", "fault", "in_play", "winner", "error", "ACE", None
        ),
        is_first_serve=_pick(True, False, None),
        speed_kmh=_pick(
            _random.randrange(1400, 2300) / 10,
            _pick(210.0, 209.9, 0.0, -1.0, *_NULL_OR_NON_FINITE),
        ),
        court_position=_pick("deuce", "advantage", None),
        set_num=_pick(1, 2, 32767, None),
        point_score=_pick("0-0", "30-40", None),
        ace_count=_pick(0, 1, 1, 2, 5, 25, 30, None, None),
    )


def _random_lap(number: int, seconds: float) -> dict:
    return lap(
        number,
        seconds,
        race_id=_pick("r1", "r1", "r2", "R2"),
        circuit=_pick("Quay Loop", "Straße", "Quay Loop "),
        driver=_pick(*_NAMES),
        lap=_pick(-1, 0, 1, 2, 3, 5, 4095, 4096, 2**31 - 1),
        lap_time_seconds=_pick(
            _random.randrange(352, 372) / 4,
            _pick(0.0, -1.0, 121.0, *_NULL_OR_NON_FINITE),
        ),
        tyre_temp_celsius=_pick(80.0, 85.5, 91.0, 99.5, _pick(*_NULL_OR_NON_FINITE)),
        battery_pct=_pick(20.0, 45.5, 70.0, 100.0, _pick(*_NULL_OR_NON_FINITE)),
        gap_to_leader_sec=_pick(0.0, 2.125, 1e-7, *_NULL_OR_NON_FINITE),
        drs_active=_pick(True, False, None),
    )


def _simulate_messages(feed: Feed, rows: list[dict]) -> list[dict]:
    """Build topic records in arrival order, with delays, duplicates, offset gaps and corruption."""
    messages = []
    for row in rows + _random.choices(rows, k=len(rows) // 6):
        fields = to_wire_fields(row, feed)
        fields = {
            name: (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
            for name, value in fields.items()
        }
        if _random.random() < 0.3:
            fields[_pick(*fields)] = _pick(
                None, "true", "True", 1, 40000, 2**31, 2.5, True, "", "12"
            )
        if _random.random() < 0.05:
            fields["event_id"] = _pick(row["event_id"].upper(), row["event_id"] + "\n")
        value = (
            _pick(*_MALFORMED_PAYLOADS)
            if _random.random() < 0.06
            else json.dumps(fields)
        )
        delay = _pick(0, 0, 0.5, 1, -15, 30, 31, 95, 200, 2000)
        messages.append(((row["event_time"] - START).total_seconds() + delay, value))
    offsets = [99_990, 0, -3]
    records = []
    for arrival, value in sorted(messages, key=lambda pair: pair[0]):
        partition = _pick(0, 1, 2)
        offsets[partition] += _pick(1, 1, 1, 1, 1, 1, 1, 2, 9, 250_000)
        metadata = {"msg_partition": partition, "msg_offset": offsets[partition]}
        records.append(metadata | {"broker_time": at(arrival), "msg_value": value})
    return records


def _random_revisions() -> list[dict]:
    rows_by_key = {}
    for _ in range(400):
        start = _random_seconds(_NOON, _NOON, _NOON - 30 * DAY) // 30 * 30
        row = make_revision(
            start,
            _pick(0, 1, 2, 2**40),
            player=_pick("Ada", _pick(*_NAMES)),
            match_id=_pick("m1", "m1", "m1", "m9"),
            avg_serve_speed=_pick(
                200.25,
                180.05,
                1.45,
                199.96,
                150.0,
                0.04,
                0.0,
                _pick(*_NULL_OR_NON_FINITE),
            ),
            ace_count=_pick(0, 3, None),
            first_serve_pct=_pick(66.7, *_NULL_OR_NON_FINITE),
        )
        rows_by_key[start, row["batch_id"], row["player"], row["match_id"]] = row
    return list(rows_by_key.values())


def _random_commentary_line(event: dict) -> dict:
    delay = _pick(-1, 0, 2, 3.5, 3.500001, 30, 30.000001)
    texts = [
        "",
        " \t\r\n",
        "Ace 5!",
        "At 210.5 km/h.\nWow 🎾",
        "1.2.25",
        "word " * 35,
        "word " * 36,
    ]
    return {
        "event_id": _pick(*[event["event_id"]] * 5, "unknown"),
        "created_at": at((event["event_time"] - START).total_seconds() + delay),
        "commentary_text": _pick(*texts, 'Say "٥ five\\"'),
        "latency_ms": _pick(None, 0, 500, 501, 10_000, 2**31 - 1),
        "model_name": _pick("small", "Small", None),
        "rag_docs_used": _pick(3, None),
    }


def _random_heartbeat() -> dict:
    return {
        "component": _pick("api-1", "api-1", "api-2", "API-2"),
        "beat_time": at(_random_seconds(0, _NOON, _NOON - 7 * DAY, spread=700)),
        "status": _pick(
            "healthy", "healthy", "healthy", "degraded", "down", "unknown", "Healthy"
        ),
        "message_count": _pick(None, 0, 5, 90, 2**40),
    }


def _random_request(request_id: int) -> dict:
    start = _random_seconds(0, _NOON, spread=900)
    return {
        "request_id": request_id,
        "started_at": at(start),
        "component": _pick("api-1", "api-2", "silent"),
        "http_method": _pick("GET", "GET", "get", "WS", "WS"),
        "endpoint": _pick("/health", "/ws/live", '/a"b\\', None),
        "status_code": _pick(200, 499, 500, None),
        "latency_seconds": _pick(
            0.005, 0.0051, 0.1, 10.0, 11.0, -1.0, _pick(*_NULL_OR_NON_FINITE)
        ),
        "viewer_id": _pick(None, _random.randrange(40)),
        "closed_at": _pick(
            None, *(at(start + duration) for duration in (-5, 0, 1, 30, 60, 1800))
        ),
    }


def _random_vector() -> list:
    """Return a possibly invalid vector of small whole numbers, so duplicates and ties are common."""
    valid = [float(_random.randrange(3)) for _ in range(3)] + [1.0] * 61
    return _pick(
        *[valid] * 12,
        [],
        valid[1:],
        [*valid, 0.0],
        [_pick(*_NULL_OR_NON_FINITE), *valid[1:]],
    )


def _random_text() -> str | None:
    blanks = (None, "", " \t\r\n", "\N{NO-BREAK SPACE}")
    return _pick(*blanks, "Ada hit 19 aces.", "ada hit 19 aces.", "Bo\n\nserves.")


_ARCHIVE_TIMES = (0, _NOON, _NOON, _NOON - 30 * DAY, _NOON - 90 * DAY)
EVENTS = [
    _random_event(number, _random_seconds(*_ARCHIVE_TIMES)) for number in range(600)
]
LAPS = [_random_lap(number, _random_seconds(*_ARCHIVE_TIMES)) for number in range(500)]
TENNIS_MESSAGES = _simulate_messages(
    TENNIS_FEED,
    [
        _random_event(number, _random_seconds(0, spread=3000))
        for number in range(570, 900)
    ],
)
LAP_MESSAGES = _simulate_messages(
    LAP_FEED, [_random_lap(number, _random_seconds(0)) for number in range(480, 700)]
)
REVISIONS = _with_duplicates(_random_revisions())
COMMENTARY_LINES = _with_duplicates(
    [_random_commentary_line(_pick(*EVENTS[:150])) for _ in range(200)]
)
HEARTBEATS = _with_duplicates([_random_heartbeat() for _ in range(400)])
REQUESTS = _with_duplicates([_random_request(number) for number in range(300)])

TABLES = (
    (schemas.TENNIS_EVENTS, _with_duplicates(EVENTS)),
    (schemas.F1_TELEMETRY, _with_duplicates(LAPS)),
    (schemas.TENNIS_MESSAGES, TENNIS_MESSAGES),
    (schemas.LAP_MESSAGES, LAP_MESSAGES),
    (schemas.PROCESSED_STATS, REVISIONS),
    (schemas.AI_COMMENTARY, COMMENTARY_LINES),
    (schemas.SYSTEM_HEALTH, HEARTBEATS),
    (schemas.API_REQUESTS, REQUESTS),
    (
        schemas.KNOWLEDGE_DOCS,
        [
            {
                "doc_id": 40 - n,
                "doc_text": _random_text(),
                "embedding": _random_vector(),
            }
            for n in range(60)
        ],
    ),
    (
        schemas.KNOWLEDGE_ARTICLES,
        [
            {
                "doc_id": _random.randrange(60),
                "revised_at": _pick(None, at(0), at(1)),
                "doc_text": _random_text(),
            }
            for _ in range(150)
        ],
    ),
    (
        schemas.RETRIEVAL_REQUESTS,
        [
            {
                "query_id": number,
                "event_id": _pick(event_id(number), event_id(0), "unknown", None),
                "embedding": _pick(*[_random_vector()] * 9, None),
            }
            for number in range(80)
        ],
    ),
)
