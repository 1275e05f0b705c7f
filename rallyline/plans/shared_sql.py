"""Pieces of DuckDB SQL that the statements beside the queries have in common."""

from rallyline.plans import AS_OF, HOLDOUT_START
from rallyline.schemas import LAP_FEED, TENNIS_FEED, Feed

AS_OF_TIMESTAMP = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"
HOLDOUT_TIMESTAMP = f"TIMESTAMPTZ '{HOLDOUT_START.isoformat()}'"

EVENTS = "(SELECT DISTINCT * FROM tennis_events)"
LAPS = "(SELECT DISTINCT * FROM f1_telemetry)"
REQUESTS = "(SELECT DISTINCT * FROM api_requests)"

CURRENT_REVISIONS = """(
    SELECT * FROM processed_stats
    QUALIFY row_number() OVER (
        PARTITION BY window_start, player, match_id ORDER BY batch_id DESC) = 1)"""

HEARTBEATS = """(
    SELECT component, beat_time, min(status) AS status, max(message_count) AS counter
    FROM system_health GROUP BY ALL)"""

IS_MILESTONE = "coalesce(ace_count IN (5, 10, 15, 20, 25), false)"
IS_FAST = "coalesce(isfinite(speed_kmh) AND speed_kmh >= 210, false)"
IS_SIGNIFICANT = f"(outcome = 'ace' AND ({IS_MILESTONE} OR {IS_FAST}))"
HAS_UUID = (
    "regexp_full_match(event_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')"
)

QUERY_TEXT = "concat(player, ' ', outcome, ' ace ', ace_count, ' ', tournament, ' serve record history')"

ACES = "count(*) FILTER (outcome = 'ace')"
MEAN_SPEED = "avg(speed_kmh) FILTER (isfinite(speed_kmh))"
TOP_SPEED = "max(speed_kmh) FILTER (isfinite(speed_kmh))"

ROUNDED_SPEED = """CASE WHEN isfinite(avg_serve_speed)
    THEN round(avg_serve_speed::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE END"""

SNAPSHOT_MEASURES = f"""
    coalesce({ROUNDED_SPEED}, 0) AS avg_serve_speed,
    coalesce(ace_count, 0)::BIGINT AS ace_count,
    CASE WHEN isfinite(first_serve_pct) THEN first_serve_pct ELSE 0 END AS first_serve_pct,
    strftime(make_timestamp(epoch_us(window_end)), '%Y-%m-%d %H:%M:%S') AS updated_at"""


def floor_timestamp(time: str, seconds: int) -> str:
    """An instant moved back to a whole number of steps from the epoch."""
    step = seconds * 1_000_000
    return f"make_timestamptz(epoch_us({time}) // {step} * {step})"


def utc_date(time: str) -> str:
    """The UTC date of an instant."""
    return f"make_timestamp(epoch_us({time}))::DATE"


def explode_windows(events: str) -> str:
    """Each event once for each of its four sliding windows."""
    return f"""(
        SELECT *, window_start + INTERVAL 120 SECOND AS window_end
        FROM (
            SELECT *,
                {floor_timestamp("event_time", 30)} - to_seconds(unnest([0, 30, 60, 90])) AS window_start
            FROM {events}))"""


def serve_aggregates(is_first: str = "is_first_serve") -> str:
    """The five serve measures of a group of events."""
    first = f"count(*) FILTER ({is_first})"
    return f"""
        {MEAN_SPEED} AS avg_serve_speed, {ACES} AS ace_count, count(*) AS total_serves,
        {first} AS first_serves,
        ((2000 * {first} + count(*)) // (2 * count(*)))::DOUBLE / 10 AS first_serve_pct"""


def decoded(feed: Feed) -> str:
    """A feed's messages with their typed fields, ``is_broken`` and ``is_corrupt``."""
    values, mistyped = [], []
    for field in feed.fields:
        text = f"(body ->> '$.{field.name}')"
        kind = f"json_type(body, '$.{field.name}')"
        fits, sql_type = {
            "string": ("true", "VARCHAR"),
            "timestamp": (
                rf"regexp_matches({text}, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d')",
                "TIMESTAMPTZ",
            ),
            "double": (f"{kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT')", "DOUBLE"),
            "int": (f"{kind} IN ('BIGINT', 'UBIGINT')", "INTEGER"),
            "boolean": (f"{kind} = 'BOOLEAN'", "BOOLEAN"),
        }[field.sql_type]
        values.append(
            f"CASE WHEN {fits} THEN TRY_CAST({text} AS {sql_type}) END AS {field.column}"
        )
        mistyped.append(f"({text} IS NOT NULL AND {field.column} IS NULL)")
    return f"""(
        SELECT * EXCLUDE (body), {", ".join(values)},
            body IS NULL AS is_broken, is_broken OR {" OR ".join(mistyped)} AS is_corrupt
        FROM (
            SELECT *,
                CASE WHEN json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT'
                THEN msg_value END AS body
            FROM {feed.recording.name}))"""


TENNIS_MESSAGES = decoded(TENNIS_FEED)
LAP_MESSAGES = decoded(LAP_FEED)

WINDOWABLE_MESSAGES = f"""(
    SELECT * FROM {TENNIS_MESSAGES}
    WHERE event_time IS NOT NULL AND player IS NOT NULL AND match_id IS NOT NULL)"""
