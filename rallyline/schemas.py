"""Schema definitions for all tables and the JSON feeds that populate them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage settings.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Spark SQL type by column name, in table order.
        required: Columns that must not be null.
        time_column: Timestamp column whose UTC date partitions the table.
        lookup_columns: Columns that readers filter on, most important first.
        max_age: Retention period; ``None`` retains rows indefinitely.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    time_column: str | None = None
    lookup_columns: tuple[str, ...] = ()
    max_age: timedelta | None = None


def to_ddl(columns: dict[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


TENNIS_EVENTS = TableSpec(
    "tennis_events",
    {
        "event_id": "string",
        "event_time": "timestamp",
        "match_id": "string",
        "tournament": "string",
        "player": "string",
        "opponent": "string",
        "event_type": "string",
        "outcome": "string",
        "is_first_serve": "boolean",
        "speed_kmh": "double",
        "court_position": "string",
        "set_num": "smallint",
        "game_num": "smallint",
        "point_score": "string",
        "ace_count": "int",
    },
    required=(
        "event_id",
        "event_time",
        "match_id",
        "tournament",
        "player",
        "opponent",
        "event_type",
    ),
    time_column="event_time",
    lookup_columns=("player", "match_id"),
    max_age=timedelta(days=90),
)

F1_TELEMETRY = TableSpec(
    "f1_telemetry",
    {
        "event_id": "string",
        "event_time": "timestamp",
        "race_id": "string",
        "circuit": "string",
        "driver": "string",
        "lap": "int",
        "lap_time_seconds": "double",
        "speed_kmh": "double",
        "tyre_temp_celsius": "double",
        "battery_pct": "double",
        "gap_to_leader_sec": "double",
        "drs_active": "boolean",
    },
    required=("event_id", "event_time", "race_id", "circuit", "driver", "lap"),
    time_column="event_time",
    lookup_columns=("driver", "race_id"),
    max_age=timedelta(days=90),
)

PROCESSED_STATS = TableSpec(
    "processed_stats",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "player": "string",
        "match_id": "string",
        "avg_serve_speed": "double",
        "ace_count": "int",
        "total_serves": "int",
        "first_serves": "int",
        "first_serve_pct": "double",
        "momentum_score": "double",
        "batch_id": "bigint",
    },
    required=("window_start", "window_end", "player", "match_id", "batch_id"),
    time_column="window_start",
    lookup_columns=("player", "match_id"),
    max_age=timedelta(days=30),
)

AI_COMMENTARY = TableSpec(
    "ai_commentary",
    {
        "event_id": "string",
        "created_at": "timestamp",
        "commentary_text": "string",
        "latency_ms": "int",
        "model_name": "string",
        "rag_docs_used": "smallint",
    },
    required=("event_id", "created_at", "commentary_text"),
    time_column="created_at",
)

SYSTEM_HEALTH = TableSpec(
    "system_health",
    {
        "component": "string",
        "beat_time": "timestamp",
        "status": "string",
        "message_count": "bigint",
        "notes": "string",
    },
    required=("component", "beat_time", "status"),
    time_column="beat_time",
    lookup_columns=("component",),
    max_age=timedelta(days=7),
)

HISTORY_TABLES = (
    TENNIS_EVENTS,
    F1_TELEMETRY,
    PROCESSED_STATS,
    AI_COMMENTARY,
    SYSTEM_HEALTH,
)

API_REQUESTS = TableSpec(
    "api_requests",
    {
        "request_id": "bigint",
        "started_at": "timestamp",
        "component": "string",
        "http_method": "string",
        "endpoint": "string",
        "status_code": "int",
        "latency_seconds": "double",
        "viewer_id": "bigint",
        "closed_at": "timestamp",
    },
)

KNOWLEDGE_DOCS = TableSpec(
    "knowledge_docs",
    {"doc_id": "bigint", "doc_text": "string", "embedding": "array<float>"},
)

KNOWLEDGE_ARTICLES = TableSpec(
    "knowledge_articles",
    {"doc_id": "bigint", "revised_at": "timestamp", "doc_text": "string"},
)

RETRIEVAL_REQUESTS = TableSpec(
    "retrieval_requests",
    {"query_id": "bigint", "event_id": "string", "embedding": "array<float>"},
)

# Broker record schema, shared by all topics.
MESSAGE_COLUMNS = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "broker_time": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}
ARRIVAL_ORDER = ("broker_time", "msg_partition", "msg_offset")

TENNIS_MESSAGES = TableSpec("tennis_messages", MESSAGE_COLUMNS)
LAP_MESSAGES = TableSpec("lap_messages", MESSAGE_COLUMNS)
HEALTH_MESSAGES = TableSpec("health_messages", MESSAGE_COLUMNS)

# Serve metrics for any grouping, followed by the schema of those metrics per sliding window.
SERVE_MEASURE_COLUMNS = {
    "avg_serve_speed": "double",
    "ace_count": "bigint",
    "total_serves": "bigint",
    "first_serves": "bigint",
    "first_serve_pct": "double",
}
WINDOW_STATS_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "player": "string",
    "match_id": "string",
    **SERVE_MEASURE_COLUMNS,
}
REVISION_COLUMNS = {**WINDOW_STATS_COLUMNS, "batch_id": "bigint"}
WINDOW_KEY = ("window_start", "player", "match_id")


@dataclass(frozen=True)
class WireField:
    """A JSON message field: its name in the payload, its decoded type and its target column."""

    name: str
    sql_type: str
    stored_as: str | None = None

    @property
    def column(self) -> str:
        return self.stored_as or self.name


@dataclass(frozen=True)
class Feed:
    """A topic of flat JSON objects, with its raw message table and its event archive table.

    The ``identity`` columns form the deduplication key. The first of them is the message key.
    """

    topic: str
    recording: TableSpec
    table: TableSpec
    fields: tuple[WireField, ...]
    identity: tuple[str, ...] = ("event_id",)

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


TENNIS_FEED = Feed(
    "tennis-events",
    TENNIS_MESSAGES,
    TENNIS_EVENTS,
    (
        WireField("event_id", "string"),
        WireField("timestamp", "timestamp", stored_as="event_time"),
        WireField("match_id", "string"),
        WireField("tournament", "string"),
        WireField("player", "string"),
        WireField("opponent", "string"),
        WireField("event_type", "string"),
        WireField("outcome", "string"),
        # Read as a string because producers send both true and "true".
        WireField("is_first_serve", "string"),
        WireField("speed_kmh", "double"),
        WireField("court_position", "string"),
        WireField("set", "int", stored_as="set_num"),
        WireField("game", "int", stored_as="game_num"),
        WireField("ace_count", "int"),
    ),
)

LAP_FEED = Feed(
    "f1-telemetry",
    LAP_MESSAGES,
    F1_TELEMETRY,
    (
        WireField("event_id", "string"),
        WireField("timestamp", "timestamp", stored_as="event_time"),
        WireField("race_id", "string"),
        WireField("circuit", "string"),
        WireField("driver", "string"),
        WireField("lap", "int"),
        WireField("lap_time_seconds", "double"),
        WireField("speed_kmh", "double"),
        WireField("tyre_temp_celsius", "double"),
        WireField("battery_pct", "double"),
        WireField("gap_to_leader_seconds", "double", stored_as="gap_to_leader_sec"),
        WireField("drs_active", "boolean"),
    ),
)

HEALTH_FEED = Feed(
    "system-health",
    HEALTH_MESSAGES,
    SYSTEM_HEALTH,
    (
        WireField("time", "timestamp", stored_as="beat_time"),
        WireField("component", "string"),
        WireField("status", "string"),
        WireField("message_count", "bigint"),
        WireField("notes", "string"),
    ),
    identity=tuple(SYSTEM_HEALTH.columns),
)

FEEDS = {"tennis": TENNIS_FEED, "laps": LAP_FEED, "heartbeats": HEALTH_FEED}

SIGNIFICANT_EVENTS_TOPIC = "ai-events"
