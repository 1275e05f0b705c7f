"""Factories for small test rows and tables. All names and values are synthetic."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rallyline.schemas import TENNIS_FEED, Feed, TableSpec
from rallyline.sources.tables import table_path

START = datetime(2025, 6, 30, 0, 0, tzinfo=UTC)
DAY = 86_400

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "array<float>": pa.list_(pa.float32()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def event_id(number: int) -> str:
    """Return a deterministic UUID string that sorts in ``number`` order."""
    return str(uuid.UUID(int=(0xABC << 116) + number))


def make_event(number: int, seconds: float = 0, **overrides) -> dict:
    """Build a tennis event row, defaulting to an in-play first serve."""
    return {
        "event_id": event_id(number),
        "event_time": at(seconds),
        "match_id": "m1",
        "tournament": "Harbour Open",
        "player": "Ada",
        "opponent": "Bo",
        "event_type": "serve",
        "outcome": "in_play",
        "is_first_serve": True,
        "speed_kmh": 180.0,
        "court_position": "deuce",
        "set_num": 1,
        "game_num": 1,
        "ace_count": 0,
    } | overrides


def fast_ace(number: int, seconds: float = 0, **overrides) -> dict:
    return make_event(
        number,
        seconds,
        **{"outcome": "ace", "speed_kmh": 215.5, "ace_count": 1} | overrides,
    )


def lap(number: int, seconds: float = 0, **overrides) -> dict:
    return {
        "event_id": event_id(number),
        "event_time": at(seconds),
        "race_id": "r1",
        "circuit": "Quay Loop",
        "driver": "Cy",
        "lap": 1,
        "lap_time_seconds": 90.0,
        "speed_kmh": 240.0,
        "tyre_temp_celsius": 85.0,
        "battery_pct": 70.0,
        "gap_to_leader_sec": 1.5,
        "drs_active": False,
    } | overrides


def make_revision(seconds: float, batch_id: int = 0, **overrides) -> dict:
    return {
        "window_start": at(seconds),
        "window_end": at(seconds + 120),
        "player": "Ada",
        "match_id": "m1",
        "avg_serve_speed": 200.0,
        "ace_count": 1,
        "total_serves": 2,
        "first_serves": 1,
        "first_serve_pct": 50.0,
        "batch_id": batch_id,
    } | overrides


def to_wire_fields(row: dict, feed: Feed = TENNIS_FEED) -> dict:
    """Convert a stored row to the JSON object a producer would send."""
    fields = {field.name: row.get(field.column) for field in feed.fields}
    return fields | {"timestamp": row["event_time"].isoformat()}


def message(
    offset: int, value: dict | str | None, arrival: float | None = None
) -> dict:
    """Build a broker record from a tennis event or a raw payload."""
    return {
        "msg_partition": 0,
        "msg_offset": offset,
        "broker_time": at(offset if arrival is None else arrival),
        "msg_value": (
            json.dumps(to_wire_fields(value)) if isinstance(value, dict) else value
        ),
    }


def make_arrow_table(columns: dict[str, str], rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec.columns, rows))


def write_table(data_dir: Path, spec: TableSpec, rows: Sequence[dict]) -> None:
    pq.write_table(make_arrow_table(spec.columns, rows), table_path(data_dir, spec))


def read_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(table_path(data_dir, spec)).to_pylist()


def write_stream_batches(
    source_dir: Path, spec: TableSpec, *batches: Sequence[dict]
) -> str:
    """Add one Parquet file per batch, with increasing mtimes so a stream reads them in order."""
    source_dir.mkdir(exist_ok=True)
    for index, rows in enumerate(batches, start=len(os.listdir(source_dir))):
        temp_path = source_dir / f".part-{index}"
        pq.write_table(make_arrow_table(spec.columns, rows), temp_path)
        os.utime(temp_path, (at(index).timestamp(),) * 2)
        temp_path.rename(source_dir / f"part-{index}.parquet")
    return str(source_dir)
