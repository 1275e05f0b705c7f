"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import importlib
import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "FLOAT[]": "array<float>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, if defined."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run in DuckDB on ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(values(df), expected.fetchall())


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list[tuple]:
    def get_value_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (2, round(value, 6))
        return (2, value)

    return [get_value_key(value) for value in row]
