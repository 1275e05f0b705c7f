"""Tests for all named queries against their reference SQL and on edge-case and empty tables."""

import pytest

from rallyline.plans.catalog import named_queries
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES = named_queries()
SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# A live update is emitted even without data, and an empty file still triggers one micro-batch.
ONE_ROW_WHEN_EMPTY = {"live_update", "live_update_payload", "stream_batch_progress"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        name in ONE_ROW_WHEN_EMPTY
    )
