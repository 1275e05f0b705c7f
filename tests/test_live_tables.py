"""Tests for serving and relaying the output of the streaming jobs."""

import json
from datetime import datetime

import pytest

from rallyline import schemas
from rallyline.operators.notifications import CHANNELS
from rallyline.plans import live, live_sql, shared_sql
from rallyline.sources.tables import read_table, stream_in_batches
from rallyline.sources.topics import FolderTopic
from rallyline.streaming.drill import drain_with_restart
from rallyline.streaming.relay import StoredResultsRelay, union_stored_results
from tests.compare import assert_matches_sql, connect_duckdb, records, values


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_panels_show_latest_revisions_and_commentary(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    panels = live.serve_live_tables(spark, data_dir)
    statistics = panels.filter("panel <> 'commentary'").select(panels.columns[:5])
    assert_matches_sql(statistics, data_dir, live_sql.STATISTICS_PANELS)

    sql = f"""SELECT lower(event_id) FROM {shared_sql.TENNIS_MESSAGES}
        WHERE {shared_sql.IS_SIGNIFICANT} AND {shared_sql.HAS_UUID}"""
    significant_ids = [
        event_id for (event_id,) in connect_duckdb(data_dir).sql(sql).fetchall()
    ]
    feed = values(panels.filter("panel = 'commentary'"), *panels.columns[5:])
    ranks, event_ids, times, texts = map(list, zip(*feed, strict=True))
    assert ranks == list(range(1, min(len(significant_ids), 10) + 1))
    assert (
        set(event_ids) <= set(significant_ids)
        and times == sorted(times, reverse=True)
        and all(texts)
    )


def test_subscribers_receive_one_message_per_batch_and_commentary_line(
    spark, small_dir
):
    received = live.relay_notifications(spark, small_dir)
    assert_matches_sql(received.drop("msg_value"), small_dir, live_sql.RELAYED_MESSAGES)


def test_relay_delivers_exactly_once_across_restart(spark, odd_dir, tmp_path):
    revisions, lines = (
        stream_in_batches(
            read_table(spark, odd_dir, spec), f"{tmp_path}/{spec.name}", 3
        )
        for spec in (schemas.PROCESSED_STATS, schemas.AI_COMMENTARY)
    )
    topics = {name: FolderTopic(name, f"{tmp_path}/{name}") for name in CHANNELS}
    job = StoredResultsRelay(
        spark, topics, read_table(spark, odd_dir, schemas.TENNIS_EVENTS)
    )
    assert drain_with_restart(
        job, union_stored_results(revisions, lines), f"{tmp_path}/checkpoint"
    )
    assert_matches_sql(job.read().drop("msg_value"), odd_dir, live_sql.RELAYED_MESSAGES)
    for row in records(job.read()):
        payload = json.loads(row["msg_value"])
        if row["topic"] == "stats_updated":
            assert payload == 1
        else:
            assert list(payload) == ["type", "text", "player", "timestamp"]
            assert datetime.fromisoformat(payload["timestamp"]) == row["created_at"]
