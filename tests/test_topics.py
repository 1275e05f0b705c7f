"""Tests for topics and JDBC tables. No broker or database is needed; all addresses are fake."""

import json
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rallyline.jobs import publishing
from rallyline.plans import AS_OF, feeds
from rallyline.plans.inputs import open_recorded_topic
from rallyline.schemas import (
    MESSAGE_COLUMNS,
    PROCESSED_STATS,
    TENNIS_EVENTS,
    TENNIS_FEED,
)
from rallyline.sources import topics
from rallyline.sources.jdbc import JdbcTable
from tests import odd_data
from tests.compare import assert_same_rows, records, values
from tests.samples import at, make_event, make_dataframe


def test_kafka_options():
    topic = topics.open_topic(
        "kafka://a.example:1,b.example:2", "tennis-events", per_batch=500
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "a.example:1,b.example:2",
        "subscribe": "tennis-events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert topics.open_topic(
        "kafka://a.example:1/other", "tennis-events"
    ).write_options() == {
        "kafka.bootstrap.servers": "a.example:1",
        "topic": "other",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.linger.ms": "10",
        "kafka.compression.type": "gzip",
    }


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = spark.createDataFrame(
        [("k", "Zoé", 7)], "msg_key string, msg_value string, seq int"
    )
    sent_df = topics.to_kafka_records(messages_df)
    assert records(sent_df) == [
        {
            "key": b"k",
            "value": "Zoé".encode(),
            "headers": [{"key": "seq", "value": b"7"}],
        }
    ]
    received_df = topics.from_kafka_records(
        sent_df.selectExpr("*", "1 AS partition", "2L AS offset", "now() AS timestamp")
    )
    assert dict(received_df.dtypes) == MESSAGE_COLUMNS
    assert values(received_df.drop("broker_time")) == [(1, 2, "k", "Zoé")]


def test_jdbc_table_partitions_reads_by_time_and_hides_credentials():
    # Dummy password used only in this test.
    table = JdbcTable(
        "jdbc:postgresql://db.example/x", PROCESSED_STATS, 4, {"password": "made-up"}
    )
    options = table.read_options(at(0), at(60))
    assert options["dbtable"] == "processed_stats"
    assert (options["partitionColumn"], options["numPartitions"]) == (
        "window_start",
        "4",
    )
    assert options["upperBound"] == "2025-06-30T00:01:00+00:00"
    assert table.write_options()["password"] == "made-up"
    assert "made-up" not in repr(table)


def test_file_topic_assigns_unique_partition_offsets(spark, tmp_path):
    topic = topics.open_topic(str(tmp_path / "topic"), "tennis-events")
    for _ in range(2):
        publishing.publish(
            make_dataframe(spark, TENNIS_EVENTS, [make_event(1)] * 20),
            TENNIS_FEED,
            topic,
        )
    assert len(set(values(topic.read(spark), "msg_partition", "msg_offset"))) == 40


def test_missing_recorded_topic_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        feeds.feed_quality_report(spark, str(tmp_path))


def test_batched_copy_preserves_records_and_orders_files_by_broker_time(
    spark, odd_dir, tmp_path
):
    source_topic = open_recorded_topic(odd_dir, TENNIS_FEED)
    *_, copied_topic = topics.copy_topic_in_batches(
        spark, source_topic, str(tmp_path / "copy"), batches=4
    )
    assert values(copied_topic.read(spark)) == values(source_topic.read(spark))
    files = sorted(
        Path(copied_topic.path).glob("*.parquet"), key=lambda file: file.stat().st_mtime
    )
    broker_times_per_file = [
        pq.read_table(file)["broker_time"].to_pylist() for file in files
    ]
    assert len(broker_times_per_file) == 4 * copied_topic.files_per_batch
    assert all(
        max(earlier) < min(later) for earlier, later in pairwise(broker_times_per_file)
    )


def test_replay_assigns_sequence_numbers_and_elapsed_time_per_match(spark, odd_dir):
    retained_events = [
        row
        for row in odd_data.EVENTS
        if AS_OF - TENNIS_EVENTS.max_age <= row["event_time"] < AS_OF
    ]
    retained_events.sort(key=itemgetter("match_id", "event_time", "event_id"))
    expected = []
    for match_id, match_events in groupby(retained_events, itemgetter("match_id")):
        match_events = list(match_events)
        for seq, row in enumerate(match_events, start=1):
            elapsed_us = (
                row["event_time"] - match_events[0]["event_time"]
            ) // AS_OF.resolution
            expected.append(
                (row["event_id"], match_id, row["event_time"], seq, elapsed_us)
            )
    actual = values(feeds.replay_matches(spark, odd_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(json.loads(row[-1])["event_id"] == row[0] for row in actual)
