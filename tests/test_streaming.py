"""Multi-batch streaming job tests: out-of-order data, late data, restarts and batch replays."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from rallyline import schemas
from rallyline.operators.commentary import Commentator
from rallyline.operators.dashboard import consumer_totals
from rallyline.plans import feeds_sql, live, live_sql, shared_sql
from rallyline.schemas import LAP_FEED, LAP_MESSAGES, TENNIS_FEED, TENNIS_MESSAGES
from rallyline.session import (
    default_settings,
    get_state_store_settings,
    get_parallelism,
)
from rallyline.sources.tables import read_table, stream_parquet
from rallyline.sources.topics import FolderTopic
from rallyline.streaming.archive import ArchiveJob
from rallyline.streaming.commentary import (
    CommentaryDelayJob,
    CommentaryJob,
    start_routing,
)
from rallyline.streaming.counters import AceCountJob
from rallyline.streaming.drill import drain_with_restart, halt_before_commit
from rallyline.streaming.fan_out import FanOut, LiveDashboard
from rallyline.streaming.monitoring import HealthAlertsJob, RequestCountsJob
from rallyline.streaming.progress import ProgressLog
from rallyline.streaming.sessions import FeedSessionsJob
from tests import odd_data
from tests.compare import assert_matches_sql, connect_duckdb, values
from tests.samples import (
    DAY,
    at,
    write_stream_batches,
    make_event,
    event_id,
    fast_ace,
    make_dataframe,
    message,
    read_rows,
)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends batches to a table directory and streams one per trigger."""

    def append_batches(spec, *batches):
        source_dir = write_stream_batches(tmp_path / spec.name, spec, *batches)
        return stream_parquet(spark, source_dir, spec.columns, files_per_batch=1)

    return append_batches


@pytest.fixture
def commentator(spark):
    class NondeterministicNarrator:
        name = "unrepeatable"

        def complete(self, system_prompt, user_prompt, *, temperature, max_tokens):
            return f"Made-up line {random.SystemRandom().random()}."

    documents_df = make_dataframe(
        spark, schemas.KNOWLEDGE_DOCS, [{"doc_id": 1, "doc_text": "Ada serves."}]
    )
    return Commentator(documents_df, narrator=NondeterministicNarrator())


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def shuffled(rows):
    return random.Random(1).sample(rows, len(rows))


@pytest.mark.parametrize(
    ("source", "archive_sql", "rejects_sql"),
    [
        (
            TENNIS_FEED,
            feeds_sql.ARCHIVE_TENNIS_EVENTS,
            feeds_sql.TENNIS_MESSAGE_REJECTS,
        ),
        (LAP_FEED, feeds_sql.INGEST_LAP_TELEMETRY, feeds_sql.LAP_MESSAGE_REJECTS),
    ],
    ids=["tennis", "laps"],
)
def test_archive_is_idempotent_across_restart_and_rerun(
    spark, odd_dir, feed, target, checkpoint, source, archive_sql, rejects_sql
):
    job = ArchiveJob(spark, target, source)
    stream = feed(
        source.recording, *split_into_thirds(read_rows(odd_dir, source.recording))
    )
    for _ in range(2):
        job.seed(read_table(spark, odd_dir, source.table))
        drain_with_restart(job, stream, checkpoint)
    assert_matches_sql(job.read(), odd_dir, archive_sql)
    assert_matches_sql(job.quarantine.read(), odd_dir, rejects_sql)


def test_deduplicates_by_event_id_regardless_of_lateness_or_date(
    spark, feed, target, checkpoint
):
    later_events = [
        fast_ace(1, speed_kmh=1.0),
        fast_ace(1, 400 * DAY),
        fast_ace(2, 9 * DAY),
    ]
    batches = [[message(0, fast_ace(1))], *([message(1, row)] for row in later_events)]
    archive_job = ArchiveJob(spark, target, TENNIS_FEED)
    ace_count_job = AceCountJob(spark, target)
    FanOut(feed(TENNIS_MESSAGES, *batches), checkpoint, archive_job, ace_count_job).run(
        interval=None
    )
    archived_rows = values(archive_job.read(), "event_time", "speed_kmh")
    assert archived_rows == [(at(0), 215.5), (at(9 * DAY), 215.5)]
    assert values(ace_count_job.read(), "event_id", "running_aces") == [
        (event_id(1), 1),
        (event_id(2), 2),
    ]


def test_batch_does_not_read_archive_or_unaffected_partitions(
    spark, feed, target, checkpoint, tmp_path
):
    jobs = ArchiveJob(spark, target, TENNIS_FEED), AceCountJob(spark, target)
    stream = feed(TENNIS_MESSAGES, [message(n, fast_ace(n, n * DAY)) for n in (0, 2)])
    FanOut(stream, checkpoint, *jobs).run(interval=None)
    jobs[0].seed(make_dataframe(spark, schemas.TENNIS_EVENTS, [make_event(7, DAY)]))
    first_day_files = [*tmp_path.glob("target/*/day=2025-06-30/*.parquet")]
    first_day_files += tmp_path.glob(
        f"target/*/rows/day={at(0).timestamp() // DAY:.0f}/*/*.parquet"
    )
    assert len(first_day_files) == 2
    original_contents = [file.read_bytes() for file in first_day_files]
    for file in first_day_files:
        file.write_text("damaged on purpose")

    stream = feed(
        TENNIS_MESSAGES, [message(n, fast_ace(n, DAY + n)) for n in (0, 1, 7)]
    )
    FanOut(stream, checkpoint, *jobs).run(interval=None)
    for file, content in zip(first_day_files, original_contents, strict=True):
        file.write_bytes(content)
    assert values(jobs[0].read(), "outcome") == [("ace",)] * 3 + [("in_play",)]
    assert [n for _, n in values(jobs[1].read(), "event_time", "running_aces")] == [
        1,
        2,
        3,
        4,
    ]


def test_initially_small_topic_scales_to_full_parallelism(spark, tmp_path, checkpoint):
    path = write_stream_batches(
        tmp_path / "topic", TENNIS_MESSAGES, [message(0, "small")]
    )
    stream = FolderTopic("tennis-events", path).stream(spark)
    rows_per_partition = Counter()
    write_stream_batches(
        tmp_path / "topic", TENNIS_MESSAGES, [message(n, "large") for n in range(1000)]
    )
    writer = stream.select(spark_partition_id()).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _batch_id: rows_per_partition.update(values(batch_df))
    )
    writer.start(checkpointLocation=checkpoint).awaitTermination()
    assert len(rows_per_partition) == get_parallelism(spark)


def test_input_rows_are_counted_once_when_source_is_read_twice(
    spark, feed, target, checkpoint
):
    progress = ProgressLog(spark, f"{target}/progress")
    stream = feed(schemas.API_REQUESTS, odd_data.REQUESTS)
    progress.follow(RequestCountsJob(spark, target), stream, checkpoint, interval=None)
    assert values(progress.read(), "input_rows") == [(len(odd_data.REQUESTS),)]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_watermarked_counts_are_bounded_by_on_time_and_total_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    arrivals_sql = f"""(SELECT *, max(event_time) OVER (ORDER BY broker_time) AS newest
        FROM {shared_sql.WINDOWABLE_MESSAGES})"""
    bounds = connect_duckdb(data_dir).sql(f"""SELECT window_start, player, match_id,
            [count(*) FILTER (is_safe), count(*) FILTER (is_safe AND outcome = 'ace')],
            [count(*), {shared_sql.ACES}]
        FROM (
            SELECT *, window_end + INTERVAL 30 SECOND > newest AS is_safe
            FROM {shared_sql.explode_windows(arrivals_sql)})
        GROUP BY ALL""")
    counts_by_key = {
        row[:3]: row[3:] for row in values(live.stream_late_data(spark, data_dir))
    }
    expected_dropped = 0
    for *key, on_time_counts, total_counts in bounds.fetchall():
        counts = counts_by_key.pop(tuple(key), (0, 0))
        assert all(
            low <= n <= high
            for low, n, high in zip(on_time_counts, counts, total_counts, strict=True)
        )
        expected_dropped += total_counts[0] - counts[0]
    assert not counts_by_key
    report_df = live.late_contribution_report(spark, data_dir)
    assert (
        sum(dropped for (dropped,) in values(report_df, "dropped"))
        == expected_dropped
        > 0
    )


def test_late_ace_updates_running_count_of_subsequent_events(
    spark, feed, target, checkpoint
):
    batches = (
        [fast_ace(1, 0), make_event(2, 20), make_event(3, 30)],
        [fast_ace(4, 10), make_event(1, 0)],
        [make_event(5, 30 * DAY)],
        [fast_ace(6, -5)],
    )
    stream = feed(
        TENNIS_MESSAGES, *([message(0, row) for row in batch] for batch in batches)
    )
    job = AceCountJob(spark, target)
    job.drain(stream, checkpoint)
    sorted_rows = values(job.read(), "event_time", "running_aces")
    assert [aces for _, aces in sorted_rows] == [1, 2, 3, 3, 3, 3]


def test_late_event_merges_two_sessions(spark, feed, target, checkpoint):
    job = FeedSessionsJob(spark, target)
    job.drain(
        feed(TENNIS_MESSAGES, [message(t, make_event(t, t)) for t in (0, 1200, 1801)]),
        checkpoint,
    )
    assert job.read().count() == 3
    job.drain(feed(TENNIS_MESSAGES, [message(2000, fast_ace(9, 600))]), checkpoint)
    assert values(job.read()) == [
        ("m1", at(0), at(1200), 3, 1),
        ("m1", at(1801), at(1801), 1, 0),
    ]


def test_late_heartbeat_retracts_superseded_alert(spark, feed, target, checkpoint):
    def make_heartbeats(*readings):
        return [
            {"component": "api", "beat_time": at(t), "status": status}
            for t, status in readings
        ]

    batches = (
        make_heartbeats((0, "healthy"), (20, "down")),
        make_heartbeats((30, "down")),
        make_heartbeats((10, "unknown")),
    )
    job = HealthAlertsJob(spark, target)
    job.drain(feed(schemas.SYSTEM_HEALTH, *batches), checkpoint)
    assert values(job.outbox.read(), "beat_time", "withdrawn") == [
        (at(10), False),
        (at(20), False),
        (at(20), True),
    ]
    assert values(job.read()) == [("api", at(10), "unknown", "red", "green")]


def test_commentary_joins_events_in_either_arrival_order(
    spark, feed, target, checkpoint
):
    def make_line(event_number, seconds):
        return {
            "event_id": event_id(event_number),
            "created_at": at(seconds),
            "commentary_text": "Ace.",
        }

    event_stream = feed(
        schemas.TENNIS_EVENTS,
        [make_event(1, 0)],
        [make_event(1, 0), make_event(2, 10)],
        [make_event(3, DAY)],
    )
    commentary_stream = feed(
        schemas.AI_COMMENTARY,
        [make_line(2, 40)],
        [make_line(1, 3.5)],
        [make_line(2, 40), make_line(4, DAY)],
    )
    job = CommentaryDelayJob(spark, target, commentary_stream)
    assert drain_with_restart(job, event_stream, checkpoint)
    assert values(job.read(), "delay_us", "within_target") == [
        (3_500_000, True),
        (30_000_000, False),
    ]

    feed(schemas.AI_COMMENTARY, [make_line(4, DAY)])
    query = job.drain(feed(schemas.TENNIS_EVENTS, [make_event(3, DAY)]), checkpoint)
    assert (
        max(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 2
    )


def test_commentary_join_drops_no_matches_on_out_of_order_backlog(
    spark, odd_dir, feed, target, checkpoint
):
    event_stream, commentary_stream = (
        feed(spec, *split_into_thirds(shuffled(read_rows(odd_dir, spec))))
        for spec in (schemas.TENNIS_EVENTS, schemas.AI_COMMENTARY)
    )
    job = CommentaryDelayJob(spark, target, commentary_stream)
    assert drain_with_restart(job, event_stream, checkpoint)
    assert_matches_sql(job.read(), odd_dir, live_sql.STREAM_COMMENTARY_DELAY)


def test_restart_does_not_duplicate_or_change_commentary(
    spark, feed, target, checkpoint, commentator
):
    batches = [
        [fast_ace(1), make_event(2)],
        [fast_ace(1), fast_ace(3, event_id="nope")],
        [fast_ace(4, player=None)],
    ]
    stream = feed(
        TENNIS_MESSAGES,
        *([message(n, row) for row in rows] for n, rows in enumerate(batches)),
    )
    job = CommentaryJob(spark, target, commentator)
    assert drain_with_restart(job, stream, checkpoint)
    assert values(job.read(), "msg_offset", "player") == [
        (0, "Ada"),
        (1, "Ada"),
        (2, None),
    ]
    outbox_texts = sorted(
        (json.loads(payload)["text"],) for *_, payload in values(job.outbox.read())
    )
    assert outbox_texts == values(job.read(), "commentary_text")
    assert outbox_texts == values(job.table.read(), "commentary_text")


def test_routing_resumes_from_checkpoint(spark, odd_dir, feed, target, checkpoint):
    topic = FolderTopic("ai-events", target)
    for batch in split_into_thirds(odd_data.TENNIS_MESSAGES):
        stream = feed(TENNIS_MESSAGES, batch)
        start_routing(stream, topic, checkpoint, interval=None).awaitTermination()
    routed_df = topic.read(spark).select(
        "msg_partition", "msg_offset", "topic", "msg_key", "msg_value"
    )
    assert_matches_sql(routed_df, odd_dir, feeds_sql.ROUTE_SIGNIFICANT_EVENTS)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_live_commentary_emits_one_line_per_significant_message(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    commentary_df = live.live_commentary_job(spark, data_dir)
    sql = f"""SELECT msg_partition, msg_offset, lower(event_id) AS event_id, player,
            {shared_sql.QUERY_TEXT} AS query_text, 3 AS rag_docs_used
        FROM {shared_sql.TENNIS_MESSAGES}
        WHERE {shared_sql.IS_SIGNIFICANT} AND {shared_sql.HAS_UUID}"""
    assert_matches_sql(commentary_df.select(commentary_df.columns[:6]), data_dir, sql)
    assert all(
        text == text.strip() != ""
        for (text,) in values(commentary_df, "commentary_text")
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_match_board_has_latest_window_and_commentary_per_match(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    board_df = live.live_match_board(spark, data_dir)
    assert_matches_sql(board_df.drop("latest_text"), data_dir, live_sql.BOARD_FIGURES)
    assert all(
        bool(line_count) == bool(text)
        for line_count, text in values(board_df, "commentary_lines", "latest_text")
    )


def test_both_consumers_match_batch_result_on_out_of_order_backlog(
    spark, odd_dir, feed, target, checkpoint, commentator
):
    pipeline = LiveDashboard(spark, target, commentator)
    stream = feed(
        TENNIS_MESSAGES, *split_into_thirds(shuffled(odd_data.TENNIS_MESSAGES))
    )
    assert halt_before_commit(pipeline.stats, stream, checkpoint)
    assert halt_before_commit(pipeline.commentary, stream, checkpoint, after_batch=0)
    pipeline.run(stream, checkpoint, interval=None)
    assert_matches_sql(
        pipeline.board().drop("latest_text"), odd_dir, live_sql.BOARD_FIGURES
    )
    totals_df = consumer_totals(
        pipeline.stats.revisions.read(), pipeline.commentary.read()
    )
    assert_matches_sql(totals_df, odd_dir, live_sql.STATS_AND_COMMENTARY_FAN_OUT)


def test_batch_progress_accounts_for_every_message(spark, odd_dir):
    batches = values(
        live.stream_batch_progress(spark, odd_dir),
        "batch_id",
        "input_rows",
        "consumer_lag",
    )
    backlog = len(odd_data.TENNIS_MESSAGES)
    for _, input_rows, lag in batches:
        backlog -= input_rows
        assert lag == backlog
    assert backlog == 0
    assert sum(input_rows > 0 for _, input_rows, _ in batches) == 3


def test_kafka_lag_is_summed_over_partitions(spark, target):
    # Synthetic data in the format of the Kafka source's progress report.
    source = {
        "description": "KafkaV2[Subscribe[tennis-events]]",
        "numInputRows": 30_000,
        "endOffset": {"tennis-events": {"0": 10, "1": 20}},
        "latestOffset": {"tennis-events": {"0": 15, "1": 22}},
    }
    report = {
        "batchId": 4,
        "timestamp": "2025-06-30T00:00:00.000Z",
        "durationMs": {"addBatch": 2400, "triggerExecution": 2500},
        "sources": [source],
        "stateOperators": [],
    }
    progress = ProgressLog(spark, target)
    for _ in range(2):
        progress.record(report)
    actual = values(
        progress.report(), "consumer_lag", "within_interval", "at_target_rate"
    )
    assert actual == [(7, False, True)]
