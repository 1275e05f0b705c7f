"""Run a streaming job, resuming from its checkpoint."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rallyline import schemas
from rallyline.cli import options
from rallyline.operators.feed_audit import BATCH_INTERVAL
from rallyline.operators.notifications import CHANNELS
from rallyline.schemas import HEALTH_FEED, LAP_FEED, TENNIS_FEED, Feed, TableSpec
from rallyline.sources.jdbc import JdbcTable
from rallyline.sources.tables import read_table, stream_parquet, stream_table
from rallyline.sources.topics import Topic, open_topic
from rallyline.streaming.archive import ArchiveJob
from rallyline.streaming.commentary import (
    CommentaryDelayJob,
    CommentaryJob,
    start_routing,
)
from rallyline.streaming.counters import AceCountJob, LapNumberJob
from rallyline.streaming.fan_out import FanOut, LiveDashboard
from rallyline.streaming.job import StreamJob
from rallyline.streaming.monitoring import (
    HealthAlertsJob,
    RequestCountsJob,
    decode_heartbeats,
)
from rallyline.streaming.progress import ProgressLog
from rallyline.streaming.relay import (
    OutboxRelay,
    StoredResultsRelay,
    stream_outboxes,
    union_stored_results,
)
from rallyline.streaming.serve_stats import (
    LiveStatsJob,
    MatchSnapshotsJob,
    MatchTotalsJob,
)
from rallyline.streaming.sessions import FeedSessionsJob


def stats(spark: SparkSession, arguments: Namespace) -> None:
    """Stream the tennis topic into rolling serve stats, a snapshot and change notifications."""
    _run_streaming_job(
        _build_stats_job(spark, arguments),
        _read_topic_stream(spark, arguments),
        arguments,
    )


def commentary(spark: SparkSession, arguments: Namespace) -> None:
    """Generate and store commentary and its notifications from the tennis topic."""
    _run_streaming_job(
        _build_commentary_job(spark, arguments),
        _read_topic_stream(spark, arguments),
        arguments,
    )


def stats_and_commentary(spark: SparkSession, arguments: Namespace) -> None:
    """Run the statistics and commentary jobs as independent consumers in one application."""
    jobs = _build_stats_job(spark, arguments), _build_commentary_job(spark, arguments)
    FanOut(_read_topic_stream(spark, arguments), arguments.checkpoint, *jobs).run(
        _get_trigger_interval(arguments)
    )


def board(spark: SparkSession, arguments: Namespace) -> None:
    """Stream the tennis topic into the match dashboard tables and show the dashboard when done."""
    dashboard = LiveDashboard(
        spark, arguments.target, options.commentator(spark, arguments)
    )
    dashboard.run(
        _read_topic_stream(spark, arguments),
        arguments.checkpoint,
        _get_trigger_interval(arguments),
    )
    dashboard.board().show(truncate=60)


def route(spark: SparkSession, arguments: Namespace) -> None:
    """Route notable aces from the tennis topic to a separate topic."""
    target_topic = open_topic(arguments.to, schemas.SIGNIFICANT_EVENTS_TOPIC)
    query = start_routing(
        _read_topic_stream(spark, arguments),
        target_topic,
        arguments.checkpoint,
        _get_trigger_interval(arguments),
    )
    query.awaitTermination()


def archive(spark: SparkSession, arguments: Namespace) -> None:
    """Archive a tennis, lap or heartbeat topic by day partition, quarantining invalid messages."""
    feed = schemas.FEEDS[arguments.feed]
    job = ArchiveJob(spark, arguments.target, feed)
    _run_streaming_job(job, _read_topic_stream(spark, arguments, feed), arguments)


def match_totals(spark: SparkSession, arguments: Namespace) -> None:
    """Aggregate the tennis topic into match-level serve totals."""
    _run_streaming_job(
        MatchTotalsJob(spark, arguments.target),
        _read_topic_stream(spark, arguments),
        arguments,
    )


def ace_counts(spark: SparkSession, arguments: Namespace) -> None:
    """Enrich events from the tennis topic with the player's running ace count."""
    _run_streaming_job(
        AceCountJob(spark, arguments.target),
        _read_topic_stream(spark, arguments),
        arguments,
    )


def sessions(spark: SparkSession, arguments: Namespace) -> None:
    """Group events from the tennis topic into sessions of play per match."""
    _run_streaming_job(
        FeedSessionsJob(spark, arguments.target),
        _read_topic_stream(spark, arguments),
        arguments,
    )


def lap_numbers(spark: SparkSession, arguments: Namespace) -> None:
    """Enrich events from the lap topic with the lap number and running best time."""
    _run_streaming_job(
        LapNumberJob(spark, arguments.target),
        _read_topic_stream(spark, arguments, LAP_FEED),
        arguments,
    )


def snapshots(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain a snapshot per match and player from a directory of statistics revisions."""
    revisions = _read_parquet_stream(spark, arguments, schemas.PROCESSED_STATS)
    _run_streaming_job(MatchSnapshotsJob(spark, arguments.target), revisions, arguments)


def request_counts(spark: SparkSession, arguments: Namespace) -> None:
    """Count requests per method and endpoint from a directory of request logs."""
    requests = _read_parquet_stream(spark, arguments, schemas.API_REQUESTS)
    _run_streaming_job(RequestCountsJob(spark, arguments.target), requests, arguments)


def health_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Monitor heartbeats from a directory or topic and write alerts to an outbox."""
    if arguments.from_topic:
        heartbeats = decode_heartbeats(
            _read_topic_stream(spark, arguments, HEALTH_FEED)
        )
    else:
        heartbeats = _read_parquet_stream(spark, arguments, schemas.SYSTEM_HEALTH)
    _run_streaming_job(HealthAlertsJob(spark, arguments.target), heartbeats, arguments)


def commentary_delay(spark: SparkSession, arguments: Namespace) -> None:
    """Measure event-to-commentary latency from directories of tennis events and commentary."""
    commentary_lines = stream_parquet(
        spark, arguments.lines, schemas.AI_COMMENTARY.columns
    )
    events = _read_parquet_stream(spark, arguments, schemas.TENNIS_EVENTS)
    _run_streaming_job(
        CommentaryDelayJob(spark, arguments.target, commentary_lines), events, arguments
    )


def relay_outboxes(spark: SparkSession, arguments: Namespace) -> None:
    """Relay the outboxes under the stats and commentary jobs' target to the notification topics."""
    job = OutboxRelay(spark, _open_channel_topics(arguments))
    outboxes = stream_outboxes(spark, arguments.source)
    job.start(
        outboxes, arguments.checkpoint, _get_trigger_interval(arguments)
    ).awaitTermination()


def relay_results(spark: SparkSession, arguments: Namespace) -> None:
    """Publish to the notification topics from a data directory of stats, commentary and events."""
    events = read_table(spark, arguments.source, schemas.TENNIS_EVENTS)
    job = StoredResultsRelay(spark, _open_channel_topics(arguments), events)
    specs = (schemas.PROCESSED_STATS, schemas.AI_COMMENTARY)
    results = union_stored_results(
        *(stream_table(spark, arguments.source, spec) for spec in specs)
    )
    job.start(
        results, arguments.checkpoint, _get_trigger_interval(arguments)
    ).awaitTermination()


def add_commands(subparsers) -> None:
    """Register a subcommand for each streaming job."""
    options_by_handler = {
        stats: [options.target, _add_database_options],
        commentary: [options.target, options.commentary, _add_database_options],
        stats_and_commentary: [
            options.target,
            options.commentary,
            _add_database_options,
        ],
        board: [options.target, options.commentary],
        route: [options.destination],
        archive: [options.target, _add_archive_options],
        match_totals: [options.target],
        ace_counts: [options.target],
        sessions: [options.target],
        lap_numbers: [options.target],
        snapshots: [options.target],
        request_counts: [options.target],
        health_alerts: [options.target, _add_alert_options],
        commentary_delay: [options.target, _add_delay_options],
        relay_outboxes: [options.destination],
        relay_results: [options.destination],
    }
    for handler, option_adders in options_by_handler.items():
        parser = options.add_command(subparsers, handler)
        for add_options in (_add_stream_options, *option_adders):
            add_options(parser)


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="kafka://HOST:PORT[/TOPIC], or a folder"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for progress and state"
    )
    parser.add_argument(
        "--per-batch", type=int, help="most Kafka messages, or files, in one batch"
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=BATCH_INTERVAL.total_seconds(),
        help="seconds between batches; default: %(default)s",
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once the backlog is worked off"
    )


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", help="a database that also gets the stored rows")


def _add_archive_options(parser: ArgumentParser) -> None:
    parser.add_argument("feed", choices=schemas.FEEDS)


def _add_alert_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from-topic", action="store_true", help="the source holds messages"
    )


def _add_delay_options(parser: ArgumentParser) -> None:
    parser.add_argument("--lines", required=True, help="folder of commentary lines")


def _build_stats_job(spark: SparkSession, arguments: Namespace) -> LiveStatsJob:
    jdbc_table = _get_jdbc_table(arguments, schemas.PROCESSED_STATS)
    return LiveStatsJob(spark, arguments.target, database=jdbc_table)


def _build_commentary_job(spark: SparkSession, arguments: Namespace) -> CommentaryJob:
    commentator = options.commentator(spark, arguments)
    jdbc_table = _get_jdbc_table(arguments, schemas.AI_COMMENTARY)
    return CommentaryJob(spark, arguments.target, commentator, database=jdbc_table)


def _get_jdbc_table(arguments: Namespace, spec: TableSpec) -> JdbcTable | None:
    return JdbcTable(arguments.jdbc_url, spec) if arguments.jdbc_url else None


def _get_trigger_interval(arguments: Namespace) -> timedelta | None:
    return None if arguments.drain else timedelta(seconds=arguments.interval)


def _read_topic_stream(
    spark: SparkSession, arguments: Namespace, feed: Feed = TENNIS_FEED
) -> DataFrame:
    return open_topic(arguments.source, feed.topic, arguments.per_batch).stream(spark)


def _open_channel_topics(arguments: Namespace) -> dict[str, Topic]:
    return {
        name: open_topic(f"{arguments.to.rstrip('/')}/{name}", name)
        for name in CHANNELS
    }


def _read_parquet_stream(
    spark: SparkSession, arguments: Namespace, spec: TableSpec
) -> DataFrame:
    return stream_parquet(spark, arguments.source, spec.columns, arguments.per_batch)


def _run_streaming_job(job: StreamJob, stream: DataFrame, arguments: Namespace) -> None:
    progress_log = ProgressLog(
        stream.sparkSession, f"{arguments.target}/progress/{job.name}"
    )
    progress_log.follow(
        job, stream, arguments.checkpoint, _get_trigger_interval(arguments)
    )
