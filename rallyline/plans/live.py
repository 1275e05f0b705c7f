"""Queries that run each streaming job until its recorded input is fully processed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rallyline.jobs import stats_upkeep
from rallyline.operators import dashboard, notifications
from rallyline.operators.serve_stats import get_latest_revisions_with_momentum
from rallyline.plans import AS_OF
from rallyline.plans.inputs import build_offline_commentator, open_recorded_topic
from rallyline.schemas import (
    AI_COMMENTARY,
    LAP_FEED,
    PROCESSED_STATS,
    TENNIS_EVENTS,
    TENNIS_FEED,
    TENNIS_MESSAGES,
    WINDOW_KEY,
    TableSpec,
)
from rallyline.sources.folders import Workspace, make_directory
from rallyline.sources.tables import read_table, stream_in_batches, stream_table
from rallyline.sources.topics import FolderTopic, copy_topic_in_batches
from rallyline.streaming.commentary import CommentaryDelayJob, CommentaryJob
from rallyline.streaming.counters import AceCountJob, LapNumberJob
from rallyline.streaming.drill import drain_with_restart, halt_before_commit
from rallyline.streaming.fan_out import FanOut, LiveDashboard
from rallyline.streaming.job import StreamJob
from rallyline.streaming.progress import ProgressLog
from rallyline.streaming.relay import StoredResultsRelay, union_stored_results
from rallyline.streaming.serve_stats import (
    LiveStatsJob,
    MatchSnapshotsJob,
    MatchTotalsJob,
    WindowStatsJob,
)
from rallyline.streaming.sessions import FeedSessionsJob


def live_serve_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tennis topic into rolling serve stats, a snapshot and change notifications."""
    workspace = Workspace(spark, "live-stats")
    return _drain_and_read(
        LiveStatsJob(spark, workspace.root),
        _read_tennis_stream(spark, data_dir),
        workspace,
    )


def live_commentary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, store and publish commentary for significant aces in the tennis topic."""
    workspace = Workspace(spark, "live-commentary")
    job = CommentaryJob(
        spark, workspace.root, build_offline_commentator(spark, data_dir)
    )
    return _drain_and_read(job, _read_tennis_stream(spark, data_dir), workspace).drop(
        "match_id", "event_time"
    )


def stats_and_commentary_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics and commentary as independent consumers and summarize their output."""
    workspace = Workspace(spark, "fan-out")
    stats_job = WindowStatsJob(spark, workspace.root)
    commentary_job = CommentaryJob(
        spark, workspace.root, build_offline_commentator(spark, data_dir)
    )
    consumers = FanOut(
        _read_tennis_stream(spark, data_dir),
        workspace.path("checkpoint"),
        stats_job,
        commentary_job,
    )
    consumers.run(interval=None)
    return dashboard.consumer_totals(stats_job.revisions.read(), commentary_job.read())


def live_match_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tennis topic and return each match's latest statistics and commentary."""
    workspace = Workspace(spark, "match-board")
    pipeline = LiveDashboard(
        spark, workspace.root, build_offline_commentator(spark, data_dir)
    )
    pipeline.run(
        _read_tennis_stream(spark, data_dir),
        workspace.path("checkpoint"),
        interval=None,
    )
    return pipeline.board()


def serve_live_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    range_seconds: int = 86_400,
    batches: int = 3,
) -> DataFrame:
    """Build the dashboard panels directly from the streaming jobs' output tables."""
    workspace = Workspace(spark, "live-tables")
    pipeline = LiveDashboard(
        spark, workspace.root, build_offline_commentator(spark, data_dir)
    )
    messages = _stream_table_in_batches(workspace, data_dir, TENNIS_MESSAGES, batches)
    pipeline.run(messages, workspace.path("checkpoint"), interval=None)
    return pipeline.panels(as_of, range_seconds)


def live_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF + timedelta(days=29),
    batches: int = 3,
) -> DataFrame:
    """Compact the live statistics table before and after a job restart, then apply retention."""
    workspace = Workspace(spark, "live-upkeep")
    job = WindowStatsJob(spark, workspace.root)
    messages = _stream_table_in_batches(workspace, data_dir, TENNIS_MESSAGES, batches)
    halt_before_commit(job, messages, workspace.path("checkpoint"))
    stats_upkeep.compact_in_place(job.revisions)
    job.drain(messages, workspace.path("checkpoint"))
    return stats_upkeep.compact_and_expire(job.revisions, as_of, workspace.remove)


def stream_momentum_score(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return momentum per player and window from the streaming job's statistics table."""
    workspace = Workspace(spark, "live-momentum")
    job = WindowStatsJob(spark, workspace.root)
    job.drain(
        _stream_table_in_batches(workspace, data_dir, TENNIS_MESSAGES, batches),
        workspace.path("checkpoint"),
    )
    key_columns = ("window_start", "window_end", "player", "match_id")
    latest_revisions = get_latest_revisions_with_momentum(job.revisions.read())
    return latest_revisions.selectExpr(
        *key_columns, "bigint(total_serves)", "momentum_score"
    )


def relay_notifications(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Publish notifications for stored statistics and commentary, then read them back."""
    workspace = Workspace(spark, "relay")
    topics = {
        name: FolderTopic(name, workspace.path(name)) for name in notifications.CHANNELS
    }
    for topic in topics.values():
        make_directory(spark, topic.path)
    job = StoredResultsRelay(spark, topics, read_table(spark, data_dir, TENNIS_EVENTS))
    revisions = _stream_table_in_batches(workspace, data_dir, PROCESSED_STATS, batches)
    commentary = _stream_table_in_batches(workspace, data_dir, AI_COMMENTARY, batches)
    return _drain_and_read(job, union_stored_results(revisions, commentary), workspace)


def stream_late_data(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Compute window counts incrementally, so late events are dropped from closed windows.

    See ``late_contribution_report`` for the number of dropped contributions.
    """
    job, _progress = _run_window_job_incrementally(spark, data_dir, batches)
    return job.read().select(*WINDOW_KEY, "total_serves", "ace_count")


def late_contribution_report(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Report the window contributions dropped as late in each batch of ``stream_late_data``."""
    job, progress = _run_window_job_incrementally(spark, data_dir, batches)
    return job.late_report(progress)


def stream_restart_match_totals(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Compute match totals across a mid-stream stop, a restart and a replayed batch."""
    workspace = Workspace(spark, "match-totals")
    job = MatchTotalsJob(spark, workspace.root)
    messages = _stream_table_in_batches(workspace, data_dir, TENNIS_MESSAGES, batches)
    drain_with_restart(job, messages, workspace.path("checkpoint"))
    return job.read()


def stream_batch_progress(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Report the live statistics job's per-batch duration and throughput against its targets."""
    workspace = Workspace(spark, "batch-progress")
    *_, topic = copy_topic_in_batches(
        spark,
        open_recorded_topic(data_dir, TENNIS_FEED),
        workspace.path("topic"),
        batches,
    )
    job = LiveStatsJob(spark, workspace.root)
    progress = ProgressLog(spark, workspace.path("progress"))
    progress.follow(
        job, topic.stream(spark), workspace.path("checkpoint"), interval=None
    )
    return progress.report(backlog=topic.read(spark).count())


def stream_match_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the statistics log into a snapshot per match and player, ignoring stale revisions."""
    workspace = Workspace(spark, "match-snapshots")
    revisions = stream_table(spark, data_dir, PROCESSED_STATS)
    return _drain_and_read(
        MatchSnapshotsJob(spark, workspace.root), revisions, workspace
    )


def stream_running_ace_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tennis topic, adding the player's running ace count to each event."""
    workspace = Workspace(spark, "running-aces")
    return _drain_and_read(
        AceCountJob(spark, workspace.root),
        _read_tennis_stream(spark, data_dir),
        workspace,
    )


def stream_lap_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lap topic, adding a lap number and the driver's running best time."""
    workspace = Workspace(spark, "lap-numbers")
    messages = open_recorded_topic(data_dir, LAP_FEED).stream(spark)
    return _drain_and_read(LapNumberJob(spark, workspace.root), messages, workspace)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the tennis topic by match to reveal suspended play and stale IDs."""
    workspace = Workspace(spark, "feed-sessions")
    return _drain_and_read(
        FeedSessionsJob(spark, workspace.root),
        _read_tennis_stream(spark, data_dir),
        workspace,
    )


def stream_commentary_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-to-commentary latency with a stream-stream join."""
    workspace = Workspace(spark, "commentary-delay")
    job = CommentaryDelayJob(
        spark, workspace.root, stream_table(spark, data_dir, AI_COMMENTARY)
    )
    return _drain_and_read(job, stream_table(spark, data_dir, TENNIS_EVENTS), workspace)


def _read_tennis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_recorded_topic(data_dir, TENNIS_FEED).stream(spark)


def _stream_table_in_batches(
    run: Workspace, data_dir: str, spec: TableSpec, batches: int
) -> DataFrame:
    df = read_table(run.spark, data_dir, spec).select(*spec.columns)
    return stream_in_batches(df, run.path(f"waiting/{spec.name}"), batches)


def _run_window_job_incrementally(
    spark: SparkSession, data_dir: str, batches: int
) -> tuple[WindowStatsJob, ProgressLog]:
    """Run the window job after each batch reaches the topic. Only the first batch is backlog."""
    workspace = Workspace(spark, "late-data")
    job = WindowStatsJob(spark, workspace.root)
    progress = ProgressLog(spark, workspace.path("progress"))
    recorded_topic = open_recorded_topic(data_dir, TENNIS_FEED)
    for topic in copy_topic_in_batches(
        spark, recorded_topic, workspace.path("topic"), batches
    ):
        progress.follow(
            job, topic.stream(spark), workspace.path("checkpoint"), interval=None
        )
    return job, progress


def _drain_and_read(job: StreamJob, stream: DataFrame, run: Workspace) -> DataFrame:
    job.drain(stream, run.path("checkpoint"))
    return job.read()
