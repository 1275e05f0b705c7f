"""Fan-out of one topic to independent consumers, each with its own checkpoint."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rallyline.operators import dashboard
from rallyline.operators.commentary import Commentator
from rallyline.operators.feed_audit import BATCH_INTERVAL
from rallyline.streaming.commentary import CommentaryJob
from rallyline.streaming.job import StreamJob, WatermarkedJob
from rallyline.streaming.serve_stats import LiveStatsJob

_POLL_SECONDS = 1


class FanOut:
    """Runs jobs concurrently on one stream. Each reads every row and can restart independently."""

    def __init__(self, stream: DataFrame, checkpoint: str, *jobs: StreamJob):
        self.stream = stream
        self.checkpoint = checkpoint
        self.jobs = jobs
        self.queries: dict[StreamJob, StreamingQuery] = {}

    def start(
        self, *jobs: StreamJob, interval: timedelta | None = BATCH_INTERVAL
    ) -> None:
        """Start or resume ``jobs`` (all by default). Jobs that block on a backlog start last."""
        for job in sorted(
            jobs or self.jobs, key=lambda job: isinstance(job, WatermarkedJob)
        ):
            self.queries[job] = job.start(self.stream, self.checkpoint, interval)

    def stop(self, *jobs: StreamJob) -> None:
        """Stop ``jobs`` (all running jobs by default)."""
        for job in jobs or tuple(self.queries):
            self.queries.pop(job).stop()

    def run(self, interval: timedelta | None = BATCH_INTERVAL) -> None:
        """Run all jobs until they terminate. If one fails, stop the others and raise its error."""
        try:
            self.start(interval=interval)
            running = list(self.queries.values())
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()


class LiveDashboard:
    """The end-to-end pipeline from the tennis topic to the dashboard.

    ``target`` is a data directory, so the named dashboard queries can read it while the jobs run.
    """

    def __init__(self, spark: SparkSession, target: str, commentator: Commentator):
        self.stats = LiveStatsJob(spark, target)
        self.commentary = CommentaryJob(spark, target, commentator)

    def run(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval: timedelta | None = BATCH_INTERVAL,
    ) -> None:
        """Run the statistics and commentary jobs on ``messages``."""
        FanOut(messages, checkpoint, self.stats, self.commentary).run(interval)

    def board(self) -> DataFrame:
        """Build the match board from the stored statistics and commentary."""
        return dashboard.match_board(
            self.stats.revisions.read(), self.commentary.read()
        )

    def panels(self, as_of: datetime, range_seconds: int) -> DataFrame:
        """Build the history, live and commentary panels from the stored data."""
        revisions = self.stats.revisions.read()
        lines = self.commentary.table.read()
        return dashboard.panels(revisions, lines, as_of, range_seconds)
