"""Per-batch progress metrics for streaming jobs: input rows, duration, lag and state size."""

from __future__ import annotations

import json
import queue
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when
from pyspark.sql.streaming import StreamingQueryListener

from rallyline.operators import ordered
from rallyline.operators.feed_audit import BATCH_INTERVAL
from rallyline.schemas import to_ddl
from rallyline.sources.batch_tables import BatchLog
from rallyline.streaming.job import StreamJob, build_query_name

TARGET_EVENTS_PER_SECOND = 10_000

_PROGRESS_COLUMNS = {
    "batch_id": "bigint",
    "started_at": "timestamp",
    "input_rows": "bigint",
    "duration_ms": "bigint",
    "state_rows": "bigint",
    "contributions": "bigint",
    "consumer_lag": "bigint",
}


def observe_row_count(stream: DataFrame, metric_name: str) -> DataFrame:
    """Observe each batch's row count for the ``metric_name`` column of the progress log."""
    return stream.observe(metric_name, count("*").alias("rows"))


class ProgressLog:
    """A metrics table with one row per completed batch of a job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = BatchLog(spark, path, _PROGRESS_COLUMNS)

    def follow(
        self,
        job: StreamJob,
        stream: DataFrame,
        checkpoint: str,
        interval: timedelta | None = BATCH_INTERVAL,
    ) -> None:
        """Run a job until it terminates, recording metrics as each batch completes."""
        listener = _ProgressListener(self, build_query_name(job.name, checkpoint))
        self._spark.streams.addListener(listener)
        try:
            job.start(stream, checkpoint, interval).awaitTermination()
            listener.await_reports()
        finally:
            self._spark.streams.removeListener(listener)

    def record(self, progress: dict) -> None:
        """Append the metrics from a Spark progress report, unless its batch is already logged."""
        if "addBatch" in progress["durationMs"]:
            arrow_table = pa.Table.from_pylist([_summarize_progress(progress)])
            metrics_df = self._spark.createDataFrame(
                arrow_table, to_ddl(_PROGRESS_COLUMNS)
            )
            self._log.append(metrics_df.coalesce(1), progress["batchId"])

    def read(self) -> DataFrame:
        """Return the recorded batch metrics."""
        return self._log.read()

    def report(self, backlog: int | None = None) -> DataFrame:
        """Return batch metrics with throughput and flags for the duration and throughput targets.

        Kafka reports its own lag. For a recorded topic, pass its record count as ``backlog``;
        the lag is then the number of records still unprocessed after each batch.
        """
        metrics_df = ordered.with_running_aggregates(
            self.read(),
            [],
            ["started_at", "batch_id"],
            {"taken": ordered.total("input_rows")},
        )
        rate = try_divide(col("input_rows") * 1000, "duration_ms")
        return metrics_df.withColumns(
            {
                "consumer_lag": coalesce("consumer_lag", lit(backlog) - col("taken")),
                "events_per_second": rate,
                "within_interval": col("duration_ms")
                <= BATCH_INTERVAL.total_seconds() * 1000,
                "at_target_rate": when(
                    col("input_rows") > 0, rate >= TARGET_EVENTS_PER_SECOND
                ),
            }
        ).drop("taken")


class _ProgressListener(StreamingQueryListener):
    """Logs progress reports for queries with the given name. Runs on Spark's listener thread."""

    def __init__(self, log: ProgressLog, name: str):
        self._log, self._name = log, name
        self._runs = set()
        self._outcomes: queue.SimpleQueue[Exception | None] = queue.SimpleQueue()

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._runs.add(event.runId)

    def onQueryProgress(self, event) -> None:
        if event.progress.runId in self._runs:
            try:
                self._log.record(json.loads(event.progress.json))
            except Exception as error:
                # Spark only logs listener errors, so queue this for await_reports() to raise.
                self._outcomes.put(error)

    def onQueryTerminated(self, event) -> None:
        if event.runId in self._runs:
            self._outcomes.put(None)

    def await_reports(self) -> None:
        """Wait for each run's final report and re-raise any error from recording progress."""
        for _ in self._runs:
            if error := self._outcomes.get():
                raise error


def _summarize_progress(progress: dict) -> dict[str, object]:
    state_operators = progress["stateOperators"]
    lags = [lag for lag in map(_get_offset_lag, progress["sources"]) if lag is not None]
    # Spark double-counts input when a job reads its source twice, so prefer the observed count.
    observed = {
        name: row["rows"] for name, row in progress.get("observedMetrics", {}).items()
    }
    source_row_count = sum(source["numInputRows"] for source in progress["sources"])
    return {
        "batch_id": progress["batchId"],
        "started_at": datetime.fromisoformat(progress["timestamp"]),
        "input_rows": observed.get("input_rows", source_row_count),
        "duration_ms": progress["durationMs"]["triggerExecution"],
        "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
        "contributions": observed.get("contributions"),
        "consumer_lag": sum(lags) if lags else None,
    }


def _get_offset_lag(source: dict) -> int | None:
    """Return a Kafka source's total offset lag across partitions, or ``None`` for other sources."""
    if not source["description"].startswith("Kafka") or not source.get("latestOffset"):
        return None
    return sum(
        latest_offset - source["endOffset"].get(topic, {}).get(partition, latest_offset)
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    )
