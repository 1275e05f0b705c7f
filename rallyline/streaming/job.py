"""Base classes for streaming jobs: query naming, checkpointing, triggers and idempotent sinks."""

from __future__ import annotations

import json
import zlib
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rallyline.functions.times import format_interval
from rallyline.operators.feed_audit import BATCH_INTERVAL
from rallyline.session import default_settings, get_state_store_settings
from rallyline.sources import folders
from rallyline.sources.batch_tables import BatchDirectories, UpsertTable
from rallyline.sources.tables import cached


def build_query_name(name: str, checkpoint: str) -> str:
    """Append a checkpoint hash to the job name so one session can run it on several checkpoints."""
    return f"{name}_{zlib.crc32(checkpoint.encode()):08x}"


def start_query(
    writer: DataStreamWriter, name: str, checkpoint: str, interval: timedelta | None
) -> StreamingQuery:
    """Start a streaming query checkpointed at ``checkpoint/name``.

    With an ``interval``, the query runs on a processing-time trigger until stopped. With ``None``,
    it processes all available data and then terminates.
    """
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(interval))
    writer = writer.queryName(build_query_name(name, checkpoint))
    return writer.option("checkpointLocation", f"{checkpoint}/{name}").start()


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write each micro-batch to output tables."""

    name: str
    output_mode = "append"
    state_keeps_growing = False

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformation that Spark runs incrementally."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a non-empty micro-batch. Must be idempotent for a given batch ID."""

    @abstractmethod
    def outputs(self) -> Sequence[BatchDirectories | UpsertTable]:
        """Return the output tables whose batch IDs come from this job's checkpoint."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results the job has written so far."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        interval: timedelta | None = BATCH_INTERVAL,
    ) -> StreamingQuery:
        """Start or resume the job; see ``start_query`` and ``get_state_store_settings``."""
        return self._start(self.transform(stream), checkpoint, interval)

    def drain(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Process all available data and return the terminated query."""
        query = self.start(stream, checkpoint, interval=None)
        query.awaitTermination()
        return query

    def _start(
        self, result_df: DataFrame, checkpoint: str, interval: timedelta | None
    ) -> StreamingQuery:
        spark = result_df.sparkSession
        is_new_checkpoint = not folders.exists(
            spark, f"{checkpoint}/{self.name}/offsets"
        )
        for table in self.outputs():
            if is_new_checkpoint and table.last() >= 0:
                # Batch IDs would restart at 0, so new batches would be treated as already written.
                raise ValueError(f"{table.path} was written under another checkpoint.")
        writer = result_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        with default_settings(
            spark, get_state_store_settings(spark, self.state_keeps_growing)
        ):
            return start_query(writer, self.name, checkpoint, interval)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates every partition, which Spark requires to commit the batch's state.
        with cached(batch_df):
            if batch_df.count():
                self.write_batch(batch_df, batch_id)


class WatermarkedJob(StreamJob):
    """A job that applies a watermark only after processing its initial backlog.

    The backlog is all data available when the job first starts. ``transform`` processes it without
    a watermark, so arrival order and batch size do not affect the result. The end of the backlog
    is then recorded in the checkpoint, and ``transform_live`` resumes from the same state.
    """

    @abstractmethod
    def transform_live(self, stream: DataFrame, backlog_end: Column) -> DataFrame:
        """Apply ``transform`` with a watermark. ``backlog_end`` is a timestamp and may be null."""

    def newest_micros(self) -> int | None:
        """Return the latest stored event time in microseconds, if the job needs it."""
        return None

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        interval: timedelta | None = BATCH_INTERVAL,
    ) -> StreamingQuery:
        """Start or resume the job, blocking until the backlog has been processed."""
        spark = stream.sparkSession
        marker_dir = f"{checkpoint}/{self.name}/backlog_end"
        if not folders.child_names(spark, marker_dir):
            backlog_query = super().start(stream, checkpoint, interval=None)
            backlog_query.awaitTermination()
            folders.make_directory(
                spark, f"{marker_dir}/{json.dumps(self.newest_micros())}"
            )
            if interval is None:
                return backlog_query
        end_micros = lit(json.loads(folders.child_names(spark, marker_dir)[0])).cast(
            "bigint"
        )
        result_df = self.transform_live(stream, timestamp_micros(end_micros))
        return self._start(result_df, checkpoint, interval)
