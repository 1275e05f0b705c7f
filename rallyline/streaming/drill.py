"""Fault injection to verify, on real input, that a job recovers from a crash before commit."""

from __future__ import annotations

import copy

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from rallyline.streaming.job import StreamJob


def halt_before_commit(
    job: StreamJob, stream: DataFrame, checkpoint: str, after_batch: int = 1
) -> bool:
    """Process the backlog, halting after a batch is written but before Spark commits it.

    Returns:
        Whether the backlog had enough batches to trigger the halt.
    """
    has_halted = False

    def write_and_halt(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_halted
        job.write_batch(batch_df, batch_id)
        if batch_id >= after_batch:
            has_halted = True
            raise InterruptedError(
                f"Drill: {job.name} halts on purpose after batch {batch_id}."
            )

    failing_job = copy.copy(job)
    failing_job.write_batch = write_and_halt
    try:
        failing_job.drain(stream, checkpoint)
    except StreamingQueryException:
        if not has_halted:
            raise
    return has_halted


def drain_with_restart(
    job: StreamJob, stream: DataFrame, checkpoint: str, after_batch: int = 1
) -> bool:
    """Run ``halt_before_commit``, then replay the uncommitted batch and drain the backlog."""
    if has_halted := halt_before_commit(job, stream, checkpoint, after_batch):
        job.drain(stream, checkpoint)
    return has_halted
