"""Single-row snapshot of the latest statistics for the live dashboard."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from rallyline.operators.dashboard import SNAPSHOT_COLUMNS, to_snapshot, latest_window
from rallyline.schemas import REVISION_COLUMNS
from rallyline.sources.batch_tables import BatchLog
from rallyline.sources.tables import conform_to_schema


class NoLiveData(LookupError):
    """No statistics have been stored yet."""


class SnapshotStore:
    """Stores the latest window seen so far.

    Each write creates a new version and readers load the latest complete version, so they never
    see a partially written snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchLog(spark, path, REVISION_COLUMNS)

    def offer(self, revisions: DataFrame, batch_id: int | None = None) -> None:
        """Write the latest of the incoming and stored windows, so the snapshot never regresses."""
        candidates = conform_to_schema(revisions, REVISION_COLUMNS).unionByName(
            self._stored()
        )
        self._versions.append(latest_window(candidates), batch_id)

    def read(self) -> DataFrame:
        """Return the snapshot in display format, with at most one row."""
        return to_snapshot(self._stored()).select(*SNAPSHOT_COLUMNS)

    def get(self) -> dict[str, object]:
        """Return the snapshot as a dict for serving. Raises ``NoLiveData`` if there is none."""
        row = self.read().first()
        if row is None:
            raise NoLiveData(
                f"No statistics have been stored in {self._versions.path} yet."
            )
        return row.asDict()

    def _stored(self) -> DataFrame:
        return self._versions.read(list(islice(self._versions.newest_first(), 1)))
