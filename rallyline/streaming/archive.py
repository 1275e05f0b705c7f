"""Raw topic archiving: store deduplicated valid events and quarantine invalid messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rallyline.operators import wire
from rallyline.schemas import ARRIVAL_ORDER, Feed
from rallyline.sources import folders
from rallyline.sources.batch_tables import BatchLog
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.tables import stream_parquet
from rallyline.streaming.once import DeduplicationJob


class ArchiveJob(DeduplicationJob):
    """Deduplicates a feed's messages into its day-partitioned table.

    Existing rows take precedence, followed by the first valid message. The deduplication state is
    initialised from the table on the first start. After that, backfill only through ``seed``.
    """

    arrival_order = ARRIVAL_ORDER

    def __init__(self, spark: SparkSession, target: str, feed: Feed):
        table_name = feed.table.name
        self.name = f"archive_{table_name}"
        self.feed = feed
        self.identity = feed.identity
        self.table = DayPartitionedTable.under(spark, target, feed.table)
        self.quarantine = BatchLog(
            spark, f"{target}/{table_name}_rejects", wire.REJECT_COLUMNS
        )
        self._known = f"{target}/{table_name}_known"

    def seed(self, events: DataFrame) -> None:
        """Backfill external events unchanged, skipping duplicates. The job must be stopped."""
        existing_keys = self._identities(self.table.read_days(self.table.days()))
        if folders.is_committed(self.table.spark, self._known):
            self._make_known(events)
        join_condition = super().sighting() == col("identity")
        self.table.append(
            events.distinct().join(existing_keys, join_condition, "left_anti")
        )

    def decode(self, stream: DataFrame) -> DataFrame:
        return wire.validate_messages(stream, self.feed)

    def sighting(self) -> Column:
        return when(col("reason").isNull(), super().sighting())

    def transform(self, stream: DataFrame) -> DataFrame:
        spark = self.table.spark
        if not folders.is_committed(spark, self._known):
            self._make_known(self.table.read())
        key_schema = dict(self._identities(self.table.read_days([])).dtypes)
        return super().transform(stream, stream_parquet(spark, self._known, key_schema))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(wire.refused(batch_df.select("row.*")), batch_id)
        super().write_batch(batch_df, batch_id)

    def store(self, new_events: DataFrame, batch_id: int) -> None:
        self.table.append_batch(new_events, batch_id)

    def outputs(self) -> list[BatchLog]:
        return [self.quarantine]

    def read(self) -> DataFrame:
        """Read the archive, with a UTC date column after the time column."""
        key_col, time_col, *other_cols = self.feed.table.columns
        day_col = col("day").alias(time_col.replace("_time", "_day"))
        return self.table.read().select(key_col, time_col, day_col, *other_cols)

    def _identities(self, events: DataFrame) -> DataFrame:
        return events.select(super().sighting().alias("identity"))

    def _make_known(self, events: DataFrame) -> None:
        folders.writer_with_success_marker(self._identities(events)).mode(
            "append"
        ).parquet(self._known)
