"""Streaming deduplication: process each event once, even if it is late or redelivered."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, sha2, struct, unhex

from rallyline.functions.text import to_json_string
from rallyline.streaming.job import StreamJob
from rallyline.streaming.progress import observe_row_count


class DeduplicationJob(StreamJob):
    """Writes the first row for each deduplication key (``identity``). Keys never expire.

    Occurrences of each key are counted in Spark's state store, which is hash-partitioned and sorted
    on disk. A batch looks up only its own keys, so its cost does not grow with the job's history.
    A key is new if all its occurrences are in the current batch. Unlike ``dropDuplicates``, this
    combines duplicates before the shuffle and keeps the first row by ``arrival_order``.
    """

    output_mode = "update"
    state_keeps_growing = True
    identity: tuple[str, ...]
    arrival_order: tuple[str, ...] = ()

    @abstractmethod
    def decode(self, stream: DataFrame) -> DataFrame:
        """Decode the stream into rows with the ``identity`` and ``arrival_order`` columns."""

    @abstractmethod
    def store(self, new_df: DataFrame, batch_id: int) -> None:
        """Write a batch's previously unseen rows. Must be idempotent for a given batch ID."""

    def sighting(self) -> Column:
        """Return the state key expression for decoded rows. Rows with a null key are dropped."""
        if len(self.identity) == 1:
            return col(self.identity[0])
        return unhex(sha2(to_json_string(struct(*self.identity)), 256))

    def transform(
        self, stream: DataFrame, known_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Union the decoded rows with running counts per key, also counting ``known_keys_df``."""
        dedup_key = self.sighting().alias("identity")
        decoded_df = self.decode(observe_row_count(stream, "input_rows"))
        keys_df = decoded_df.select(dedup_key).dropna()
        if known_keys_df is not None:
            keys_df = keys_df.union(known_keys_df)
        return decoded_df.select(dedup_key, struct("*").alias("row")).unionByName(
            keys_df.groupBy("identity").agg(count("*").alias("sightings")),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        order_sql = ", ".join(
            f"row.{name}" for name in self.arrival_order or self.identity
        )
        deduplicated_df = batch_df.groupBy("identity").agg(
            expr(f"min_by(row, if(row IS NULL, NULL, struct({order_sql}))) AS row"),
            expr("count(row) = max(sightings) AS is_new"),
        )
        self.store(deduplicated_df.filter("is_new").select("row.*"), batch_id)
