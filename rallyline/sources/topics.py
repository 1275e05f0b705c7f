"""Topics of keyed messages, backed by Kafka or by Parquet files.

Both are read with the ``MESSAGE_COLUMNS`` schema, so jobs are independent of the backend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from rallyline.schemas import MESSAGE_COLUMNS, to_ddl
from rallyline.session import get_parallelism
from rallyline.sources import folders
from rallyline.sources.batch_tables import BatchPublisher
from rallyline.sources.tables import repartition_if_small, stream_parquet

# Producer settings: acks from all in-sync replicas, three retries, 10 ms of batching, gzip.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
}

# ``monotonically_increasing_id`` stores the row number within a partition in its low 33 bits.
_IDS_PER_TASK = 1 << 33

_PARTITIONS_PER_BATCH = 1 << 20
_MIN_MESSAGES_PER_FILE = 1_000
_PARTITION_OFFSET_COLUMNS = ("msg_partition", "msg_offset")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package.

    Attributes:
        name: The topic name.
        brokers: Comma-separated ``host:port`` pairs.
        starting_offsets: Offsets to start from when there is no checkpoint.
        messages_per_batch: Maximum messages per micro-batch, or ``None`` for no limit.
        options: Additional connector options, such as those for authentication.
    """

    name: str
    brokers: str
    starting_offsets: str = "latest"
    messages_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the consumer options. Offsets that the broker no longer retains are skipped."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options | self.options

    def write_options(self) -> dict[str, str]:
        """Return the producer options, including the platform's delivery settings."""
        connection_options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
        }
        return connection_options | PRODUCER_OPTIONS | self.options

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, splitting large Kafka partitions across tasks."""
        reader = spark.readStream.format("kafka").option(
            "minPartitions", get_parallelism(spark)
        )
        return from_kafka_records(reader.options(**self.read_options()).load())

    def send(self, messages: DataFrame) -> None:
        """Send ``msg_key`` and ``msg_value``, at least once. Other columns become headers."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def send_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Send a streaming micro-batch. Retrying the batch produces duplicates in Kafka."""
        self.send(messages)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer with the same semantics as ``send``."""
        writer = to_kafka_records(messages).writeStream
        return writer.format("kafka").options(**self.write_options())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``MESSAGE_COLUMNS`` schema."""
    return records.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records: UTF-8 key and value, other columns as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("msg_key", "msg_value")
    ]
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        *([array(*headers).alias("headers")] if headers else []),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used for replay or as a single-producer substitute for Kafka.

    Attributes:
        name: The topic name.
        path: A directory, or a single file if the topic is read-only.
        files_per_batch: Maximum files per micro-batch, or ``None`` for no limit.
    """

    name: str
    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest record, repartitioning each batch across all tasks."""
        records = stream_parquet(
            spark, self.path, MESSAGE_COLUMNS, self.files_per_batch
        )
        return records.repartition(get_parallelism(spark), *_PARTITION_OFFSET_COLUMNS)

    def read(
        self, spark: SparkSession, headers: dict[str, str] | None = None
    ) -> DataFrame:
        """Read all records, with a ``topic`` column and the extra columns named in ``headers``."""
        records = spark.read.schema(to_ddl(MESSAGE_COLUMNS | (headers or {}))).parquet(
            self.path
        )
        return repartition_if_small(
            records, self.path, *_PARTITION_OFFSET_COLUMNS
        ).withColumn("topic", lit(self.name))

    def send(self, messages: DataFrame) -> None:
        """Append messages in order. Each task writes a new topic partition from offset 0."""
        spark = messages.sparkSession
        next_partition = 0
        if folders.exists(spark, self.path):
            next_partition = (
                self.read(spark).agg(F.max("msg_partition") + 1).first()[0] or 0
            )
        _to_broker_records(messages, next_partition).write.mode("append").parquet(
            self.path
        )

    def send_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. The job must be the topic's only producer."""
        publisher = BatchPublisher(messages.sparkSession, self.path)
        records = _to_broker_records(messages, batch_id * _PARTITIONS_PER_BATCH)
        publisher.stage(folders.writer_with_success_marker(records), batch_id)
        publisher.publish(batch_id)

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer that preserves the source partitions and offsets."""
        return records.writeStream.format("parquet").option("path", self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(uri: str, name: str, per_batch: int | None = None) -> Topic:
    """Open the topic at ``uri``: ``kafka://host:port[,host:port][/topic-override]`` or a path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(name, uri, files_per_batch=per_batch)
    brokers, _, topic_override = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(topic_override or name, brokers, messages_per_batch=per_batch)


def copy_topic_in_batches(
    spark: SparkSession, topic: FolderTopic, path: str, batches: int
) -> Iterator[FolderTopic]:
    """Copy a topic in about ``batches`` chunks by broker time, yielding the copy after each.

    Streaming the copy preserves chunk order, since the oldest files are read first. No chunk
    exceeds the per-batch file limit, so each spans at most two micro-batches.
    Spark's late-data watermark lags by one batch, so records in a chunk never make each other late.
    """
    records = topic.read(spark).select(*MESSAGE_COLUMNS)
    fractions = [i / batches for i in range(1, batches + 1)]
    arrival_us = unix_micros("broker_time")
    total, quantiles = records.agg(
        count("*"), percentile_approx(arrival_us, fractions)
    ).first()
    num_files = max(
        1, min(get_parallelism(spark), total // batches // _MIN_MESSAGES_PER_FILE)
    )
    boundaries = sorted(set(quantiles or []))[:-1]
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        chunk = records
        if lower_bound is not None:
            chunk = chunk.filter(
                col("broker_time") > timestamp_micros(lit(lower_bound))
            )
        if upper_bound is not None:
            chunk = chunk.filter(
                col("broker_time") <= timestamp_micros(lit(upper_bound))
            )
        chunk.repartition(num_files, *_PARTITION_OFFSET_COLUMNS).write.mode(
            "append"
        ).parquet(path)
        yield FolderTopic(topic.name, path, files_per_batch=num_files)


def _to_broker_records(messages: DataFrame, first_partition: int) -> DataFrame:
    return messages.withColumns(
        {
            "msg_partition": spark_partition_id().cast("bigint") + first_partition,
            "msg_offset": monotonically_increasing_id() % _IDS_PER_TASK,
            "broker_time": current_timestamp(),
        }
    )
