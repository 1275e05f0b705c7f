"""Spark session configuration. The CLI applies the recommended settings, but they are optional."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression slows micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs exceed the default cache of 100 classes and would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "rallyline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost is not proportional to its size in bytes.

    A cluster's core count can change, so the shuffle partition count is a proxy for its size.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local_mode(spark):
        return min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return shuffle_partitions


def get_state_store_settings(
    spark: SparkSession, unbounded_state: bool = False
) -> dict[str, str]:
    """Return a streaming job's default state store settings, which the session can override.

    Each state partition adds file I/O to every batch, so the count matches the task parallelism.
    Spark's default store keeps all state on the heap, so it is used only for bounded state in
    local mode. All other jobs use RocksDB.
    """
    settings = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    if is_local_mode(spark) and not unbounded_state:
        return settings
    return settings | {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
