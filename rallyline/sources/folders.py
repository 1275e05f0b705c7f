"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rallyline.session import is_local_mode

# Spark config key that stores a local session's temporary directory.
_TEMPORARY_FOLDER = "rallyline.temporaryFolder"


def _resolve_path(spark: SparkSession, path: str):
    # Look up the fully qualified name, since each attribute access is a Py4J round trip.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    file_system, hadoop_path = _resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` for ``is_committed``, overriding cluster config."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``. Does nothing if ``target`` exists, so it is safe to retry."""
    file_system, source_path = _resolve_path(spark, source)
    target_path = _resolve_path(spark, target)[1]
    if not (
        file_system.exists(target_path) or file_system.rename(source_path, target_path)
    ):
        raise OSError(f"{source} could not be moved to {target}.")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    apache = spark._jvm.org.apache
    children = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(hadoop_path))
    if not len(children):
        return []
    # Fetch all paths as one string, "{parent/a,parent/b}", since Py4J round trips are slow.
    listing = apache.commons.lang3.ArrayUtils.toString(children)
    return sorted(f",{listing[1:-1]}".split(f",{children[0].getParent()}/")[1:])


def get_shared_directory(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    directory = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    if spark.conf.get(_TEMPORARY_FOLDER, None) is None:
        spark.conf.set(_TEMPORARY_FOLDER, tempfile.mkdtemp(prefix="rallyline-"))
    return spark.conf.get(_TEMPORARY_FOLDER)


class Workspace:
    """A unique scratch directory for one run, under the shared directory by default.

    Cleanup is automatic only in a ``with`` block. No other part of the library deletes files.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self.spark = spark
        self.root = (
            f"{parent or get_shared_directory(spark)}/{purpose}-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove(self.root)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.root}/{name}"

    def materialise(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` to the workspace as Parquet and read them back.

        This truncates the lineage in a way that survives executor loss, and gives the planner
        accurate size statistics.
        """
        rows.write.parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def remove(self, path: str) -> None:
        """Delete the workspace or a path inside it. Any other path raises ``ValueError``."""
        is_in_workspace = f"{path}/".startswith(f"{self.root}/")
        if not is_in_workspace or ".." in path.removeprefix(self.root).split("/"):
            raise ValueError(
                f"{path} was not made by this run and will not be removed."
            )
        file_system, hadoop_path = _resolve_path(self.spark, path)
        file_system.delete(hadoop_path, True)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Run ``Workspace.materialise`` in a new workspace under the shared directory."""
    return Workspace(rows.sparkSession, purpose).materialise(rows, "rows")
