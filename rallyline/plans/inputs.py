"""Shared inputs that named queries load from the data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rallyline.operators.commentary import Commentator
from rallyline.schemas import KNOWLEDGE_DOCS, Feed
from rallyline.sources.tables import read_table, table_path
from rallyline.sources.topics import FolderTopic


def open_recorded_topic(data_dir: str, feed: Feed) -> FolderTopic:
    """Open a feed's recorded raw messages as a topic."""
    return FolderTopic(feed.topic, table_path(data_dir, feed.recording))


def build_offline_commentator(spark: SparkSession, data_dir: str) -> Commentator:
    """Build a commentator that uses stub models and the serving knowledge documents."""
    return Commentator(read_table(spark, data_dir, KNOWLEDGE_DOCS))
