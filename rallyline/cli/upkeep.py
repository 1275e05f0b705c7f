"""Run a batch job that writes to persistent tables or topics."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from rallyline import schemas
from rallyline.cli import options
from rallyline.jobs import commentary, history, knowledge, publishing, stats_upkeep
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.tables import read_table
from rallyline.sources.topics import open_topic


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish stored tennis events, laps or heartbeats to a topic."""
    feed = schemas.FEEDS[arguments.feed]
    events = read_table(spark, arguments.data, feed.table)
    publishing.publish(events, feed, open_topic(arguments.to, feed.topic))


def replay(spark: SparkSession, arguments: Namespace) -> None:
    """Replay archived tennis events to a topic in play order."""
    events = read_table(spark, arguments.data, schemas.TENNIS_EVENTS)
    topic = open_topic(arguments.to, schemas.TENNIS_FEED.topic)
    publishing.replay(events, topic, arguments.start, arguments.end, arguments.match_id)


def load_history(spark: SparkSession, arguments: Namespace) -> None:
    """Load the five time-series tables into day-partitioned storage."""
    history.load_history(spark, arguments.data, arguments.target)


def list_expired(spark: SparkSession, arguments: Namespace) -> None:
    """Print the paths of time-series table partitions that are past their retention period."""
    for table in history.open_history_tables(spark, arguments.target):
        for partition_path in history.list_expired_partitions(
            table, arguments.as_of, dict(arguments.keep)
        ):
            print(partition_path)


def compact_stats(spark: SparkSession, arguments: Namespace) -> None:
    """Compact statistics to the latest revision per window, in place or into a copy of --data."""
    if arguments.data:
        revisions = read_table(spark, arguments.data, schemas.PROCESSED_STATS)
        stats_upkeep.compact(revisions, arguments.target)
    else:
        table = DayPartitionedTable.under(
            spark, arguments.target, schemas.PROCESSED_STATS
        )
        stats_upkeep.compact_in_place(table, arguments.before)


def repair_stats(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert windows recomputed from the event log into a copy of the statistics table."""
    revisions = read_table(spark, arguments.data, schemas.PROCESSED_STATS)
    table = stats_upkeep.copy_for_repair(revisions, arguments.target)
    stats_upkeep.repair(table, read_table(spark, arguments.data, schemas.TENNIS_EVENTS))


def build_collection(spark: SparkSession, arguments: Namespace) -> None:
    """Build a collection by embedding the latest revision of each article."""
    articles = read_table(spark, arguments.data, schemas.KNOWLEDGE_ARTICLES)
    knowledge.build(
        knowledge.open_collection(spark, arguments.target), articles, arguments.embedder
    )


def refresh_collection(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert new and revised articles into a collection, and embed only those."""
    collection = knowledge.open_collection(spark, arguments.target)
    knowledge.upsert_articles(
        collection, read_table(spark, arguments.data, schemas.KNOWLEDGE_ARTICLES)
    )
    knowledge.embed_pending(collection, arguments.embedder)


def add_player_records(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert one document per player into a collection, with serve records from the event log."""
    collection = knowledge.open_collection(spark, arguments.target)
    events = read_table(spark, arguments.data, schemas.TENNIS_EVENTS)
    knowledge.upsert_player_records(collection, events, arguments.embedder)


def backfill_commentary(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill the day-partitioned commentary table for notable aces that have no commentary."""
    commentary_table, events_table = (
        DayPartitionedTable.under(spark, arguments.target, spec)
        for spec in (schemas.AI_COMMENTARY, schemas.TENNIS_EVENTS)
    )
    commentary.backfill(
        commentary_table,
        events_table.read(),
        options.commentator(spark, arguments),
        arguments.as_of,
    )


def announce_commentary(spark: SparkSession, arguments: Namespace) -> None:
    """Enqueue a notification for each commentary line that is not already in the outbox."""
    commentary.enqueue_announcements(
        commentary.open_outbox(spark, arguments.target),
        read_table(spark, arguments.data, schemas.AI_COMMENTARY),
        read_table(spark, arguments.data, schemas.TENNIS_EVENTS),
    )


def add_commands(subparsers) -> None:
    """Register a subcommand for each batch job."""
    options_by_handler = {
        publish: [_add_publish_options, options.data, options.destination],
        replay: [options.data, options.destination, _add_replay_options],
        load_history: [options.data, options.target],
        list_expired: [options.target, options.clock, _add_retention_options],
        compact_stats: [options.target, _add_compaction_options],
        repair_stats: [options.data, options.target],
        build_collection: [options.data, options.target, options.embedder],
        refresh_collection: [options.data, options.target, options.embedder],
        add_player_records: [options.data, options.target, options.embedder],
        backfill_commentary: [options.target, options.commentary, options.clock],
        announce_commentary: [options.data, options.target],
    }
    for handler, option_adders in options_by_handler.items():
        parser = options.add_command(subparsers, handler)
        for add_options in option_adders:
            add_options(parser)


def _add_publish_options(parser: ArgumentParser) -> None:
    parser.add_argument("feed", choices=schemas.FEEDS)


def _add_replay_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=options.instant, help="first instant, inclusive"
    )
    parser.add_argument("--end", type=options.instant, help="last instant, exclusive")
    parser.add_argument("--match-id")


def _add_compaction_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", help="folder with the log to copy; default: compact the target"
    )
    parser.add_argument(
        "--before",
        type=date.fromisoformat,
        default=date.max,
        help="leave this day and later ones",
    )


def _add_retention_options(parser: ArgumentParser) -> None:
    def parse_retention(text: str) -> tuple[str, timedelta]:
        table_name, days = text.split("=")
        if table_name not in (spec.name for spec in schemas.HISTORY_TABLES):
            raise ValueError(table_name)
        return table_name, timedelta(days=float(days))

    parser.add_argument(
        "--keep", type=parse_retention, nargs="+", default=[], metavar="TABLE=DAYS"
    )
