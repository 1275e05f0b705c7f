"""Shared CLI options and helpers that build objects from their values."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rallyline.jobs.knowledge import open_collection
from rallyline.models.embedding import HashingEmbedder
from rallyline.operators.commentary import Commentator


def add_command(
    subparsers, handler: Callable, name: str | None = None
) -> argparse.ArgumentParser:
    """Register a subcommand, using the handler's name by default and its docstring as help."""
    summary = handler.__doc__.splitlines()[0]
    name = name or handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(name, help=summary, description=handler.__doc__)
    parser.set_defaults(run=handler)
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def model(factory: str) -> object:
    """Instantiate a model from a ``package.module:callable`` factory reference."""
    return pkgutil.resolve_name(factory)()


def data(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )


def target(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--target", required=True, help="folder of the tables that the job writes"
    )


def destination(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--to", required=True, help="kafka://HOST:PORT[/TOPIC], or a folder"
    )


def clock(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=instant, default=datetime.now(UTC), help="default: now"
    )


def embedder(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--embedder", type=model, default=HashingEmbedder(), metavar="MODULE:FACTORY"
    )


def commentary(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--documents", help="Parquet doc_id and doc_text, embedded at the start"
    )
    source_group.add_argument(
        "--collection", help="a collection that was built with --embedder"
    )
    embedder(parser)
    parser.add_argument("--narrator", type=model, metavar="MODULE:FACTORY")


def commentator(spark: SparkSession, arguments: argparse.Namespace) -> Commentator:
    """Build a ``Commentator`` from the parsed ``commentary`` options."""
    if arguments.collection:
        documents = open_collection(spark, arguments.collection).read()
    else:
        documents = spark.read.parquet(arguments.documents)
    return Commentator(
        documents,
        arguments.embedder,
        arguments.narrator,
        reuse_vectors=bool(arguments.collection),
    )
