"""Run a named query against a data directory."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rallyline.cli import options
from rallyline.plans.catalog import named_queries

# Maps a query parameter's type annotation to its add_argument() keyword arguments.
_OPTION_KINDS = {
    "int": {"type": int},
    "float": {"type": float},
    "datetime": {"type": options.instant},
    "str | None": {"type": str},
    "tuple[int, ...]": {"type": int, "nargs": "+"},
    "tuple[str, ...]": {"type": str, "nargs": "+"},
}


def add_commands(subparsers) -> None:
    """Register a subcommand for each named query, exposing its parameters as options."""
    for name, query in named_queries().items():
        parser = options.add_command(subparsers, query, name)
        options.data(parser)
        parser.add_argument(
            "--output", help="new Parquet folder for the result; default: show some"
        )
        parameters = list(inspect.signature(query).parameters.values())[2:]
        for parameter in parameters:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_OPTION_KINDS[parameter.annotation],
            )
        parser.set_defaults(
            run=partial(_run_query, query, [parameter.name for parameter in parameters])
        )


def _run_query(
    query: Callable[..., DataFrame],
    parameters: list[str],
    spark: SparkSession,
    arguments: Namespace,
) -> None:
    result = query(
        spark, arguments.data, **{name: getattr(arguments, name) for name in parameters}
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)
