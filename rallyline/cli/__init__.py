"""Run Rallyline's named queries, streaming jobs and maintenance jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rallyline.cli import live, queries, upkeep
from rallyline.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler taking (spark, arguments)."""
    parser = argparse.ArgumentParser(prog="rallyline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, module in (("query", queries), ("live", live), ("job", upkeep)):
        group_parser = subparsers.add_parser(
            name, help=module.__doc__, description=module.__doc__
        )
        module.add_commands(group_parser.add_subparsers(required=True, metavar="NAME"))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    arguments.run(build_session(master=arguments.master), arguments)
