"""Run one corpus operator over the tables of a data folder."""

from __future__ import annotations

import argparse

from rallyline.cli import options
from rallyline.llm import queries
from rallyline.session import build_session

REPORTS = (
    queries.language_predictions,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.main_texts,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.token_file_round_trip,
    queries.balanced_shards,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m rallyline.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = options.add_command(commands, report)
        options.data(command)
        command.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
    arguments = parser.parse_args()
    arguments.run(build_session("rallyline-corpus"), arguments.data).write.parquet(
        arguments.output
    )
