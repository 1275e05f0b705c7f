"""Build training tokens from raw documents: filter, deduplicate, decontaminate and encode.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rallyline.llm import stages
from rallyline.llm.queries import read_table
from rallyline.session import build_session
from rallyline.sources.folders import Workspace, materialise

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("toxicity", stages.drop_toxic),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the tokenised output.

    Each stage is materialised as Parquet in shared storage and read back by the next, so losing
    an executor never recomputes an earlier stage. Only the final stage's output is retained.
    """
    *filter_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for name, stage in filter_stages:
            docs = workspace.materialise(stage(spark, docs, data_dir), name)
        return materialise(final_stage(spark, docs, data_dir), final_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token table")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
