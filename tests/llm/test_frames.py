"""Tests for shared operator utilities: skewed lookup joins and pickling code by value."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, spark_partition_id

from rallyline.llm import queries
from rallyline.llm.frames import attach
from tests.compare import values


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    lookup_df = spark.range(1).selectExpr("id AS key", "'found' AS value")
    joined_df = attach(spark.range(4000), col("id") * 0, lookup_df, col("id"))
    rows_per_partition = Counter(
        values(joined_df.select("value", spark_partition_id()))
    )
    assert {value for value, _ in rows_per_partition} == {"found"} and max(
        rows_per_partition.values()
    ) < 4000 / 2


def test_operators_unpickle_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['rallyline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(queries),
        check=True,
    )
