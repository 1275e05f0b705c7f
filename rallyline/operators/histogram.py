"""Prometheus-style cumulative histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct


def cumulative_histogram(
    df: DataFrame,
    label_cols: Sequence[str],
    value_col: str,
    bounds: Sequence[float],
    sum_name: str,
) -> DataFrame:
    """Count the values less than or equal to each upper bound ``le``, per label set.

    A final ``+Inf`` bucket counts all non-null values. Each row also has its label set's count and
    sum. Buckets are exploded into rows only after aggregation, which avoids fanning out the input.
    """
    bucket_counts = {str(bound): count_if(col(value_col) <= bound) for bound in bounds}
    bucket_counts["+Inf"] = F.count(value_col)
    buckets = array(
        *(
            struct(lit(le).alias("le"), count.alias("bucket_count"))
            for le, count in bucket_counts.items()
        )
    )
    return (
        df.groupBy(*label_cols)
        .agg(
            buckets.alias("buckets"),
            F.count(value_col).alias("total_count"),
            F.sum(value_col).alias(sum_name),
        )
        .select(*label_cols, inline("buckets"), "total_count", sum_name)
    )
