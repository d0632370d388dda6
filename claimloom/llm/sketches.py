"""Mergeable quantile sketches stored as rows: DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow geometrically. It has a few hundred rows
regardless of input size. Sketches are merged by summing bucket counts, and the result does not
depend on how the input was partitioned.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(10**9)


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a ``(*keys, bucket, n)`` sketch of a non-negative column per key, ignoring nulls."""
    bucket = F.coalesce(
        F.ceil(F.log(value_column) / math.log(_GAMMA)), F.lit(_ZERO_BUCKET)
    )
    grouped = df.filter(F.isnotnull(value_column)).groupBy(
        *keys, bucket.alias("bucket")
    )
    return grouped.agg(F.count("*").alias("n"))


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or a union of sketches from several runs, into one per key."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and the named quantiles of each sketch, to within ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(key_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(key_window)
    bucket_value = 2 * F.pow(_GAMMA, "bucket") / (_GAMMA + 1)
    quantile_aggs = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    cumulative_df = sketches_df.withColumn("reached", cumulative_fraction)
    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("n_values"), *quantile_aggs
    )
