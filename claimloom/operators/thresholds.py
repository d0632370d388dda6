"""Sweep a similarity threshold in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import combine_counts


def counts_at_thresholds(
    df: DataFrame, percents: Sequence[int], **weights: Column
) -> DataFrame:
    """For each ``threshold_pct``, sum the weights of rows with ``similarity`` at or above it.

    Thresholds with no matching rows are included, with sums of 0.
    """
    threshold = F.explode(F.lit(list(percents))).alias("threshold_pct")
    matches = (
        df.select("*", threshold)
        .filter(F.col("similarity") >= F.col("threshold_pct") / 100)
        .select(
            "threshold_pct",
            *[w.cast("long").alias(name) for name, w in weights.items()]
        )
    )
    return combine_counts(
        ["threshold_pct"], matches, df.sparkSession.range(1).select(threshold)
    )
