"""Per-group top-k and exact percentiles that tolerate heavy data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 256
# Resolution of the log-scale histogram: the number of buckets per power of two.
_BUCKETS_PER_DOUBLING = 64


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with an optional 1-based ``rank_col``.

    For small ``k``, Spark limits each input partition to ``k`` rows per group before the shuffle.
    Above that optimisation's threshold, groups are first salted and limited per salt value.
    """
    # Put subreddit last: sorts compare an 8-byte prefix first, and community names would mostly tie.
    keys = sorted(keys, key=lambda key: key == "subreddit")

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(output_col, row_number).filter(
            F.col(output_col) <= k
        )

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))
        df = limit_per_group(df, [*keys, salt], "_place").drop("_place")
    return (
        limit_per_group(df, keys, rank_col)
        if rank_col
        else limit_per_group(df, keys, "_place").drop("_place")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the non-null values, one row per group.

    ``percentiles`` maps each output column to an integer percentile ``p``: the value at ascending
    rank ``ceil(p * n / 100)``. No task sorts an entire group. Distinct values are ranked within
    narrow buckets, and a histogram of a few thousand buckets per group gives each bucket's offset.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value_col)
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
        .withColumn("bucket", bucket)
    )
    group_window = Window.partitionBy(*keys)
    histogram_df = (
        counts_df.groupBy(*keys, "bucket")
        .agg(F.sum("n").alias("n"))
        .select(
            *keys,
            "bucket",
            (F.sum("n").over(group_window.orderBy("bucket")) - F.col("n")).alias(
                "before"
            ),
            F.sum("n").over(group_window).alias("total"),
        )
    )
    ranked_df = counts_df.withColumn("within", F.sum("n").over(bucket_window))
    rank = F.col("before") + F.col("within")
    percentile_exprs = [
        F.min(
            F.when(rank * 100 >= F.col("total") * percentile, F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        ranked_df.join(histogram_df, [*keys, "bucket"])
        .groupBy(*keys)
        .agg(*percentile_exprs)
    )
