"""DataFrame helpers that avoid re-evaluating expensive expressions and mitigate join skew."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.basics import all_of, any_of, array_or_empty, sorted_set
from claimloom.schemas import validate_schema
from claimloom.sources.scratch import run_concurrently, materialise, scratch_path

_MAX_RANGES = 32
_MAX_PREFIX_LENGTH = 16
_FILTER_BITS = 1 << 23


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression only once per row.

    Predicate pushdown through a projection inlines the projected expression at every reference
    in the filter. The optimiser cannot do this through a generator, so the columns are produced
    by a single-row generator. Filters on other columns are still pushed down to the scan.
    """
    computed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(computed)))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Adaptive query execution broadcasts ``lookup_df`` if its runtime size is small, and otherwise
    splits the skewed partitions of ``df``. It does neither if an aggregation before or after the
    join shares the join's partitioning. Adding a hash of the keys to the join keys prevents that.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(F.concat_ws("|", *keys))
    left_df, right_df = (
        side.withColumn("_key_hash", key_hash) for side in (df, lookup_df)
    )
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate, such as one row per community, without shuffling the large table.

    The optimiser cannot estimate the size of an aggregate, and by the time runtime statistics are
    available it has already shuffled the other side. The summary is therefore materialised first.
    It is broadcast if its files are small enough; otherwise this is a regular skew-aware join.
    """
    return join_lookup(df, materialise(summary_df, "summary"), on, how)


def join_vectors(vectors_df: DataFrame, df: DataFrame, on: str) -> DataFrame:
    """Join vectors to a narrow DataFrame on a unique id, without broadcasting or sorting them.

    The optimiser estimates an array's size as a single element, and sparse vectors compress very
    well on disk. Without the hint, it would treat the vectors as the smaller side of the join.
    """
    return vectors_df.join(df.hint("shuffle_hash"), on)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    Only a bitmap of key hashes is broadcast, at most one megabyte regardless of table size.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(_FILTER_BITS))
    slot = F.shiftright(bit_index, 6).alias("_slot")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(slot).agg(F.bit_or(mask).alias("_bits"))
    joined_df = df.select("*", slot).join(F.broadcast(bitmap_df), "_slot")
    return joined_df.filter(F.col("_bits").bitwiseAND(mask) != 0).select(df.columns)


def split_by_hash(df: DataFrame, keys: Sequence[str], n_shards: int) -> list[DataFrame]:
    """Hash-partition by ``keys`` into ``n_shards`` DataFrames, each reading only its partition."""
    if n_shards <= 1:
        return [df]
    sharded_df = df.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(n_shards)))
    path = scratch_path(df.sparkSession, "shares")
    sharded_df.write.partitionBy("_share").parquet(path)
    stored_df = df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return [
        stored_df.filter(F.col("_share") == shard).drop("_share")
        for shard in range(n_shards)
    ]


def with_collected_set(
    df: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sorted distinct ``value_col`` values per key, or an empty array.

    This collects an entire group into one row, so use it only as a final presentation step. No
    counts or stored tables depend on it.
    """
    sets_df = values_df.groupBy(*keys).agg(sorted_set(value_col).alias(output_col))
    joined_df = df.join(sets_df, list(keys), "left")
    return joined_df.select(
        *df.columns, array_or_empty(F.col(output_col)).alias(output_col)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_by_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union same-schema DataFrames by position, as a balanced tree to speed up query planning."""
    mid = len(dfs) // 2
    return (
        union_by_position(dfs[:mid]).union(union_by_position(dfs[mid:]))
        if mid
        else dfs[0]
    )


def combine_counts(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Combine counts from several DataFrames into one row per key. Missing counts default to 0."""
    union_df = union_by_name(count_dfs)
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*totals)


def count_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the row count per key in ``output_col``."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def _build_pushdown_filter(batch: DataFrame, col_names: Sequence[str]) -> Column:
    """Build a Parquet pushdown predicate covering each column's values with a few narrow ranges.

    Values are grouped by the longest prefix that yields at most ``_MAX_RANGES`` groups, so an old
    outlier id gets its own range instead of widening the range of recent ids.
    """

    def build_range_filter(name: str) -> Column:
        is_string = dict(batch.dtypes)[name] == "string"
        hex_value = F.lpad(F.hex(F.col(name).cast("long")), _MAX_PREFIX_LENGTH, "0")
        string_value = F.col(name) if is_string else hex_value
        lengths = F.explode(F.sequence(F.lit(0), F.lit(_MAX_PREFIX_LENGTH))).alias(
            "length"
        )
        groups = (
            batch.select(name, lengths)
            .groupBy("length", F.left(string_value, "length"))
            .agg(F.min(name).alias("low"), F.max(name).alias("high"))
            .orderBy("length")
            .take((_MAX_PREFIX_LENGTH + 1) * _MAX_RANGES + 1)
        )
        counts = Counter(group.length for group in groups)
        prefix_length = max(
            takewhile(lambda n: counts[n] <= _MAX_RANGES, counts), default=0
        )
        ranges = [
            F.col(name).between(g.low, g.high)
            for g in groups
            if g.length == prefix_length
        ]
        return any_of(ranges) if ranges else F.lit(False)

    return all_of(
        run_concurrently(
            batch.sparkSession,
            *[partial(build_range_filter, name) for name in col_names],
        )
    )


def key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large stored table to the keys in a small batch.

    These tables are clustered by their first key column, then their second. Range predicates on
    both are pushed down, so the scan skips partitions and row groups the batch does not touch.
    """
    keys_df = materialise(batch.select(*keys).distinct(), "batch-keys")
    predicate = _build_pushdown_filter(keys_df, keys[:2])
    return lambda df: join_lookup(
        df.filter(predicate), keys_df, keys, "left_semi"
    ).select(df.columns)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order. Missing columns and failed casts are null."""
    existing_cols = set(df.columns)
    return df.select(
        [
            (F.col(field.name) if field.name in existing_cols else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, enforcing types immediately and NOT NULL at execution time."""
    validate_schema(df, schema)

    def assert_not_null(name: str) -> Column:
        return F.coalesce(
            name, F.raise_error(f"NOT NULL column {name} holds a null")
        ).alias(name)

    return df.select(
        [
            field.name if field.nullable else assert_not_null(field.name)
            for field in schema
        ]
    )
