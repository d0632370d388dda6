"""Validation, deduplication and metrics for the bronze layer, where each row is a post snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.basics import all_not_null, matching_rules, null_rules
from claimloom.functions.privacy import DELETED_AUTHOR
from claimloom.functions.times import utc_date
from claimloom.operators.frames import count_by, union_by_name
from claimloom.operators.ranking import top_k
from claimloom.schemas import (
    BRONZE_SCHEMA,
    DUMP_SOURCE,
    POLL_SOURCE,
    POST_KEY,
    POST_KINDS,
    validate_schema,
    required_columns,
)
from claimloom.targets import UNIQUE_ID_RATE

# Columns required to identify a row as a post.
IDENTIFYING_COLUMNS = ["id", "subreddit", "created_utc"]

# 2^14 entries give a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def is_identifiable() -> Column:
    """Check whether a bronze row has an id, a subreddit and a creation time."""
    return all_not_null(*IDENTIFYING_COLUMNS)


def with_violations(bronze: DataFrame) -> DataFrame:
    """Add ``reasons``, the declared constraints that each row violates; empty for valid rows."""
    validate_schema(bronze, BRONZE_SCHEMA)
    rules = {
        **null_rules(required_columns(BRONZE_SCHEMA)),
        "bad_kind": ~F.col("kind").isin(POST_KINDS),
        "bad_source": ~F.col("ingest_source").isin(POLL_SOURCE, DUMP_SOURCE),
    }
    return bronze.withColumn("reasons", matching_rules(rules))


def unidentifiable_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that have a null identifying column, with their ``reasons``."""
    reasons = matching_rules(null_rules(IDENTIFYING_COLUMNS))
    return bronze.filter(~is_identifiable()).withColumn("reasons", reasons)


def with_flair(bronze: DataFrame) -> DataFrame:
    """Select the bronze columns and ``flair``, which is null if the loader does not supply it."""
    flair = F.col("flair") if "flair" in bronze.columns else F.lit(None).cast("string")
    return bronze.select(*BRONZE_SCHEMA.names, flair.alias("flair"))


def get_latest_posts(bronze: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping the latest record of each with all its columns.

    Ties are broken by score and then by the remaining columns, all descending, so the result does
    not depend on row order. Even heavily duplicated posts are reduced to one row per input
    partition before the shuffle.
    """
    precedence = dict.fromkeys(["ingest_ts", "score", *bronze.columns])
    order = [F.desc(name) for name in precedence if name not in POST_KEY]
    return top_k(bronze.filter(is_identifiable()), POST_KEY, order, 1)


def with_created_date(bronze: DataFrame) -> DataFrame:
    """Add ``created_date``, the UTC creation date; null for implausible timestamps."""
    return bronze.withColumn("created_date", utc_date(F.col("created_utc")))


def daily_counts(df: DataFrame) -> DataFrame:
    """Return row, post and comment counts and the last ingest time per subreddit and creation date."""
    return df.groupBy("subreddit", "created_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("kind") == "post").alias("n_posts"),
        F.count_if(F.col("kind") == "comment").alias("n_comments"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def summarise_loads(bronze: DataFrame) -> DataFrame:
    """Summarise rows, distinct ids and the creation time range per subreddit, source and kind."""
    return bronze.groupBy("subreddit", "ingest_source", "kind").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"),
    )


def summarise_lineage(bronze: DataFrame) -> DataFrame:
    """Count loaded, invalid, current and superseded rows per subreddit, source and pipeline version."""
    group_keys = ["subreddit", "ingest_source", "pipeline_version"]
    load_stats = bronze.groupBy(group_keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_identifiable()).alias("n_invalid"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    current_counts = count_by(get_latest_posts(bronze), group_keys, "n_current")
    n_rows = F.sum("n_rows")
    n_invalid = F.sum("n_invalid")
    n_current = F.coalesce(F.sum("n_current"), F.lit(0))
    return (
        union_by_name([load_stats, current_counts])
        .groupBy(group_keys)
        .agg(
            n_rows.alias("n_rows"),
            n_invalid.alias("n_invalid"),
            n_current.alias("n_current"),
            (n_rows - n_invalid - n_current).alias("n_superseded"),
            F.min("first_ingest_ts").alias("first_ingest_ts"),
            F.max("last_ingest_ts").alias("last_ingest_ts"),
        )
    )


def summarise_source_overlap(bronze: DataFrame) -> DataFrame:
    """Count posts from dumps, polls or both, and measure row duplication, per subreddit."""
    source = F.col("ingest_source")
    posts = (
        bronze.filter(all_not_null(*POST_KEY))
        .groupBy(POST_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(source.eqNullSafe(DUMP_SOURCE)).alias("dumped"),
            F.bool_or(source.eqNullSafe(POLL_SOURCE)).alias("polled"),
            (F.min("score") < F.max("score")).alias("score_differs"),
        )
    )
    in_dump = F.col("dumped")
    in_poll = F.col("polled")
    unique_rate = F.count("*") / F.sum("n_rows")
    return posts.groupBy("subreddit").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_posts"),
        F.count_if(in_dump & ~in_poll).alias("n_dump_only"),
        F.count_if(~in_dump & in_poll).alias("n_poll_only"),
        F.count_if(in_dump & in_poll).alias("n_both"),
        F.count_if(~in_dump & ~in_poll).alias("n_neither"),
        F.count_if("score_differs").alias("n_score_differs"),
        unique_rate.alias("unique_id_rate"),
        (unique_rate < UNIQUE_ID_RATE).alias("needs_dedup"),
    )


def estimate_unique_ids(bronze: DataFrame) -> DataFrame:
    """Estimate distinct posts and authors per subreddit in one pass, shuffling only small sketches.

    Theta sketches keep the smallest hashes, so the estimates do not depend on row order.
    """

    def estimate_distinct(column: Column) -> Column:
        # Sketches skip empty strings; hash first so they are counted like any other value.
        hashed = F.when(column.isNotNull(), F.xxhash64(column))
        return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, _SKETCH_LOG_SIZE))

    author = F.when(F.col("author") != DELETED_AUTHOR, F.lower("author"))
    estimates = (
        bronze.filter(all_not_null(*POST_KEY))
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_rows"),
            F.least(estimate_distinct(F.col("id")), F.count("*")).alias("approx_posts"),
            estimate_distinct(author).alias("approx_authors"),
        )
    )
    return estimates.withColumn(
        "approx_unique_rate", F.col("approx_posts") / F.col("n_rows")
    )
