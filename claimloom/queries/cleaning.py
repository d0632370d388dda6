"""Bronze-to-silver queries: the individual cleaning steps and the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators import silver as cleaning
from claimloom.operators.bronze import get_latest_posts
from claimloom.operators.threads import resolve_threads
from claimloom.plans.ingest import POSTS
from claimloom.plans.reports import publish_report
from claimloom.plans.silver import build_silver
from claimloom.queries.inputs import CLEANING_RULES, Inputs
from claimloom.schemas import POST_KEY
from claimloom.sources.scratch import run_concurrently
from claimloom.sources.store import Store
from claimloom.streaming.silver import maintain_silver


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver by deduplicating, pseudonymising, normalising and filtering bronze posts."""
    inputs = Inputs(spark, data_dir)
    silver_store = Store.temporary(spark, "silver")
    build_silver(inputs["bronze_posts"], inputs.lexicon, CLEANING_RULES, silver_store)
    return silver_store.read(POSTS)


def stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then incrementally apply upserts and deletes from the message stream."""
    inputs = Inputs(spark, data_dir)
    archive_df = inputs["bronze_posts"]
    lexicon = inputs.lexicon
    bronze_store = Store.temporary(spark, "bronze")
    silver_store = Store.temporary(spark, "silver")
    build_silver(archive_df, lexicon, CLEANING_RULES, silver_store)
    for log in inputs.growing_log():
        maintain_silver(
            log,
            bronze_store,
            silver_store,
            lexicon,
            CLEANING_RULES,
            silver_store.checkpoint,
            archive=archive_df,
        )
    return silver_store.read(POSTS)


def posts_pseudonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the author and ``u/`` mentions in each bronze row with salted hashes."""
    return cleaning.pseudonymise(
        Inputs(spark, data_dir)["bronze_posts"], CLEANING_RULES.salt
    )


def name_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver posts that still contain a plaintext username."""
    inputs = Inputs(spark, data_dir)
    return cleaning.find_leaked_usernames(
        inputs.silver(), inputs["bronze_posts"], CLEANING_RULES.salt
    )


def text_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs, markdown and emoji from each bronze row's text, also returning the raw text."""
    return cleaning.normalise_texts(Inputs(spark, data_dir).spread("bronze_posts"))


def language_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each bronze row's language from stop words and flag whether silver allows it."""
    inputs = Inputs(spark, data_dir)
    return cleaning.detect_languages(
        inputs.spread("bronze_posts"), inputs.lexicon, CLEANING_RULES
    )


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality suite on bronze and count failures per community and expectation."""
    inputs = Inputs(spark, data_dir)
    report_df = cleaning.check_expectations(
        inputs.spread("bronze_posts"), inputs.lexicon, CLEANING_RULES
    )
    return publish_report(
        "quality_expectations", report_df, Store.temporary(spark, "reports")
    )


def discard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and discarded bronze rows per community, broken down by discard reason."""
    inputs = Inputs(spark, data_dir)
    bronze_df = inputs["bronze_posts"]
    return cleaning.count_outcomes(
        bronze_df, cleaning.classify_posts(bronze_df, inputs.lexicon, CLEANING_RULES)
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's latest version with its thread root, depth and ``in_silver`` flag."""
    inputs = Inputs(spark, data_dir)
    threads_df, silver_keys_df = run_concurrently(
        spark,
        lambda: resolve_threads(get_latest_posts(inputs["bronze_posts"])),
        inputs.stored_silver,
    )
    flagged_df = threads_df.join(
        silver_keys_df.withColumn("in_silver", F.lit(True)), POST_KEY, "left"
    )
    return flagged_df.fillna(False, ["in_silver"])
