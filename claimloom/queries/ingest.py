"""Queries that ingest dumps, polls and the message log into bronze and report on that layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators import bronze as raw
from claimloom.operators.frames import split_by_hash
from claimloom.operators.parsing import field_profile, parse_messages
from claimloom.plans import ingest
from claimloom.plans.reports import publish_report
from claimloom.queries.inputs import Inputs
from claimloom.schemas import BRONZE_SCHEMA
from claimloom.sources.message_log import FolderLog
from claimloom.sources.scratch import run_concurrently, scratch_path
from claimloom.sources.store import Store
from claimloom.streaming import bronze as streams
from claimloom.streaming.poll_report import REPORT_TABLE, maintain_poll_report


def dump_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive dumps into an empty bronze table, one row per non-blank line."""
    bronze = Store.temporary(spark, "bronze")
    ingest.load_dumps(Inputs(spark, data_dir).dump_files(), bronze)
    return bronze.read(ingest.POSTS)


def dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines that fail bronze validation, with source file and failure reasons."""
    bronze = Store.temporary(spark, "bronze")
    ingest.load_dumps_with_quarantine(Inputs(spark, data_dir).dump_files(), bronze)
    return bronze.read(ingest.QUARANTINED_LINES)


def dump_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the dumps, flagging the fields loaded into bronze."""
    return field_profile(Inputs(spark, data_dir).spread("dump_lines"))


def poll_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polled API objects as keyed JSON messages, and read them back decoded."""
    log = FolderLog(spark, scratch_path(spark, "log"))
    published = ingest.publish_listings(Inputs(spark, data_dir)["api_listings"], log)
    publish_report("published_messages", published, Store.temporary(spark, "reports"))
    return parse_messages(log.read()).select(
        F.col("msg_key").cast("string"), *BRONZE_SCHEMA.names
    )


def stream_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into an empty bronze table: exactly one row per message."""
    bronze = Store.temporary(spark, "bronze")
    for messages in Inputs(spark, data_dir).growing_log():
        streams.append_messages(messages, bronze, bronze.checkpoint)
    return bronze.read(ingest.POSTS)


def hybrid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into a bronze table, batch-loading the dumps into it between streaming runs."""
    inputs = Inputs(spark, data_dir)
    bronze = Store.temporary(spark, "bronze")
    for run_index, messages in enumerate(inputs.growing_log()):
        streams.append_messages(messages, bronze, bronze.checkpoint)
        if run_index == 0:
            ingest.load_dumps(inputs.dump_files(), bronze)
    return raw.summarise_loads(bronze.read(ingest.POSTS))


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze's small files while the stream appends a batch, and count rows and files."""
    inputs = Inputs(spark, data_dir)
    bronze = Store.temporary(spark, "bronze")
    appends = map(
        ingest.append_posts,
        split_by_hash(inputs["bronze_posts"], ["id", "ingest_ts"], 3),
    )
    run_concurrently(
        spark, *[partial(bronze.commit, {ingest.POSTS: append}) for append in appends]
    )
    log_replay = inputs.growing_log()
    streams.append_messages(next(log_replay), bronze, bronze.checkpoint)
    rewritten = bronze.rewrite(ingest.POSTS)
    streams.append_messages(next(log_replay), bronze, bronze.checkpoint)
    bronze.compact(ingest.POSTS, rewritten)
    return ingest.compaction_report(bronze, rewritten)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed messages that violate the bronze schema, with log position and reasons."""
    bronze = Store.temporary(spark, "bronze")
    for messages in Inputs(spark, data_dir).growing_log():
        streams.route_messages(messages, bronze, bronze.checkpoint)
    return bronze.read(streams.DEAD_LETTER_TABLE).select(
        *streams.LOG_POSITION_COLUMNS, "n_bytes", "reasons"
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed messages for the same post within 24 hours."""
    store = Store.temporary(spark, "fresh")
    for messages in Inputs(spark, data_dir).growing_log():
        streams.append_deduplicated_messages(messages, store, store.checkpoint)
    deduplicated = store.read(streams.DEDUPLICATED_MESSAGES_TABLE)
    return deduplicated.select(
        *streams.LOG_POSITION_COLUMNS, "subreddit", "id", "score"
    )


def stream_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, posts and new posts per community and ten-minute poll window."""
    store = Store.temporary(spark, "polls")
    for messages in Inputs(spark, data_dir).growing_log():
        maintain_poll_report(messages, store, store.checkpoint)
    return store.read(REPORT_TABLE)


def bronze_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that violate a declared constraint, with all failure reasons."""
    store = Store.temporary(spark, "validated")
    ingest.split_by_validity(Inputs(spark, data_dir)["bronze_posts"], store)
    return store.read(ingest.QUARANTINED_POSTS).select(
        "subreddit",
        "id",
        "created_utc",
        "kind",
        "ingest_ts",
        "ingest_source",
        "reasons",
    )


def bronze_daily_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition bronze by community and creation date, and count the rows in each partition."""
    store = Store.temporary(spark, "daily")
    ingest.lay_out_by_day(Inputs(spark, data_dir)["bronze_posts"], store)
    return raw.daily_counts(store.read(ingest.POSTS_BY_DAY))


def lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and still-current bronze rows by ingest source and pipeline version."""
    return raw.summarise_lineage(Inputs(spark, data_dir)["bronze_posts"])


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post overlap between dumps and polls, and row duplication in bronze."""
    return raw.summarise_source_overlap(Inputs(spark, data_dir)["bronze_posts"])


def unique_id_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posts, distinct authors and the unique-id rate per community."""
    return raw.estimate_unique_ids(Inputs(spark, data_dir)["bronze_posts"])


def posts_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each post across overlapping dumps and polls."""
    return raw.get_latest_posts(Inputs(spark, data_dir)["bronze_posts"])
