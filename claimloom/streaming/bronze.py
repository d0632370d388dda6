"""Streaming ingestion from the message log into bronze."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.basics import all_not_null
from claimloom.operators.parsing import parse_messages
from claimloom.operators.ranking import top_k
from claimloom.plans.ingest import POSTS, append_posts
from claimloom.schemas import BRONZE_SCHEMA, POST_KEY
from claimloom.sources.store import Append, Store, Write
from claimloom.streaming.batches import Batch, run_stream

DEAD_LETTER_TABLE = "dead_letters"
DEDUPLICATED_MESSAGES_TABLE = "fresh_messages"
LOG_POSITION_COLUMNS = ["log_partition", "log_offset", "log_ts"]


def append_messages(
    messages: DataFrame, bronze: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append one bronze row per message, including late and malformed messages."""
    parsed = parse_messages(messages).select(BRONZE_SCHEMA.names)

    def build_writes(batch: Batch) -> dict[str, Write]:
        return {POSTS: append_posts(batch.rows)}

    return run_stream(parsed, bronze, build_writes, checkpoint, every, reads_once=True)


def route_messages(
    messages: DataFrame, bronze: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append valid messages to bronze and invalid ones to the dead-letter table in one commit."""

    def build_writes(batch: Batch) -> dict[str, Write]:
        is_valid = F.size("reasons") == 0
        rejected = batch.rows.filter(~is_valid).select(
            *LOG_POSITION_COLUMNS,
            F.length("msg_value").alias("n_bytes"),
            "reasons",
            "msg_key",
            "msg_value"
        )
        return {
            POSTS: append_posts(batch.rows.filter(is_valid)),
            DEAD_LETTER_TABLE: Append(rejected),
        }

    return run_stream(parse_messages(messages), bronze, build_writes, checkpoint, every)


def append_deduplicated_messages(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    dedup_window: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Append messages, dropping those within ``dedup_window`` of a stored row for the same post.

    The window uses log arrival time, so a post is never dropped for being old. The output table
    serves as state: it is partitioned by period, and a batch reads only its own and adjacent
    periods. There is no watermark, so new posts are accepted regardless of partition lag.
    """
    window_micros = dedup_window // timedelta(microseconds=1)
    arrival_micros = F.unix_micros("log_ts")
    parsed = parse_messages(messages).filter(all_not_null(*POST_KEY))
    parsed = parsed.select(
        *LOG_POSITION_COLUMNS,
        *BRONZE_SCHEMA.names,
        F.floor(arrival_micros / window_micros).alias("period")
    )

    def build_writes(batch: Batch) -> dict[str, Write]:
        deduplicated = top_k(
            batch.rows, POST_KEY, ["log_ts", "log_partition", "log_offset"], 1
        )
        if store.has(DEDUPLICATED_MESSAGES_TABLE):
            periods = batch.rows.agg(F.collect_set("period")).first()[0]
            period_filter = F.col("period").isin(
                {p + offset for p in periods for offset in (-1, 0, 1)}
            )
            existing = (
                store.read(DEDUPLICATED_MESSAGES_TABLE)
                .filter(period_filter)
                .select(*POST_KEY, arrival_micros)
            )
            existing = existing.toDF("passed_subreddit", "passed_id", "passed_at")
            is_same_post = F.expr("subreddit = passed_subreddit AND id = passed_id")
            is_duplicate = is_same_post & (
                F.abs(arrival_micros - F.col("passed_at")) < window_micros
            )
            deduplicated = deduplicated.join(existing, is_duplicate, "left_anti")
        return {DEDUPLICATED_MESSAGES_TABLE: Append(deduplicated, ["period"])}

    return run_stream(parsed, store, build_writes, checkpoint, every)
