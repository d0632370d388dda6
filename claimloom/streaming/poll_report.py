"""Streaming report of message, post and new-post counts per poll window.

A message counts towards its own window however late it arrives, so a watermark could never evict
state. State is therefore stored in tables rather than in executor memory, and each batch reads and
writes only the affected posts and windows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.basics import all_not_null
from claimloom.operators.frames import key_filter, union_by_name
from claimloom.operators.parsing import parse_messages
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, POST_KEY
from claimloom.sources.store import Append, Store, Upsert, Write
from claimloom.streaming.batches import Batch, run_stream

REPORT_TABLE = "poll_report"
OBSERVATIONS_TABLE = "poll_sightings"
POLL_SECONDS = 600

_WINDOW_KEY = ["subreddit", "window_start"]
_OBSERVATION_KEY = [*POST_KEY, "window_start"]
_COUNT_COLUMNS = ["n_messages", "n_posts", "n_new"]


def _compute_new_post_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``n_new`` deltas: +1 for a post's new first-seen window, -1 for its previous one."""
    first_seen_changes = (
        union_by_name([incoming, existing.withColumn("before", F.col("window_start"))])
        .groupBy(POST_KEY)
        .agg(F.min("window_start").alias("now"), F.min("before").alias("before"))
        .filter(~F.col("now").eqNullSafe(F.col("before")))
    )
    deltas = F.stack(F.lit(2), "now", F.lit(1), "before", F.lit(-1)).alias(
        "window_start", "n_new"
    )
    return first_seen_changes.select("subreddit", deltas).filter(
        F.isnotnull("window_start")
    )


def _build_report_writes(store: Store, batch: Batch) -> dict[str, Write]:
    messages = batch.rows
    incoming = messages.select(_OBSERVATION_KEY).distinct()
    has_report = store.has(REPORT_TABLE)
    existing = (
        key_filter(messages, POST_KEY)(store.read(OBSERVATIONS_TABLE))
        if has_report
        else incoming.limit(0)
    )
    new_observations = incoming.join(existing, _OBSERVATION_KEY, "left_anti")
    changes = [
        messages.select(*_WINDOW_KEY, F.lit(1).alias("n_messages"), "last_arrival"),
        new_observations.select(*_WINDOW_KEY, F.lit(1).alias("n_posts")),
        _compute_new_post_deltas(incoming, existing),
    ]
    if has_report:
        affected_windows = messages.select(_WINDOW_KEY).union(
            existing.select(_WINDOW_KEY)
        )
        changes.append(
            key_filter(affected_windows, _WINDOW_KEY)(store.read(REPORT_TABLE))
        )
    counts = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    last_arrival = F.max("last_arrival").alias("last_arrival")
    report = union_by_name(changes).groupBy(_WINDOW_KEY).agg(*counts, last_arrival)
    return {
        OBSERVATIONS_TABLE: Append(
            new_observations, COMMUNITY_PARTITION_COLUMNS, ["id"]
        ),
        REPORT_TABLE: Upsert(report, _WINDOW_KEY),
    }


def maintain_poll_report(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
    poll_seconds: int = POLL_SECONDS,
) -> StreamingQuery:
    """Update ``poll_report`` with message, post and new-post counts per community and window."""
    epoch_seconds = F.unix_seconds("ingest_ts")
    window_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(poll_seconds))
    )
    observations = (
        parse_messages(messages)
        .filter(all_not_null(*POST_KEY, "ingest_ts"))
        .select(*POST_KEY, window_start, "log_ts")
        .toDF(*_OBSERVATION_KEY, "last_arrival")
    )
    return run_stream(
        observations, store, partial(_build_report_writes, store), checkpoint, every
    )
