"""Incrementally update per-triple claim totals without reprocessing history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.claims import additive_aggregates, with_source_posts
from claimloom.operators.frames import combine_counts, count_by, key_filter
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, TRIPLE_KEY
from claimloom.sources.store import Append, Store, Upsert, Write
from claimloom.streaming.batches import Batch, run_stream

TOTALS_TABLE = "claim_totals"
# One row per (triple, asserter) and per (triple, post). This gives exact distinct counts without
# an unbounded set, and lets a batch append its new sources instead of rewriting a list.
ASSERTERS_TABLE = "claim_asserters"
SOURCES_TABLE = "claim_sources"

_CLAIM_VALUE_COLUMNS = [
    "asserter_hash",
    "score",
    "sentiment",
    "stance",
    "source_post_id",
]


def _build_totals_writes(store: Store, batch: Batch) -> dict[str, Write]:
    claims = batch.rows
    partial_totals = [batch.rows.groupBy(TRIPLE_KEY).agg(*additive_aggregates())]
    batch_key_filter = (
        key_filter(claims, TRIPLE_KEY) if store.has(TOTALS_TABLE) else None
    )

    def get_new_pairs(table: str, column: str) -> DataFrame:
        pairs = (
            claims.filter(F.isnotnull(column)).select(*TRIPLE_KEY, column).distinct()
        )
        return (
            pairs.join(batch_key_filter(store.read(table)), pairs.columns, "anti")
            if batch_key_filter
            else pairs
        )

    new_asserters = get_new_pairs(ASSERTERS_TABLE, "asserter_hash")
    partial_totals.append(count_by(new_asserters, TRIPLE_KEY, "n_asserters"))
    if batch_key_filter:
        partial_totals.append(batch_key_filter(store.read(TOTALS_TABLE)))
    return {
        TOTALS_TABLE: Upsert(combine_counts(TRIPLE_KEY, *partial_totals), TRIPLE_KEY),
        ASSERTERS_TABLE: Append(new_asserters, COMMUNITY_PARTITION_COLUMNS, TRIPLE_KEY),
        SOURCES_TABLE: Append(
            get_new_pairs(SOURCES_TABLE, "source_post_id"),
            COMMUNITY_PARTITION_COLUMNS,
            TRIPLE_KEY,
        ),
    }


def maintain_claim_totals(
    claims: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of claims into the totals of the affected triples."""
    projected = claims.select(*TRIPLE_KEY, *_CLAIM_VALUE_COLUMNS)
    return run_stream(
        projected, store, partial(_build_totals_writes, store), checkpoint, every
    )


def read_claim_totals(store: Store) -> DataFrame:
    """Return the current totals with each triple's mean sentiment and list of source posts."""
    version = store.version().number
    totals = store.read(TOTALS_TABLE, version).select(
        *TRIPLE_KEY,
        "n_claims",
        "n_supports",
        "n_contests",
        "n_asserters",
        F.when(F.col("n_scores") > 0, F.col("sum_score")).alias("sum_score"),
        F.try_divide("sum_sentiment", "n_sentiments").alias("avg_sentiment"),
    )
    return with_source_posts(totals, store.read(SOURCES_TABLE, version))
