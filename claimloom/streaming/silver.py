"""Incrementally update silver from the message log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.bronze import with_flair
from claimloom.operators.frames import union_by_name
from claimloom.operators.lexicon import Lexicon
from claimloom.operators.parsing import parse_messages
from claimloom.operators.silver import CleaningRules
from claimloom.plans.ingest import POSTS, append_posts
from claimloom.plans.silver import silver_changes
from claimloom.schemas import BRONZE_SCHEMA
from claimloom.sources.store import Store, Write
from claimloom.streaming.batches import Batch, run_stream


def maintain_silver(
    messages: DataFrame,
    bronze: Store,
    silver: Store,
    lexicon: Lexicon,
    rules: CleaningRules,
    checkpoint: str,
    every: str | None = None,
    archive: DataFrame | None = None,
) -> StreamingQuery:
    """Append each batch to bronze, then insert, update or delete its posts in silver.

    Each post in a batch is recomputed from all its observations in ``bronze`` and in an optional
    ``archive`` of older bronze rows. Silver therefore matches a full rebuild regardless of arrival
    order, and does not need to retain plaintext names or dropped posts as state.
    """

    def build_writes(batch: Batch) -> dict[str, Write]:
        batch.commit(bronze, {POSTS: append_posts(batch.rows)})
        history = [df for df in (bronze.read(POSTS), archive) if df is not None]
        return silver_changes(
            batch.rows, union_by_name(map(with_flair, history)), lexicon, rules
        )

    parsed = parse_messages(messages).select(BRONZE_SCHEMA.names)
    return run_stream(parsed, silver, build_writes, checkpoint, every)
