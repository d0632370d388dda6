"""Streams match batch results for any micro-batch split and write exactly once across a crash.

All messages, including corrupt ones, are synthetic.
"""

from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from claimloom.sources.message_log import FolderLog
from claimloom.sources.store import Append, Store
from claimloom.streaming import bronze as streams
from claimloom.streaming.claims import maintain_claim_totals, read_claim_totals
from claimloom.streaming.poll_report import REPORT_TABLE, maintain_poll_report
from tests.support.rows import NOON, message, table, collect_sorted_rows

HOUR = timedelta(hours=1)


class CrashingStore(Store):
    """Store that fails once, after its second commit but before Spark checkpoints the batch."""

    has_crashed = False

    def commit(self, writes, **options):
        version = super().commit(writes, **options)
        if version.number == 2 and not self.has_crashed:
            self.has_crashed = True
            raise ConnectionError("power cut")
        return version


@pytest.fixture
def store(spark, tmp_path) -> CrashingStore:
    return CrashingStore(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(spark, tmp_path: Path, store) -> Callable:
    """Return a function that appends each batch to a log and processes it, restarting after the crash."""

    def run_batches(
        process_stream: Callable[[DataFrame], object], *batches: DataFrame
    ) -> None:
        log = FolderLog(spark, str(tmp_path / "log"), batches[0].schema)
        for batch_df in batches:
            log.append(batch_df)
            try:
                process_stream(log.stream())
            except Exception as exc:
                assert "power cut" in str(exc)
                process_stream(log.stream())
        assert store.has_crashed

    return run_batches


def _create_messages_df(*rows: dict) -> DataFrame:
    return table("log_messages", rows)


def test_drops_duplicates_until_state_expires_after_one_day(feed, store):
    def create_batch_df(*arrivals: tuple[int, str | None]) -> DataFrame:
        return _create_messages_df(
            *[message(NOON + hours * HOUR, id=post_id) for hours, post_id in arrivals]
        )

    feed(
        lambda stream_df: streams.append_deduplicated_messages(
            stream_df, store, store.checkpoint
        ),
        create_batch_df((0, "a"), (1, "a"), (1, "b"), (1, None)),
        create_batch_df((23, "a"), (23, "b"), (80, "c")),
        create_batch_df((81, "a"), (81, "c")),
    )
    deduplicated_rows = collect_sorted_rows(
        store.read(streams.DEDUPLICATED_MESSAGES_TABLE), "id", "log_ts"
    )
    assert [post_id for post_id, _ in deduplicated_rows] == ["a", "a", "b", "c"]
    assert all(
        curr[1] - prev[1] >= 24 * HOUR
        for prev, curr in pairwise(deduplicated_rows)
        if prev[0] == curr[0]
    )


def test_dedup_keeps_new_posts_regardless_of_partition_lag(feed, store):
    feed(
        lambda stream_df: streams.append_deduplicated_messages(
            stream_df, store, store.checkpoint
        ),
        _create_messages_df(message(NOON, id="old")),
        _create_messages_df(message(NOON + 500 * HOUR, id="recent")),
        _create_messages_df(
            message(NOON - HOUR, id="old"), message(NOON, id="lagging")
        ),
    )
    assert collect_sorted_rows(
        store.read(streams.DEDUPLICATED_MESSAGES_TABLE), "id"
    ) == [("lagging",), ("old",), ("recent",)]


def test_late_message_reassigns_post_to_earlier_poll_window(feed, store):
    feed(
        lambda stream_df: maintain_poll_report(stream_df, store, store.checkpoint),
        _create_messages_df(message(id="a"), message(id="a"), message(id="b")),
        _create_messages_df(
            message(id="a", ingest_ts=NOON - timedelta(microseconds=1)), message(id="b")
        ),
    )
    window_minute = F.minute("window_start")
    report_rows = collect_sorted_rows(
        store.read(REPORT_TABLE), window_minute, "n_messages", "n_posts", "n_new"
    )
    assert report_rows == [(0, 4, 2, 1), (50, 1, 1, 1)]


def test_incremental_claim_totals_match_batch_aggregation(feed, store):
    base_claim = {"asserter_hash": "ann", "source_post_id": "b"}
    feed(
        lambda stream_df: maintain_claim_totals(stream_df, store, store.checkpoint),
        table(
            "claims",
            [{**base_claim, "sentiment": 1.0}, {"rel_type": "RARE", "score": None}],
        ),
        table(
            "claims",
            [
                {**base_claim, "stance": "contest"},
                {"asserter_hash": None, "sentiment": 0.0},
            ],
        ),
    )
    assert collect_sorted_rows(read_claim_totals(store)) == [
        ("baking", 1, "NEEDS", 2, 3, 2, 1, 1, 3, 0.5, ["b", "p2"]),
        ("baking", 1, "RARE", 2, 1, 1, 0, 1, None, None, ["p2"]),
    ]
