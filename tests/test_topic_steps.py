"""Test that single-task and join-based clustering of a community assign the same topics."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimloom.operators import topics
from tests.support.rows import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def silver():
    # Synthetic posts use three overlapping vocabularies so some change topic between iterations.
    rng = np.random.default_rng(0)
    posts = [
        (
            subreddit,
            f"p{n}",
            " ".join(f"w{w}" for w in rng.integers(16, size=n % 7) + n % 3 * 12),
        )
        for subreddit, n_posts in (("large", 240), ("small", 90))
        for n in range(n_posts)
    ]
    df = create_df("subreddit string, id string, body string", posts)
    return df.selectExpr(
        "*", "string(null) flair", "1 score", "1L created_utc", "'en' lang"
    )


def test_join_based_clustering_matches_single_task_clustering(
    silver, lexicon, monkeypatch
):
    single_task_rows = collect_sorted_rows(topics.assign_topics(silver, lexicon, 3, 40))
    monkeypatch.setattr(topics, "_STEPS_PER_SHUFFLE", 1)
    for max_task_entries in (0, 400):
        assert (
            collect_sorted_rows(
                topics.assign_topics(silver, lexicon, 3, 40, max_task_entries)
            )
            == single_task_rows
        )
