"""Tests for top-k ranking, exact percentiles and topic assignment."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.ranking import exact_percentiles, top_k
from claimloom.operators.topics import assign_topics
from tests.support.rows import create_df, collect_as_dict, collect_sorted_rows

SCORES = {
    "hot": [
        int(score) for score in np.random.default_rng(0).standard_cauchy(5_000) * 20
    ],
    "one": [7],
    "edges": [-(2**31), 2**31 - 1, 0, 0],
}


def _create_scores_df() -> DataFrame:
    rows = [
        (subreddit, score)
        for subreddit, scores in SCORES.items()
        for score in [*scores, None]
    ]
    return create_df("subreddit string, score int", [*rows, ("unscored", None)])


def _create_silver_df(posts: list[dict]) -> DataFrame:
    base_schema = "subreddit string, id string, score int, created_utc long, flair string, body string"
    rows = [
        {"subreddit": "s", "id": f"p{i:03}", **post} for i, post in enumerate(posts)
    ]
    return create_df(f"{base_schema}, lang string", rows)


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_returns_first_k_sorted_rows_per_group(k):
    top_k_df = top_k(
        _create_scores_df().dropna(), ["subreddit"], [F.desc("score")], k, "rank"
    )
    assert collect_sorted_rows(top_k_df, "subreddit", "rank", "score") == sorted(
        (subreddit, rank, score)
        for subreddit, scores in SCORES.items()
        for rank, score in enumerate(sorted(scores, reverse=True)[:k], 1)
    )


def test_exact_percentiles_use_nearest_rank():
    percentiles = {f"p{percent}": percent for percent in (1, 50, 90, 99, 100)}
    assert collect_sorted_rows(
        exact_percentiles(_create_scores_df(), ["subreddit"], "score", percentiles)
    ) == sorted(
        (
            subreddit,
            *[
                sorted(scores)[math.ceil(p * len(scores) / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for subreddit, scores in SCORES.items()
    )


@pytest.mark.parametrize("seed_posts", [1_000, 100])
def test_topics_separate_disjoint_vocabularies_regardless_of_partitioning(
    lexicon, seed_posts
):
    rng = np.random.default_rng(0)
    posts = [
        {
            "flair": flair,
            "body": " the ".join(f"{flair}{w}" for w in rng.integers(12, size=6)),
        }
        for flair in ["oven", "flour", "yeast"] * 100
    ]
    silver_df = _create_silver_df(
        [posts[0], *posts, {"body": "the and"}, {"subreddit": "mute", "body": "?"}]
    )
    assignments = collect_sorted_rows(
        assign_topics(silver_df, lexicon, 4, seed_posts), "id", "topic", "flair"
    )
    assert len(assignments) == len(posts) + 3
    assert assignments[0][1] == assignments[1][1]
    flair_counts = [
        Counter(
            flair for _, assigned_topic, flair in assignments if assigned_topic == topic
        )
        for topic in range(4)
    ]
    assert sum(max(counts.values(), default=0) for counts in flair_counts) >= 0.9 * len(
        posts
    )
    repartitioned_topics_df = assign_topics(
        silver_df.repartition(3), lexicon, 4, seed_posts
    )
    assert collect_as_dict(repartitioned_topics_df, "id", "topic") == {
        post_id: topic for post_id, topic, _ in assignments
    }
