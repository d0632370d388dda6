"""Cluster each community's posts into topics based on their terms.

Runs spherical k-means for all communities at once, on all posts and with untruncated centroids.
Only the initialisation uses a bounded sample, clustered in one task per community, which saves
most of the iterations.

A community whose term count fits in one task runs many iterations there per shuffle of its posts.
For larger ones, the centroids are a ``(subreddit, topic, term, weight)`` table and each iteration
takes two joins. Both strategies compute the same iterations and share one convergence check.
"""

from collections.abc import Iterator
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import (
    count_by,
    join_summary,
    join_lookup,
    union_by_name,
)
from claimloom.operators.lexicon import Lexicon
from claimloom.operators.phrases import with_terms
from claimloom.operators.ranking import top_k
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, POST_KEY
from claimloom.sources.scratch import materialise, materialise_with_metric

SEED_POSTS = 5_000
# Maximum number of (post, term) pairs clustered in one task; each array over them takes 24 MB.
TASK_ENTRIES = 3_000_000

_TERM = ["subreddit", "term"]
_TOPIC = ["subreddit", "topic"]
_RESTARTS = 3
# Stop iterating once at most this fraction of the posts is reassigned.
_TOLERANCE = 0.005
# Integer weights make sums independent of summation order.
_WEIGHT_SCALE = 1_000_000
# A term that occurs in only one post cannot link posts, so it gets a near-zero IDF.
_LONE_WORD_RARITY = 0.01
_STEPS_PER_SHUFFLE = 16

# Yields the topic assignments and the number of reassigned posts for each iteration.
_Iterations = Iterator[tuple[DataFrame, int]]


def _init_topics(sample: pa.Table, k: int) -> pa.Table:
    """Return the assignments from the best of several k-means runs on one community's sample."""
    sample = sample.sort_by([("id", "ascending"), ("term", "ascending")])
    post_idx = sample["id"].combine_chunks().dictionary_encode().indices.to_numpy()
    vocabulary, term_idx = np.unique(sample["term"].to_numpy(), return_inverse=True)
    values = sample["value"].to_numpy() / _WEIGHT_SCALE
    _, offsets = np.unique(post_idx, return_index=True)

    def run_kmeans(seed: int) -> tuple[float, np.ndarray]:
        topics = np.random.default_rng(seed).permutation(len(offsets)) % k
        change_rate = 1.0
        while change_rate > _TOLERANCE / 5:
            flat_idx = topics[post_idx] * len(vocabulary) + term_idx
            sums = np.bincount(flat_idx, values, k * len(vocabulary)).reshape(k, -1)
            centroids = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
            )
            cosines = np.add.reduceat(
                centroids.take(term_idx, axis=1) * values, offsets, axis=1
            ).round(9)
            previous, topics = topics, cosines.argmax(axis=0)
            change_rate = np.mean(previous != topics)
        return cosines.max(axis=0).sum(), topics

    _, topics = max(map(run_kmeans, range(_RESTARTS)), key=lambda result: result[0])
    return (
        sample.select(POST_KEY)
        .take(offsets)
        .append_column("topic", [topics.astype(np.int32)])
    )


def _l2_normalise(df: DataFrame, group_key: list[str], column: str) -> DataFrame:
    norms = df.groupBy(group_key).agg(F.sqrt(F.sum(F.pow(column, 2))).alias("length"))
    scaled = F.round(F.col(column) / F.col("length") * _WEIGHT_SCALE).cast("long")
    return (
        join_lookup(df, norms, group_key, "inner")
        .withColumn(column, scaled)
        .drop("length")
    )


def _tf_idf(posts: DataFrame) -> DataFrame:
    """Return each post's sparse TF-IDF unit vector as ``(subreddit, id, term, value)`` rows."""
    entries = posts.select(*POST_KEY, F.explode("terms").alias("term"))
    sizes = count_by(posts, COMMUNITY_PARTITION_COLUMNS, "size")
    terms = join_lookup(
        count_by(entries, _TERM, "n_posts"), sizes, COMMUNITY_PARTITION_COLUMNS, "inner"
    )
    smoothed_idf = F.log1p(F.col("size") / F.col("n_posts"))
    idf = F.when(F.col("n_posts") > 1, smoothed_idf).otherwise(_LONE_WORD_RARITY)
    weighted = join_lookup(
        entries, terms.select(*_TERM, idf.alias("value")), _TERM, "inner"
    )
    return _l2_normalise(weighted, POST_KEY, "value")


def compute_topic_centroids(vectors: DataFrame, topics: DataFrame) -> DataFrame:
    """Return each topic's L2-normalised centroid as ``(subreddit, topic, term, weight)`` rows."""
    grouped = vectors.join(topics, POST_KEY).groupBy(*_TOPIC, "term")
    return _l2_normalise(grouped.agg(F.sum("value").alias("weight")), _TOPIC, "weight")


def _assign_nearest_topics(
    vectors: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    product = F.col("value") * F.col("weight")
    cosines = F.array(
        [F.sum(F.when(F.col("topic") == n, product).otherwise(0)) for n in range(k)]
    )
    nearest = (F.array_position(cosines, F.array_max(cosines)) - 1).cast("int")
    weighted = join_summary(vectors, centroids, _TERM, "left")
    return weighted.groupBy(POST_KEY).agg(nearest.alias("topic"))


def _iterate_kmeans_with_joins(
    posts: DataFrame, k: int, seed_posts: int
) -> _Iterations:
    vectors = materialise(_tf_idf(posts), "post-vectors")
    nonempty_posts = posts.filter(F.size("terms") > 0).select(POST_KEY)
    sample_keys = top_k(
        nonempty_posts, COMMUNITY_PARTITION_COLUMNS, [F.xxhash64("id")], seed_posts
    )
    sample = join_summary(vectors, sample_keys, POST_KEY)
    topics = sample.groupBy("subreddit").applyInArrow(
        lambda table: _init_topics(table, k), "subreddit string, id string, topic int"
    )
    topics = materialise(topics, "topics")
    while True:
        nearest = _assign_nearest_topics(
            vectors, compute_topic_centroids(vectors, topics), k
        )
        previous = topics.select(*POST_KEY, F.col("topic").alias("earlier"))
        change_metric = F.count_if(~F.col("topic").eqNullSafe(F.col("earlier")))
        topics, n_changed = materialise_with_metric(
            nearest.join(previous, POST_KEY, "left"), "topics", change_metric
        )
        yield topics, n_changed


def _normalise_and_quantise(
    values: np.ndarray, norms: np.ndarray | float
) -> np.ndarray:
    return np.floor(values / norms * _WEIGHT_SCALE + 0.5)


def _iterate_kmeans_locally(
    posts: pa.Table, k: int, seed_posts: int
) -> Iterator[np.ndarray]:
    """Yield topics of a community's non-empty posts: initial (-1 if unsampled), then per step."""
    terms = pc.list_flatten(posts["terms"])
    n_terms = pc.list_value_length(posts["terms"])
    post_idx = np.repeat(np.arange(len(posts), dtype=np.int32), n_terms)
    offsets = np.searchsorted(post_idx, np.arange(len(posts), dtype=np.int32))
    term_idx = (
        terms.combine_chunks().dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    doc_freq = np.bincount(term_idx)
    n_posts = posts["size"][0].as_py()
    values = np.where(doc_freq > 1, np.log1p(n_posts / doc_freq), _LONE_WORD_RARITY)[
        term_idx
    ]
    values = _normalise_and_quantise(
        values, np.sqrt(np.add.reduceat(values**2, offsets))[post_idx]
    )

    sample_idx = np.flatnonzero(
        np.isin(post_idx, np.argsort(posts["lot"].to_numpy())[:seed_posts])
    )
    sample = (
        posts.select(POST_KEY)
        .take(post_idx[sample_idx])
        .append_column("term", terms.take(sample_idx))
    )
    initial = _init_topics(sample.append_column("value", [values[sample_idx]]), k)
    topics = (
        initial["topic"]
        .take(pc.index_in(posts["id"], initial["id"]))
        .fill_null(-1)
        .to_numpy()
    )

    def compute_centroid_cosines(is_member: np.ndarray) -> np.ndarray:
        entries = np.flatnonzero(is_member[post_idx])
        sums = np.bincount(term_idx[entries], values[entries], len(doc_freq))
        return np.add.reduceat(
            _normalise_and_quantise(sums, np.linalg.norm(sums) or 1.0)[term_idx]
            * values,
            offsets,
        )

    previous = None
    while not np.array_equal(previous, topics):
        yield topics
        previous, topics = topics, np.argmax(
            [compute_centroid_cosines(topics == n) for n in range(k)], axis=0
        )
    yield from repeat(topics)


def _iterate_kmeans_in_tasks(
    posts: DataFrame, k: int, seed_posts: int, n_steps: int
) -> _Iterations:
    nonempty_posts = posts.filter(F.size("terms") > 0).select(
        *POST_KEY, "terms", "size"
    )
    nonempty_posts = nonempty_posts.withColumn("lot", F.xxhash64("id"))

    def compute_topic_histories(start_step: int) -> DataFrame:
        def cluster_community(table: pa.Table) -> pa.Table:
            steps = islice(
                _iterate_kmeans_locally(table, k, seed_posts),
                start_step,
                start_step + n_steps + 1,
            )
            topics = np.column_stack([step.astype(np.int32) for step in steps])
            offsets = np.arange(len(table) + 1, dtype=np.int32) * topics.shape[1]
            histories = pa.ListArray.from_arrays(offsets, topics.ravel())
            return table.select(POST_KEY).append_column("path", histories)

        schema = "subreddit string, id string, path array<int>"
        return nonempty_posts.groupBy("subreddit").applyInArrow(
            cluster_community, schema
        )

    history = F.col("path")
    change_metric = F.array(
        [F.count_if(history[n] != history[n + 1]) for n in range(n_steps)]
    )
    for start_step in count(0, n_steps):
        histories, change_counts = materialise_with_metric(
            compute_topic_histories(start_step), "topic-paths", change_metric
        )
        for step, n_changed in enumerate(change_counts, 1):
            yield histories.select(*POST_KEY, history[step].alias("topic")), n_changed


def assign_topics(
    silver: DataFrame,
    lexicon: Lexicon,
    k: int = 8,
    seed_posts: int = SEED_POSTS,
    task_entries: int = TASK_ENTRIES,
) -> DataFrame:
    """Return ``(subreddit, id, flair, topic)`` per post; ``topic`` is < ``k`` and ignores flair."""
    posts = with_terms(silver.select(*POST_KEY, "flair", "body"), lexicon).select(
        *POST_KEY,
        "flair",
        F.transform("terms", lambda term: F.xxhash64(term)).alias("terms"),
    )
    posts = materialise(posts, "post-terms")
    sizes = posts.groupBy("subreddit").agg(
        F.count("*").alias("size"),
        F.count_if(F.size("terms") > 0).alias("n_worded"),
        (F.sum(F.size("terms")) > task_entries).alias("is_large"),
    )
    totals = F.array(F.zeroifnull(F.sum("n_worded")), F.count_if("is_large"))
    sizes, (n_nonempty, n_large) = materialise_with_metric(
        sizes, "community-sizes", totals
    )
    small = join_lookup(
        posts, sizes.filter("NOT is_large"), COMMUNITY_PARTITION_COLUMNS, "inner"
    )
    iterators = [_iterate_kmeans_in_tasks(small, k, seed_posts, _STEPS_PER_SHUFFLE)]
    if n_large:
        large = join_lookup(
            posts, sizes.filter("is_large"), COMMUNITY_PARTITION_COLUMNS, "left_semi"
        )
        iterators.append(_iterate_kmeans_with_joins(large, k, seed_posts))
    converged = next(
        step
        for step in zip(*iterators)
        if sum(n for _, n in step) <= _TOLERANCE * n_nonempty
    )
    topics = union_by_name(df for df, _ in converged)
    assigned = posts.join(topics.hint("merge"), POST_KEY, "left")
    return assigned.select(*POST_KEY, "flair", F.zeroifnull("topic").alias("topic"))


def with_topic_sizes(topics: DataFrame) -> DataFrame:
    """Add ``topic_size``: the number of posts with the same community and topic."""
    with_sizes = join_summary(topics, count_by(topics, _TOPIC, "topic_size"), _TOPIC)
    return with_sizes.select(*topics.columns, "topic_size")
