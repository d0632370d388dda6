"""Test that LSH shuffles sketches to every hash table, but full vectors only where needed."""

import numpy as np
import pytest

from claimloom.operators.similarity import find_similar_pairs_lsh
from claimloom.operators.tiles import SelfJoinTiles
from claimloom.operators.vector_hashing import HashTables
from tests.support.rows import create_df, collect_sorted_rows


@pytest.fixture
def vectors_sent(monkeypatch) -> list[int]:
    """Record the number of full vectors from the ``sketched`` subreddit in each tile shuffle."""
    counts, original_map = [], SelfJoinTiles.map

    def map_spy(tiles, points, *args):
        if {"vector", "subreddit"} <= set(points.columns):
            counts.append(points.filter("subreddit = 'sketched'").count())
        return original_map(tiles, points, *args)

    monkeypatch.setattr(SelfJoinTiles, "map", map_spy)
    return counts


def test_lsh_keeps_pairs_at_threshold_and_shuffles_their_vectors_once(vectors_sent):
    bases = np.linalg.qr(np.random.default_rng(0).normal(size=(300, 384, 2)))[0]
    vectors = np.vstack(
        [bases[..., 0], bases @ [0.7501, np.sqrt(1 - 0.7501**2)]]
    ).astype(np.float32)
    rows = [("sketched", n, vector) for n, vector in enumerate(vectors)]
    points_df = create_df("subreddit string, id long, vector array<float>", rows)
    pairs_df = find_similar_pairs_lsh(points_df, 384, 0.75, 0.97, bucket_rows=16)

    hash_tables = HashTables.sized_for(len(rows), 0.75, 0.97, 16)
    buckets = np.array(
        [hash_tables.buckets_in(i, vectors) for i in range(hash_tables.n_tables)]
    ).T
    colliding_pairs = [
        (n, n + 300) for n in range(300) if (buckets[n] == buckets[n + 300]).any()
    ]
    assert collect_sorted_rows(pairs_df, "left_id", "right_id") == colliding_pairs
    assert hash_tables.n_tables > 5 and sum(vectors_sent) == 2 * len(colliding_pairs)
