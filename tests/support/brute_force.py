"""Brute-force reference implementations for testing the distributed similarity operators."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tests.support.rows import create_df, make_invalid_vectors

DIMENSIONS = 24


class Point(NamedTuple):
    subreddit: str
    id: int
    vector: np.ndarray


def generate_clustered_points(
    n_points: int, seed: int = 0, dimensions: int = DIMENSIONS
) -> list[Point]:
    """Generate noisy clusters in a large and a small community; every fifth vector is identical."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_points // 6, dimensions))
    noise = rng.normal(scale=0.55, size=(n_points, dimensions))
    vectors = (centres[rng.integers(len(centres), size=n_points)] + noise).astype(
        np.float32
    )
    vectors[::5] = vectors[0]
    ids = rng.permutation(n_points).tolist()
    return [
        Point("small" if i % 7 == 0 else "large", i, v) for i, v in zip(ids, vectors)
    ]


def create_df_with_invalid_vectors(points: list[Point]) -> DataFrame:
    """Create a DataFrame of the points plus invalid vectors, which every operator must ignore."""
    invalid_vectors = make_invalid_vectors(len(points[0].vector))
    invalid_rows = [
        ("large", -index, vector) for index, vector in enumerate(invalid_vectors, 1)
    ]
    return create_df(
        "subreddit string, id long, vector array<float>", [*points, *invalid_rows]
    )


def cosine_similarity(a: Iterable[float], b: Iterable[float]) -> float:
    a, b = np.asarray(a, float), np.asarray(b, float)
    return round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 6)


def close_pairs(
    points: list[Point], threshold: float, across: bool = False
) -> dict[tuple, float]:
    """Return pairwise similarities at or above ``threshold``, keyed by sorted id pair."""
    similarities = {
        (a.id, b.id): cosine_similarity(a.vector, b.vector)
        for a, b in combinations(sorted(points, key=lambda point: point.id), 2)
        if across or a.subreddit == b.subreddit
    }
    return {pair: value for pair, value in similarities.items() if value >= threshold}


def rank_matches(query: Point, items: list[Point]) -> list[tuple[int, float]]:
    """Return ``(id, similarity)`` for all items in the query's community, most similar first."""
    candidates = [item for item in items if item.subreddit == query.subreddit]
    scored = [
        (item.id, cosine_similarity(query.vector, item.vector)) for item in candidates
    ]
    return sorted(scored, key=lambda match: (-match[1], match[0]))


def build_adjacency_sets(edges: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    neighbours = build_adjacency_sets(edges)
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids
