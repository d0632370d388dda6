"""Cosine similarity joins: exact and LSH-based pair search, and nearest neighbours.

Inputs have ``id`` and ``vector`` columns. Invalid vectors are ignored.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.vectors import (
    SIMILARITY_SCALE,
    is_valid_vector,
    min_unrounded_cosine,
    quantise_similarity,
    to_unit_matrix,
)
from claimloom.operators.ranking import top_k
from claimloom.operators.tiles import (
    MAX_BLOCK_ROWS,
    Columns,
    SelfJoinTiles,
    Tile,
    map_cross_join_tiles,
)
from claimloom.operators.vector_hashing import (
    BUCKET_ROWS,
    HashTables,
    hash_into_buckets,
    find_new_pairs_in_tile,
)
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS


def find_similar_pairs_in_tile(
    tile: Tile, threshold: float, component_ids: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield indices and cosines of a tile's pairs with rounded cosine at least ``threshold``."""
    vectors = to_unit_matrix(tile["vector"])

    def compute_cosines(rows: slice, columns: slice) -> np.ndarray:
        return vectors[rows] @ vectors[columns].T

    return tile.pairs(compute_cosines, min_unrounded_cosine(threshold), component_ids)


def _pair_columns(
    ids: np.ndarray, a: np.ndarray, b: np.ndarray, cosines: np.ndarray
) -> Columns:
    return {
        "left_id": np.minimum(ids[a], ids[b]),
        "right_id": np.maximum(ids[a], ids[b]),
        "similarity": quantise_similarity(cosines) / SIMILARITY_SCALE,
    }


def find_similar_pairs(
    points: DataFrame,
    dimensions: int,
    threshold: float,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return all pairs within a ``subreddit`` that meet ``threshold``, smaller id first."""

    def emit_pairs(tile: Tile) -> Iterator[Columns]:
        ids = tile["id"].to_numpy()
        communities = tile["subreddit"]
        for a, b, cosines in find_similar_pairs_in_tile(tile, threshold):
            yield {
                **_pair_columns(ids, a, b, cosines),
                "subreddit": communities.take(a),
            }

    return SelfJoinTiles(points, COMMUNITY_PARTITION_COLUMNS, max_block_rows).map(
        points.select("subreddit", "id", "vector").filter(
            is_valid_vector("vector", dimensions)
        ),
        emit_pairs,
        "left_id long, right_id long, subreddit string, similarity double",
    )


def find_similar_pairs_lsh(
    points: DataFrame,
    dimensions: int,
    threshold: float,
    recall: float = 0.97,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Find nearly all pairs that meet ``threshold``, across all communities, in subquadratic time.

    Exact cosines are computed only for vectors that share an LSH bucket. A pair is emitted by the
    first hash table in which it collides, so the output needs no deduplication.
    """
    tables = HashTables.sized_for(points.count(), threshold, recall, bucket_rows)

    def emit_new_pairs(tile: Tile) -> Iterator[Columns]:
        ids = tile["id"].to_numpy()
        community = tile["subreddit"].dictionary_encode().indices.to_numpy()
        vectors = to_unit_matrix(tile["vector"])
        for a, b, cosines in find_new_pairs_in_tile(
            tile, vectors, min_unrounded_cosine(threshold)
        ):
            same_community = community[a] == community[b]
            yield {
                **_pair_columns(ids, a, b, cosines),
                "same_community": same_community,
            }

    valid_points = points.select("subreddit", "id", "vector").filter(
        is_valid_vector("vector", dimensions)
    )
    tiles, bucketed = hash_into_buckets(valid_points, tables, threshold)
    schema = "left_id long, right_id long, same_community boolean, similarity double"
    return tiles.map(bucketed, emit_new_pairs, schema)


def top_k_per_row(
    cosines: np.ndarray, k: int, threshold: float = -1.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, column and rounded cosine of each row's top ``k``; lower columns win ties."""
    kth = cosines.shape[1] - min(k, cosines.shape[1])
    # Lower the cutoff: cosines up to one quantisation step apart can round to the same value.
    cutoff = (
        np.maximum(np.partition(cosines, kth, axis=1)[:, kth], threshold)
        - 2 / SIMILARITY_SCALE
    )
    row, column = np.unravel_index(
        np.flatnonzero(cosines >= cutoff[:, None]), cosines.shape
    )
    quantised = quantise_similarity(cosines[row, column])
    ranked = np.lexsort((-quantised, row))
    top_idx = ranked[np.arange(len(row)) - np.searchsorted(row, row) < k]
    top_idx = top_idx[quantised[top_idx] >= round(threshold * SIMILARITY_SCALE)]
    return row[top_idx], column[top_idx], quantised[top_idx] / SIMILARITY_SCALE


def nearest(
    queries: DataFrame,
    items: DataFrame,
    scope: Sequence[str],
    k: int,
    dimensions: int | None,
    threshold: float = -1.0,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return exact k-NN candidates: the top ``k`` items per query and tile within each ``scope``.

    The output has the scope columns, ``left_id`` (query), ``right_id`` (item) and ``similarity``.
    Pass it to :func:`top_k_matches`. With ``dimensions=None``, all vectors are assumed valid.
    """

    def emit_top_k(tile: Tile) -> Iterator[Columns]:
        n_items = len(tile) - tile.n_left
        if not tile.n_left or not n_items:
            return
        vectors = to_unit_matrix(tile["vector"])
        item_ids = tile["right_id"]
        query_columns = {name: tile[name] for name in (*scope, "left_id")}
        id_order = pc.array_sort_indices(item_ids).to_numpy()[:n_items]
        item_vectors = vectors[id_order].T
        for rows, _ in tile.strips():
            query_idx, item_idx, similarity = top_k_per_row(
                vectors[rows] @ item_vectors, k, threshold
            )
            yield {
                **{
                    name: values.take(query_idx + rows.start)
                    for name, values in query_columns.items()
                },
                "right_id": item_ids.take(id_order[item_idx]),
                "similarity": similarity,
            }

    left = queries.select(*scope, F.col("id").alias("left_id"), "vector")
    right = items.select(*scope, F.col("id").alias("right_id"), "vector")
    types = {**dict(left.dtypes), **dict(right.dtypes), "similarity": "double"}
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in types.items() if name != "vector"
    )
    is_valid = None if dimensions is None else is_valid_vector("vector", dimensions)
    return map_cross_join_tiles(
        left, right, scope, emit_top_k, schema, is_valid, max_block_rows
    )


def top_k_matches(
    candidates: DataFrame, scope: Sequence[str], k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` candidates per query by similarity, then id, with ``rank_column``."""
    return top_k(
        candidates,
        ["left_id", *scope],
        [F.desc("similarity"), "right_id"],
        k,
        rank_column,
    )
