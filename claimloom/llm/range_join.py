"""Near-duplicate embedding detection using an exact metric range join over pivot cells.

Vectors are normalised to unit length, so a cosine threshold becomes a Euclidean radius. Each vector
is assigned to the cell of its nearest pivot. It is also replicated to cells that the triangle
inequality cannot prune, unless the hyperplane bisecting the two pivots is outside the radius.
Vectors are only replicated to lower-numbered cells, so each candidate pair is compared exactly
once. Cells are joined independently, and large cells are split into tiles. Pivot selection affects
cost but never the result: clustered vectors need little replication, while uniform
high-dimensional noise allows little pruning.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.staging import staged
from claimloom.llm.tiles import assign_tiles, read_tiles, spanning_forest
from claimloom.operators.components import connected_components
from claimloom.operators.frames import join_summary, join_lookup
from claimloom.sources.scratch import materialise

# Each label gets about one pivot per block of vectors, up to this cap. Beyond it, cells get larger.
_MAX_PIVOTS = 4096
_BLOCKS_PER_SHARD = 8

# Well above the rounding error of a distance, so rounding can only add candidate cells.
_TOLERANCE = 1e-6

# Identical vectors are deduplicated before the join and keyed by their minimum id. The digest
# distinguishes different vectors that share an id.
_POINT_KEY = ["id", "digest"]


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as matrix rows scaled near 1 by an exact power of two, and their norms."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each unit vector's home cell, then the lower-numbered cells that may hold a match."""

    def compute_pivot_distances(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))

    distances = compute_pivot_distances(points)
    home_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1, keepdims=True)
    # If x in the cell of p has a neighbour y in the cell of q, then
    # d(x, q) <= r + d(y, q) <= r + d(y, p) <= 2r + d(x, p).
    is_candidate = distances <= min_distances + 2 * radius + _TOLERANCE
    # The segment from x to y also crosses the hyperplane bisecting p and q, whose distance from x
    # is (d(x, q)^2 - d(x, p)^2) / (2 d(p, q)).
    is_candidate &= (
        distances**2 - min_distances**2
        <= 2 * radius * compute_pivot_distances(pivots[home_cells]) + _TOLERANCE
    )
    return [
        np.append(home, np.flatnonzero(mask[:home]))
        for home, mask in zip(home_cells, is_candidate)
    ]


def _assign_shard_cells(shard: pa.Table, radius: float) -> pa.Table:
    """Add each point's cells, home cell first. The shard must include all pivots for its label."""
    is_pivot = shard["is_pivot"].to_numpy()
    pivots = shard.filter(is_pivot).sort_by(
        [(name, "ascending") for name in _POINT_KEY]
    )
    pivots = np.divide(*_to_scaled_matrix(pivots["vector"].combine_chunks()))
    points, cells = shard.filter(~is_pivot), []
    for batch in points.to_batches(max_chunksize=512):
        cells += find_candidate_cells(
            np.divide(*_to_scaled_matrix(batch["vector"])), pivots, radius
        )
    projected = points.select(["space", *_POINT_KEY, "n_rows", "vector"])
    return projected.append_column("cells", pa.array(cells, pa.list_(pa.int64())))


def assign_cells(points_df: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Return one row per point and candidate ``cell``, with ``core`` marking the home cell.

    Pivots are hash-sampled from each space and replicated to every shard of that space.
    """
    sizes_df = points_df.groupBy("space").agg(
        F.count("*").alias("n"), F.min("digest").alias("first")
    )
    with_sizes_df = join_summary(points_df, sizes_df, ["space"])
    n_shards = F.ceil(F.col("n") / (_BLOCKS_PER_SHARD * block_rows))
    points_per_pivot = F.greatest(F.lit(block_rows), F.ceil(F.col("n") / _MAX_PIVOTS))
    pivots_df = with_sizes_df.filter(
        (F.pmod(F.xxhash64(*_POINT_KEY), points_per_pivot) == 0)
        | F.expr("digest = first")
    )
    pivots_df = pivots_df.select(
        *points_df.columns, F.lit(True), F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    sharded_df = with_sizes_df.select(
        *points_df.columns,
        F.lit(False).alias("is_pivot"),
        F.pmod("digest", n_shards).alias("share"),
    )
    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    vector_type = points_df.schema["vector"].dataType.simpleString()
    schema = f"space string, id long, digest long, n_rows long, vector {vector_type}"
    assigned_df = (
        sharded_df.union(pivots_df)
        .groupBy("space", "share")
        .applyInArrow(
            lambda shard: _assign_shard_cells(shard, radius),
            f"{schema}, cells array<long>",
        )
    )
    point_cells_df = materialise(assigned_df, "cells").select(
        "*", F.posexplode("cells").alias("visit", "cell")
    )
    return point_cells_df.select(
        *points_df.columns, "cell", (F.col("visit") == 0).alias("core")
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's neighbour counts and a spanning forest instead of all matching pairs."""
    column_names = [*_POINT_KEY, "n_links", "linked_id"]
    for left, right in read_tiles(batches):
        if not len(left) or not len(right):
            continue
        left_matrix, left_norms = _to_scaled_matrix(left["vector"])
        right_matrix, right_norms = _to_scaled_matrix(right["vector"])
        is_match = (
            left_matrix @ right_matrix.T / (left_norms * right_norms.T) >= min_cosine
        )
        is_match = np.triu(is_match, 1) if left is right else is_match
        if not is_match.any():
            continue
        for block, adjacency, other_block in (left, is_match, right), (
            right,
            is_match.T,
            left,
        ):
            n_links = adjacency @ other_block["n_rows"].to_numpy()
            counts = [
                block["id"],
                block["digest"],
                n_links,
                pa.nulls(len(block), pa.int64()),
            ]
            yield pa.record_batch(counts, column_names).filter(n_links > 0)

        src_ids, dst_ids = spanning_forest(left, right, is_match).columns
        nulls = pa.nulls(len(src_ids), pa.int64())
        yield pa.record_batch([src_ids, nulls, nulls, dst_ids], column_names)


@staged
def duplicate_vectors(
    vectors: DataFrame, min_cosine: float, block_rows: int = 1024
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.
    Rows with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``min_cosine``. ``component_id`` is the minimum id in the component, and that vector
    is marked ``kept``.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null
    or non-finite element. A row with a null id is kept, with a null ``component_id``. Duplicate
    rows count as separate vectors linked to each other, and rows that share an id share a
    component. Other columns are ignored. Empty input produces empty output. ``block_rows`` bounds
    memory use per task.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    is_valid &= F.isnotnull("label") & F.isnotnull("vec_id")
    space = F.when(
        is_valid, F.to_json(F.struct("label", F.size(vector).alias("dimension")))
    )
    keyed_df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        space.alias("space"),
        vector.alias("vector"),
        F.xxhash64(vector, "label").alias("digest"),
        F.xxhash64("label", F.reverse(vector)).alias("second_digest"),
    )
    dedup_keys = ["space", "digest", "second_digest"]
    points_df = keyed_df.filter(F.isnotnull("space")).groupBy(*dedup_keys, "vector")
    points_df = points_df.agg(F.min("vec_id").alias("id"), F.count("*").alias("n_rows"))
    points_df = materialise(points_df, "points")

    point_cells_df = assign_cells(
        points_df.drop("second_digest"), min_cosine, block_rows
    )
    matches_df = assign_tiles(
        point_cells_df, ["space", "cell"], _POINT_KEY, block_rows
    ).mapInArrow(
        partial(_join_tiles, min_cosine=min_cosine),
        "id long, digest long, n_links long, linked_id long",
    )
    matches_df = materialise(matches_df, "joined")
    edges_df = (
        matches_df.filter(F.isnotnull("linked_id")).select("id", "linked_id").distinct()
    )
    degrees_df = (
        matches_df.filter("n_links > 0")
        .groupBy(*_POINT_KEY)
        .agg(F.sum("n_links").alias("n_apart"))
    )
    points_df = join_lookup(points_df.drop("vector"), degrees_df, _POINT_KEY)
    points_df = join_lookup(
        points_df, connected_components(edges_df.toDF("left_id", "right_id")), "id"
    )

    component_id = F.coalesce("component", "id", "vec_id")
    return join_lookup(keyed_df, points_df, dedup_keys).select(
        "vec_id",
        (F.zeroifnull("n_apart") + F.zeroifnull(F.col("n_rows") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
