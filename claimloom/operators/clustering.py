"""Cluster near-duplicates: vectors by cosine similarity and image hashes by Hamming distance.

Exact duplicates are reduced to one representative before comparison, and each tile emits a
spanning forest instead of all its edges. This keeps the row count from growing quadratically with
heavily duplicated values or dense clusters of near-duplicates.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.vectors import fingerprint, is_valid_vector, packed
from claimloom.operators.components import (
    connected_components,
    spanning_edges,
    union_sets,
)
from claimloom.operators.frames import (
    count_by,
    join_summary,
    join_vectors,
    join_lookup,
    union_by_name,
)
from claimloom.operators.similarity import find_similar_pairs_in_tile
from claimloom.operators.tiles import MAX_BLOCK_ROWS, Columns, SelfJoinTiles, Tile
from claimloom.operators.vector_hashing import (
    BUCKET_ROWS,
    HashTables,
    hash_into_buckets,
)
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS
from claimloom.sources.scratch import materialise, materialise_with_metric

_EDGE_SCHEMA = "left_id long, right_id long"
_HASH_BITS = 64
_MAX_EXTRA_SEGMENTS = 3


def _deduplicate_items(
    items: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate on ``keys``. Return the distinct rows (minimum ``id`` and ``copies`` count) and
    the original items with their ``representative`` id."""
    distinct = items.groupBy(*keys).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct = materialise(distinct, "distinct-items")
    representatives = distinct.select(*keys, F.col("id").alias("representative"))
    return distinct, join_lookup(items, representatives, keys, "inner")


def _distinct_vectors(
    points: DataFrame, dimensions: int, max_block_rows: int
) -> tuple[SelfJoinTiles, DataFrame, DataFrame]:
    """Deduplicate valid vectors. Return tiles, distinct vectors and each point's representative."""
    valid_points = points.filter(is_valid_vector("vector", dimensions))
    digests = valid_points.select(
        "subreddit", "id", fingerprint("vector").alias("digest")
    )
    distinct, members = _deduplicate_items(
        materialise(digests, "digests"), ["subreddit", "digest"]
    )
    vectors = valid_points.select("id", packed("vector").alias("vector"))
    return (
        SelfJoinTiles(distinct, COMMUNITY_PARTITION_COLUMNS, max_block_rows),
        join_vectors(vectors, distinct.drop("digest"), "id"),
        members.select("id", "representative"),
    )


def _with_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).toDF("representative", "component")
    return (
        join_lookup(members, components, "representative")
        .withColumn("group_id", F.coalesce("component", "representative"))
        .drop("component", "representative")
    )


def cluster_vectors(
    points: DataFrame,
    dimensions: int,
    threshold: float,
    recall: float = 1.0,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return ``(id, group_id)`` for the connected components of each community's similarity graph.

    ``group_id`` is the component's minimum id. The point with that id and ungrouped points are
    omitted. Exact search is quadratic in community size. With ``recall`` below 1,
    locality-sensitive hashing (LSH) finds each edge with at least that probability. Hash tables
    are sized per community, so one community's groups never depend on the others.
    """

    def build_spanning_forest(tile: Tile) -> Iterator[Columns]:
        roots = np.arange(len(tile))
        for a, b, _ in find_similar_pairs_in_tile(tile, threshold, roots):
            union_sets(roots, a, b)
        yield spanning_edges(tile["id"].to_numpy(), roots)

    if (
        recall >= 1
        and (
            tiles := SelfJoinTiles(points, COMMUNITY_PARTITION_COLUMNS, max_block_rows)
        ).hold_whole_groups
    ):
        edges = tiles.map(
            points.filter(is_valid_vector("vector", dimensions)),
            build_spanning_forest,
            _EDGE_SCHEMA,
        )
        return edges.select("right_id", "left_id").toDF("id", "group_id")

    tiles, vectors, members = _distinct_vectors(points, dimensions, max_block_rows)
    if recall >= 1:
        return _with_groups(
            members, tiles.map(vectors, build_spanning_forest, _EDGE_SCHEMA)
        ).filter("group_id < id")

    # Round sizes up to a power of four so about a dozen LSH configurations cover any dataset.
    rounded_size = F.pow(F.lit(4), F.ceil(F.log2("size") / 2)).cast("long")
    sizes = count_by(points, COMMUNITY_PARTITION_COLUMNS, "size").withColumn(
        "size", rounded_size
    )
    sizes, size_classes = materialise_with_metric(
        sizes, "size-classes", F.collect_set("size")
    )

    def find_lsh_edges(size: int) -> DataFrame:
        tables = HashTables.sized_for(
            size, threshold, recall, min(BUCKET_ROWS, max_block_rows)
        )
        class_vectors = join_lookup(
            vectors,
            sizes.filter(F.col("size") == size),
            COMMUNITY_PARTITION_COLUMNS,
            "left_semi",
        )
        buckets, rows = hash_into_buckets(
            class_vectors,
            tables,
            threshold,
            COMMUNITY_PARTITION_COLUMNS,
            max_block_rows,
        )
        return buckets.map(rows, build_spanning_forest, _EDGE_SCHEMA)

    edges = union_by_name(map(find_lsh_edges, size_classes or [1]))
    return _with_groups(members, edges).filter("group_id < id")


def _compute_tile_neighbours(
    tile: Tile, threshold: float, min_points: int
) -> Iterator[Columns]:
    """Yield a tile's reduced edge set, plus neighbour counts encoded as self-loops.

    Edges between known core points are reduced to a spanning forest. Any other point has fewer
    than ``min_points`` neighbours so far, so its few edges are emitted unchanged.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    n_neighbours = np.zeros(len(tile), np.int64)

    def with_zero_counts(edges: Columns) -> Columns:
        return {**edges, "n_neighbours": np.zeros(len(edges["left_id"]), np.int64)}

    for a, b, _ in find_similar_pairs_in_tile(tile, threshold):
        np.add.at(n_neighbours, a, copies[b])
        np.add.at(n_neighbours, b, copies[a])
        is_core = n_neighbours + copies >= min_points
        is_core_edge = is_core[a] & is_core[b]
        union_sets(roots, a[is_core_edge], b[is_core_edge])
        yield with_zero_counts(
            {"left_id": ids[a[~is_core_edge]], "right_id": ids[b[~is_core_edge]]}
        )
    yield with_zero_counts(spanning_edges(ids, roots))
    if tile.is_diagonal:
        n_neighbours += copies
    nonzero = n_neighbours > 0
    yield {
        "left_id": ids[nonzero],
        "right_id": ids[nonzero],
        "n_neighbours": n_neighbours[nonzero],
    }


def cluster_dbscan(
    points: DataFrame,
    dimensions: int,
    threshold: float,
    min_points: int,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Run DBSCAN per community and return ``(id, n_neighbours, cluster_id)`` for each valid vector.

    A point counts as its own neighbour. The cluster id is the minimum core point id. A border point
    takes the minimum cluster id of its core neighbours, so the result is independent of row order.
    Every pair of vectors is compared once.
    """
    tiles = SelfJoinTiles(points, COMMUNITY_PARTITION_COLUMNS, max_block_rows)
    if tiles.hold_whole_groups:
        vectors = points.filter(is_valid_vector("vector", dimensions)).withColumn(
            "copies", F.lit(1)
        )
        members = points.select("id", F.col("id").alias("representative"))
    else:
        tiles, vectors, members = _distinct_vectors(points, dimensions, max_block_rows)
    kernel = partial(
        _compute_tile_neighbours, threshold=threshold, min_points=min_points
    )
    tile_results = materialise(
        tiles.map(vectors, kernel, f"{_EDGE_SCHEMA}, n_neighbours long"), "neighbours"
    )
    is_count_row = F.col("left_id") == F.col("right_id")
    counts = (
        tile_results.filter(is_count_row)
        .groupBy(F.col("left_id").alias("representative"))
        .agg(F.sum("n_neighbours").alias("n_neighbours"))
    )
    counts = materialise(counts, "neighbour-counts")
    core_points = counts.filter(F.col("n_neighbours") >= min_points).select(
        "representative"
    )
    edges = tile_results.filter(~is_count_row)
    core_edges = edges
    for endpoint in ("left_id", "right_id"):
        core_edges = join_lookup(
            core_edges, core_points.toDF(endpoint), endpoint, "left_semi"
        )
    clusters = _with_groups(
        core_points.withColumn("core", F.col("representative")), core_edges
    )

    # Count rows are self-loops, so this join also assigns each core point to its own cluster.
    symmetric_edges = F.stack(F.lit(2), "left_id", "right_id", "right_id", "left_id")
    assignments = (
        join_lookup(
            tile_results.select(symmetric_edges.alias("representative", "core")),
            clusters,
            "core",
            "inner",
        )
        .groupBy("representative")
        .agg(F.min("group_id").alias("cluster_id"))
    )
    counts_with_clusters = counts.join(assignments, "representative", "left")
    return join_lookup(members, counts_with_clusters, "representative", "inner").drop(
        "representative"
    )


def build_blocking_masks(max_distance: int, extra_segments: int) -> list[int]:
    """Build signed 64-bit masks such that hashes within ``max_distance`` match under at least one.

    The hash is split into ``max_distance + extra_segments`` interleaved segments. Hashes differing
    in at most ``max_distance`` bits share at least ``extra_segments`` segments, so there is one
    mask per combination of that many segments (Manku, Jain and Das Sarma, 2007).
    """
    n_segments = max(max_distance + extra_segments, 1)
    segments = [
        sum(1 << bit for bit in range(offset, _HASH_BITS, n_segments))
        for offset in range(n_segments)
    ]
    masks = [sum(subset) for subset in combinations(segments, extra_segments)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _masks_for_size(size: Column, max_distance: int, bucket_rows: int) -> Column:
    """Select the smallest mask set with keys long enough to keep buckets near ``bucket_rows``."""

    def build_mask_array(extra_segments: int) -> Column:
        return F.from_json(
            F.lit(str(build_blocking_masks(max_distance, extra_segments))),
            "array<bigint>",
        )

    def estimate_capacity(extra_segments: int) -> float:
        return bucket_rows * 2 ** (
            _HASH_BITS * extra_segments / max(max_distance + extra_segments, 1)
        )

    candidates = [
        F.when(size <= estimate_capacity(n), build_mask_array(n))
        for n in range(_MAX_EXTRA_SEGMENTS)
    ]
    return F.coalesce(*candidates, build_mask_array(_MAX_EXTRA_SEGMENTS))


def cluster_by_hamming_distance(
    items: DataFrame,
    partition_keys: Sequence[str],
    max_distance: int,
    bucket_rows: int = BUCKET_ROWS,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Add ``group_id``, the minimum ``id`` of each connected component within ``partition_keys``.
    Edges join hashes (``bits``) within Hamming distance ``max_distance``. The search is exact.
    """

    def build_spanning_forest(tile: Tile) -> Iterator[Columns]:
        bits = tile["bits"].to_numpy().view(np.uint64)
        roots = np.arange(len(tile))

        def count_matching_bits(rows: slice, columns: slice) -> np.ndarray:
            return np.bitwise_count(~bits[rows, None] ^ bits[None, columns])

        for a, b, _ in tile.pairs(
            count_matching_bits, _HASH_BITS - max_distance, roots
        ):
            union_sets(roots, a, b)
        yield spanning_edges(tile["id"].to_numpy(), roots)

    tiles = SelfJoinTiles(items, partition_keys, max_block_rows)
    if tiles.hold_whole_groups:
        edges = tiles.map(
            items.select(*partition_keys, "id", "bits"),
            build_spanning_forest,
            _EDGE_SCHEMA,
        )
        grouped = items.join(edges.toDF("group_id", "id"), "id", "left")
        return grouped.withColumn("group_id", F.coalesce("group_id", "id"))

    distinct, members = _deduplicate_items(items, [*partition_keys, "bits"])
    if partition_keys:
        with_size = join_summary(
            distinct, count_by(distinct, partition_keys, "size"), partition_keys
        )
    else:
        with_size = distinct.withColumn("size", F.lit(distinct.count()))
    size = F.col("size")
    blocking_key = F.xxhash64(F.col("bits").bitwiseAND(F.col("mask")))
    bucketed = (
        with_size.withColumn(
            "mask", F.explode(_masks_for_size(size, max_distance, bucket_rows))
        )
        .withColumn("bucket", F.pmod(blocking_key, F.ceil(size / bucket_rows)))
        .select(*partition_keys, "mask", "bucket", "id", "bits")
    )
    tiles = SelfJoinTiles(bucketed, [*partition_keys, "mask", "bucket"], max_block_rows)
    return _with_groups(
        members, tiles.map(bucketed, build_spanning_forest, _EDGE_SCHEMA)
    )
