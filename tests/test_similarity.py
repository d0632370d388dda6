"""Tests for similarity joins and clustering against brute force, with one or multiple blocks."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.operators import clustering, similarity
from claimloom.operators.clustering import cluster_vectors
from claimloom.operators.components import connected_components
from claimloom.operators.vector_hashing import HashTables
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS
from tests.support import brute_force
from tests.support.brute_force import (
    DIMENSIONS,
    Point,
    generate_clustered_points,
    create_df_with_invalid_vectors,
)
from tests.support.rows import (
    make_vector_at_angle,
    create_df,
    collect_as_dict,
    collect_sorted_rows,
)

THRESHOLD = 0.75
POINTS = generate_clustered_points(330)
IDS = [point.id for point in POINTS]
SIMILAR_PAIRS = brute_force.close_pairs(POINTS, THRESHOLD)

parametrize_block_rows = pytest.mark.parametrize("block_rows", [1_000, 60])


@parametrize_block_rows
def test_similarity_join_returns_each_pair_exactly_once(block_rows):
    pairs_df = similarity.find_similar_pairs(
        create_df_with_invalid_vectors(POINTS), DIMENSIONS, THRESHOLD, block_rows
    )
    expected = sorted((*pair, score) for pair, score in SIMILAR_PAIRS.items())
    assert (
        collect_sorted_rows(pairs_df, "left_id", "right_id", "similarity") == expected
    )


def test_lsh_finds_all_duplicates_and_most_pairs_without_false_positives():
    expected = brute_force.close_pairs(POINTS, THRESHOLD, across=True)
    points_df = create_df_with_invalid_vectors(POINTS)
    pairs_df = similarity.find_similar_pairs_lsh(
        points_df, DIMENSIONS, THRESHOLD, bucket_rows=16
    )
    actual = collect_as_dict(
        pairs_df.withColumn("pair", F.struct("left_id", "right_id")),
        "pair",
        "similarity",
    )
    duplicates = {pair for pair, score in expected.items() if score == 1}
    assert actual.items() <= expected.items()
    assert duplicates <= actual.keys()
    assert len(actual) - len(duplicates) >= 0.9 * (len(expected) - len(duplicates))


def test_lsh_table_count_grows_sublinearly():
    n_tables = HashTables.sized_for(10**6, THRESHOLD, 0.97).n_tables
    n_tables_at_1000x = HashTables.sized_for(10**9, THRESHOLD, 0.97).n_tables
    assert n_tables < n_tables_at_1000x < 20 * n_tables


@pytest.mark.parametrize(("block_rows", "threshold"), [(1_000, -1.0), (60, 0.6)])
def test_nearest_neighbours_are_exact_and_break_ties_by_smallest_id(
    block_rows, threshold
):
    queries = [*POINTS, Point("deserted", 999, POINTS[0].vector)]
    input_dfs = create_df_with_invalid_vectors(queries), create_df_with_invalid_vectors(
        POINTS
    )
    matches_df = similarity.nearest(
        *input_dfs, COMMUNITY_PARTITION_COLUMNS, 4, DIMENSIONS, threshold, block_rows
    )
    matches_df = similarity.top_k_matches(
        matches_df, COMMUNITY_PARTITION_COLUMNS, 4, "rank"
    )
    assert collect_sorted_rows(
        matches_df, "left_id", "rank", "right_id", "similarity"
    ) == sorted(
        (query.id, rank, *match)
        for query in queries
        for rank, match in enumerate(brute_force.rank_matches(query, POINTS)[:4], 1)
        if match[1] >= threshold
    )


def _compute_group_ids(**options) -> dict[int, int]:
    groups_df = clustering.cluster_vectors(
        create_df_with_invalid_vectors(POINTS), DIMENSIONS, THRESHOLD, **options
    )
    return {point_id: point_id for point_id in IDS} | collect_as_dict(
        groups_df, "id", "group_id"
    )


@parametrize_block_rows
def test_alias_groups_match_connected_components_of_similar_pairs(block_rows):
    assert _compute_group_ids(max_block_rows=block_rows) == brute_force.components(
        IDS, SIMILAR_PAIRS
    )


def test_lsh_clustering_rarely_splits_and_never_merges_groups():
    expected = brute_force.components(IDS, SIMILAR_PAIRS)
    actual = _compute_group_ids(recall=0.95, max_block_rows=60)
    assert all(
        expected[group_id] == expected[point_id]
        for point_id, group_id in actual.items()
    )
    assert sum(
        actual[point_id] == expected[point_id] for point_id in IDS
    ) >= 0.95 * len(IDS)


@parametrize_block_rows
def test_dbscan_matches_brute_force(block_rows):
    adjacency = brute_force.build_adjacency_sets([*SIMILAR_PAIRS, *zip(IDS, IDS)])
    core_ids = {point_id for point_id in IDS if len(adjacency[point_id]) >= 4}
    cluster_by_core_id = brute_force.components(
        core_ids, [pair for pair in SIMILAR_PAIRS if core_ids.issuperset(pair)]
    )
    expected = {
        point_id: (
            len(neighbours),
            min(
                (cluster_by_core_id[core_id] for core_id in neighbours & core_ids),
                default=None,
            ),
        )
        for point_id, neighbours in adjacency.items()
    }
    assert any(
        expected[point_id][1] is not None for point_id in expected.keys() - core_ids
    )
    clusters_df = clustering.cluster_dbscan(
        create_df_with_invalid_vectors(POINTS), DIMENSIONS, THRESHOLD, 4, block_rows
    )
    assert (
        collect_as_dict(clusters_df, "id", F.struct("n_neighbours", "cluster_id"))
        == expected
    )


def test_dbscan_border_point_does_not_merge_clusters():
    angles = [0, 1, 2, 10, 50, 90, 98, 99, 100]
    points = [
        Point("s", point_id, make_vector_at_angle(angle, 2))
        for point_id, angle in enumerate(angles)
    ]
    clusters_df = clustering.cluster_dbscan(
        create_df_with_invalid_vectors(points), 2, THRESHOLD, min_points=4
    )
    assert [
        cluster_id
        for _, cluster_id in collect_sorted_rows(clusters_df, "id", "cluster_id")
    ] == [0, 0, 0, 0, 0, 5, 5, 5, 5]


def test_connected_components_converge_on_chain_and_star_graphs():
    chain = np.random.default_rng(1).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 700)],
        (7, 7),
        (-1, -1),
    ]
    components_df = connected_components(
        create_df("left_id long, right_id long", edges), finish_links=40
    )
    node_ids = {node_id for edge in edges for node_id in edge}
    assert collect_as_dict(components_df, "id", "component") == brute_force.components(
        node_ids, edges
    )


@pytest.mark.parametrize(
    ("scope", "block_rows"), [([], 1_000), ([], 30), (COMMUNITY_PARTITION_COLUMNS, 30)]
)
def test_hamming_clustering_matches_brute_force(scope, block_rows):
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 2**64, 40, np.uint64).tolist()
    while len(hashes) < 240:
        flipped_bits = rng.choice(64, rng.choice([0, 5, 6, 7]), replace=False).tolist()
        hashes.append(
            hashes[rng.integers(len(hashes))] ^ sum(1 << bit for bit in flipped_bits)
        )
    ids = range(len(hashes))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 6 and (not scope or a % 2 == b % 2)
    ]
    signed_hashes = np.array(hashes, np.uint64).view(np.int64)
    hashes_df = create_df(
        "subreddit string, id long, bits long",
        [(str(i % 2), i, signed_hashes[i]) for i in ids],
    )
    groups_df = clustering.cluster_by_hamming_distance(
        hashes_df, scope, 6, bucket_rows=20, max_block_rows=block_rows
    )
    assert collect_as_dict(groups_df, "id", "group_id") == brute_force.components(
        ids, edges
    )


@pytest.mark.parametrize("spare_pieces", range(4))
def test_similar_hashes_match_under_at_least_one_blocking_mask(spare_pieces):
    masks = clustering.build_blocking_masks(6, spare_pieces)
    rng = np.random.default_rng(3)
    for _ in range(2_000):
        differing_bits = sum(
            1 << bit for bit in rng.choice(64, 6, replace=False).tolist()
        )
        assert any(mask & differing_bits == 0 for mask in masks)


def test_lsh_alias_groups_do_not_depend_on_other_communities():
    schema = "subreddit string, id long, vector array<float>"
    vectors = np.random.default_rng(0).normal(size=(900, 8)).tolist()
    small_community = [("small", i, vectors[i]) for i in range(60)]
    large_community = [("large", i, vectors[i]) for i in range(60, 900)]
    isolated_result, combined_result = (
        collect_sorted_rows(
            cluster_vectors(
                create_df(schema, rows), 8, 0.75, 0.5, max_block_rows=64
            ).filter("id < 60")
        )
        for rows in (small_community, small_community + large_community)
    )
    assert isolated_result == combined_result != []
