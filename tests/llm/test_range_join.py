"""Tests for near-duplicate vector detection with a cosine similarity join."""

import math

import numpy as np

from claimloom.llm.range_join import (
    assign_cells,
    find_candidate_cells,
    duplicate_vectors,
)
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import (
    collect_sorted_rows,
    collect_by_id,
    create_df,
    add_conflicting_columns,
)

_VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def test_neighbour_counts_and_components_match_brute_force_across_cells_and_tiles():
    rng = np.random.default_rng(0)
    dense_cluster = np.ones(6) + rng.normal(0, 0.01, (150, 6))
    vectors = np.vstack(
        [rng.normal(size=(700, 6)), dense_cluster, np.ones((40, 6))]
    ).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(
        labels, labels
    )
    expected_components = find_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    rows_by_id = collect_by_id(
        duplicate_vectors(create_df(rows, _VECTOR_SCHEMA), 0.93, block_rows=16),
        "vec_id",
    )
    assert {n: row.n_links for n, row in rows_by_id.items()} == dict(
        enumerate(is_similar.sum(axis=1) - 1)
    )
    assert {n: row.component_id for n, row in rows_by_id.items()} == expected_components


def test_vectors_are_not_replicated_to_distant_cells():
    angles = np.linspace(0, 2 * math.pi, 1000, endpoint=False)
    rows = [
        ("circle", n, n, [math.cos(a), math.sin(a)], 1) for n, a in enumerate(angles)
    ]
    points_df = create_df(
        rows, "space string, id long, digest long, vector array<double>, n_rows long"
    )
    assignments = assign_cells(points_df, min_cosine=0.9999, block_rows=50).collect()
    assert len({assignment.cell for assignment in assignments}) > 10
    assert (
        sum(assignment.core for assignment in assignments)
        == 1000
        < len(assignments)
        < 1400
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_replication_is_low_for_loose_high_dimensional_clusters():
    rng = np.random.default_rng(0)
    centres = np.tile(rng.normal(size=(50, 256)), (20, 1))
    points = _l2_normalise(centres + rng.normal(0, 0.65, centres.shape))
    cells = find_candidate_cells(
        points[50:], points[:50], radius=math.sqrt(2 - 2 * 0.93)
    )
    assert np.mean([len(candidates) for candidates in cells]) < 1.5


def test_similar_pairs_share_a_cell_even_with_duplicate_pivots():
    points = _l2_normalise(np.random.default_rng(1).normal(size=(1500, 4)))
    cells = find_candidate_cells(
        points, points[[*range(60), 0, 7]], radius=math.sqrt(2 - 2 * 0.93)
    )
    for left, right in np.argwhere(points @ points.T >= 0.93):
        assert cells[left][0] in cells[right] or cells[right][0] in cells[left]


def test_handles_edge_cases_and_conflicting_columns():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [0.0, 2.0], 1),
        (3, [0.0, 2.0], 2),
    ]
    rows += [(4, [0.0, 2.0], None), (5, [0.0, 2.0], None), (6, [0.0, 2.0, 0.0], 1)]
    result_df = duplicate_vectors(
        add_conflicting_columns(
            create_df([*rows, (None, [3.0, 4.0], 1)], _VECTOR_SCHEMA)
        ),
        0.8,
    )
    unmatched = [(n, 0, n, True) for n in [3, 4, 5, 6, None, *range(100, 112)]]
    matched = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert collect_sorted_rows(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == collect_sorted_rows(unmatched + matched)


def test_empty_input_returns_no_rows():
    assert duplicate_vectors(create_df([], _VECTOR_SCHEMA), 0.9).collect() == []
