"""Tests for near-duplicate document detection with MinHash."""

import numpy as np

from claimloom.llm.minhash import (
    CirculantMinHash,
    MinHashConfig,
    drop_near_duplicates,
    duplicate_groups,
    shingle_sets,
)
from tests.llm.brute_force import cluster_by_jaccard, get_shingles
from tests.llm.corpus import (
    collect_sorted_rows,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def test_signatures_use_two_permutations_and_estimate_jaccard_similarity():
    hasher = CirculantMinHash.drawn(coordinates=512, seed=3)
    base_text = generate_text(1, 3000)
    texts = [base_text, apply_random_edits(base_text, 1, 150)]
    shingle_hashes = list(shingle_sets([text.encode() for text in texts], 5))
    signatures = hasher.signatures(shingle_hashes)
    size = len(hasher.first)
    positions = hasher.first[shingle_hashes[0] >> 64 - (size - 1).bit_length()]
    assert list(signatures[0]) == [
        hasher.second[(positions + k) % size].min() for k in range(512)
    ]
    left, right = (get_shingles(text, 5) for text in texts)
    assert (
        abs(np.equal(*signatures).mean() - len(left & right) / len(left | right)) < 0.07
    )


def test_components_match_brute_force_for_chains_large_clusters_and_borderline_pairs():
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 70)
    long_text = generate_text(3, 40_000)
    texts = {n: apply_random_edits(base_text, n, 2 + n % 2) for n in range(100, 170)}
    texts |= {
        n: f"{boilerplate} {generate_text(n // 2, 16)} end{n}" for n in range(200, 240)
    }
    texts |= {
        1: long_text,
        2: apply_random_edits(long_text, 0, 500),
        3: f"{long_text[:100_000]} {generate_text(4, 20_000)}",
    }
    texts[399] = generate_text(5, 200)
    for n in range(398, 380, -1):
        texts[n] = apply_random_edits(texts[n + 1], n, 4)
    rows_by_id = collect_by_id(
        duplicate_groups(documents(texts), MinHashConfig(shingle_words=4, block_rows=8))
    )
    assert {n: row.component_id for n, row in rows_by_id.items()} == cluster_by_jaccard(
        texts, 4
    )
    assert all(
        rows_by_id[n].n_shingles == len(get_shingles(text, 4))
        for n, text in texts.items()
    )
    assert [rows_by_id[n].component_id for n in (2, 3, 201, 203, 399)] == [
        1,
        3,
        200,
        202,
        381,
    ]


def test_handles_threshold_boundary_edge_cases_and_conflicting_columns():
    rows = [(1, "a b c d e f"), (2, "A\tB c d  E"), (3, "p q r s t"), (4, "p q r s")]
    rows += [
        (5, "É"),
        (6, "é"),
        (7, " é ", None, None),
        (8, None),
        (9, ""),
        (10, " \n"),
    ]
    rows += [(None, "é"), (3, "p q r s t")]
    groups_df = duplicate_groups(
        add_conflicting_columns(documents(rows)), MinHashConfig(shingle_words=2)
    )
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == collect_sorted_rows(
        [
            (1, 5, 1, True),
            (2, 4, 1, False),
            (3, 4, 3, True),
            (3, 4, 3, True),
            (4, 3, 4, True),
        ]
        + [(5, 1, 5, True), (6, 1, 6, True), (7, 1, 6, False), (None, 1, None, True)]
        + [(8, 0, 8, True), (9, 0, 9, True), (10, 0, 10, True)]
    )


def test_deduplication_keeps_one_full_row_per_group():
    text = generate_text(1, 100)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 1, 1)),
        (3, None),
        (None, text),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(add_conflicting_columns(documents(rows)))
    expected = [(1, text, "extra"), (3, None, "extra"), *[(None, text, "extra")] * 2]
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "kept"
    ) == collect_sorted_rows(expected)


def test_empty_input_returns_no_rows():
    assert duplicate_groups(documents([])).collect() == []
