"""Tests for packing documents into sequences."""

import random
from itertools import accumulate, groupby

from claimloom.llm.packing import best_fit, pack, with_piece_texts
from tests.llm.brute_force import words_of
from tests.llm.corpus import (
    collect_sorted_rows,
    documents,
    generate_text,
    add_conflicting_columns,
)

# A sequence length of 20 has the lowest cost per token.
_COSTS = {10: 12.0, 20: 21.0, 40: 50.0}


def test_best_fit_picks_tightest_sequence_and_shrinks_capacity_to_fit():
    placements = best_fit([25, 16, 16, 15, 8, 4, 2], _COSTS)
    assert list(placements["sequence_id"]) == [0, 1, 2, 0, 3, 1, 2]
    assert list(placements["position"]) == [0, 0, 0, 25, 0, 16, 16]
    assert list(placements["capacity"]) == [40, 20, 20, 40, 10, 20, 20]
    assert list(placements["fill"]) == [40, 20, 18, 40, 8, 20, 18]
    assert list(best_fit([8, 8, 8], _COSTS)["capacity"]) == [20, 20, 10]


def test_packing_is_lossless_and_deterministic_with_little_padding():
    texts = {
        n: generate_text(n, random.Random(n).randint(1, 30)) for n in range(600)
    } | {600: generate_text(0, 1001)}
    docs_df = documents(texts)
    chunks = with_piece_texts(
        pack(docs_df, costs=_COSTS, shard_pieces=200), docs_df
    ).collect()

    reconstructed = {doc_id: [] for doc_id in texts}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        reconstructed[chunk.doc_id] += words_of(chunk.text)
    assert reconstructed == {doc_id: words_of(text) for doc_id, text in texts.items()}
    assert len(chunks) == 600 + 26

    total_capacity = 0
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk.sequence_id, chunk.position)
    )
    for (_, capacity, fill), sequence_chunks in groupby(
        sorted_chunks, lambda chunk: (chunk.sequence_id, chunk.capacity, chunk.fill)
    ):
        positions, lengths = zip(
            *((chunk.position, chunk.length) for chunk in sequence_chunks)
        )
        assert [*positions, fill] == [0, *accumulate(lengths)]
        assert capacity == min(length for length in _COSTS if length >= fill)
        total_capacity += capacity
    assert sum(chunk.length for chunk in chunks) > 0.97 * total_capacity

    repacked_df = pack(docs_df.repartition(7), costs=_COSTS, shard_pieces=200)
    assert collect_sorted_rows(repacked_df.collect()) == collect_sorted_rows(
        [chunk[:-1] for chunk in chunks]
    )


def test_handles_edge_cases_conflicting_columns_and_custom_size_column():
    rows = [(1, None), (2, ""), (3, "a b c"), (3, "a b c"), (None, "abc", None, None)]
    packed_df = pack(
        add_conflicting_columns(documents(rows)), size="n_chars", costs=_COSTS
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "copy", "length", "position", "capacity"
    ) == collect_sorted_rows(
        [(1, 0, 0, None, None), (2, 0, 0, None, None)]
        + [(3, 0, 5, 0, 20), (3, 1, 5, 5, 20), (None, 0, 3, 10, 20)]
    )


def test_empty_input_returns_no_rows():
    assert pack(documents([])).collect() == []
