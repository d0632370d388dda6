"""Tests for substring deduplication and the underlying FM-index."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.fm_index import FMIndex, WaveletTree
from claimloom.llm.substrings import remove_repeats, repeated_spans
from tests.llm.brute_force import deduplicate_passages, words_of
from tests.llm.corpus import (
    collect_sorted_rows,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)

_PASSAGES = st.lists(st.lists(st.integers(1, 5), max_size=20), min_size=1, max_size=6)


def _concat_passages(passages: list[list[int]]) -> list[int]:
    return [symbol for passage in passages for symbol in [*passage, 0]]


def _longest_match(
    query: list[int], start: int, text: list[int], offset_limit: int
) -> int:
    def get_common_prefix_length(offset: int) -> int:
        pairs = enumerate(zip(query[start:], text[offset:]))
        return next(n for n, (left, right) in pairs if left != right or left == 0)

    return max(map(get_common_prefix_length, range(offset_limit)), default=0)


def test_wavelet_tree_ranks_every_symbol_at_every_position():
    symbols = np.random.default_rng(0).integers(0, 11, 128)
    query_symbols, positions = (axis.ravel() for axis in np.mgrid[:11, :129])
    expected = [
        (symbols < s).sum() + (symbols[:p] == s).sum()
        for s, p in zip(query_symbols, positions)
    ]
    assert (
        WaveletTree(symbols).sorted_rank(query_symbols, positions).tolist() == expected
    )


@settings(max_examples=200)
@given(_PASSAGES, _PASSAGES)
def test_matching_statistics_match_brute_force(indexed_passages, query_passages):
    text = _concat_passages(indexed_passages)
    query = _concat_passages(query_passages)
    index = FMIndex(np.array(text))
    match_lengths = index.matching_statistics(
        np.array(query), np.full(len(query), len(text))
    )
    assert list(match_lengths) == [
        _longest_match(query, i, text, len(text)) for i in range(len(query))
    ]
    prior_match_lengths = index.matching_statistics(
        np.array(text), np.arange(len(text))
    )
    assert list(prior_match_lengths) == [
        _longest_match(text, i, text, i) for i in range(len(text))
    ]


@pytest.mark.parametrize(("window", "shard_words"), [(20, 300_000), (6, 4_000)])
def test_deduplication_matches_brute_force_even_when_duplicates_exceed_shard_size(
    window, shard_words
):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 45)
    texts = {n: apply_random_edits(base_text, n, n % 4) for n in range(100, 160)}
    texts |= {
        n: f"{generate_text(n, 30)}\n{passage}\t{generate_text(-n, n)}"
        for n in range(10, 30)
    }
    texts |= {
        1: generate_text(3, 3000, vocabulary=2),
        2: "ha " * 500,
        3: f"{generate_text(4, 30_000)} {base_text}",
    }
    texts |= {
        4: " ".join(passage.split()[:window]),
        5: " ".join(passage.split()[1:window]),
    }
    rows_by_id = collect_by_id(remove_repeats(documents(texts), window, shard_words))
    for doc_id, expected_words in deduplicate_passages(texts, window).items():
        row = rows_by_id[doc_id]
        n_words = len(words_of(texts[doc_id]))
        assert (words_of(row.text), row.n_words) == (expected_words, n_words)
        assert row.n_removed == n_words - len(expected_words)


def test_repeated_spans_exclude_first_occurrence():
    spans_df = repeated_spans(documents({7: "a b c x a b c", 9: "y y b c x"}), window=3)
    assert collect_sorted_rows(spans_df, "doc_id", "spans") == [
        (7, [(4, 7)]),
        (9, [(2, 5)]),
    ]


def test_handles_edge_cases_and_conflicting_columns():
    passage = " é  b\u00a0b c\n"
    rows = [
        (1, passage),
        (1, passage),
        (2, "x  y é b\u00a0b c z", None, None),
        (3, None),
        (4, ""),
    ]
    rows += [(None, passage), (5, passage), (5, passage), (5, "É b\u00a0b c")]
    deduplicated_df = remove_repeats(add_conflicting_columns(documents(rows)), window=3)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed", "digest"
    ) == collect_sorted_rows(
        [
            *[(1, passage, 3, 0, "extra")] * 2,
            (2, "x  y\nz", 6, 3, "extra"),
            (3, None, 0, 0, "extra"),
            (4, "", 0, 0, "extra"),
            (None, passage, 3, 0, "extra"),
            *[(5, "", 3, 3, "extra")] * 2,
            (5, "É b\u00a0b c", 3, 0, "extra"),
        ]
    )


def test_empty_input_returns_no_rows():
    assert remove_repeats(documents([])).collect() == []
