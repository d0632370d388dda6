"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimloom.llm.mixing import Mixture, MixtureConfig, permute
from tests.llm.brute_force import words_of
from tests.llm.corpus import (
    collect_sorted_rows,
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
)

_RECIPE = MixtureConfig(
    (5, 2, 1), 1.5, 2, block_tokens=16, shard_blocks=200, bucket_rows=8
)

# Sorted by code point, the sources get weights 5, 2, 1 and 5 for a 15,000-word budget. The first
# and last are capped at twice their size, and the other two split the remaining 10,500 words 2:1.
_SIZES = {"Z": 1000, "a": 3750, "é": 4000, None: 1250}
_TARGETS = {"Z": 2000, "a": 7000, "é": 3500, None: 2500}
_SOURCES = [source for source, size in _SIZES.items() for _ in range(size // 50)]


@pytest.fixture(scope="module")
def docs():
    return documents(
        (n, generate_text(n, 50), "en", source) for n, source in enumerate(_SOURCES)
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return Mixture(docs, _RECIPE)


def test_permute_returns_a_permutation_for_any_count():
    counts = (1, 2, 7, 1000)
    indexes_df = create_df(
        [(n, index) for n in counts for index in range(n)], "n long, i long"
    )
    permuted = indexes_df.select(
        "n", "i", permute(F.col("i"), F.col("n"), F.lit(1))
    ).collect()
    assert sorted((n, new_index) for n, _, new_index in permuted) == sorted(
        (n, i) for n, i, _ in permuted
    )
    assert sum(i == new_index for _, i, new_index in permuted) < 15


def test_sources_meet_capped_targets_regardless_of_partitioning(docs, mixture):
    usage = mixture.usage().collect()
    sampled_counts = Counter()
    for row in usage:
        source = _SOURCES[row.doc_id]
        assert (row.source_size, row.target) == (
            _SIZES[source],
            pytest.approx(_TARGETS[source]),
        )
        assert row.taken <= 2 * row.size
        sampled_counts[source] += row.taken
    assert sampled_counts == _TARGETS
    assert collect_sorted_rows(
        Mixture(docs.repartition(5), _RECIPE).usage().collect()
    ) == collect_sorted_rows(usage)


def test_shards_contain_full_blocks_in_target_source_proportions(mixture):
    spans_df = mixture.spans()
    block_sizes = Counter()
    shard_source_sizes = Counter()
    for span in spans_df.collect():
        block_sizes[span.shard, span.position] += span.length
        shard_source_sizes[span.shard, span.source_no] += span.length
    assert (
        max(block_sizes.values()) == 16
        and sum(n < 16 for n in block_sizes.values()) <= 7
    )
    for shard in range(4):
        proportions = [
            shard_source_sizes[shard, source] / (200 * 16) for source in range(4)
        ]
        assert proportions == pytest.approx(
            [n / 15_000 for n in _TARGETS.values()], abs=0.12
        )


def test_mixed_documents_contain_sampled_words(mixture):
    sampled_counts = Counter()
    for row in mixture.documents().collect():
        assert not Counter(words_of(row.text)) - Counter(
            words_of(generate_text(row.doc_id, 50))
        )
        sampled_counts[row.source] += len(words_of(row.text))
    assert sampled_counts == _TARGETS


def test_handles_edge_cases_and_conflicting_columns():
    long_text = generate_text(1, 30_000)
    rows = [
        (1, None),
        (2, "", None, "wordless"),
        (3, "a\nb"),
        (3, "a\nb"),
        (None, long_text, None, None),
    ]
    mixture = Mixture(
        add_conflicting_columns(documents(rows)),
        MixtureConfig([1], budget=5, max_epochs=2),
    )
    assert collect_sorted_rows(
        mixture.usage(), "doc_id", "size", "taken"
    ) == collect_sorted_rows(
        [(1, 0, 0), (2, 0, 0), (3, 2, 4), (3, 2, 4), (None, 30_000, 60_000)]
    )
    assert collect_sorted_rows(
        mixture.documents(), "doc_id", "text", "size"
    ) == collect_sorted_rows(
        [(3, "a\nb", "extra")] * 4 + [(None, long_text, "extra")] * 2
    )


def test_empty_input_returns_no_rows():
    assert Mixture(documents([]), _RECIPE).usage().collect() == []
