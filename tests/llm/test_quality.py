"""Tests for document quality filters and their quantile sketches."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm import sketches
from claimloom.llm.quality import (
    compute_adaptive_limits,
    apply_quality_limits,
    with_quality_metrics,
    sketch_signals,
)
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpus import (
    collect_sorted_rows,
    collect_by_id,
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
)

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "b ", "a b a b a\n", "é😀", "\n", "\r", "\x0b", "\x1c", "<#>", "\xa0"]
)


def _evaluate_quality(docs_df, **options):
    metrics_df = with_quality_metrics(docs_df)
    return apply_quality_limits(
        metrics_df, compute_adaptive_limits(sketch_signals(metrics_df), **options)
    )


@given(
    st.lists(
        st.lists(_TEXT_FRAGMENTS, max_size=40).map("".join), min_size=20, max_size=40
    )
)
def test_counts_match_brute_force(texts):
    texts = dict(enumerate([*texts, generate_text(1, 150_000, vocabulary=12)]))
    actual = collect_sorted_rows(
        with_quality_metrics(documents(texts)), "doc_id", *_COUNT_COLUMNS
    )
    assert actual == collect_sorted_rows(
        [(n, *compute_quality_counts(text)) for n, text in texts.items()]
    )


def test_base_rule_at_threshold_boundaries():
    repeated_prefix = "a b c d e a b c d e "
    texts = {
        1: generate_text(1, 9),
        2: generate_text(1, 10),
        3: repeated_prefix + generate_text(1, 40),
        4: repeated_prefix + generate_text(1, 39),
    }
    expected = [(1, True), (2, False), (3, False), (4, True)]
    assert (
        collect_sorted_rows(
            with_quality_metrics(documents(texts)), "doc_id", "base_failed"
        )
        == expected
    )


def test_merged_sketches_approximate_global_quantiles():
    values = np.append(np.random.default_rng(0).lognormal(size=800), np.zeros(200))
    values_df = create_df(
        [("k", n % 7, value) for n, value in enumerate(values.tolist())],
        "k string, part int, v double",
    )
    merged_df = sketches.merge(sketches.sketch(values_df, ["k", "part"], "v"), ["k"])
    estimates = sketches.estimate_quantiles(
        merged_df, ["k"], {"low": 0.1, "middle": 0.5, "high": 0.99}
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert [estimates.low, estimates.middle, estimates.high] == pytest.approx(
        exact, rel=0.0101
    )
    assert estimates.n_values == 1000


def test_thresholds_adapt_per_group_with_language_fallback_for_small_groups():
    def generate_code_text(seed):
        return generate_text(seed, 50).replace("w1", "#1")

    rows = [(n, generate_text(n, 50), "en", "news") for n in range(400)]
    rows += [(n, generate_code_text(n), "en", "code") for n in range(400, 420)]
    rows += [
        (1000, generate_code_text(0), "en", "news"),
        (1001, generate_code_text(0), "en", "code"),
    ]
    rows += [
        (1002, generate_code_text(0), "en", "tiny"),
        (1003, " ".join("abcdefghijklmnop"), "en", "news"),
    ]
    rows_by_id = collect_by_id(_evaluate_quality(documents(rows), min_documents=20))
    assert {n: row.failed_signals for n, row in rows_by_id.items() if not row.kept} == {
        1000: ["symbols"],
        1002: ["symbols"],
        1003: ["word_length"],
    }


def test_handles_edge_cases_and_conflicting_columns():
    rows = [(1, None), (2, ""), *[(None, generate_text(1, 30), None, None)] * 2]
    assert collect_sorted_rows(
        _evaluate_quality(add_conflicting_columns(documents(rows))),
        "doc_id",
        "n_words",
        "kept",
        "group",
    ) == collect_sorted_rows(
        [
            (1, 0, False, "extra"),
            (2, 0, False, "extra"),
            *[(None, 30, True, "extra")] * 2,
        ]
    )


def test_empty_input_returns_no_rows():
    assert _evaluate_quality(documents([])).collect() == []
