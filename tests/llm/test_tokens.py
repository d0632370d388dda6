"""Tests for counting tokens in texts that are encoded in chunks."""

import os
import random

import pytest
from tokenizers import Tokenizer

from claimloom.llm.tokens import count_tokens
from tests.llm.corpus import (
    collect_sorted_rows,
    documents,
    generate_text,
    add_conflicting_columns,
)

# Synthetic fragments whose tokenization depends on the surrounding text.
_EDGE_CASE_FRAGMENTS = [
    "the",
    " the",
    "'ll",
    "'",
    "s",
    " ",
    "  ",
    "\n\n",
    "12",
    "!?",
    "é",
    "😀",
    "語",
    "<|endoftext|>",
]


def _get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_token_counts_match_full_text_encoding(name):
    texts = [
        "".join(random.Random(n).choices(_EDGE_CASE_FRAGMENTS, k=40 * n))
        for n in range(1, 30)
    ]
    texts += [
        "".join(random.Random(n).choices(_EDGE_CASE_FRAGMENTS, k=12))
        for n in range(2000)
    ]
    texts += [
        generate_text(1, 20_000),
        *(generate_text(2, 200)[:size] for size in (200, 201, 232, 233, 400)),
    ]
    texts += [
        "ab" * 1500,
        f"{generate_text(3, 50)}{' ' * 700}x",
        "語" * 900 + " end",
        "<|endoftext|>" * 99,
    ]
    encodings = Tokenizer.from_file(_get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    counts_df = count_tokens(
        documents(enumerate(texts)),
        _get_tokenizer_path(name),
        chunk_chars=200,
        overlap_chars=64,
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == collect_sorted_rows(
        list(enumerate(map(len, encodings)))
    )


def test_handles_edge_cases_and_conflicting_columns():
    long_text = "hello" + " world" * 99
    rows = [
        (1, None),
        (2, ""),
        (3, "hello world", None, None),
        (3, long_text),
        *[(None, long_text)] * 2,
    ]
    counts_df = count_tokens(
        add_conflicting_columns(documents(rows)), _get_tokenizer_path(), 200, 100
    )
    expected = [(1, 0), (2, 0), (3, 2), (3, 100), (None, 100), (None, 100)]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", "start"
    ) == collect_sorted_rows([(*row, "extra") for row in expected])


def test_empty_input_returns_no_rows():
    assert count_tokens(documents([]), _get_tokenizer_path()).collect() == []
