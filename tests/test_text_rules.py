"""Test text cleaning, tokenization, pseudonymization and lexicons against plain Python results."""

import hashlib

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.privacy import author_hash, hide_mentions, with_salt
from claimloom.functions.text import normalise, sentences, tokenize
from claimloom.operators.lexicon import Lexicon
from claimloom.operators.silver import detect_languages
from tests.support.rows import (
    RULES,
    LEXICON_ROWS,
    create_df,
    table,
    collect_sorted_rows,
)

# Texts are generated from fragments the rules treat specially, so most are deliberately malformed.
_ASCII_FRAGMENTS = [
    *"[]()*_`~#> \t\n\x0b\x1f.!a-7",
    "](",
    "http://",
    "HTTPS://",
    "u/",
    "Bob",
    "  ",
]
_NON_ASCII_FRAGMENTS = [
    *"\u00a0\u0085\u2003\u200b\u200d\ufe0f\u2600\U0001f600\U00020000éÉİ½\u0301"
]
_TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(fragments), max_size=20).map("".join)
        for fragments in (_ASCII_FRAGMENTS, _ASCII_FRAGMENTS + _NON_ASCII_FRAGMENTS)
    ),
    min_size=100,
    max_size=100,
)


def _evaluate_expression(expression: Column, texts: list[str | None]) -> list:
    df = with_salt(create_df("place int, text string", enumerate(texts)), RULES.salt)
    return [value for _, value in sorted(df.select("place", expression).collect())]


def _hash_username(name: str) -> str:
    return hashlib.sha256((RULES.salt + name.lower()).encode()).hexdigest()


def _normalise_text(text: str) -> str:
    text = regex.sub(r"\[([^\[\]]*)\]\([^()\p{White_Space}]*\)", r"\1", text)
    text = regex.sub(r"(?i:https?://)\P{White_Space}*", "", text)
    text = regex.sub("[*_`~#>\U0001f000-\U0001faff\u2600-\u27bf\ufe0f\u200d]", "", text)
    return regex.sub(r"\p{White_Space}+", " ", text).strip(" ")


@given(_TEXTS)
def test_normalise_matches_python_reference(texts):
    assert _evaluate_expression(normalise(F.col("text")), texts) == [
        _normalise_text(text) for text in texts
    ]


@given(_TEXTS)
def test_tokenize_returns_lowercase_alphanumeric_tokens(texts):
    expected = [
        [token.lower() for token in regex.findall(r"[\p{L}\p{N}]+", text)]
        for text in texts
    ]
    assert _evaluate_expression(tokenize(F.col("text")), texts) == expected


@given(_TEXTS)
def test_hide_mentions_replaces_only_mentions(texts):
    mention_pattern = regex.compile(r"(?<![A-Za-z0-9_])u/([A-Za-z0-9_-]+)")
    expected = [
        mention_pattern.sub(lambda match: f"u/{_hash_username(match[1])}", text)
        for text in texts
    ]
    assert _evaluate_expression(hide_mentions(F.col("text")), texts) == expected


def test_normalise_cleans_long_text_without_truncation():
    text = "[a](b) *word* " * 20_000 + "last"
    assert _evaluate_expression(normalise(F.col("text")), [text]) == [
        "a word " * 20_000 + "last"
    ]


def test_sentences_drops_segments_without_tokens():
    assert _evaluate_expression(sentences("text"), ["One two... ?! Three"]) == [
        [["one", "two"], ["three"]]
    ]


def test_author_hash_matches_mention_hash_and_is_null_for_missing_authors():
    authors = ["Ann", "ANN", "[deleted]", "", None]
    expected = [_hash_username("ann"), _hash_username("ann"), None, None, None]
    assert _evaluate_expression(author_hash(F.col("text")), authors) == expected


def test_salt_must_be_non_empty_and_is_excluded_from_repr():
    with pytest.raises(ValueError, match="salt"):
        with_salt(create_df("text string", []), "")
    assert RULES.salt not in repr(RULES)


@pytest.fixture(params=["inlined", "joined"])
def any_lexicon(request, lexicon) -> Lexicon:
    is_inlined = request.param == "inlined"
    return (
        lexicon
        if is_inlined
        else Lexicon(table("lexicon", LEXICON_ROWS), inline_limit=3)
    )


def test_detects_language_with_most_stop_word_matches(any_lexicon):
    texts = ["The cat and THE dog", "PIÙ che in", "in", "nothing known", None]
    posts_df = table("bronze_posts", [{"body": text} for text in texts])
    assert collect_sorted_rows(
        detect_languages(posts_df, any_lexicon, RULES), "id", "lang", "n_hits", "kept"
    ) == [
        ("p1", "en", 3, True),
        ("p2", "it", 3, True),
        ("p3", "de", 1, False),
        ("p4", "und", 0, False),
        ("p5", "und", 0, False),
    ]
