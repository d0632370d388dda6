"""Cleaning, splitting and tokenising post text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.basics import bind

# Unicode White_Space, written for use inside a character class.
WHITE_SPACE = r"\p{IsWhite_Space}"

_MARKDOWN_LINK = rf"\[([^\[\]]*+)\]\([^(){WHITE_SPACE}]*+\)"
_URL = rf"(?i)https?://[^{WHITE_SPACE}]*+"
_MARKDOWN_MARKS = "*_`~#>"
# Pictographs, symbols and dingbats, the emoji variation selector and the zero-width joiner.
_EMOJI = r"\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}"
_TOKEN = r"[\p{L}\p{N}]+"
_SENTENCE_END = "[.!?]"


def post_text() -> Column:
    """Concatenate a bronze row's title, self text and body, separated by newlines."""
    return F.concat_ws("\n", "title", "selftext", "body")


def _is_ascii(text: Column) -> Column:
    """Check for ASCII-only text, the common case, where much cheaper character classes suffice."""
    return F.length(text) == F.octet_length(text)


def _clean_text(text: Column) -> Column:
    def strip_and_collapse(chars: str, space: str) -> Column:
        # Skip single plain spaces, which are by far the most common and need no replacement.
        whitespace_regex = f"{space}(?:{space}+|(?<! ))"
        return F.regexp_replace(
            F.regexp_replace(text, f"[{chars}]", ""), whitespace_regex, " "
        )

    unicode_text = strip_and_collapse(_MARKDOWN_MARKS + _EMOJI, WHITE_SPACE)
    return F.trim(
        F.when(_is_ascii(text), strip_and_collapse(_MARKDOWN_MARKS, r"\s")).otherwise(
            unicode_text
        )
    )


def normalise(text: Column) -> Column:
    """Replace links with their labels, remove URLs, markdown and emoji, and collapse whitespace."""
    has_links = text.contains("](") | text.contains("://")
    without_links = F.regexp_replace(
        F.regexp_replace(text, _MARKDOWN_LINK, "$1"), _URL, ""
    )
    return bind(F.when(has_links, without_links).otherwise(text), _clean_text)


def tokenize(text: Column | str) -> Column:
    """Split text into lower-case tokens of Unicode letters and digits. Null gives no tokens."""
    text = F.coalesce(text, F.lit(""))
    # Lower-casing non-ASCII text can shift token boundaries, so such text is tokenised first.
    return F.when(
        _is_ascii(text), F.regexp_extract_all(F.lower(text), F.lit(r"\p{Alnum}+"), 0)
    ).otherwise(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN), 0), lambda tok: F.lower(tok)
        )
    )


def sentences(text: Column | str) -> Column:
    """Split text into one token array per sentence, dropping sentences with no tokens."""
    tokenised = F.transform(
        F.split(text, _SENTENCE_END), lambda sentence: tokenize(sentence)
    )
    return F.filter(tokenised, lambda tokens: F.size(tokens) > 0)


def split_sentences_with_text(text: Column | str) -> Column:
    """Split like :func:`sentences`, returning tokens (``words``) and source text (``sentence``)."""
    sentence_structs = F.transform(
        F.split(text, f"(?<={_SENTENCE_END})"),
        lambda sent: F.struct(
            tokenize(sent).alias("words"), F.trim(sent).alias("sentence")
        ),
    )
    return F.filter(sentence_structs, lambda sent: F.size(sent["words"]) > 0)


def phrase_at(words: Column | str, start: Column | int, length: Column | int) -> Column:
    """Join ``length`` words from the 1-based position ``start`` with single spaces."""
    return F.array_join(F.slice(words, start, length), " ")


def char_trigrams(word: Column) -> Column:
    """Return the character trigrams of a word padded with one space on each side."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    starts = F.sequence(F.lit(1), F.length(word))
    return F.transform(starts, lambda start: F.substr(padded, start, F.lit(3)))


def words_and_pairs(words: Column) -> Column:
    """Return all unigrams followed by all bigrams, used as features by the text models."""
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.concat(words, F.array_compact(bigrams))
