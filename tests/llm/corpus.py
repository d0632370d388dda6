"""Helpers for building small synthetic corpora and edge cases that every operator must handle."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names used by the operators, including a case variant, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key id digest offset size Score kept n_words n_tokens copy start length shard host "
    "verdict template lot group spans component set_key bucket vector _key_hash a.b`c"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(list(rows), schema)


def documents(rows: Mapping[int, str | None] | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows or an ID-to-text mapping."""

    def build_row(doc_id, text, lang="en", source="web"):
        return doc_id, text, lang, source, None if text is None else len(text)

    input_rows = rows.items() if isinstance(rows, Mapping) else rows
    return create_df((build_row(*row) for row in input_rows), DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, Row]:
    return {row[key]: row for row in df.collect()}


def collect_sorted_rows(data: DataFrame | list[tuple], *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    rows = data.select(*columns).collect() if columns else data
    return sorted(map(tuple, rows), key=repr)
