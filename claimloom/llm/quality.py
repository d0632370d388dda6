"""Quality filters with adaptive limits per language and source.

Typical word length and symbol ratio differ between German and Spanish, or prose and code. Each
signal therefore gets a quantile sketch per language and source, and a document fails if it is an
outlier within its own group. The limits reject nothing in a group without outliers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm import sketches
from claimloom.llm.documents import other_columns, with_text_fields
from claimloom.llm.words import TokenizedTexts, window_hashes
from claimloom.operators.frames import join_summary, join_lookup

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5
_METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals".split()
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` prevents overly tight limits in uniform groups."""

    numerator: str
    denominator: str
    least_spread: float
    can_be_too_low: bool = False


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.75, can_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.06),
}


def _count_repeat_words(word_hashes: np.ndarray) -> int:
    ngram_hashes = window_hashes(word_hashes, _REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    return np.count_nonzero(
        np.convolve(np.isin(ngram_hashes, duplicates), np.ones(_REPEAT_WINDOW, bool))
    )


def _compute_text_metrics(texts: list[bytes]) -> dict[str, tuple]:
    words, rows = TokenizedTexts(texts), []
    for text, hashes in zip(texts, np.split(words.hashes(), words.bounds[1:-1])):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        rows.append(
            (
                len(hashes),
                len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
                len(text) - len(text.translate(None, _SYMBOLS)),
                len(lines) - len(set(lines)),
                _count_repeat_words(hashes),
                len(lines),
                len(text) - len(text.translate(None, _CAPITALS)),
            )
        )
    return dict(zip(_METRIC_COLUMNS, zip(*rows)))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add or replace ``base_failed`` and the quality metrics, computed over the full ``text``.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``: characters in A-Z.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in five-word windows that occur at least twice.

    A document fails the base rule if it has fewer than 10 words or over 20% repeated words. Null
    or empty text gets 0 for every metric and therefore fails.
    """
    metrics_df = with_text_fields(
        docs,
        _compute_text_metrics,
        ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _ratio(signal: QualitySignal, prefix: str = "") -> Column:
    return F.try_divide(prefix + signal.numerator, prefix + signal.denominator)


def _map_by_signal(values: list) -> Column:
    return F.map_from_arrays(
        F.lit(list(QUALITY_SIGNALS)), F.array([F.lit(value) for value in values])
    )


def _group_key() -> Column:
    return F.to_json(F.struct("lang", "source"))


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``(lang, source, signal)`` from documents passing the base rule.

    Sketches from separate batches can be stored and unioned before :func:`compute_adaptive_limits`.
    """
    ratios = _map_by_signal([_ratio(signal) for signal in QUALITY_SIGNALS.values()])
    values_df = metrics_df.filter("NOT base_failed").select(
        "lang", "source", F.explode(ratios).alias("signal", "value")
    )
    return sketches.sketch(values_df, ["lang", "source", "signal"], "value")


def compute_adaptive_limits(
    sketches_df: DataFrame, reach: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute outlier limits as ``(lang, source, signal, low, high)``.

    Limits lie ``reach`` times the spread beyond the 20th and 80th percentiles. The spread is the
    distance between those percentiles, and is robust to outliers that make up under 20% of the
    group. A group smaller than ``min_documents`` falls back to the merged sketch of its language
    or, if that is also too small, of the whole corpus. A null language or source is treated as a
    regular grouping value.
    """
    language_scope = F.concat(F.lit("all of "), F.to_json(F.struct("lang")))
    scopes = F.array(_group_key(), language_scope, F.lit("all"))
    scoped_df = sketches_df.select("*", F.posexplode(scopes).alias("width", "scope"))
    keys = ["scope", "signal"]
    quantiles_df = sketches.estimate_quantiles(
        sketches.merge(scoped_df, keys), keys, {"first": 0.2, "last": 0.8}
    )
    quantiles_df = quantiles_df.filter(
        (F.col("n_values") >= min_documents) | (F.col("scope") == "all")
    )
    candidates_df = join_lookup(
        scoped_df.drop("bucket", "n").distinct(), quantiles_df, keys, "inner"
    )
    narrowest_scope_aggs = [
        F.min_by(name, "width").alias(name) for name in ("first", "last")
    ]

    min_spread = _map_by_signal(
        [signal.least_spread for signal in QUALITY_SIGNALS.values()]
    )
    two_sided = _map_by_signal(
        [signal.can_be_too_low for signal in QUALITY_SIGNALS.values()]
    )
    p20 = F.col("first")
    p80 = F.col("last")
    signal = F.col("signal")
    margin = reach * F.greatest(p80 - p20, min_spread[signal])
    low = F.when(two_sided[signal], p20 - margin).otherwise(0.0)
    group_quantiles_df = candidates_df.groupBy("lang", "source", "signal").agg(
        *narrowest_scope_aggs
    )
    return group_quantiles_df.select(
        "lang", "source", "signal", low.alias("low"), (p80 + margin).alias("high")
    )


def apply_quality_limits(metrics_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Add or replace ``kept`` and ``failed_signals``, the signals outside their limits.

    A document is kept if it passes the base rule and every signal. Limits are inclusive, and a
    group without limits passes every signal. All rows are returned, including duplicates. Empty
    input produces empty output.
    """
    ranges = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    group_limits_df = limits_df.groupBy(_group_key().alias("group")).agg(
        ranges.alias("ranges")
    )
    keyed_df = metrics_df.select(
        _group_key().alias("group"), F.struct("*").alias("row")
    )

    def flag_failed_signal(name: str) -> Column:
        bounds = F.col("ranges")[name]
        return F.when(
            ~_ratio(QUALITY_SIGNALS[name], "row.").between(bounds.low, bounds.high),
            name,
        )

    failed_signals = F.array_compact(
        F.array([flag_failed_signal(name) for name in QUALITY_SIGNALS])
    )
    return join_summary(keyed_df, group_limits_df, ["group"], "left").select(
        *other_columns(metrics_df, ["kept", "failed_signals"], within="row"),
        (~F.col("row.base_failed") & (F.size(failed_signals) == 0)).alias("kept"),
        failed_signals.alias("failed_signals"),
    )
