"""A toxicity classifier with identity-term bias mitigation.

The model is a logistic regression on words and word stems, with term frequencies capped at three.
Weights are non-negative, so padding with benign text cannot lower a score. In labelled data,
identity terms tend to appear in toxic texts, and a naive model learns to flag them. To counter
this, each labelled text that mentions a group is paired with copies that mention other groups, and
training penalises the difference between their scores (counterfactual logit pairing; Garg et al.,
2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.documents import with_text_fields
from claimloom.llm.words import TokenizedTexts
from claimloom.operators.frames import join_lookup
from claimloom.sources.scratch import materialise

THRESHOLD = 0.3

# Sets of interchangeable English identity terms. The first term in each set is neutral.
IDENTITY_TERMS = (
    "people women men muslims christians jews hindus buddhists atheists gays lesbians immigrants "
    "refugees africans asians europeans mexicans arabs",
    "person woman man jew immigrant refugee",
    "ordinary muslim christian jewish hindu buddhist atheist gay lesbian bisexual transgender "
    "queer heterosexual black white asian african mexican arab female male deaf disabled elderly",
)

_STEM_BYTES = (5, 7)
_MAX_TERM_FREQUENCY = 3
_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_FILTER_BITS = 20

# The 99.99th percentile of the chi-squared distribution with one degree of freedom. The strict
# threshold accounts for multiple testing, as every word in the sample is tested.
_MIN_G_STATISTIC = 15.14


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses a hash sample of at most ``max_examples`` labelled documents and the
    ``max_features`` features most associated with toxicity in that sample. These two limits bound
    memory usage. ``shrinkage`` is the L2 regularisation strength. ``fairness`` weights the squared
    logit difference between a text and each of its ``n_swaps`` counterfactuals.
    """

    max_examples: int = 20_000
    max_features: int = 5_000
    shrinkage: float = 0.3
    fairness: float = 2.0
    n_swaps: int = 4
    identity_terms: Sequence[str] = IDENTITY_TERMS


def _normalise(text: bytes) -> str:
    lowercased = text.decode(errors="replace").lower()
    return (
        lowercased if lowercased.isascii() else _OTHER_PUNCTUATION.sub(" ", lowercased)
    )


def _hash_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash matrix with one column per word, and the column offsets of the texts.

    Each column holds the word hash and its stem hashes, with 0 where the word is too short to stem.
    """
    words = TokenizedTexts([text.encode() for text in texts], _WORD_BYTES)
    stems = [
        words.hashes(size) * (words.ends - words.starts > size) for size in _STEM_BYTES
    ]
    return np.stack([words.hashes(), *stems]).view(np.int64), words.bounds


def _feature_counts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hashes, bounds = _hash_features(texts)
    for start, end in zip(bounds, bounds[1:]):
        features, counts = np.unique(hashes[:, start:end], return_counts=True)
        yield features[features != 0], np.minimum(
            counts[features != 0], _MAX_TERM_FREQUENCY
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class IdentitySwapper:
    """Generates counterfactuals by swapping identity terms in lowercase texts."""

    def __init__(self, term_sets: Sequence[str]) -> None:
        self._others = {
            term: [other for other in terms if other != term]
            for terms in map(str.split, term_sets)
            for term in terms[1:]
        }

    def counterfactuals(self, text: str, n_swaps: int) -> Iterator[str]:
        """Yield ``n_swaps`` variants, neutral first, or none if the text has no identity terms."""
        parts = re.split(r"([^\W_]+)", text)
        replacements = {
            i: self._others[part]
            for i, part in enumerate(parts)
            if part in self._others
        }
        for swap in range(n_swaps if replacements else 0):
            for i, candidates in replacements.items():
                parts[i] = candidates[
                    (swap + len(text)) % len(candidates) if swap else 0
                ]
            yield "".join(parts)


def _extract_training_features(
    texts: list[bytes], training: TrainingConfig
) -> dict[str, Sequence]:
    """Return each text's feature counts and the count deltas for each of its counterfactuals."""
    swapper, texts = IdentitySwapper(training.identity_terms), list(
        map(_normalise, texts)
    )

    def compute_deltas(
        text: str, features: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        counterfactuals = list(swapper.counterfactuals(text, training.n_swaps))
        for swap, (new_features, new_counts) in enumerate(
            _feature_counts(counterfactuals)
        ):
            all_features, inverse = np.unique(
                np.append(features, new_features), return_inverse=True
            )
            deltas = np.bincount(inverse, np.append(counts, -new_counts)).astype(
                np.int64
            )
            yield from (
                (swap, all_features[i], deltas[i]) for i in np.flatnonzero(deltas)
            )

    features, counts = zip(*_feature_counts(texts))
    swap_deltas = [
        list(compute_deltas(*example)) for example in zip(texts, features, counts)
    ]
    return {"feature": features, "n": counts, "changes": swap_deltas}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted hashes of the active features, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        hashes, bounds = _hash_features(list(map(_normalise, texts)))
        hash_mask = (1 << _FILTER_BITS) - 1
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.features & hash_mask] = True
        hash_rows, word_indices = np.nonzero(prefilter.take(hashes & hash_mask))
        hashes = hashes[hash_rows, word_indices]
        text_indices = np.searchsorted(bounds, word_indices, "right") - 1

        feature_indices = np.searchsorted(self.features[:-1], hashes)
        packed_keys = (text_indices << 32 | feature_indices)[
            self.features[feature_indices] == hashes
        ]
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        contributions = self.weights[packed_keys & 0xFFFFFFFF] * np.minimum(
            counts, _MAX_TERM_FREQUENCY
        )
        return _sigmoid(
            self.bias + np.bincount(packed_keys >> 32, contributions, len(texts))
        )


class _Feature(NamedTuple):
    """A sparse feature column: counts per example and count differences per counterfactual pair."""

    examples: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    differences: np.ndarray


def _run_coordinate_descent(
    labels: np.ndarray, features: list[_Feature], training: TrainingConfig
) -> np.ndarray:
    """Fit the bias and weights by trust-region coordinate descent (Zhang and Oles, 2001)."""
    empty = np.zeros(0, np.intp)
    features = [
        _Feature(np.arange(len(labels)), np.ones(len(labels)), empty, empty),
        *features,
    ]
    weights = np.zeros(len(features))
    logit_diffs = np.zeros(len(labels) * training.n_swaps)
    weights[0] = np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))
    logits = np.full(len(labels), weights[0])

    def update_weight(index: int) -> float:
        rows, counts, pairs, differences = features[index]
        max_curvature_probs = _sigmoid(np.maximum(np.abs(logits[rows]) - 1, 0))
        gradient = (_sigmoid(logits[rows]) - labels[rows]) @ counts
        gradient += training.fairness * logit_diffs[pairs] @ differences
        curvature = max_curvature_probs * (1 - max_curvature_probs) @ counts**2
        curvature += training.fairness * differences @ differences
        if index:
            gradient += training.shrinkage * weights[index]
            step = max(-gradient / (curvature + training.shrinkage), -weights[index])
        else:  # One pseudo-observation with label 0.1 keeps the bias finite.
            step = -(gradient + _sigmoid(weights[0]) - 0.1) / (curvature + 0.25)
        step = min(max(step, -1 / _MAX_TERM_FREQUENCY), 1 / _MAX_TERM_FREQUENCY)
        if step:
            weights[index] += step
            logits[rows] += step * counts
            logit_diffs[pairs] += step * differences
        return abs(step)

    tolerance = 0.002
    while max(map(update_weight, range(len(features)))) > tolerance:
        while (
            max(map(update_weight, [0, *np.flatnonzero(weights[1:]) + 1])) > tolerance
        ):
            pass
    return weights


def _g_statistic(toxic_fraction: float) -> Column:
    """Compute the G statistic of a feature's rate in toxic text (``toxic_fraction`` of all text).

    Using rates prevents one long toxic document from inflating the scores of all its rare words.
    The result is null unless the feature is overrepresented in toxic text and occurs in more than
    one toxic document.
    """
    n_toxic = F.sum(F.col("n") * F.col("toxic"))
    n_total = F.sum("n")
    cells = [
        (n_toxic, n_total * toxic_fraction),
        (n_total - n_toxic, n_total * (1 - toxic_fraction)),
    ]
    terms = [
        F.when(n > 0, n * F.log(n / expected)).otherwise(0) for n, expected in cells
    ]
    return F.when(
        (F.sum("toxic") > 1) & (n_toxic > n_total * toxic_fraction), 2 * sum(terms)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample labelled documents, deduplicate them by text and extract their features."""
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = labels.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    labels = join_lookup(
        labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = materialise(
        labels.orderBy(F.xxhash64("doc_id")).limit(training.max_examples), "drawn"
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("example"), F.max("toxic").alias("toxic"))
    )
    schema = (
        "feature array<long>, n array<byte>, "
        "changes array<struct<swap: long, feature: long, difference: long>>"
    )
    examples = with_text_fields(
        texts, partial(_extract_training_features, training=training), schema
    )
    return materialise(examples.drop("text"), "examples")


def fit_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``(doc_id, text)`` rows that match a ``(doc_id, toxic)`` row in ``labels``.

    Null ids and null labels are skipped. Examples are deduplicated by document and by text, and are
    toxic if any of their labels is. With no examples, the model scores every text 0.1.
    """
    examples = _sample_examples(docs, labels, training)
    size = F.aggregate("n", F.lit(0), lambda acc, n: acc + n)
    example_stats = (
        examples.select("example", "toxic", size).toArrow().sort_by("example")
    )
    ids, toxic, sizes = map(np.asarray, example_stats)
    toxic_fraction = float(sizes[toxic == 1].sum() / max(sizes.sum(), 1))
    feature_rows = examples.select(
        "example", "toxic", F.inline(F.arrays_zip("feature", "n"))
    )
    selected = materialise(
        feature_rows.groupBy("feature")
        .agg(_g_statistic(toxic_fraction).alias("evidence"))
        .filter(F.col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "feature")
        .limit(training.max_features),
        "features",
    )

    def collect_by_feature(df: DataFrame, *columns: str) -> dict[int, list[np.ndarray]]:
        entries = F.sort_array(F.collect_list(F.struct("example", *columns)))
        table = (
            df.join(F.broadcast(selected), "feature")
            .groupBy("feature")
            .agg(entries)
            .toArrow()
        )
        return {
            f.as_py(): list(map(np.asarray, row.values.flatten()))
            for f, row in zip(*table)
        }

    counts_by_feature = collect_by_feature(feature_rows, "n")
    deltas_by_feature = collect_by_feature(
        examples.select("example", F.inline("changes")), "swap", "difference"
    )
    ranked = selected.toArrow().sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )
    hashes = ranked["feature"].to_numpy()
    features = []
    for feature in hashes.tolist():
        example_ids, counts = counts_by_feature.pop(feature)
        changed_ids, swaps, differences = deltas_by_feature.get(
            feature, np.zeros((3, 0), np.int64)
        )
        pairs = np.searchsorted(ids, changed_ids) * training.n_swaps + swaps
        features.append(
            _Feature(np.searchsorted(ids, example_ids), counts, pairs, differences)
        )

    coefficients = _run_coordinate_descent(toxic, features, training)
    weights = coefficients[1:]
    order = np.argsort(hashes)
    order = order[weights[order] > 0]
    return ToxicityModel(hashes[order], weights[order], float(coefficients[0]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 when ``score >= threshold``.

    The score depends only on ``text``, which is never truncated. Null or empty texts get the
    baseline score of a text with no toxic features. All rows are preserved, including duplicates,
    and empty input gives empty output.
    """
    scored = with_text_fields(
        docs, lambda texts: {"score": model.scores(texts)}, "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
