"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.documents import with_text_fields
from claimloom.llm.words import expand_counts
from claimloom.operators.frames import join_summary
from claimloom.sources.scratch import materialise

UNDETERMINED = "und"

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CHUNK_CHARS = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A text's size class is the bit length of its distinct n-gram count. Each class's typical cosine is
# estimated from the training texts closest in size, using at least _TEXTS_PER_SIZE_CLASS of them.
_SIZE_CLASSES = _FEATURE_BITS + 2
_TEXTS_PER_SIZE_CLASS = 20


def count_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character 1- to 3-grams of the lowercased text and their counts.

    Each run of non-letters is collapsed to one space. A text without letters has no n-grams.
    """
    padded = f" {text.decode(errors='replace').lower()} "
    characters = np.frombuffer(padded.encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
    code_points = (characters.view("<u4") * is_letter)[keep_mask] + np.uint32(1)

    counts = np.zeros(_N_FEATURES, np.int64)
    for start in range(0, len(code_points) - 1, _CHUNK_CHARS):
        chunk = code_points[start : start + _CHUNK_CHARS + _MAX_NGRAM_LENGTH - 1]
        ngrams = [chunk * _HASH_MULTIPLIER]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append((ngrams[-1][:-1] + chunk[shift:]) * _HASH_MULTIPLIER)
        ngrams = [hashes[:_CHUNK_CHARS] for hashes in ngrams]
        ngrams[0] = ngrams[0][
            ngrams[0] != _HASH_MULTIPLIER
        ]  # Space unigrams are uninformative.
        counts += np.bincount(
            np.concatenate(ngrams) >> 32 - _FEATURE_BITS, minlength=_N_FEATURES
        )
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted language identification model. Uses 64 KB per centroid regardless of training size.

    ``centroids`` has one unit-norm column per entry of ``languages``. For each centroid and size
    class, ``typical_cosine`` holds the median cosine similarity between that language's texts and
    their nearest centroid.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    typical_cosine: np.ndarray

    def nearest(self, text: bytes) -> tuple[str, float, float]:
        """Return the nearest centroid's language, cosine and typical cosine for this text size."""
        features, counts = count_grams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, 1.0
        cosines = _tf_idf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        best = cosines.argmax()
        baseline = self.typical_cosine[best, len(features).bit_length()]
        return self.languages[best], min(float(cosines[best]), 1.0), float(baseline)


def _cluster_language(
    texts: pa.Table, idf: np.ndarray, n_centroids: int, limit: int
) -> pa.Table:
    """Run spherical k-means on one language's sample until the mean cosine similarity converges."""
    texts = texts.sort_by("lot").slice(0, limit)
    features = [row.values.to_numpy() for row in texts["features"]]
    counts = [row.values.to_numpy() for row in texts["counts"]]
    sizes = np.array([len(row) for row in features])
    values = np.concatenate([_tf_idf(*row, idf) for row in zip(features, counts)])
    features, rows = np.concatenate(features).astype(np.intp), expand_counts(sizes)[0]

    # Texts are in random order, so seed the clusters with the first ones. The rest start in a
    # placeholder cluster that gets no centroid.
    labels = np.minimum(np.arange(len(sizes)), n_centroids)
    prev_score = 0.0
    while True:
        flat_indices = labels[rows] * _N_FEATURES + features
        sums = np.bincount(flat_indices, values, (n_centroids + 1) * _N_FEATURES)
        sums = sums.reshape(-1, _N_FEATURES)[:-1]
        centroids = [total / np.linalg.norm(total) for total in sums if total.any()]
        cosines = np.stack(
            [np.bincount(rows, values * centre[features]) for centre in centroids]
        )
        labels = cosines.argmax(axis=0)
        scores = cosines.max(axis=0)
        if scores.mean() - prev_score < 1e-3:
            break
        prev_score = scores.mean()

    baselines = []
    for size_class in range(_SIZE_CLASSES):
        distances = np.abs(np.frexp(sizes)[1] - size_class)
        neighbours = distances <= np.sort(distances)[:_TEXTS_PER_SIZE_CLASS].max()
        # For short texts, cosine similarity scales with the square root of the n-gram count.
        size_ratio = min((1 << size_class) / np.median(sizes[neighbours]), 1.0)
        baselines.append(np.median(scores[neighbours]) * np.sqrt(size_ratio))
    return pa.table(
        {
            "lang": [texts["lang"][0].as_py()] * len(centroids),
            "centroid": [centre.astype(np.float32) for centre in centroids],
            "typical_cosine": [baselines] * len(centroids),
        }
    )


def _count_ngrams(texts: list[bytes]) -> dict[str, Sequence]:
    features, counts = zip(*map(count_grams, texts))
    return {"features": [row.astype(np.int16) for row in features], "counts": counts}


def fit_profiles(
    labelled: DataFrame, centroids_per_language: int = 4, texts_per_language: int = 1000
) -> LanguageProfiles:
    """Fit profiles on ``(text, lang)`` rows, sampling up to ``texts_per_language`` per language.

    Sampling is based on a hash of the text, so it is independent of row order, and duplicates count
    once. Rows with a null language or no letters are ignored. Empty input produces a model that
    labels every text as undetermined.
    """
    labelled = labelled.filter(F.isnotnull("lang")).select("text", "lang")
    labelled = labelled.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    totals = labelled.groupBy("lang").agg(
        F.approx_count_distinct("lot").alias("n_texts")
    )
    is_sampled = F.col("lot") * F.col("n_texts") <= 1.2 * texts_per_language + 10
    sample = join_summary(labelled, totals, ["lang"]).filter(is_sampled).distinct()
    sample = with_text_fields(
        sample, _count_ngrams, "features array<short>, counts array<long>"
    )
    sample = materialise(
        sample.filter(F.size("features") > 0).drop("text"), "language-sample"
    )

    frequencies = sample.select(F.explode("features")).groupBy("col").count().toArrow()
    doc_freq = np.zeros(_N_FEATURES)
    doc_freq[frequencies["col"].to_numpy()] = frequencies["count"].to_numpy()
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_freq))).astype(np.float32)

    fitted = sample.groupBy("lang").applyInArrow(
        lambda texts: _cluster_language(
            texts, idf, centroids_per_language, texts_per_language
        ),
        "lang string, centroid array<float>, typical_cosine array<double>",
    )
    languages, *vectors = fitted.toArrow().sort_by("lang").columns
    centroids, baselines = (
        column.combine_chunks().flatten().to_numpy() for column in vectors
    )
    return LanguageProfiles(
        languages.to_pylist(),
        idf,
        np.ascontiguousarray(centroids.reshape(-1, _N_FEATURES).T),
        baselines.reshape(-1, _SIZE_CLASSES),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score_ratio: float = 0.5
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``rejected`` using only each row's full ``text``.

    ``lang_pred`` is the language of the nearest centroid, with ties broken alphabetically, and
    ``score`` is the cosine similarity to it. A text is ``rejected`` as a likely unknown language if
    its score is below ``min_score_ratio`` times the typical cosine for its size. Texts that are
    null or have no letters are labelled ``und``, score 0 and are rejected. All rows are preserved,
    including duplicates. Empty input produces empty output.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(vars(profiles))

    def predict_batch(texts: list[bytes]) -> dict[str, Sequence]:
        languages, scores, baselines = zip(
            *map(LanguageProfiles(**broadcast.value).nearest, texts)
        )
        rejected = np.array(scores) < min_score_ratio * np.array(baselines)
        return {"lang_pred": languages, "score": scores, "rejected": rejected}

    return with_text_fields(
        docs, predict_batch, "lang_pred string, score double, rejected boolean"
    )
