"""Predefined queries that apply each corpus operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import quality, toxicity, urls
from claimloom.llm.language_id import fit_profiles, identify_languages
from claimloom.llm.minhash import MinHashConfig, duplicate_groups
from claimloom.llm.mixing import Mixture, MixtureConfig
from claimloom.llm.packing import pack
from claimloom.llm.range_join import duplicate_vectors
from claimloom.llm.substrings import remove_repeats
from claimloom.llm.tokens import count_tokens
from claimloom.sources.scratch import materialise
from claimloom.sources.tables import Tables

CONTEXT_TOKENS = 1024
MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)

# Manually defined URL rules: (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        Tables(spark, data_dir).spread("documents").select("doc_id", "text", *columns)
    )


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from all model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    tables = Tables(spark, data_dir)
    return toxicity.fit_model(
        tables["documents"], tables["labels"].filter(~_is_held_out())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    profiles = fit_profiles(
        Tables(spark, data_dir)["documents"].filter(~_is_held_out())
    )
    predictions_df = identify_languages(_load_documents(spark, data_dir), profiles)
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and duplicate group (same label, cosine >= 0.93)."""
    return duplicate_vectors(Tables(spark, data_dir)["embeddings"], min_cosine=0.93)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and check them against limits per language and source."""
    metrics_df = quality.with_quality_metrics(
        _load_documents(spark, data_dir, "lang", "source")
    )
    metrics_df = materialise(metrics_df.drop("text"), "measured")
    limits_df = quality.compute_adaptive_limits(quality.sketch_signals(metrics_df))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = quality.apply_quality_limits(metrics_df, limits_df)
    return evaluated_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_signals"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens, and flag documents that exceed the context length."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return count_tokens(_load_documents(spark, data_dir), path).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by manual URL rules, falling back to templates learned from weak labels."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    rule_verdicts_df = urls.apply_rules(
        Tables(spark, data_dir)["pages"].select("page_id", "url"), rules_df
    )
    templates = urls.learn_templates(urls.with_weak_labels(rule_verdicts_df))
    return urls.apply_templates(rule_verdicts_df, templates).drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 words and return each chunk's position."""
    return pack(_load_documents(spark, data_dir)).drop("row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity on four-word shingles."""
    return duplicate_groups(
        _load_documents(spark, data_dir), MinHashConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture uses from each document."""
    return Mixture(_load_documents(spark, data_dir, "source"), MIXTURE_CONFIG).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split."""
    scored_df = toxicity.score_toxicity(
        _load_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return word counts and a digest of the remaining text."""
    single_spaced = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = F.sha2(F.coalesce(F.trim(single_spaced), F.lit("")), 256)
    deduplicated_df = remove_repeats(_load_documents(spark, data_dir), window=20)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
