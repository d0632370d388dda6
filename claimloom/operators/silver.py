"""Silver layer: pseudonymisation, text normalisation, language detection and quality filters."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom import __version__
from claimloom.functions.basics import bind, first_matching_rule
from claimloom.functions.privacy import (
    USER_NAME,
    author_hash,
    hide_mentions,
    normalise_user_name,
    with_salt,
)
from claimloom.functions.text import normalise, post_text, tokenize
from claimloom.functions.times import is_plausible_time
from claimloom.operators.bronze import get_latest_posts, is_identifiable, with_flair
from claimloom.operators.frames import (
    compute_once,
    count_by,
    join_summary,
    join_lookup,
    union_by_name,
)
from claimloom.operators.lexicon import Lexicon
from claimloom.schemas import POST_KEY, SILVER_SCHEMA
from claimloom.sources.scratch import materialise

# Placeholders that the forum substitutes for text deleted by its author or a moderator.
DELETION_MARKERS = ["[deleted]", "[removed]"]
KEPT = "kept"

_RECORD_KEY = ["subreddit", "id", "ingest_ts"]
_TEXT_COLUMNS = ["title", "selftext", "body", "url"]


@dataclass(frozen=True)
class CleaningRules:
    """Criteria a post must meet to reach silver. The salt is never persisted or printed."""

    salt: str = field(repr=False)
    languages: tuple[str, ...] = ("en", "it")
    min_score: int = 1
    min_length: int = 10
    pipeline_version: str = __version__


def pseudonymise(bronze: DataFrame, salt: str) -> DataFrame:
    """Replace the author and every ``u/`` mention in each bronze record with a pseudonym."""
    return with_salt(bronze, salt).select(
        *_RECORD_KEY,
        author_hash(F.col("author")).alias("author_hash"),
        *[hide_mentions(F.col(name)).alias(name) for name in _TEXT_COLUMNS],
    )


def normalise_texts(bronze: DataFrame) -> DataFrame:
    """Return each record's full text, both raw (``body_raw``) and normalised (``body``)."""
    texts = bronze.select(*_RECORD_KEY, post_text().alias("body_raw"))
    return texts.withColumn("body", normalise(F.col("body_raw")))


def detect_languages(
    bronze: DataFrame, lexicon: Lexicon, rules: CleaningRules
) -> DataFrame:
    """Return each record's language, the evidence for it, and whether the language is allowed."""
    detected = bind(
        tokenize("text"),
        lambda tokens: F.struct(
            lexicon.language_of(tokens).alias("language"),
            F.size(tokens).cast("long").alias("n_tokens"),
        ),
    )
    texts = bronze.select(*_RECORD_KEY, post_text().alias("text"))
    return (
        lexicon.annotate(texts, "text", detected=detected)
        .select(*_RECORD_KEY, "detected.language.*", "detected.n_tokens")
        .withColumn("kept", F.col("lang").isin(*rules.languages))
    )


def _early_drop_reason(rules: CleaningRules) -> Column:
    return first_matching_rule(
        {
            "deleted": F.col("selftext").isin(DELETION_MARKERS)
            | F.col("body").isin(DELETION_MARKERS),
            "bad_time": ~is_plausible_time(F.col("created_utc"), F.col("ingest_ts")),
            "low_score": F.col("score") < rules.min_score,
        }
    )


def _with_body_and_language(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    cleaned = compute_once(df, body=normalise(F.col("body_raw")))
    return lexicon.annotate(
        cleaned, "body", lang=lexicon.language_of(tokenize("body"))["lang"]
    )


def classify_posts(
    bronze: DataFrame, lexicon: Lexicon, rules: CleaningRules
) -> DataFrame:
    """Return the latest posts in the silver schema, with an ``outcome``: kept or a drop reason.

    The only shuffle selects the latest record per post. Posts that fail a cheap rule skip text
    processing.
    """
    posts = get_latest_posts(with_flair(bronze)).withColumn(
        "outcome", _early_drop_reason(rules)
    )
    text = F.when(F.isnull("outcome"), bind(post_text(), hide_mentions))
    posts = compute_once(with_salt(posts, rules.salt), body_raw=text)
    posts = _with_body_and_language(posts, lexicon)
    reason_after_cleaning = first_matching_rule(
        {
            "too_short": F.length("body") < rules.min_length,
            "language": ~F.col("lang").isin(*rules.languages),
        },
        otherwise=KEPT,
    )
    return posts.withColumns(
        {
            "author_hash": author_hash(F.col("author")),
            "url": hide_mentions(F.col("url")),
            "pipeline_version": F.lit(rules.pipeline_version),
            "outcome": F.coalesce("outcome", reason_after_cleaning),
        }
    ).select(*SILVER_SCHEMA.names, "outcome")


def filter_kept_posts(classified: DataFrame) -> DataFrame:
    """Filter the output of :func:`classify_posts` to the rows kept for silver."""
    return classified.filter(F.col("outcome") == KEPT).drop("outcome")


def build_silver_posts(
    bronze: DataFrame, lexicon: Lexicon, rules: CleaningRules
) -> DataFrame:
    """Return one cleaned, pseudonymised row per post that passes the cleaning rules."""
    return filter_kept_posts(classify_posts(bronze, lexicon, rules))


def count_outcomes(bronze: DataFrame, classified: DataFrame) -> DataFrame:
    """Count bronze rows by outcome, per community and in total, with shares that sum to 1."""
    by_outcome = ["subreddit", "outcome"]
    default_outcome = F.when(is_identifiable(), "duplicate").otherwise("quarantined")
    bronze_counts = count_by(
        bronze.withColumn("outcome", default_outcome), by_outcome, "n_rows"
    )

    # Each classified post moves one row from the duplicate count to its actual outcome.
    n_rows = F.col("n_rows")
    deltas = F.stack(F.lit(2), "outcome", n_rows, F.lit("duplicate"), -n_rows)
    adjustments = count_by(classified, by_outcome, "n_rows").select(
        "subreddit", deltas.alias("outcome", "n_rows")
    )
    counts = (
        union_by_name([bronze_counts, adjustments])
        .groupingSets([by_outcome, ["outcome"]], *by_outcome)
        .agg(
            (F.grouping("subreddit") == 1).alias("is_total"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select("is_total", *by_outcome, "n_rows")
        .filter(n_rows > 0)
    )
    total_rows = F.sum("n_rows").over(Window.partitionBy("is_total", "subreddit"))
    return counts.withColumn("row_share", n_rows / total_rows)


def check_expectations(
    bronze: DataFrame, lexicon: Lexicon, rules: CleaningRules
) -> DataFrame:
    """Count failures per community and expectation in a single pass over all bronze records."""
    expectations = {
        "id_present": F.isnotnull("id"),
        "body_not_empty": F.col("body") != "",
        "min_length": F.length("body") >= rules.min_length,
        "timestamp_valid": is_plausible_time(F.col("created_utc"), F.col("ingest_ts")),
        "language_allowed": F.col("lang").isin(*rules.languages),
    }
    failures = [
        F.count_if(~condition).alias(name) for name, condition in expectations.items()
    ]
    n_rows = F.col("n_rows")
    n_failed = F.col("n_failed")
    return (
        _with_body_and_language(bronze.withColumn("body_raw", post_text()), lexicon)
        .groupBy("subreddit")
        .agg(F.count("*").alias("n_rows"), *failures)
        .unpivot(["subreddit", "n_rows"], list(expectations), "expectation", "n_failed")
        .select(
            "subreddit",
            "expectation",
            n_rows,
            n_failed,
            ((n_rows - n_failed) / n_rows).alias("success_rate"),
            (n_failed == 0).alias("passed"),
        )
    )


def find_leaked_usernames(silver: DataFrame, bronze: DataFrame, salt: str) -> DataFrame:
    """Find silver posts whose text still contains a known username. The output has no usernames.

    There are too many users to broadcast and too many words to shuffle, so distinct words are
    first matched by hash, and only occurrences of the matching words are compared.
    """
    posts = materialise(
        silver.select(*POST_KEY, "author_hash", "body_raw"), "audited-posts"
    )
    usernames = (
        bronze.select(normalise_user_name(F.col("author")).alias("word"))
        .distinct()
        .hint("merge")
    )
    tokens = F.regexp_extract_all("body_raw", F.lit(USER_NAME), 0)
    word_hash = F.xxhash64("word").alias("word_hash")
    words = posts.select(*POST_KEY, F.explode(tokens).alias("word"))
    words = words.withColumn("word", F.lower("word")).select("*", word_hash)
    vocabulary = words.select("word_hash").distinct()
    matched_hashes = vocabulary.join(
        usernames.select(word_hash), "word_hash", "left_semi"
    )
    candidate_words = join_summary(words, matched_hashes, ["word_hash"], "left_semi")
    leaks = join_lookup(candidate_words, usernames, "word", "left_semi")
    authors = (
        posts.select(*POST_KEY, "author_hash")
        .distinct()
        .withColumn("is_author", F.lit(True))
    )
    return (
        count_by(leaks, [*POST_KEY, "word"], "n_leaks")
        .transform(with_salt, salt)
        .select(*POST_KEY, "n_leaks", author_hash(F.col("word")).alias("author_hash"))
        .join(authors, [*POST_KEY, "author_hash"], "left")
        .groupBy(POST_KEY)
        .agg(
            F.sum("n_leaks").alias("n_leaks"),
            F.count("*").alias("n_names"),
            F.bool_or(F.isnotnull("is_author")).alias("names_own_author"),
        )
    )
