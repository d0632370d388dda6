"""Ground a domain schema by dictionary matching on its examples and alias patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.basics import array_or_empty
from claimloom.operators.frames import compute_once, join_lookup
from claimloom.operators.induction import as_term
from claimloom.operators.mentions import SENTENCE_KEY, find_mentions
from claimloom.operators.phrases import MIN_SUPPORT

_DICTIONARY_KEY = ["subreddit", "entity_type", "term"]


def build_schema_dictionary(entity_types_df: DataFrame) -> DataFrame:
    """Build ``(subreddit, schema_version, entity_type, term, origin)`` from flattened entity types.

    Entries are treated as plain text. ``origin`` is ``example`` if any example produces the term,
    and ``alias`` otherwise.
    """
    entries = F.concat(
        array_or_empty(F.col("examples")), array_or_empty(F.col("alias_patterns"))
    )
    exploded_df = entity_types_df.select(
        "*", F.posexplode(entries).alias("place", "entry")
    )
    origin = F.when(F.col("place") < F.size("examples"), "example").otherwise("alias")
    return (
        compute_once(exploded_df, term=as_term("entry"))
        .filter(F.col("term") != "")
        .groupBy(
            "subreddit",
            "schema_version",
            F.col("type_name").alias("entity_type"),
            "term",
        )
        .agg(F.max(origin).alias("origin"))
    )


def find_terms(sentences_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Return one row per term mention and matching entity type, with its post and position."""
    terms_df = dictionary_df.withColumn("entity_id", F.xxhash64("term"))
    mentions_df = find_mentions(
        sentences_df, terms_df.withColumnRenamed("term", "entity_name")
    )
    typed_df = join_lookup(
        mentions_df.drop("entity_type"), terms_df, ["subreddit", "entity_id"], "inner"
    )
    return typed_df.select(
        *SENTENCE_KEY, "token_start", "n_tokens", "term", "entity_type"
    )


def ground_types(
    dictionary_df: DataFrame, mentions_df: DataFrame, min_mentions: int = MIN_SUPPORT
) -> DataFrame:
    """Count mentions and posts per term, and flag types reaching ``min_mentions`` as grounded."""
    counts_df = mentions_df.groupBy(_DICTIONARY_KEY).agg(
        F.count("*").alias("n_mentions"), F.count_distinct("post_id").alias("n_posts")
    )
    joined_df = dictionary_df.join(counts_df, _DICTIONARY_KEY, "left").fillna(
        0, ["n_mentions", "n_posts"]
    )
    type_mentions = F.sum("n_mentions").over(
        Window.partitionBy("subreddit", "entity_type")
    )
    return joined_df.select(
        *dictionary_df.columns,
        "n_mentions",
        "n_posts",
        type_mentions.alias("type_mentions"),
        (type_mentions >= min_mentions).alias("grounded"),
    )
