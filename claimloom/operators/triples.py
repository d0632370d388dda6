"""Transform raw extracted triples into claims attributed to their authors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.basics import (
    all_of,
    any_of,
    first_matching_rule,
    is_not_blank,
    name_key,
    sorted_set,
    stable_key,
)
from claimloom.functions.privacy import hide_mentions, with_salt
from claimloom.operators.domain_schemas import DOCUMENT_KEY, readable_documents
from claimloom.operators.frames import count_by, join_lookup, with_collected_set

TEACHER = "teacher"
ACCEPTED = "accepted"
TRIPLE_COLUMNS = ["head_name", "head_type", "rel_type", "tail_name", "tail_type"]
MERGE_KEY = ["subreddit", "post_id", "head_key", "rel_type", "tail_key"]
NAME_KEY = ["subreddit", "entity_type", "name_key"]

_SPELLING_KEY = ["spelling", "entity_type", "subreddit"]
_MIN_HASHED_ID = 1 << 62


@dataclass(frozen=True)
class ConfidenceConfig:
    """Weights applied to each extractor's confidence scores."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: {TEACHER: 1.0, "model": 0.8}
    )
    other_weight: float = 0.5
    teacher_boost: float = 1.2


def _is_complete() -> Column:
    return all_of(is_not_blank(name) for name in TRIPLE_COLUMNS)


def validate_triples(raw_triples: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``verdict``: ``accepted``, or the reason the triple violates its domain schema.

    Placeholder rows that mark an empty extraction result are dropped.
    """

    def build_signature(relation: Column, head: Column, tail: Column) -> Column:
        return F.array(relation, head, tail)

    schema_lookup = readable_documents(schemas).select(
        *DOCUMENT_KEY,
        F.array_compact("entity_types.name").alias("types"),
        F.array_compact("relation_types.name").alias("relations"),
        F.transform(
            "relation_types", lambda r: build_signature(r["name"], r["head"], r["tail"])
        ).alias("signatures"),
    )
    head = F.col("head_type")
    relation = F.col("rel_type")
    tail = F.col("tail_type")
    verdict = first_matching_rule(
        {
            "incomplete": ~_is_complete(),
            "no_schema": F.isnull("types"),
            "unknown_type": ~(
                F.array_contains("types", head) & F.array_contains("types", tail)
            ),
            "unknown_relation": ~F.array_contains("relations", relation),
            "wrong_ends": ~F.array_contains(
                "signatures", build_signature(relation, head, tail)
            ),
        },
        otherwise=ACCEPTED,
    )
    non_empty = raw_triples.filter(any_of(F.isnotnull(name) for name in TRIPLE_COLUMNS))
    return join_lookup(non_empty, schema_lookup, DOCUMENT_KEY).select(
        *non_empty.columns, verdict.alias("verdict")
    )


def merge_triples(
    raw_triples: DataFrame, config: ConfidenceConfig = ConfidenceConfig()
) -> DataFrame:
    """Deduplicate to one row per post and triple.

    Prefer the teacher's row and boost its confidence; otherwise keep the highest-confidence row.
    """
    extractor = F.col("extractor")
    weights = [
        F.when(extractor == name, weight) for name, weight in config.weights.items()
    ]
    weight = F.coalesce(*weights, F.lit(config.other_weight))
    scored = raw_triples.filter(_is_complete()).withColumns(
        {
            "head_key": name_key("head_name"),
            "tail_key": name_key("tail_name"),
            "confidence": F.round(
                F.col("entity_conf") * F.col("relation_conf") * weight, 6
            ),
        }
    )
    precedence = F.struct(
        (extractor != TEACHER).alias("is_student"),
        F.isnull("confidence").alias("lacks_confidence"),
        (-F.col("confidence")).alias("doubt"),
        "extractor",
        "head_type",
        "tail_type",
        F.isnull("sentence").alias("lacks_sentence"),
        "sentence",
        "schema_version",
        "confidence",
    )
    merged = scored.groupBy(MERGE_KEY).agg(
        F.min(precedence).alias("winner"), sorted_set(extractor).alias("extractors")
    )
    confidence = F.col("winner.confidence")
    is_boosted = (F.col("winner.extractor") == TEACHER) & confidence.isNotNull()
    boosted = F.least(confidence * config.teacher_boost, F.lit(1.0))
    output_fields = (
        "extractor",
        "head_type",
        "tail_type",
        "sentence",
        "schema_version",
    )
    return merged.select(
        *MERGE_KEY,
        *[f"winner.{name}" for name in output_fields],
        F.when(is_boosted, boosted).otherwise(confidence).alias("confidence"),
        "extractors",
    )


def _build_entity_lookup(entities: DataFrame) -> DataFrame:
    """Return the smallest ``entity_id`` per community, type and normalised name."""
    keyed = entities.withColumn("name_key", name_key("entity_name"))
    return keyed.groupBy(NAME_KEY).agg(F.min("entity_id").alias("entity_id"))


def reify_claims(
    merged: DataFrame, silver: DataFrame, entities: DataFrame, salt: str
) -> DataFrame:
    """Convert the merged triples of silver posts into claims with author, source and confidence.

    ``claim_key`` depends only on the post and the triple, so it is stable across runs. A head or
    tail that matches no known entity gets a null id.
    """
    posts = silver.select(
        "subreddit", F.col("id").alias("post_id"), "author_hash", "score"
    )
    claims = join_lookup(merged, posts, ["subreddit", "post_id"], "inner")
    entity_lookup = _build_entity_lookup(entities)
    for role in ("head", "tail"):
        join_keys = ["subreddit", f"{role}_type", f"{role}_key"]
        claims = join_lookup(
            claims, entity_lookup.toDF(*join_keys, f"{role}_entity_id"), join_keys
        )
    return with_salt(claims, salt).select(
        stable_key(*MERGE_KEY).alias("claim_key"),
        "subreddit",
        F.col("post_id").alias("source_post_id"),
        "head_entity_id",
        "rel_type",
        "tail_entity_id",
        F.col("author_hash").alias("asserter_hash"),
        "score",
        hide_mentions(F.col("sentence")).alias("evidence_snippet"),
        "confidence",
        F.col("schema_version").alias("domain_schema_version"),
    )


def _extract_name_occurrences(raw_triples: DataFrame) -> DataFrame:
    endpoints = F.stack(F.lit(2), "head_type", "head_name", "tail_type", "tail_name")
    return (
        raw_triples.select(
            "subreddit", "post_id", endpoints.alias("entity_type", "name")
        )
        .filter(is_not_blank("entity_type") & is_not_blank("name"))
        .select("subreddit", "entity_type", F.trim("name").alias("spelling"), "post_id")
    )


def _most_common_spellings(occurrences: DataFrame) -> DataFrame:
    spellings = occurrences.groupBy(_SPELLING_KEY).agg(
        F.count_distinct("post_id").alias("n_posts")
    )
    most_common = F.min_by("spelling", F.struct(-F.col("n_posts"), "spelling")).alias(
        "entity_name"
    )
    return (
        spellings.withColumn("name_key", F.lower("spelling"))
        .groupBy(NAME_KEY)
        .agg(most_common)
    )


def create_missing_entities(names: DataFrame, entities: DataFrame) -> DataFrame:
    """Create an entity for each ``(subreddit, entity_type, entity_name)`` not in ``entities``.

    The id is a hash of those three values, so it is stable across runs. It is offset above the
    range of sequentially assigned ids.
    """
    keyed = names.withColumn("name_key", name_key("entity_name")).groupBy(NAME_KEY)
    keyed = keyed.agg(F.min("entity_name").alias("entity_name"))
    entity_id = F.shiftrightunsigned(F.xxhash64(*NAME_KEY), 2) + _MIN_HASHED_ID
    return keyed.join(_build_entity_lookup(entities), NAME_KEY, "left_anti").select(
        entity_id.alias("entity_id"), "subreddit", "entity_type", "entity_name"
    )


def find_new_entities(raw_triples: DataFrame, entities: DataFrame) -> DataFrame:
    """Return extracted entities missing from ``entities``, with the spelling most posts use."""
    return create_missing_entities(
        _most_common_spellings(_extract_name_occurrences(raw_triples)), entities
    )


def find_posts_mentioning(raw_triples: DataFrame, entities: DataFrame) -> DataFrame:
    """Return ``(subreddit, post_id)`` for each mention matching ``entities`` by name and type."""
    occurrences = _extract_name_occurrences(raw_triples).withColumn(
        "name_key", F.lower("spelling")
    )
    matched = join_lookup(
        occurrences, _build_entity_lookup(entities), NAME_KEY, "left_semi"
    )
    return matched.select("subreddit", "post_id")


def collect_extracted_entities(
    raw_triples: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return every extracted entity with its posts. New entities have a null ``entity_id``."""
    occurrences = _extract_name_occurrences(raw_triples)
    posts = occurrences.withColumn("name_key", F.lower("spelling")).select(
        *NAME_KEY, "post_id"
    )
    extracted = (
        _most_common_spellings(occurrences)
        .withColumnRenamed("entity_name", "display_name")
        .join(_build_entity_lookup(entities), NAME_KEY, "left")
        .join(count_by(posts.distinct(), NAME_KEY, "n_posts"), NAME_KEY)
    )
    return with_collected_set(extracted, posts, NAME_KEY, "post_id", "post_ids")
