"""Domain schemas: the JSON documents that declare a community's entity and relation types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.basics import (
    any_of,
    first_matching_rule,
    matching_rules,
    array_or_empty,
)
from claimloom.functions.json_text import parse_json_object
from claimloom.operators.frames import compute_once, join_lookup

DOCUMENT_KEY = ["subreddit", "schema_version"]
MIN_ENTITY_EXAMPLES = 3
MIN_RELATION_EXAMPLES = 2

_DOCUMENT_FIELDS = {
    "subreddit": "string",
    "discovered_at": "string",
    "language": "string",
    "entity_types": (
        "array<struct<name: string, definition: string, examples: array<string>, "
        "alias_patterns: array<string>>>"
    ),
    "relation_types": (
        "array<struct<name: string, head: string, tail: string, examples: array<string>>>"
    ),
}
_PASCAL_CASE = r"^[A-Z][A-Za-z0-9]*\z"
_UPPER_SNAKE_CASE = r"^[A-Z][A-Z0-9_]*\z"


def parse_documents(schemas: DataFrame) -> DataFrame:
    """Add ``document`` (null for malformed JSON) and non-null entity and relation type arrays."""
    parsed = compute_once(
        schemas, document=parse_json_object(F.col("schema_json"), _DOCUMENT_FIELDS)
    )
    return parsed.withColumns(
        {
            name: array_or_empty(F.col("document")[name])
            for name in ("entity_types", "relation_types")
        }
    )


def readable_documents(schemas: DataFrame) -> DataFrame:
    """Return the key and type arrays of each document that parses as a single JSON object."""
    parsed = parse_documents(schemas).filter(F.isnotnull("document"))
    return parsed.select(*DOCUMENT_KEY, "entity_types", "relation_types")


def _type_entries() -> Column:
    """Combine a document's entity and relation types into one array with a common schema."""
    null_string = F.lit(None).cast("string")

    def build_entry(
        section: str, element: Column, index: Column, **fields: Column
    ) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            (index + 1).alias("entry_no"),
            element["name"].alias("type_name"),
            *[
                fields.get(n, null_string).alias(n)
                for n in ("definition", "head_type", "tail_type")
            ],
            array_or_empty(element["examples"]).alias("examples"),
            fields.get("aliases", F.array().cast("array<string>")).alias(
                "alias_patterns"
            ),
        )

    def to_entity_entry(element: Column, index: Column) -> Column:
        aliases = array_or_empty(element["alias_patterns"])
        return build_entry(
            "entity", element, index, definition=element["definition"], aliases=aliases
        )

    def to_relation_entry(element: Column, index: Column) -> Column:
        return build_entry(
            "relation",
            element,
            index,
            head_type=element["head"],
            tail_type=element["tail"],
        )

    return F.concat(
        F.transform("entity_types", to_entity_entry),
        F.transform("relation_types", to_relation_entry),
    )


def _get_latest_versions(documents: DataFrame) -> DataFrame:
    return documents.groupBy("subreddit").agg(F.max("schema_version").alias("newest"))


def flatten_documents(schemas: DataFrame) -> DataFrame:
    """Return one row per declared entity or relation type, with an ``is_latest`` version flag."""
    documents = readable_documents(schemas)
    is_latest = F.col("schema_version") == F.col("newest")
    return join_lookup(documents, _get_latest_versions(documents), "subreddit").select(
        *DOCUMENT_KEY, F.inline(_type_entries()), is_latest.alias("is_latest")
    )


def validate_documents(schemas: DataFrame) -> DataFrame:
    """Add ``violations`` and ``is_valid``, and mark each community's latest valid one as active."""
    declared_names = F.array_compact(F.col("entity_types.name"))

    def has_invalid_name(column: str, pattern: str) -> Column:
        return F.exists(
            column, lambda t: t["name"].isNull() | ~t["name"].rlike(pattern)
        )

    def has_too_few_examples(column: str, min_examples: int) -> Column:
        return F.exists(
            column, lambda t: F.size(array_or_empty(t["examples"])) < min_examples
        )

    endpoint_types = F.concat(
        F.col("relation_types.head"), F.col("relation_types.tail")
    )
    rules = {
        "missing_field": any_of(
            F.col("document")[name].isNull() for name in _DOCUMENT_FIELDS
        ),
        "bad_entity_name": has_invalid_name("entity_types", _PASCAL_CASE),
        "bad_relation_name": has_invalid_name("relation_types", _UPPER_SNAKE_CASE),
        "repeated_entity": F.size(F.array_distinct(declared_names))
        < F.size(declared_names),
        "undeclared_end": F.size(F.array_except(endpoint_types, declared_names)) > 0,
        "few_examples": has_too_few_examples("entity_types", MIN_ENTITY_EXAMPLES)
        | has_too_few_examples("relation_types", MIN_RELATION_EXAMPLES),
    }
    violations = F.when(F.isnull("document"), F.lit(["not_json"])).otherwise(
        matching_rules(rules)
    )
    validated = (
        compute_once(parse_documents(schemas), violations=violations)
        .select(*schemas.columns, "violations")
        .withColumn("is_valid", F.size("violations") == 0)
    )
    is_active = F.col("schema_version").eqNullSafe(F.col("newest"))
    return join_lookup(
        validated, _get_latest_versions(validated.filter("is_valid")), "subreddit"
    ).select(*validated.columns, is_active.alias("is_active"))


def active_documents(schemas: DataFrame) -> DataFrame:
    """Return the key and type arrays of each community's active document, used for extraction."""
    validated = validate_documents(schemas.select(*DOCUMENT_KEY, "schema_json"))
    return readable_documents(validated.filter("is_active"))


def declared_relations(documents: DataFrame) -> DataFrame:
    """Return the distinct ``(rel_type, head_type, tail_type)`` rows for each document."""
    relations = documents.select(*DOCUMENT_KEY, F.inline("relation_types")).drop(
        "examples"
    )
    return relations.toDF(
        *DOCUMENT_KEY, "rel_type", "head_type", "tail_type"
    ).distinct()


def diff_documents(schemas: DataFrame) -> DataFrame:
    """Return the types added, removed or changed between consecutive parseable versions."""
    version_window = Window.partitionBy("subreddit").orderBy("schema_version")
    version = F.col("schema_version")
    entries = (
        readable_documents(schemas)
        .withColumn("earlier", F.lag(version).over(version_window))
        .withColumn("later", F.lead(version).over(version_window))
        .select(*DOCUMENT_KEY, "earlier", "later", F.inline(_type_entries()))
        .filter(F.isnotnull("type_name"))
    )
    # Emit each entry twice: as the new side of one comparison and the old side of the next.
    version_pairs = F.stack(
        F.lit(2), "earlier", version, F.lit(True), version, "later", F.lit(False)
    )
    content = F.struct("definition", "head_type", "tail_type")

    def collect_content(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, content)))

    is_new = F.col("is_new")
    comparisons = (
        entries.select("*", version_pairs.alias("old_version", "new_version", "is_new"))
        .filter(F.isnotnull("old_version") & F.isnotnull("new_version"))
        .groupBy("subreddit", "new_version", "section", "type_name", "old_version")
        .agg(
            collect_content(is_new).alias("new"), collect_content(~is_new).alias("old")
        )
    )
    change_kind = first_matching_rule(
        {"added": F.size("old") == 0, "removed": F.size("new") == 0}, "changed"
    )
    changes = comparisons.filter(F.col("old") != F.col("new"))
    return changes.withColumn("change_kind", change_kind).drop("old", "new")
