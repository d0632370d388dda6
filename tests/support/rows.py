"""Builders for small synthetic input tables, with defaults for the values a test omits."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.functions.pictures import THUMBNAIL_HEADER, THUMBNAIL_SIDE
from claimloom.operators.silver import CleaningRules
from claimloom.schemas import (
    BRONZE_SCHEMA,
    MESSAGE_SCHEMA,
    RUN_INPUT_SCHEMAS,
    TEXT_DIMENSIONS,
)

NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)
CREATED_UTC = int(NOON.timestamp()) - 3_600
# Dummy salt, used only in tests.
RULES = CleaningRules(salt="test-salt")

LEXICON_ROWS = [
    {"term": term, "kind": kind, "lang": lang, "weight": weight}
    for kind, lang, weight, terms in [
        ("stopword", "en", None, ["the", "and", "is", "in", "it"]),
        ("stopword", "it", None, ["il", "che", "in", "più"]),
        ("stopword", "de", None, ["der", "und", "in"]),
        ("sentiment", "en", 2, ["great"]),
        ("sentiment", "en", -3, ["awful"]),
        ("negator", "en", None, ["not", "never"]),
        ("support", "en", None, ["agreed", "it is true"]),
        ("contest", "en", None, ["wrong", "not true"]),
    ]
    for term in terms
]

_TABLE_SCHEMAS = {
    **RUN_INPUT_SCHEMAS,
    "bronze_posts": StructType(list(BRONZE_SCHEMA))
    .add("flair", "string")
    .simpleString(),
    "log_messages": MESSAGE_SCHEMA.simpleString(),
    "lexicon": "term string, kind string, lang string, weight int",
    "claims": (
        "claim_id bigint, subreddit string, head_entity_id bigint, rel_type string, "
        "tail_entity_id bigint, source_post_id string, gold_version int, asserter_hash string, "
        "score int, evidence_snippet string, sentiment double, stance string"
    ),
}


def _get_default_values(table_name: str, row_id: int) -> dict[str, Any]:
    return {
        "bronze_posts": {
            "id": f"p{row_id}",
            "author": "ann",
            "body": "the oven is hot",
            "created_utc": CREATED_UTC,
            "score": 5,
            "kind": "comment",
            "ingest_ts": NOON,
            "ingest_source": "praw",
            "pipeline_version": "0.1.0",
        },
        "dump_lines": {"line_id": row_id, "file_name": "odd name+%41.jsonl.gz"},
        "log_messages": {"log_partition": 0, "log_offset": row_id, "log_ts": NOON},
        "api_listings": {
            "id": f"p{row_id}",
            "created_utc": CREATED_UTC + 0.9,
            "polled_at": NOON,
        },
        "domain_schemas": {"schema_version": 1},
        "raw_triples": {
            "post_id": "p1",
            "extractor": "model",
            "schema_version": 1,
            "head_name": "Rye",
            "head_type": "Flour",
            "rel_type": "NEEDS",
            "tail_name": "Steam",
            "tail_type": "Method",
            "entity_conf": 0.9,
            "relation_conf": 0.5,
            "sentence": "Rye needs Steam.",
        },
        "claims": {
            "claim_id": row_id,
            "head_entity_id": 1,
            "rel_type": "NEEDS",
            "tail_entity_id": 2,
            "source_post_id": f"p{row_id}",
            "gold_version": 1,
            "asserter_hash": f"asserter{row_id}",
            "score": 1,
            "stance": "support",
        },
        "entities": {
            "entity_id": row_id,
            "entity_type": "Flour",
            "entity_name": f"Name{row_id}",
        },
        "text_vectors": {"text_id": f"p{row_id}", "kind": "post"},
        "image_fetches": {
            "fetch_id": row_id,
            "post_id": f"p{row_id}",
            "url": f"https://pichost.example/{row_id}",
            "fetched_at": NOON,
            "http_status": 200,
        },
        "catalogue_labels": {"qid": row_id, "lang": "en"},
        "documents": {"doc_id": row_id},
    }.get(table_name, {})


def fill_defaults(
    table_name: str, rows: Iterable[dict], start_id: int = 1
) -> list[dict]:
    """Fill missing fields with valid defaults, generating sequential keys from ``start_id``."""
    indexed_rows = enumerate(rows, start_id)
    return [
        {"subreddit": "baking", **_get_default_values(table_name, row_id), **row}
        for row_id, row in indexed_rows
    ]


def create_df(ddl: str, rows: Iterable[Sequence | dict]) -> DataFrame:
    """Create a DataFrame with the given DDL schema from tuples or dictionaries."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return SparkSession.active().createDataFrame(pa.Table.from_pylist(records, schema))


def table(name: str, rows: Iterable[dict]) -> DataFrame:
    """Create the named input table from ``rows``, applying :func:`fill_defaults`."""
    return create_df(_TABLE_SCHEMAS[name], fill_defaults(name, rows))


def collect_sorted_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df: DataFrame, key: str, value: str | Column) -> dict:
    """Collect two columns into a dictionary, asserting that the keys are unique."""
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def message(log_ts: datetime = NOON, **overrides: Any) -> dict:
    """Build a log message whose payload is a bronze row with the given field overrides."""
    (row,) = fill_defaults("bronze_posts", [overrides])
    return {
        "log_ts": log_ts,
        "msg_value": json.dumps(row, default=datetime.isoformat).encode(),
    }


def make_vector_at_angle(
    degrees: float, dimensions: int = TEXT_DIMENSIONS, length: float = 1.0
) -> list[float]:
    """Return a vector at the given angle in the plane of the first two axes."""
    angle = np.radians(degrees)
    return [length * np.cos(angle), length * np.sin(angle), *[0.0] * (dimensions - 2)]


def make_invalid_vectors(dimensions: int) -> list[list | None]:
    """Return the kinds of invalid embeddings that failed model calls produce."""
    ones = [1.0] * (dimensions - 1)
    non_finite_or_null = [
        [*ones, last] for last in (float("nan"), float("inf"), float("-inf"), None)
    ]
    return [None, [], [0.0] * dimensions, ones, *non_finite_or_null]


def make_thumbnail(seed: int, brighter: int = 0) -> bytes:
    """Generate a random thumbnail. ``brighter`` changes its bytes but not its perceptual hash."""
    pixels = np.random.default_rng(seed).integers(0, 200, THUMBNAIL_SIDE**2) + brighter
    return THUMBNAIL_HEADER + pixels.astype(np.uint8).tobytes()


def schema_json(**overrides: Any) -> str:
    """Return JSON for a valid "Flour NEEDS Method" domain schema, with ``overrides`` applied."""
    examples = ["a", "b", "c"]
    document = {
        "subreddit": "baking",
        "discovered_at": "2025-03-01T00:00:00Z",
        "language": "en",
        "entity_types": [
            {"name": name, "examples": examples} for name in ("Flour", "Method")
        ],
        "relation_types": [
            {"name": "NEEDS", "head": "Flour", "tail": "Method", "examples": examples}
        ],
    }
    return json.dumps({**document, **overrides})
