"""Test triples, schemas and mined surface forms against hand-computed results."""

import hashlib

import pytest

from claimloom.operators import triples
from claimloom.operators.domain_schemas import diff_documents
from tests.support.rows import (
    create_df,
    collect_as_dict,
    schema_json,
    table,
    collect_sorted_rows,
)

_POST_SCHEMA = "subreddit string, id string, body string"
_ENTITY_ROWS = [
    {"entity_name": "Rye"},
    {"entity_name": "Steam", "entity_type": "Method"},
]
_FLOUR_ENTITY_TYPE = {
    "name": "Flour",
    "examples": ["Rye", "Dark rye", None],
    "alias_patterns": ["RYE", "ryes", "?"],
}


def test_validate_triples_assigns_first_matching_verdict():
    cases = {
        "accepted": {},
        "incomplete": {"head_name": " ", "schema_version": 9},
        "no_schema": {"schema_version": 9, "head_type": "Tool"},
        "unknown_type": {"head_type": "Tool", "rel_type": "HATES"},
        "unknown_relation": {"rel_type": "HATES"},
        "wrong_ends": {"head_type": "Method", "tail_type": "Flour"},
    }
    rows = [{"post_id": verdict, **overrides} for verdict, overrides in cases.items()]
    raw_df = table("raw_triples", [*rows, dict.fromkeys(triples.TRIPLE_COLUMNS)])
    validated_df = triples.validate_triples(
        raw_df, table("domain_schemas", [{"schema_json": schema_json()}])
    )
    assert collect_as_dict(validated_df, "post_id", "verdict") == {
        verdict: verdict for verdict in cases
    }


def test_merge_prefers_teacher_with_capped_boost_then_highest_confidence_student():
    full_confidence = {"entity_conf": 1.0, "relation_conf": 1.0}
    rows = [
        {"post_id": "a", "extractor": "teacher", "head_name": " RYE "},
        {"post_id": "a", **full_confidence},
        {"post_id": "b", "extractor": "teacher", **full_confidence},
        {"post_id": "c", "extractor": "heuristic", **full_confidence},
        {"post_id": "c"},
        {
            "post_id": "tie",
            "extractor": "heuristic",
            "entity_conf": 1.0,
            "relation_conf": 0.72,
        },
        {"post_id": "tie"},
        {"post_id": "unsure", "extractor": "teacher", "entity_conf": None},
    ]
    merged_df = triples.merge_triples(table("raw_triples", rows))
    assert collect_sorted_rows(
        merged_df, "post_id", "extractor", "confidence", "extractors"
    ) == [
        ("a", "teacher", pytest.approx(0.54), ["model", "teacher"]),
        ("b", "teacher", 1.0, ["teacher"]),
        ("c", "heuristic", 0.5, ["heuristic", "model"]),
        ("tie", "heuristic", 0.36, ["heuristic", "model"]),
        ("unsure", "teacher", None, ["teacher"]),
    ]


def test_claim_has_deterministic_key_author_and_min_entity_id_per_name():
    merged_df = triples.merge_triples(
        table("raw_triples", [{}, {"post_id": "dropped"}])
    )
    silver_df = create_df(
        "subreddit string, id string, author_hash string, score int",
        [("baking", "p1", "h", 4)],
    )
    entities_df = table(
        "entities", [{"entity_name": name} for name in ("Steam", "rye ", "Rye")]
    )
    (claim,) = collect_sorted_rows(
        triples.reify_claims(merged_df, silver_df, entities_df, "salt")
    )
    key = hashlib.sha256(b"baking|p1|rye|NEEDS|steam").hexdigest()
    assert claim == (
        key,
        "baking",
        "p1",
        2,
        "NEEDS",
        None,
        "h",
        4,
        "Rye needs Steam.",
        0.36,
        1,
    )


def test_extracted_entity_uses_spelling_with_most_distinct_posts():
    spellings = [("a", "RYE"), ("a", "RYE"), ("a", "RYE"), ("c", "rye "), ("b", "rye")]
    raw_df = table(
        "raw_triples",
        [{"post_id": post_id, "head_name": name} for post_id, name in spellings],
    )
    extracted_df = triples.collect_extracted_entities(
        raw_df, table("entities", _ENTITY_ROWS[:1])
    )
    assert collect_sorted_rows(extracted_df.drop("subreddit")) == [
        ("Flour", "rye", "rye", 1, 3, ["a", "b", "c"]),
        ("Method", "steam", "Steam", None, 3, ["a", "b", "c"]),
    ]
