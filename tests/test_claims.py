"""Tests for claim statuses, sketches, snapshots and the catalogue cache."""

import pytest
from pyspark.sql import functions as F

from claimloom.operators.claims import aggregate_claims, estimate_reach, sketch_claims
from tests.support.rows import collect_as_dict, table, collect_sorted_rows


def _make_triple_claims(
    rel_type: str, n_support: int, n_contest: int = 0, **overrides
) -> list[dict]:
    stances = ["support"] * n_support + ["contest"] * n_contest
    return [
        {"rel_type": rel_type, "stance": stance, "score": 5, **overrides}
        for stance in stances
    ]


def test_claim_statuses_at_threshold_boundaries():
    claims = [
        *_make_triple_claims("just 30% against", 7, 3),
        *_make_triple_claims("under 30% against", 5, 2),
        *_make_triple_claims("one against", 1, 1),
        *_make_triple_claims("three supporters", 3),
        *_make_triple_claims("one supporter thrice", 3, asserter_hash="ann"),
        *_make_triple_claims("below the median", 3, score=4),
        *_make_triple_claims("unscored", 3, score=None),
        *_make_triple_claims("single and top", 1, score=9),
        *_make_triple_claims("single and middling", 1),
    ]
    statuses = collect_as_dict(
        aggregate_claims(table("claims", claims)), "rel_type", "status"
    )
    assert {
        name: status for name, status in statuses.items() if status != "UNCLASSIFIED"
    } == {
        "just 30% against": "CONTESTED",
        "under 30% against": "CONSENSUS",
        "three supporters": "CONSENSUS",
        "single and top": "NICHE",
    }


def test_sketches_stay_small_and_count_distinct_values_across_versions():
    hot_key_claims = [
        {
            "gold_version": n % 3,
            "asserter_hash": f"a{n % 20_000}",
            "source_post_id": f"p{n % 10}",
        }
        for n in range(60_000)
    ]
    anonymous_claims = [
        {"rel_type": "ANONYMOUS", "asserter_hash": None, "source_post_id": ""}
    ]
    sketches_df = sketch_claims(table("claims", [*hot_key_claims, *anonymous_claims]))
    assert sketches_df.agg(F.max(F.length("asserters"))).first()[0] < 20_000
    columns = ("n_claims", "n_versions", "approx_asserters", "approx_posts")
    assert collect_sorted_rows(estimate_reach(sketches_df), *columns) == [
        (1, 1, 0, 1),
        (60_000, 3, pytest.approx(20_000, rel=0.05), 10),
    ]
