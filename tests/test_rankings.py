"""Tests for claim rankings against hand-computed results."""

from claimloom.operators.claims import rank_consensus, rank_contested, rank_upvoted
from claimloom.operators.name_lookup import rank_claims_by_name
from tests.support.rows import create_df, table, collect_sorted_rows

_TRIPLE_SCHEMA = (
    "subreddit string, head_entity_id long, rel_type string, tail_entity_id long"
)


def _create_entities_df(n_entities: int):
    return table("entities", [{}] * n_entities)


def test_consensus_ranks_by_supporters_then_score_then_triple():
    metrics = {"D": (4, 1.0), "C": (3, 2.0), "B": (3, 1.0), "A": (3, 1.0)}
    rows = [
        ("baking", 1, rel_type, 1, *values, "CONSENSUS")
        for rel_type, values in metrics.items()
    ]
    rows.append(("baking", 1, "E", 2, 9, 9.0, "CONTESTED"))
    aggregates_df = create_df(
        f"{_TRIPLE_SCHEMA}, n_supporters long, avg_score double, status string", rows
    )
    ranked_df = rank_consensus(aggregates_df, _create_entities_df(1), top=3)
    assert collect_sorted_rows(ranked_df, "claim_rank", "rel_type") == [
        (1, "D"),
        (2, "C"),
        (3, "A"),
    ]


def test_contested_triple_requires_two_contests_and_thirty_percent_share():
    def make_claims(head_id: int, n_supports: int, n_contests: int) -> list[dict]:
        stances = ["support"] * n_supports + ["contest"] * n_contests + ["neutral"] * 5
        return [
            {"head_entity_id": head_id, "tail_entity_id": 5, "stance": s}
            for s in stances
        ]

    claims_df = table(
        "claims",
        make_claims(1, 0, 1)
        + make_claims(2, 8, 3)
        + make_claims(3, 0, 2)
        + make_claims(4, 7, 3),
    )
    ranked_df = rank_contested(claims_df, _create_entities_df(5))
    assert collect_sorted_rows(
        ranked_df, "entity_rank", "entity_id", "n_triples", "n_contested", "n_contests"
    ) == [
        (1, 5, 4, 2, 5),
        (2, 4, 1, 1, 3),
        (3, 3, 1, 1, 2),
    ]


def test_upvoted_ranking_counts_each_supporting_post_once():
    post_scores = [(2, "b", 5), (2, "b", 3), (2, "a", 5), (2, "c", None), (1, "d", 10)]
    rows = [
        {"head_entity_id": head_id, "source_post_id": post_id, "score": score}
        for head_id, post_id, score in post_scores
    ]
    ranked_df = rank_upvoted(
        table("claims", [*rows, {"stance": "contest", "score": 99}]),
        _create_entities_df(1),
    )
    assert collect_sorted_rows(
        ranked_df, "claim_rank", "head_name", "total_score", "n_posts", "top_post_id"
    ) == [
        (1, "Name1", 10, 1, "d"),
        (2, None, 10, 3, "a"),
    ]


def test_name_lookup_resolves_aliases_and_counts_each_post_once():
    entities_df = table(
        "entities", [{"entity_name": name} for name in ("Rye", "Steam", "Ryes")]
    )
    canonical_rows = [
        ("baking", 1, 1, "Rye"),
        ("baking", 2, 2, "Steam"),
        ("baking", 3, 1, "Rye"),
    ]
    canonical_df = create_df(
        "subreddit string, entity_id long, canonical_id long, canonical_name string",
        canonical_rows,
    )
    rows = [
        {"head_entity_id": head_id, "source_post_id": "both", "score": 7}
        for head_id in (1, 3)
    ]
    rows += [{"score": 7}, *[{"rel_type": "HATES", "stance": "contest"}] * 2]
    lookups_df = create_df(
        "subreddit string, entity_name string", [("baking", " RYES"), ("chess", "Rye")]
    )
    ranked_df = rank_claims_by_name(
        lookups_df, table("claims", rows), entities_df, canonical_df
    )
    assert collect_sorted_rows(
        ranked_df, "name_key", "ranking", "head_name", "rel_type", "total_score"
    ) == [
        ("ryes", "consensus", "Rye", "NEEDS", 14),
        ("ryes", "contested", "Rye", "HATES", 0),
        ("ryes", "upvoted", "Rye", "NEEDS", 14),
    ]
