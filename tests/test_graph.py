"""Tests for graph loading, export and traversal."""

import csv
from collections import Counter

import numpy as np
import pytest
from claimloom.operators.graph import expand_hops
from claimloom.operators.retrieval import assemble_context
from tests.support.brute_force import build_adjacency_sets
from tests.support.rows import create_df, table, collect_sorted_rows


def _generate_random_claims() -> list[dict]:
    """Generate claims that form a sparse graph with one hub, parallel edges and self-loops."""
    rng = np.random.default_rng(0)
    edges = rng.integers(1, 120, size=(150, 2)).tolist()
    edges += [[0, leaf] for leaf in range(1, 30)] + edges[:25] + [[5, 5], [200, 200]]
    return [
        {
            "head_entity_id": head,
            "tail_entity_id": tail,
            "source_post_id": f"p{index % 170}",
        }
        for index, (head, tail) in enumerate(edges)
    ]


def test_expand_hops_matches_breadth_first_search():
    claims = _generate_random_claims()
    neighbours = build_adjacency_sets(
        (c["head_entity_id"], c["tail_entity_id"]) for c in claims
    )
    expected = []
    for seed in (0, 60, 200, 999):
        visited = {seed: (0, None)}
        for distance in (1, 2, 3):
            for parent in sorted(
                node for node, (hops, _) in visited.items() if hops == distance - 1
            ):
                visited |= dict.fromkeys(
                    neighbours[parent] - visited.keys(), (distance, parent)
                )
        expected += [(seed, node, *route) for node, route in sorted(visited.items())]
    seeds_df = create_df(
        "subreddit string, entity_id long", [("baking", s) for s in (0, 60, 200, 999)]
    )
    actual_df = expand_hops(seeds_df, table("claims", claims), max_hops=3)
    assert (
        collect_sorted_rows(actual_df, "seed_id", "entity_id", "distance", "via_id")
        == expected
    )


def test_pruned_traversal_returns_same_context_as_full_traversal():
    claims = _generate_random_claims()
    context_size = 8
    edge_weights = Counter(
        (claim["head_entity_id"], claim["tail_entity_id"]) for claim in claims
    )
    neighbours = build_adjacency_sets(edge_weights)
    hits = [
        ("baking", f"q{n}", rank, f"p{n * rank}") for n in range(175) for rank in (1, 2)
    ]

    routes = {}
    for _, question_id, rank, post_id in hits:
        post_claims = [claim for claim in claims if claim["source_post_id"] == post_id]
        seeds = {
            claim[key]
            for claim in post_claims
            for key in ("head_entity_id", "tail_entity_id")
        }
        for hop, entities in enumerate(
            [seeds, set().union(*map(neighbours.get, seeds))], 1
        ):
            for edge in filter(entities.intersection, edge_weights):
                route = (hop, rank, -edge_weights[edge], *edge)
                best_routes = routes.setdefault(question_id, {})
                best_routes[edge] = min(route, best_routes.get(edge, route))
    expected = sorted(
        (question_id, context_rank, hop, rank, head, tail)
        for question_id, best_routes in routes.items()
        for context_rank, (hop, rank, _, head, tail) in enumerate(
            sorted(best_routes.values())[:context_size], 1
        )
    )

    hits_df = create_df(
        "subreddit string, question_id string, post_rank int, post_id string", hits
    )
    context_df = assemble_context(hits_df, table("claims", claims), context_size)
    route_columns = ("question_id", "context_rank", "hop", "post_rank")
    assert (
        collect_sorted_rows(
            context_df, *route_columns, "head_entity_id", "tail_entity_id"
        )
        == expected
    )
