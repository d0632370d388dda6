"""Compute the connected components of a graph from its edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import join_lookup
from claimloom.sources.scratch import materialise, materialise_with_count

# Graphs with at most this many edges (16 MB of ids) are solved in a single task.
MAX_LOCAL_EDGES = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place, so ``roots`` maps each index to the minimum index of its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def spanning_edges(ids: np.ndarray, roots: np.ndarray) -> dict[str, np.ndarray]:
    """Return edges from the minimum id of each set in ``roots`` to every other id in that set."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    is_child = min_ids[roots] != ids
    return {"left_id": min_ids[roots[is_child]], "right_id": ids[is_child]}


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.column_stack([batch["left_id"], batch["right_id"]]) for batch in batches
    ]
    if edges:
        ids, indices = np.unique(np.concatenate(edges), return_inverse=True)
        roots = np.arange(len(ids))
        union_sets(roots, *indices.reshape(-1, 2).T)
        yield pa.record_batch({"id": ids, "component": ids[roots]})


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader from itself and its neighbours by lowest seeded hash."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    symmetric_edges = F.stack(F.lit(2), "left_id", "right_id", "right_id", "left_id")
    leader = F.when(
        hash_node("neighbour") < hash_node("id"), F.col("neighbour")
    ).otherwise(F.col("id"))
    return (
        edges.select(symmetric_edges.alias("id", "neighbour"))
        .groupBy("id")
        .agg(F.min_by("neighbour", hash_node("neighbour")).alias("neighbour"))
        .select("id", leader.alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = join_lookup(
            edges, leaders.toDF(f"{side}_id", side), f"{side}_id", "inner"
        )
    ordered = edges.select(F.least("left", "right"), F.greatest("left", "right"))
    return ordered.toDF("left_id", "right_id").filter("left_id < right_id").distinct()


def connected_components(
    edges: DataFrame, finish_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(id, component)`` for every node in a ``(left_id, right_id)`` edge list.

    Each component is labelled with its minimum id. Randomised contraction (Bögeholz, Brand and
    Todor, 2020) shrinks the graph by a constant factor per iteration regardless of its diameter,
    using only aggregates with a map-side combine. Each iteration is materialised to truncate
    lineage.
    """
    edges, n_edges = materialise_with_count(
        edges.select("left_id", "right_id"), "links"
    )
    leader_mappings: list[DataFrame] = []
    while n_edges > finish_links:
        leader_mappings.append(
            materialise(_choose_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        edges, n_edges = materialise_with_count(
            _contract_edges(edges, leader_mappings[-1]), "links"
        )

    labels = edges.coalesce(1).mapInArrow(
        _compute_local_components, "id long, component long"
    )
    if not leader_mappings:
        return labels
    for leaders in reversed(leader_mappings):
        expanded = join_lookup(leaders, labels.toDF("leader", "label"), "leader")
        labels = expanded.select("id", F.coalesce("label", "leader").alias("label"))
        labels = materialise(labels, "labels")
    min_ids = labels.groupBy("label").agg(F.min("id").alias("component"))
    return join_lookup(labels, min_ids, "label", "inner").select("id", "component")
