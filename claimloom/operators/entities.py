"""Entity resolution: merge aliases into canonical entities and evaluate the result."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.basics import first_matching_rule
from claimloom.functions.vectors import (
    SIMILARITY_SCALE,
    is_valid_vector,
    quantise_similarity,
)
from claimloom.operators.claims import count_claims_per_entity
from claimloom.operators.clustering import cluster_dbscan, cluster_vectors
from claimloom.operators.frames import combine_counts, count_by, join_lookup
from claimloom.operators.similarity import find_similar_pairs_in_tile
from claimloom.operators.thresholds import counts_at_thresholds
from claimloom.operators.tiles import Columns, SelfJoinTiles, Tile
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, TEXT_DIMENSIONS
from claimloom.sources.scratch import materialise

# Minimum cosine similarity (a cosine distance of 0.25) for two names to count as aliases.
ALIAS_SIMILARITY = 0.75


def to_entity_points(
    entities: DataFrame, vector_column: str = "embedding"
) -> DataFrame:
    """Project entities to the ``(subreddit, id, vector)`` schema used by similarity operators."""
    return entities.select("subreddit", "entity_id", vector_column).toDF(
        "subreddit", "id", "vector"
    )


def with_canonical_id(
    entities: DataFrame, threshold: float = ALIAS_SIMILARITY, recall: float = 1.0
) -> DataFrame:
    """Add ``canonical_id``: the minimum id in the entity's alias group, or its own id if ungrouped.

    Groups are materialised eagerly, so the result is cheap to reuse. A ``recall`` below 1 trades a
    few missed edges for subquadratic cost on very large communities.
    """
    groups = cluster_vectors(
        to_entity_points(entities), TEXT_DIMENSIONS, threshold, recall
    )
    groups = materialise(groups.withColumnRenamed("id", "entity_id"), "alias-groups")
    return entities.join(groups, "entity_id", "left").select(
        *entities.columns, F.coalesce("group_id", "entity_id").alias("canonical_id")
    )


def canonicalise(
    entities: DataFrame,
    claims: DataFrame,
    threshold: float = ALIAS_SIMILARITY,
    recall: float = 1.0,
) -> DataFrame:
    """Map each entity to its group, using the name and type of the member with the most claims."""
    members = with_canonical_id(entities, threshold, recall)
    negated_claim_count = (-F.coalesce("n_claims", F.lit(0))).alias("disuse")
    groups = (
        members.join(count_claims_per_entity(claims), "entity_id", "left")
        .groupBy("canonical_id")
        .agg(
            F.count("*").alias("group_size"),
            F.min(
                F.struct(negated_claim_count, "entity_id", "entity_name", "entity_type")
            ).alias("namer"),
        )
    )
    return join_lookup(members, groups, "canonical_id", "inner").select(
        "entity_id",
        "subreddit",
        "canonical_id",
        "group_size",
        F.col("namer.entity_id").alias("name_entity_id"),
        F.col("namer.entity_name").alias("canonical_name"),
        F.col("namer.entity_type").alias("canonical_type"),
    )


def cluster_by_density(
    entities: DataFrame, threshold: float = ALIAS_SIMILARITY, min_points: int = 4
) -> DataFrame:
    """Label entities as core, border or noise with DBSCAN, which avoids single-linkage chaining."""
    clusters = cluster_dbscan(
        to_entity_points(entities), TEXT_DIMENSIONS, threshold, min_points
    )
    roles = {
        "core": F.col("n_neighbours") >= min_points,
        "border": F.isnotnull("cluster_id"),
    }
    return entities.join(
        clusters.withColumnRenamed("id", "entity_id"), "entity_id", "left"
    ).select(
        "entity_id",
        "subreddit",
        F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
        first_matching_rule(roles, otherwise="noise").alias("point_role"),
        "cluster_id",
    )


def group_purity(entities: DataFrame) -> DataFrame:
    """Compute the purity of ``canonical_id`` groups against manual review labels, per community."""
    reviewed = entities.filter(F.isnotnull("review_label"))
    contingency = count_by(reviewed, ["subreddit", "canonical_id", "review_label"], "n")
    contingency = materialise(contingency, "group-labels")
    by_group = (
        contingency.groupBy("subreddit", "canonical_id")
        .agg(F.sum("n").alias("size"), F.max("n").alias("majority"))
        .groupBy("subreddit")
        .agg(
            F.sum("size").alias("n_reviewed"),
            F.count("*").alias("n_groups"),
            F.sum("majority").alias("n_majority"),
            F.count_if(F.col("majority") < F.col("size")).alias("n_mixed_groups"),
        )
    )
    split_labels = count_by(
        contingency, ["subreddit", "review_label"], "n_groups"
    ).filter("n_groups > 1")
    by_label = count_by(split_labels, COMMUNITY_PARTITION_COLUMNS, "n_split_labels")
    return combine_counts(COMMUNITY_PARTITION_COLUMNS, by_group, by_label).select(
        "subreddit",
        "n_reviewed",
        "n_groups",
        "n_majority",
        (F.col("n_majority") / F.col("n_reviewed")).alias("purity"),
        "n_mixed_groups",
        "n_split_labels",
    )


def tune_alias_threshold(
    entities: DataFrame, threshold_percents: Sequence[int] = range(30, 95, 5)
) -> DataFrame:
    """Compute pairwise precision, recall and F1 per cosine threshold against manual review labels.

    Tiles return histograms and true pairs are counted from label sizes, so pairs are never
    materialised as rows.
    """

    def build_histogram(tile: Tile) -> Iterator[Columns]:
        labels = tile["review_label"].dictionary_encode().indices.to_numpy()
        predicted, true_positives = np.zeros((2, 101), np.int64)
        for a, b, similarities in find_similar_pairs_in_tile(
            tile, min(threshold_percents) / 100
        ):
            similarity_pct = quantise_similarity(similarities) * 100 // SIMILARITY_SCALE
            predicted += np.bincount(similarity_pct, minlength=101)
            true_positives += np.bincount(
                similarity_pct[labels[a] == labels[b]], minlength=101
            )
        (nonempty,) = np.nonzero(predicted)
        yield {
            "similarity": nonempty / 100,
            "n_predicted": predicted[nonempty],
            "n_both": true_positives[nonempty],
        }

    reviewed = (
        entities.filter(F.isnotnull("review_label"))
        .withColumnsRenamed({"entity_id": "id", "embedding": "vector"})
        .select("subreddit", "id", "vector", "review_label")
    )
    valid_points = reviewed.filter(is_valid_vector("vector", TEXT_DIMENSIONS))
    schema = "similarity double, n_predicted long, n_both long"
    bins = SelfJoinTiles(reviewed, COMMUNITY_PARTITION_COLUMNS).map(
        valid_points, build_histogram, schema
    )
    label_sizes = count_by(valid_points, ["subreddit", "review_label"], "n")
    true_pairs = label_sizes.agg(
        F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0))
    )

    n_true = F.col("n_true")
    n_predicted = F.col("n_predicted")
    n_true_positives = F.col("n_both")
    # An unpartitioned window is safe here because there is only one row per threshold.
    f1_window = Window.orderBy(F.desc("f1"), F.desc("threshold_pct"))
    return (
        counts_at_thresholds(
            bins, threshold_percents, n_predicted=n_predicted, n_both=n_true_positives
        )
        .select(
            "threshold_pct",
            true_pairs.scalar().alias("n_true"),
            n_predicted,
            n_true_positives,
        )
        .withColumns(
            {
                "pair_precision": F.try_divide(n_true_positives, n_predicted),
                "pair_recall": F.try_divide(n_true_positives, n_true),
                "f1": F.try_divide(2 * n_true_positives, n_true + n_predicted),
            }
        )
        .withColumn("chosen", F.row_number().over(f1_window) == 1)
    )
