"""Entity resolution queries: merging aliases and linking entities to the external catalogue."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import catalogue, similarity
from claimloom.operators import entities as aliases
from claimloom.operators.entities import ALIAS_SIMILARITY, to_entity_points
from claimloom.operators.graph import build_entity_nodes
from claimloom.plans.gold import link_to_catalogue
from claimloom.queries.inputs import Inputs
from claimloom.schemas import TEXT_DIMENSIONS
from claimloom.sources.store import Store


def entity_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all entity pairs within a community that meet the alias similarity threshold."""
    vectors_df = to_entity_points(Inputs(spark, data_dir)["entities"])
    return similarity.find_similar_pairs(vectors_df, TEXT_DIMENSIONS, ALIAS_SIMILARITY)


def entity_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find most alias pairs within and across communities, using LSH to avoid a cross join."""
    vectors_df = to_entity_points(Inputs(spark, data_dir)["entities"])
    return similarity.find_similar_pairs_lsh(
        vectors_df, TEXT_DIMENSIONS, ALIAS_SIMILARITY
    )


def entity_dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities with DBSCAN (minPts = 4) and label each as core, border or noise."""
    return aliases.cluster_by_density(Inputs(spark, data_dir)["entities"])


def canonical_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity with its alias group's size and canonical ID, name and type."""
    inputs = Inputs(spark, data_dir)
    return aliases.canonicalise(inputs["entities"], inputs["claims"])


def alias_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cosine similarity thresholds for alias matching against the review labels."""
    return aliases.tune_alias_threshold(Inputs(spark, data_dir)["entities"])


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purity of each community's alias groups against the review labels."""
    return aliases.group_purity(
        aliases.with_canonical_id(Inputs(spark, data_dir)["entities"])
    )


def catalogue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity with the catalogue item that matches its name, if any."""
    inputs = Inputs(spark, data_dir)
    cache = Store.temporary(spark, "catalogue-cache")
    return link_to_catalogue(inputs["entities"], inputs["catalogue_labels"], cache)


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of canonical entities with a catalogue ID, per community and type."""
    inputs = Inputs(spark, data_dir)
    nodes_df = build_entity_nodes(
        inputs.canonical(), inputs["entities"], inputs["catalogue_labels"]
    )
    return catalogue.coverage(nodes_df)


def catalogue_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entity extraction precision and recall against each community's official lists."""
    inputs = Inputs(spark, data_dir)
    return catalogue.compare_with_lists(inputs["entities"], inputs["catalogue_labels"])
