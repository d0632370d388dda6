"""Quality metrics, review samples and post-run checks."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import metrics
from claimloom.operators.claims import aggregate_claims
from claimloom.operators.pictures import match_entities_to_images
from claimloom.operators.silver import classify_posts
from claimloom.operators.triples import validate_triples
from claimloom.plans.reports import graph_quality, publish_report, write_scorecards
from claimloom.queries.inputs import CLEANING_RULES, Inputs
from claimloom.sources.scratch import run_concurrently, materialise
from claimloom.sources.store import Store


def extractor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of each student extractor against the teacher."""
    return metrics.agreement_with_teacher(Inputs(spark, data_dir)["raw_triples"])


def schema_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each extractor's triples that conform to the domain schema."""
    inputs = Inputs(spark, data_dir)
    validated_triples = validate_triples(
        inputs["raw_triples"], inputs["domain_schemas"]
    )
    return metrics.adherence_to_schema(validated_triples)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 claims, 100 entity-image links and 100 alias groups for human review."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "review")
    entities = inputs["entities"]
    fetches = inputs["image_fetches"]
    canonical, matches = run_concurrently(
        spark,
        inputs.canonical,
        lambda: materialise(match_entities_to_images(entities, fetches), "matches"),
    )
    return write_scorecards(inputs["claims"], entities, canonical, matches, store)


def review_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim precision and inter-annotator agreement from human reviews."""
    return metrics.precision_by_verdicts(Inputs(spark, data_dir)["claims"])


def stage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each community's bronze, silver and gold metrics against minimum thresholds."""
    inputs = Inputs(spark, data_dir)
    bronze = inputs["bronze_posts"]
    classified_posts = classify_posts(bronze, inputs.lexicon, CLEANING_RULES)
    counts = metrics.stage_counts(
        bronze, classified_posts, inputs["entities"], inputs["claims"]
    )
    checks = metrics.check_floors(counts)
    return publish_report("stage_checks", checks, Store.temporary(spark, "reports"))


def community_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare communities by posts, authors, entity types and claim consensus status."""
    inputs = Inputs(spark, data_dir)
    silver = inputs.stored_silver("author_hash")
    aggregates = aggregate_claims(inputs["claims"])
    return metrics.compare_communities(silver, inputs["entities"], aggregates)


def graph_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seven graph-wide quality metrics against their acceptance targets."""
    inputs = Inputs(spark, data_dir)
    report = graph_quality(
        raw_triples=inputs["raw_triples"],
        schemas=inputs["domain_schemas"],
        entities=inputs["entities"],
        claims=inputs["claims"],
        catalogue=inputs["catalogue_labels"],
        fetches=inputs["image_fetches"],
    )
    return publish_report("graph_quality", report, Store.temporary(spark, "reports"))
