"""Queries that label, aggregate and rank claims."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import opinion
from claimloom.operators import claims as aggregation
from claimloom.operators.name_lookup import rank_claims_by_name
from claimloom.plans import gold
from claimloom.queries.inputs import Inputs
from claimloom.sources.message_log import FolderLog
from claimloom.sources.scratch import scratch_path
from claimloom.sources.store import Store
from claimloom.streaming.claims import maintain_claim_totals, read_claim_totals


def claim_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each claim's evidence using a lexicon, accounting for negation."""
    inputs = Inputs(spark, data_dir)
    return opinion.with_sentiment(inputs["claims"], inputs.lexicon).select(
        "claim_id", "n_hits", "n_negated", "sentiment_score", "sentiment"
    )


def claim_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim's evidence as supporting, contesting or neutral using cue phrases."""
    inputs = Inputs(spark, data_dir)
    return opinion.with_stance(inputs["claims"], inputs.lexicon).select(
        "claim_id", "n_support_cues", "n_contest_cues", "stance"
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment and stance distributions per community, flagging any with a single label."""
    return opinion.label_shares(Inputs(spark, data_dir)["claims"])


def negation_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether negating each sentiment word flips the external model's score."""
    inputs = Inputs(spark, data_dir)
    return opinion.negation_effects(inputs["claims"], inputs.lexicon)


def claim_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gold row per triple, labelled consensus, contested, niche or unclassified."""
    store = Store.temporary(spark, "gold")
    gold.write_aggregates(Inputs(spark, data_dir)["claims"], store)
    return gold.read_aggregates(store)


def stream_claim_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the claims as a stream in three batches and return the per-triple totals."""
    claims = Inputs(spark, data_dir)["claims"]
    store = Store.temporary(spark, "totals")
    log = FolderLog(spark, scratch_path(spark, "claim-log"), claims.schema)
    for stream in log.replay(claims, "claim_id", instalments=3):
        maintain_claim_totals(stream, store, store.checkpoint)
    return read_claim_totals(store)


def claim_asserters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct asserter and post counts per triple from stored per-run sketches."""
    store = Store.temporary(spark, "gold")
    gold.write_claim_sketches(Inputs(spark, data_dir)["claims"], store)
    return aggregation.estimate_reach(store.read(gold.CLAIM_SKETCHES))


def gold_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each run's aggregates as a version and compare consecutive versions."""
    store = Store.temporary(spark, "gold")
    gold.snapshot_runs(Inputs(spark, data_dir)["claims"], store)
    return gold.status_changes(store)


def top_consensus_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten triples per entity, ranked by community consensus."""
    inputs = Inputs(spark, data_dir)
    aggregates = aggregation.aggregate_claims(inputs["claims"])
    return aggregation.rank_consensus(aggregates, inputs["entities"])


def most_contested_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities per community and type, ranked by contested triple count."""
    inputs = Inputs(spark, data_dir)
    return aggregation.rank_contested(inputs["claims"], inputs["entities"])


def most_upvoted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten triples per community and relation, ranked by supporting post votes."""
    inputs = Inputs(spark, data_dir)
    return aggregation.rank_upvoted(inputs["claims"], inputs["entities"])


def claims_about_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top consensus, contested and upvoted claims per name, across all its aliases."""
    inputs = Inputs(spark, data_dir)
    entities = inputs["entities"]
    return rank_claims_by_name(entities, inputs["claims"], entities, inputs.canonical())
