"""Aggregate claims by triple and rank consensus, contested and upvoted claims per community."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.basics import first_matching_rule
from claimloom.operators.frames import (
    count_by,
    join_summary,
    join_lookup,
    with_collected_set,
)
from claimloom.operators.ranking import exact_percentiles, top_k
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, TRIPLE_KEY

STATUSES = ["CONSENSUS", "CONTESTED", "NICHE", "UNCLASSIFIED"]

# 2^14 registers: a standard error of 0.8% in at most 8 KB. Small sets take a few bytes per value.
_SKETCH_LOG_SIZE = 14


@dataclass(frozen=True)
class StatusRules:
    """Thresholds for classifying a triple as contested, consensus or niche."""

    min_contests: int = 2
    min_contest_percent: int = 30
    min_supporters: int = 3
    consensus_percentile: int = 50
    niche_percentile: int = 90

    def is_contested(self) -> Column:
        """Check that ``n_contests`` meets the minimum count and share of support/contest claims."""
        n_contests = F.col("n_contests")
        n_support_or_contest = n_contests + F.col("n_supports")
        meets_min_percent = (
            n_contests * 100 >= n_support_or_contest * self.min_contest_percent
        )
        return (n_contests >= self.min_contests) & meets_min_percent


def stance_counts() -> list[Column]:
    """Return aggregate expressions for ``n_claims``, ``n_supports`` and ``n_contests``."""
    return [
        F.count("*").alias("n_claims"),
        F.count_if(F.col("stance") == "support").alias("n_supports"),
        F.count_if(F.col("stance") == "contest").alias("n_contests"),
    ]


def top_scored_claim(
    *columns: str, tie_break: str = "claim_id", among: Column | None = None
) -> Column:
    """Aggregate to a struct with ``columns`` from the highest-scoring claim (null scores last)."""
    claim = F.struct(
        F.isnull("score").alias("unscored"),
        (-F.col("score").cast("long")).alias("rank"),
        tie_break,
        *columns,
    )
    return F.min(claim if among is None else F.when(among, claim))


def ends(head: str = "head_entity_id", tail: str = "tail_entity_id") -> Column:
    """Explode the head and tail into separate rows, or a single row if they are equal."""
    return F.explode(F.array_distinct(F.array(head, tail)))


def additive_aggregates() -> list[Column]:
    """Return aggregates summable across batches: stance counts, and counts and sums for means."""
    return [
        *stance_counts(),
        *[F.count(name).alias(f"n_{name}s") for name in ("score", "sentiment")],
        *[F.sum(name).alias(f"sum_{name}") for name in ("score", "sentiment")],
    ]


def with_status(triples: DataFrame, rules: StatusRules = StatusRules()) -> DataFrame:
    """Add ``status``, using per-community percentiles as the score cutoffs.

    The percentiles need only the scores, so they are computed in a second, column-pruned pass
    instead of from a materialised copy of the triples.
    """
    percentiles = {
        "consensus_score": rules.consensus_percentile,
        "niche_score": rules.niche_percentile,
    }
    cutoffs = exact_percentiles(
        triples, COMMUNITY_PARTITION_COLUMNS, "avg_score", percentiles
    )
    score = F.col("avg_score")
    has_min_supporters = F.col("n_supporters") >= rules.min_supporters
    status = first_matching_rule(
        {
            "CONTESTED": rules.is_contested(),
            "CONSENSUS": has_min_supporters & (score >= F.col("consensus_score")),
            "NICHE": (F.col("n_claims") == 1) & (score >= F.col("niche_score")),
        },
        otherwise="UNCLASSIFIED",
    )
    with_cutoffs = join_summary(triples, cutoffs, COMMUNITY_PARTITION_COLUMNS, "left")
    return with_cutoffs.select(*triples.columns, status.alias("status"))


def aggregate_claims(
    claims: DataFrame,
    keys: Sequence[str] = TRIPLE_KEY,
    rules: StatusRules = StatusRules(),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one bounded-size row per triple with counts, means, ``also`` aggregates and status."""
    supporter = F.when(F.col("stance") == "support", F.col("asserter_hash"))
    triples = claims.groupBy(*keys).agg(
        *stance_counts(),
        F.count_distinct(supporter).alias("n_supporters"),
        F.avg("score").alias("avg_score"),
        F.avg("sentiment").alias("avg_sentiment"),
        *also,
    )
    return with_status(triples, rules)


def source_posts(claims: DataFrame, keys: Sequence[str] = TRIPLE_KEY) -> DataFrame:
    """Return provenance in its normalised storage format: one row per triple and source post."""
    return claims.select(*keys, "source_post_id").distinct()


def with_source_posts(
    triples: DataFrame, sources: DataFrame, keys: Sequence[str] = TRIPLE_KEY
) -> DataFrame:
    """Add ``source_post_ids``, after ``avg_sentiment``, from claims or :func:`source_posts`."""
    with_post_ids = with_collected_set(
        triples, sources, keys, "source_post_id", "source_post_ids"
    )
    insert_at = triples.columns.index("avg_sentiment") + 1
    return with_post_ids.select(
        *triples.columns[:insert_at], "source_post_ids", *triples.columns[insert_at:]
    )


def count_claims_per_entity(
    claims: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_claims`` per ``group_keys`` and ``entity_id``, as either head or tail."""
    mentions = claims.select(*group_keys, ends().alias("entity_id"))
    return count_by(mentions, [*group_keys, "entity_id"], "n_claims")


def sketch_claims(claims: DataFrame) -> DataFrame:
    """Build bounded-size HLL sketches per triple and gold version for :func:`estimate_reach`."""

    def build_sketch(column: str) -> Column:
        # Sketches skip empty strings; hashing first makes those count like any other value.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_LOG_SIZE
        )

    return claims.groupBy(*TRIPLE_KEY, "gold_version").agg(
        F.count("*").alias("n_claims"),
        build_sketch("asserter_hash").alias("asserters"),
        build_sketch("source_post_id").alias("posts"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct asserters and posts per triple by merging sketches across versions."""
    n_claims = F.sum("n_claims")

    def estimate_distinct(column: str) -> Column:
        return F.least(F.hll_sketch_estimate(F.hll_union_agg(column)), n_claims)

    return sketches.groupBy(TRIPLE_KEY).agg(
        n_claims.alias("n_claims"),
        F.count("*").alias("n_versions"),
        estimate_distinct("asserters").alias("approx_asserters"),
        estimate_distinct("posts").alias("approx_posts"),
    )


def with_entity_names(triples: DataFrame, entities: DataFrame) -> DataFrame:
    """Add ``head_name`` and ``tail_name``, which are null for unknown entity ids."""
    names = entities.select("entity_id", "entity_name")
    for endpoint in ("head", "tail"):
        join_key = f"{endpoint}_entity_id"
        triples = join_lookup(
            triples, names.toDF(join_key, f"{endpoint}_name"), join_key
        )
    return triples


def rank_consensus(
    aggregates: DataFrame, entities: DataFrame, top: int = 10
) -> DataFrame:
    """Return each entity's top consensus triples, ranked by supporter count."""
    entity_triples = aggregates.filter(F.col("status") == "CONSENSUS").select(
        *TRIPLE_KEY, "n_supporters", "avg_score", ends().alias("entity_id")
    )
    order = [F.desc("n_supporters"), F.desc("avg_score"), *TRIPLE_KEY[1:]]
    ranked = top_k(entity_triples, ["subreddit", "entity_id"], order, top, "claim_rank")
    return with_entity_names(ranked, entities).select(
        "subreddit",
        "entity_id",
        "claim_rank",
        "head_entity_id",
        "head_name",
        "rel_type",
        "tail_entity_id",
        "tail_name",
        "n_supporters",
        "avg_score",
    )


def rank_contested(
    claims: DataFrame,
    entities: DataFrame,
    rules: StatusRules = StatusRules(),
    top: int = 10,
) -> DataFrame:
    """Return the entities with the most contested triples per community and entity type."""
    is_contested = rules.is_contested()
    per_entity = (
        claims.groupBy(TRIPLE_KEY)
        .agg(*stance_counts())
        .withColumn("entity_id", ends())
        .groupBy("subreddit", "entity_id")
        .agg(
            F.count("*").alias("n_triples"),
            F.count_if(is_contested).alias("n_contested"),
            F.sum(F.when(is_contested, F.col("n_contests"))).alias("n_contests"),
        )
        .filter(F.col("n_contested") > 0)
        .join(entities, ["subreddit", "entity_id"])
    )
    order = [F.desc("n_contested"), F.desc("n_contests"), "entity_id"]
    return top_k(
        per_entity, ["subreddit", "entity_type"], order, top, "entity_rank"
    ).select(
        "subreddit",
        "entity_type",
        "entity_rank",
        "entity_id",
        "entity_name",
        "n_triples",
        "n_contested",
        "n_contests",
    )


def support_votes(claims: DataFrame, keys: Sequence[str] = TRIPLE_KEY) -> DataFrame:
    """Sum supporting post scores into ``total_score`` per triple, counting each post once."""
    per_post = (
        claims.filter(F.col("stance") == "support")
        .groupBy(*keys, "source_post_id")
        .agg(F.coalesce(F.max("score"), F.lit(0)).cast("long").alias("votes"))
    )
    return per_post.groupBy(*keys).agg(
        F.sum("votes").alias("total_score"),
        F.count("*").alias("n_posts"),
        F.min(F.struct(-F.col("votes"), "source_post_id"))["source_post_id"].alias(
            "top_post_id"
        ),
    )


def rank_upvoted(claims: DataFrame, entities: DataFrame, top: int = 10) -> DataFrame:
    """Return the top triples per community and relation by total score of supporting posts."""
    per_triple = support_votes(claims)
    order = [F.desc("total_score"), "head_entity_id", "tail_entity_id"]
    ranked = top_k(per_triple, ["subreddit", "rel_type"], order, top, "claim_rank")
    return with_entity_names(ranked, entities).select(
        "subreddit",
        "rel_type",
        "claim_rank",
        "head_entity_id",
        "head_name",
        "tail_entity_id",
        "tail_name",
        "total_score",
        "n_posts",
        "top_post_id",
    )
