"""Look up a community's claims about an entity by any of its aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.basics import name_key
from claimloom.operators.claims import (
    StatusRules,
    aggregate_claims,
    ends,
    support_votes,
)
from claimloom.operators.frames import join_lookup
from claimloom.operators.graph import with_canonical_endpoints, with_canonical_names
from claimloom.operators.ranking import top_k
from claimloom.schemas import EDGE_KEY
from claimloom.sources.scratch import materialise

_NAME_KEY = ["subreddit", "name_key"]
_GROUP_KEY = ["subreddit", "canonical_id"]
_METRIC_COLUMNS = ["status", "n_supporters", "n_contests", "total_score"]


def rank_claims_by_name(
    queries_df: DataFrame,
    claims_df: DataFrame,
    entities_df: DataFrame,
    canonical_df: DataFrame,
    k: int = 10,
    rules: StatusRules = StatusRules(),
) -> DataFrame:
    """Return the top consensus, contested and upvoted edges per ``(subreddit, entity_name)`` query.

    A name matches every alias group with a member of that name, case-insensitively. The top ``k``
    edges are selected per group first, which does not change the result and ensures that a hub
    with many aliases is ranked only once.
    """
    resolved_df = materialise(
        with_canonical_endpoints(claims_df.drop("evidence_snippet"), canonical_df),
        "merged",
    )
    edges_df = aggregate_claims(resolved_df, EDGE_KEY, rules)
    edges_df = edges_df.join(support_votes(resolved_df, EDGE_KEY), EDGE_KEY, "left")
    scores = {
        "consensus": F.when(F.col("status") == "CONSENSUS", F.col("n_supporters")),
        "contested": F.when(F.col("status") == "CONTESTED", F.col("n_contests")),
        "upvoted": F.col("total_score"),
    }
    score_map = F.map_from_arrays(F.lit(list(scores)), F.array(*scores.values()))
    scored_df = (
        edges_df.select(
            *EDGE_KEY, *_METRIC_COLUMNS, F.explode(score_map).alias("ranking", "merit")
        )
        .filter(F.isnotnull("merit"))
        .withColumn("canonical_id", ends("head_canonical_id", "tail_canonical_id"))
    )
    order_by = [F.desc("merit"), *EDGE_KEY[1:]]
    top_per_group_df = top_k(scored_df, [*_GROUP_KEY, "ranking"], order_by, k)

    join_key = name_key("entity_name").alias("name_key")
    groups_df = entities_df.select("entity_id", join_key).join(
        canonical_df, "entity_id"
    )
    groups_df = groups_df.join(
        queries_df.select("subreddit", join_key), _NAME_KEY, "left_semi"
    )
    groups_df = groups_df.select(*_NAME_KEY, "canonical_id").distinct()
    candidates_df = (
        join_lookup(groups_df, top_per_group_df, _GROUP_KEY, "inner")
        .drop("canonical_id")
        .distinct()
    )
    ranked_df = top_k(candidates_df, [*_NAME_KEY, "ranking"], order_by, k, "claim_rank")
    return with_canonical_names(
        ranked_df.fillna(0, ["total_score"]), canonical_df
    ).select(
        *_NAME_KEY,
        "ranking",
        "claim_rank",
        "head_canonical_id",
        "head_name",
        "rel_type",
        "tail_canonical_id",
        "tail_name",
        *_METRIC_COLUMNS,
    )
