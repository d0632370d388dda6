"""Build and query the claim graph's node and edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.basics import matching_rules, sorted_set
from claimloom.operators.catalogue import LANGUAGE, with_item_id
from claimloom.operators.claims import (
    StatusRules,
    aggregate_claims,
    top_scored_claim,
    ends,
    count_claims_per_entity,
    stance_counts,
)
from claimloom.operators.frames import join_vectors, join_lookup, union_by_name
from claimloom.operators.ranking import top_k
from claimloom.schemas import (
    COMMUNITY_PARTITION_COLUMNS,
    EDGE_KEY,
    POST_KEY,
    TRIPLE_KEY,
)
from claimloom.sources.scratch import materialise, materialise_with_count

_SOURCE_POST_KEY = ["subreddit", "source_post_id"]


def build_entity_nodes(
    canonical_df: DataFrame,
    entities_df: DataFrame,
    catalogue_df: DataFrame,
    lang: str = LANGUAGE,
) -> DataFrame:
    """Build one node per alias group, with its name, type, aliases and catalogue id."""
    groups_df = (
        canonical_df.join(entities_df.select("entity_id", "entity_name"), "entity_id")
        .groupBy(
            "canonical_id",
            "subreddit",
            "name_entity_id",
            "canonical_name",
            "canonical_type",
        )
        .agg(
            F.count("*").alias("n_members"), sorted_set("entity_name").alias("aliases")
        )
    )
    return with_item_id(groups_df, catalogue_df, lang)


def with_name_vector(nodes_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Add the ``embedding`` of the entity that provides each node's canonical name."""
    vectors_df = entities_df.select(
        F.col("entity_id").alias("name_entity_id"), "embedding"
    )
    return join_vectors(vectors_df, nodes_df, "name_entity_id").select(
        *nodes_df.columns, "embedding"
    )


def build_post_nodes(silver_df: DataFrame, text_vectors_df: DataFrame) -> DataFrame:
    """Build one node per silver post, with its text ``embedding`` if available."""
    vectors_df = text_vectors_df.filter(F.col("kind") == "post").select(
        "subreddit", F.col("text_id").alias("id"), "embedding"
    )
    # Force a sort-merge join: the optimiser estimates an array's size as a single element and
    # would otherwise broadcast hundreds of megabytes.
    return silver_df.join(vectors_df.hint("merge"), POST_KEY, "left")


def with_canonical_endpoints(
    claims_df: DataFrame, canonical_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the head and tail canonical ids. Claims with an endpoint that matches no entity in their
    community are dropped, or kept with a null id when ``how="left"``."""
    id_map_df = canonical_df.select("subreddit", "entity_id", "canonical_id")
    df = claims_df
    for endpoint in ("head", "tail"):
        join_keys = ["subreddit", f"{endpoint}_entity_id"]
        df = join_lookup(
            df, id_map_df.toDF(*join_keys, f"{endpoint}_canonical_id"), join_keys, how
        )
    return df.select(*claims_df.columns, "head_canonical_id", "tail_canonical_id")


def with_canonical_names(edges_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add ``head_name`` and ``tail_name`` from entity nodes or canonicalised entities."""
    names_df = groups_df.select("canonical_id", "canonical_name").distinct()
    for endpoint in ("head", "tail"):
        join_key = f"{endpoint}_canonical_id"
        edges_df = join_lookup(
            edges_df, names_df.toDF(join_key, f"{endpoint}_name"), join_key
        )
    return edges_df


def build_claim_edges(
    claims_df: DataFrame,
    claim_key: str = "claim_id",
    rules: StatusRules = StatusRules(),
) -> DataFrame:
    """Build one edge per canonical triple, with its status and highest-scoring evidence."""
    has_evidence = F.isnotnull("evidence_snippet")
    evidence = top_scored_claim(
        "evidence_snippet", "source_post_id", tie_break=claim_key, among=has_evidence
    )
    return aggregate_claims(
        claims_df, EDGE_KEY, rules, also=[evidence.alias("best")]
    ).select(
        *EDGE_KEY[1:],
        "subreddit",
        "n_claims",
        "n_supports",
        "n_contests",
        "avg_sentiment",
        "status",
        "best.evidence_snippet",
        F.col("best.source_post_id").alias("evidence_post_id"),
    )


def build_mention_edges(
    claims_df: DataFrame,
    canonical_df: DataFrame,
    silver_df: DataFrame,
    claim_key: str = "claim_id",
) -> DataFrame:
    """Build one edge per canonical entity and silver post that makes a claim about it."""
    mentions_df = claims_df.select(
        "subreddit",
        F.col("source_post_id").alias("post_id"),
        claim_key,
        ends().alias("entity_id"),
    )
    id_map_df = canonical_df.select("subreddit", "entity_id", "canonical_id")
    edges_df = (
        join_lookup(mentions_df, id_map_df, ["subreddit", "entity_id"], "inner")
        .groupBy("canonical_id", "post_id", "subreddit")
        .agg(
            F.count_distinct(claim_key).alias("n_claims"),
            F.count_distinct("entity_id").alias("n_aliases"),
        )
    )
    join_keys = ["subreddit", "post_id"]
    scores_df = silver_df.select(*POST_KEY, "score").toDF(*join_keys, "post_score")
    return join_lookup(edges_df, scores_df, join_keys, "inner").select(
        *edges_df.columns, "post_score"
    )


def edge_properties(claims_df: DataFrame) -> DataFrame:
    """Aggregate the given claims into stored edge properties per triple, without canonicalising."""
    return claims_df.groupBy(TRIPLE_KEY).agg(
        *stance_counts(),
        F.avg("sentiment").alias("avg_sentiment"),
        F.max("gold_version").alias("last_version"),
        F.min("gold_version").alias("first_version"),
    )


def find_dangling_claims(
    claims_df: DataFrame,
    entities_df: DataFrame,
    bronze_df: DataFrame,
    silver_df: DataFrame,
) -> DataFrame:
    """Return claims with dangling references or self-loops, listing all their ``problems``."""
    layer_dfs = [
        df.select(*POST_KEY, F.lit(in_silver).alias("in_silver"))
        for df, in_silver in ((bronze_df, False), (silver_df, True))
    ]
    posts_df = (
        union_by_name(layer_dfs)
        .groupBy(POST_KEY)
        .agg(F.max("in_silver").alias("in_silver"))
    )
    df = join_lookup(
        claims_df, posts_df.withColumnRenamed("id", "source_post_id"), _SOURCE_POST_KEY
    )
    rules = {
        "unknown_post": F.isnull("in_silver"),
        "dropped_post": ~F.col("in_silver"),
        "self_loop": F.col("head_entity_id") == F.col("tail_entity_id"),
    }
    communities_df = entities_df.select("entity_id", "subreddit")
    for endpoint in ("head", "tail"):
        df = join_lookup(
            df,
            communities_df.toDF(f"{endpoint}_entity_id", f"{endpoint}_home"),
            f"{endpoint}_entity_id",
        )
        rules[f"missing_{endpoint}"] = F.isnull(f"{endpoint}_home")
        rules[f"foreign_{endpoint}"] = F.col(f"{endpoint}_home") != F.col("subreddit")
    return df.select(
        "claim_id",
        "subreddit",
        "head_entity_id",
        "tail_entity_id",
        "source_post_id",
        matching_rules(rules).alias("problems"),
    ).filter(F.size("problems") > 0)


def top_entities_by_claim_count(claims_df: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(subreddit, entity_id)`` for each community's top ``k`` entities by claim count."""
    counts_df = count_claims_per_entity(claims_df, COMMUNITY_PARTITION_COLUMNS)
    top_df = top_k(
        counts_df, COMMUNITY_PARTITION_COLUMNS, [F.desc("n_claims"), "entity_id"], k
    )
    return top_df.drop("n_claims")


def expand_hops(
    seeds_df: DataFrame, claims_df: DataFrame, max_hops: int = 2
) -> DataFrame:
    """Return every entity within ``max_hops`` of each seed, with its distance and predecessor.

    Runs a breadth-first search from all seeds at once, with one join per hop against edges that
    are deduplicated up front. ``via_id`` is the smallest neighbour id one hop closer to the seed.
    """
    head = F.col("head_entity_id")
    tail = F.col("tail_entity_id")
    both_directions = F.stack(F.lit(2), head, tail, tail, head).alias(
        "via_id", "entity_id"
    )
    edges_df = claims_df.filter(head != tail).select("subreddit", both_directions)
    edges_df = materialise(edges_df.distinct(), "graph-links")
    visit_keys = ["subreddit", "seed_id", "entity_id"]
    start_df = seeds_df.select(
        "subreddit",
        F.col("entity_id").alias("seed_id"),
        "entity_id",
        F.lit(0).alias("distance"),
        F.lit(None).cast("long").alias("via_id"),
    )
    levels = [start_df.distinct()]
    for distance in range(1, max_hops + 1):
        levels[-1], frontier_size = materialise_with_count(levels[-1], "hop")
        if not frontier_size:
            break
        frontier_df = levels[-1].select(
            "subreddit", "seed_id", F.col("entity_id").alias("via_id")
        )
        neighbours_df = (
            join_lookup(edges_df, frontier_df, ["subreddit", "via_id"], "inner")
            .groupBy(visit_keys)
            .agg(F.lit(distance).alias("distance"), F.min("via_id").alias("via_id"))
        )
        levels.append(
            neighbours_df.join(union_by_name(levels), visit_keys, "left_anti")
        )
    return union_by_name(levels)
