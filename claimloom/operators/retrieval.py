"""Retrieval for question answering: find the nearest posts, then collect related claims."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.claims import (
    StatusRules,
    aggregate_claims,
    top_scored_claim,
    ends,
)
from claimloom.operators.embeddings import embed_texts
from claimloom.operators.frames import join_lookup
from claimloom.operators.ranking import top_k
from claimloom.operators.similarity import top_k_matches, nearest
from claimloom.schemas import (
    COMMUNITY_PARTITION_COLUMNS,
    EDGE_KEY,
    TEXT_DIMENSIONS,
    TRIPLE_KEY,
)
from claimloom.sources.scratch import run_concurrently, materialise

QUESTION_KEY = ["subreddit", "question_id"]
POSTS_PER_QUESTION = 5
CONTEXT_SIZE = 20

_VECTOR_COLUMNS = ["subreddit", "id", "vector"]
_POST_JOIN_KEY = ["post_id", "subreddit"]
_ENTITY_KEY = ["entity_id", "subreddit"]
_EDGE_COLUMNS = [*TRIPLE_KEY[1:], "n_claims"]
_EVIDENCE_COLUMNS = ["evidence_snippet", "source_post_id", "stance"]


def select_text_vectors(text_vectors: DataFrame, kind: str) -> DataFrame:
    """Select post or question vectors in the schema that the similarity operators expect."""
    filtered = text_vectors.filter(F.col("kind") == kind)
    return filtered.select("subreddit", "text_id", "embedding").toDF(*_VECTOR_COLUMNS)


def _search_posts(questions: DataFrame, posts: DataFrame, k: int) -> DataFrame:
    candidates = nearest(
        questions, posts, COMMUNITY_PARTITION_COLUMNS, k, TEXT_DIMENSIONS
    )
    return top_k_matches(
        candidates, COMMUNITY_PARTITION_COLUMNS, k, "post_rank"
    ).select(
        "subreddit",
        F.col("left_id").alias("question_id"),
        "post_rank",
        F.col("right_id").alias("post_id"),
        "similarity",
    )


def find_nearest_posts(
    text_vectors: DataFrame, k: int = POSTS_PER_QUESTION
) -> DataFrame:
    """Return the ``k`` most similar posts in each question's community, using exact search."""
    return _search_posts(
        select_text_vectors(text_vectors, "question"),
        select_text_vectors(text_vectors, "post"),
        k,
    )


def find_nearest_posts_by_text(
    questions: DataFrame, enriched_posts: DataFrame, k: int = POSTS_PER_QUESTION
) -> DataFrame:
    """Like :func:`find_nearest_posts`, but for raw ``(subreddit, question_id, question)`` rows.

    Questions are embedded the same way as the gold posts, so no external model is needed.
    """
    embedded = embed_texts(questions.select(*QUESTION_KEY, "question"), "question")
    posts = enriched_posts.select("subreddit", "post_id", "embedding")
    return _search_posts(
        embedded.drop("question").toDF(*_VECTOR_COLUMNS),
        posts.toDF(*_VECTOR_COLUMNS),
        k,
    )


def _get_candidate_edges(seeds: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Return each post's candidate top-``k`` edges, at ``hop`` 1 and 2 from its seed entities.

    An edge can only qualify if it is in the top ``k`` by claim count for the entity it is reached
    from, since all stronger edges outrank it. A post with ``k`` first-hop edges needs no second
    hop. The pruning is therefore lossless, and a hub costs no more than any other entity.
    """
    by_strength = [F.desc("n_claims"), *TRIPLE_KEY[1:]]
    incident_edges = edges.select(
        "subreddit", *_EDGE_COLUMNS, ends().alias("entity_id")
    )
    top_edges = top_k(incident_edges, _ENTITY_KEY, by_strength, k)

    def expand_hop(entities: DataFrame) -> DataFrame:
        return join_lookup(entities, top_edges, _ENTITY_KEY, "inner").select(
            *_POST_JOIN_KEY, *_EDGE_COLUMNS
        )

    first_hop = top_k(expand_hop(seeds).distinct(), _POST_JOIN_KEY, by_strength, k)
    n_found = F.count("*").over(Window.partitionBy(_POST_JOIN_KEY))
    below_limit = first_hop.withColumn("n_found", n_found).filter(F.col("n_found") < k)
    second_hop = expand_hop(
        below_limit.select(*_POST_JOIN_KEY, ends().alias("entity_id")).distinct()
    )
    return first_hop.withColumn("hop", F.lit(1)).union(
        second_hop.withColumn("hop", F.lit(2))
    )


def rank_edges_per_post(mentions: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` claim edges per post in ``mentions``, by hop and then claim count."""
    column_mapping = dict(zip(["canonical_id", *EDGE_KEY], ["entity_id", *TRIPLE_KEY]))
    seeds, claim_edges = (
        df.withColumnsRenamed(column_mapping) for df in (mentions, edges)
    )
    candidates = _get_candidate_edges(
        seeds.select(*_POST_JOIN_KEY, "entity_id"), claim_edges, k
    )
    candidates = candidates.groupBy(*_POST_JOIN_KEY, *_EDGE_COLUMNS).agg(
        F.min("hop").alias("hop")
    )
    ranked = top_k(
        candidates,
        _POST_JOIN_KEY,
        ["hop", F.desc("n_claims"), *TRIPLE_KEY[1:]],
        k,
        "edge_rank",
    )
    return ranked.drop("n_claims").withColumnsRenamed(dict(zip(TRIPLE_KEY, EDGE_KEY)))


def assemble_context(
    hits: DataFrame,
    claims: DataFrame,
    k: int = CONTEXT_SIZE,
    rules: StatusRules = StatusRules(),
) -> DataFrame:
    """Return the top ``k`` edges within two hops of each question's posts, with their evidence.

    Edges are ranked by hop, then by the rank of the post they are reached from, then by claim
    count. The graph is traversed once per post, however many questions retrieve that post.
    """

    def build_edges_with_evidence() -> DataFrame:
        edges = aggregate_claims(
            claims,
            rules=rules,
            also=[top_scored_claim(*_EVIDENCE_COLUMNS).alias("best")],
        )
        columns = [
            "n_claims",
            "status",
            "n_supports",
            "n_contests",
            *[f"best.{c}" for c in _EVIDENCE_COLUMNS],
        ]
        return materialise(edges.select(*TRIPLE_KEY, *columns), "edges")

    edges, materialised_hits = run_concurrently(
        claims.sparkSession,
        build_edges_with_evidence,
        lambda: materialise(hits, "hits"),
    )
    post_claims = claims.withColumnRenamed("source_post_id", "post_id")
    hit_claims = join_lookup(
        post_claims,
        materialised_hits.select(_POST_JOIN_KEY).distinct(),
        _POST_JOIN_KEY,
        "left_semi",
    )
    seeds = hit_claims.select(*_POST_JOIN_KEY, ends().alias("entity_id")).distinct()
    rank_at_first_hop = F.min(F.when(F.col("hop") == 1, F.col("post_rank")))
    candidates = (
        join_lookup(
            materialised_hits,
            _get_candidate_edges(seeds, edges, k),
            _POST_JOIN_KEY,
            "inner",
        )
        .groupBy(*QUESTION_KEY, *_EDGE_COLUMNS)
        .agg(
            F.min("hop").alias("hop"),
            F.coalesce(rank_at_first_hop, F.min("post_rank")).alias("post_rank"),
        )
    )
    order = ["hop", "post_rank", F.desc("n_claims"), *TRIPLE_KEY[1:]]
    ranked = top_k(candidates, QUESTION_KEY, order, k, "context_rank")
    details = edges.drop("n_claims")
    return join_lookup(ranked, details, TRIPLE_KEY, "inner").select(
        *QUESTION_KEY, "context_rank", "hop", "post_rank", *details.columns[1:]
    )
