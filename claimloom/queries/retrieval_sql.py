"""DuckDB reference SQL for the retrieval queries, without candidate pruning."""

from claimloom.queries.claims_sql import CLAIM_AGGREGATES
from claimloom.queries.shared_sql import (
    TRIPLE_KEY_SQL,
    cosine_similarity,
    is_valid_vector,
)

# Exact ranking of all candidates for each question, which the vector indexes approximate.
RANKED_CANDIDATES = f"""
WITH vectors AS MATERIALIZED (
    FROM (
        SELECT subreddit, kind, text_id, embedding FROM text_vectors
        UNION ALL SELECT subreddit, 'entity', entity_id::VARCHAR, embedding FROM entities
    ) WHERE {is_valid_vector("embedding", 384)}
), scored AS (
    SELECT subreddit, question.text_id AS question_id, hit.kind AS target, hit.text_id AS hit_id,
           {cosine_similarity("question.embedding", "hit.embedding")} AS similarity
    FROM vectors question JOIN vectors hit USING (subreddit)
    WHERE question.kind = 'question' AND hit.kind IN ('post', 'entity')
)
SELECT subreddit, question_id, target,
       (row_number() OVER (PARTITION BY subreddit, question_id, target
           ORDER BY similarity DESC, hit_id))::INTEGER AS hit_rank,
       hit_id, similarity
FROM scored
"""

POST_SEARCH = f"""
SELECT subreddit, question_id, hit_rank AS post_rank, hit_id AS post_id, similarity
FROM ({RANKED_CANDIDATES}) WHERE target = 'post' AND hit_rank <= 5
"""

RETRIEVE_CONTEXT = f"""
WITH edges AS MATERIALIZED ({CLAIM_AGGREGATES}), incident AS (
    SELECT {TRIPLE_KEY_SQL}, unnest([head_entity_id, tail_entity_id]) AS entity_id,
           unnest([tail_entity_id, head_entity_id]) AS neighbour
    FROM edges
), seeds AS (
    SELECT DISTINCT subreddit, question_id, post_rank,
           unnest([head_entity_id, tail_entity_id]) AS entity_id
    FROM ({POST_SEARCH}) JOIN claims USING (subreddit) WHERE source_post_id = post_id
), starts AS (
    SELECT *, 1 AS hop FROM seeds
    UNION SELECT subreddit, question_id, post_rank, neighbour, 2
          FROM seeds JOIN incident USING (subreddit, entity_id)
), reached AS (
    SELECT question_id, {TRIPLE_KEY_SQL}, hop, post_rank FROM starts
    JOIN incident USING (subreddit, entity_id)
    QUALIFY row_number() OVER (PARTITION BY question_id, {TRIPLE_KEY_SQL} ORDER BY hop, post_rank) = 1
), best_claims AS (
    FROM claims
    QUALIFY row_number() OVER (PARTITION BY {TRIPLE_KEY_SQL} ORDER BY score DESC NULLS LAST, claim_id) = 1
)
SELECT subreddit, question_id,
       (row_number() OVER (PARTITION BY subreddit, question_id
           ORDER BY hop, post_rank, n_claims DESC, {TRIPLE_KEY_SQL}))::INTEGER AS context_rank,
       hop, post_rank, head_entity_id, rel_type, tail_entity_id, status, n_supports, n_contests,
       evidence_snippet, source_post_id, stance
FROM reached JOIN edges USING ({TRIPLE_KEY_SQL}) JOIN best_claims USING ({TRIPLE_KEY_SQL})
QUALIFY context_rank <= 20
"""
