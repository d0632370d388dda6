"""DuckDB reference SQL for the graph queries."""

import re

from claimloom.queries.claims_sql import STANCE_COUNTS, aggregates_sql
from claimloom.queries.cleaning_sql import BRONZE_TO_SILVER
from claimloom.queries.entities_sql import (
    ALIAS_GROUPS,
    CANONICAL_ENTITIES,
    GROUPS_WITH_ITEMS,
)
from claimloom.queries.extraction_sql import SILVER_TO_GOLD
from claimloom.queries.ingest_sql import DUMP_ROWS, STREAM_TO_BRONZE
from claimloom.queries.pictures_sql import (
    HAS_CLIP_VECTOR,
    IMAGE_HASHES,
    IMAGES_INDEX,
    LINKED_FETCHES,
)
from claimloom.queries.shared_sql import (
    TRIPLE_KEY_SQL,
    cosine_similarity,
    matching_condition_names,
    sorted_distinct,
    is_valid_vector,
)

ENTITY_NODES = GROUPS_WITH_ITEMS

POST_NODES = f"""
SELECT subreddit, id, kind, author_hash, created_utc, score, lang,
       {is_valid_vector("embedding", 384)} AS has_vector
FROM ({BRONZE_TO_SILVER})
LEFT JOIN (SELECT subreddit, text_id AS id, embedding FROM text_vectors WHERE kind = 'post')
    USING (subreddit, id)
"""

CLAIM_EDGES = f"""
WITH canonical AS MATERIALIZED (
    SELECT subreddit, entity_id, canonical_id FROM ({ALIAS_GROUPS})
), rewritten AS (
    SELECT claims.* REPLACE (head AS head_entity_id, tail AS tail_entity_id)
    FROM claims
    JOIN canonical heads(subreddit, head_entity_id, head) USING (subreddit, head_entity_id)
    JOIN canonical tails(subreddit, tail_entity_id, tail) USING (subreddit, tail_entity_id)
), evidence AS (
    SELECT {TRIPLE_KEY_SQL}, first(evidence_snippet ORDER BY score DESC NULLS LAST, claim_id) AS snippet
    FROM rewritten WHERE evidence_snippet IS NOT NULL GROUP BY ALL
)
SELECT head_entity_id AS head_canonical_id, rel_type, tail_entity_id AS tail_canonical_id,
       subreddit, n_claims, n_supports, n_contests, avg_sentiment, source_post_ids, status,
       snippet AS evidence_snippet
FROM ({aggregates_sql("rewritten")}) LEFT JOIN evidence USING ({TRIPLE_KEY_SQL})
"""

MENTION_EDGES = f"""
SELECT canonical_id, id AS post_id, subreddit, count(DISTINCT claim_id) AS n_claims,
       count(DISTINCT entity_id) AS n_aliases, max(score) AS post_score
FROM (SELECT claim_id, subreddit, source_post_id AS id,
             unnest([head_entity_id, tail_entity_id]) AS entity_id FROM claims)
JOIN ({ALIAS_GROUPS}) USING (subreddit, entity_id)
JOIN ({BRONZE_TO_SILVER}) USING (subreddit, id)
GROUP BY 1, 2, 3
"""

DEPICTED_BY_EDGES = f"""
WITH group_names AS MATERIALIZED (
    SELECT canonical_id, subreddit, clip_embedding
    FROM ({CANONICAL_ENTITIES}) JOIN entities USING (subreddit, entity_id)
    WHERE entity_id = name_entity_id AND {HAS_CLIP_VECTOR}
), images AS MATERIALIZED (
    SELECT image_id, indexed.subreddit, phash, clip_embedding
    FROM ({IMAGES_INDEX}) indexed JOIN image_fetches ON fetch_id = image_id WHERE has_embedding
), scored AS (
    SELECT canonical_id, image_id, subreddit, phash,
           {cosine_similarity("group_names.clip_embedding", "images.clip_embedding")} AS clip_similarity
    FROM group_names JOIN images USING (subreddit)
)
SELECT canonical_id, image_id, subreddit,
       (row_number() OVER (PARTITION BY canonical_id ORDER BY clip_similarity DESC, image_id))
           ::INTEGER AS image_rank,
       phash, clip_similarity
FROM scored WHERE clip_similarity >= 0.28 QUALIFY image_rank <= 5
"""

GRAPH_LOAD = f"""
SELECT subreddit, element, label, count(*) AS n_rows,
       sum(has_vector::INTEGER)::BIGINT AS n_with_vector
FROM (
    SELECT nodes.subreddit, 'node', 'Entity', {is_valid_vector("embedding", 384)}
    FROM ({ENTITY_NODES}) nodes JOIN entities ON entity_id = name_entity_id
    UNION ALL SELECT subreddit, 'node', 'Post', has_vector FROM ({POST_NODES})
    UNION ALL SELECT subreddit, 'node', 'Image', has_embedding FROM ({IMAGES_INDEX})
    UNION ALL SELECT subreddit, 'edge', rel_type, NULL FROM ({CLAIM_EDGES})
    UNION ALL SELECT subreddit, 'edge', 'MENTIONED_IN', NULL FROM ({MENTION_EDGES})
    UNION ALL SELECT subreddit, 'edge', 'DEPICTED_BY', NULL FROM ({DEPICTED_BY_EDGES})
) elements(subreddit, element, label, has_vector) GROUP BY 1, 2, 3
"""

GRAPH_UPSERT = f"""
SELECT {TRIPLE_KEY_SQL}, {STANCE_COUNTS}, avg(sentiment) AS avg_sentiment,
       {sorted_distinct("source_post_id")} AS source_post_ids, max(gold_version) AS last_version,
       CASE WHEN bool_and(is_newest) THEN 'inserted' WHEN bool_or(is_newest) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT *, gold_version = max(gold_version) OVER () AS is_newest FROM claims)
GROUP BY {TRIPLE_KEY_SQL}
"""

_INTEGRITY_VIOLATIONS = matching_condition_names(
    missing_head="head_home IS NULL",
    foreign_head="head_home <> subreddit",
    missing_tail="tail_home IS NULL",
    foreign_tail="tail_home <> subreddit",
    unknown_post="in_bronze IS NULL",
    dropped_post="in_bronze AND in_silver IS NULL",
    self_loop="head_entity_id = tail_entity_id",
)

GRAPH_INTEGRITY = f"""
SELECT claim_id, subreddit, head_entity_id, tail_entity_id, source_post_id, {_INTEGRITY_VIOLATIONS} AS problems
FROM claims
LEFT JOIN (SELECT entity_id AS head_entity_id, subreddit AS head_home FROM entities)
    USING (head_entity_id)
LEFT JOIN (SELECT entity_id AS tail_entity_id, subreddit AS tail_home FROM entities)
    USING (tail_entity_id)
LEFT JOIN (SELECT DISTINCT subreddit, id AS source_post_id, true AS in_bronze FROM bronze_posts)
    USING (subreddit, source_post_id)
LEFT JOIN (SELECT subreddit, id AS source_post_id, true AS in_silver FROM ({BRONZE_TO_SILVER}))
    USING (subreddit, source_post_id)
WHERE len(problems) > 0
"""

ENTITY_HOPS = """
WITH RECURSIVE links AS (
    SELECT claim_id, subreddit, unnest([head_entity_id, tail_entity_id]) AS entity_id,
           unnest([tail_entity_id, head_entity_id]) AS neighbour
    FROM claims
), seeds AS (
    SELECT subreddit, entity_id FROM links GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY subreddit ORDER BY count(DISTINCT claim_id) DESC, entity_id) <= 3
), walks(subreddit, seed_id, entity_id, distance, via_id) AS (
    SELECT subreddit, entity_id, entity_id, 0, NULL::BIGINT FROM seeds
    UNION
    SELECT subreddit, seed_id, neighbour, distance + 1, entity_id
    FROM walks JOIN links USING (subreddit, entity_id) WHERE distance < 2
)
FROM walks
QUALIFY row_number() OVER (PARTITION BY subreddit, seed_id, entity_id ORDER BY distance, via_id) = 1
"""


def _replace_bronze_source(query: str) -> str:
    return query.replace("bronze_posts", "all_sightings")


def _count_per_community(table: str, count_expr: str = "*") -> str:
    return f"(SELECT count({count_expr}) FROM {table} WHERE subreddit = community.subreddit)"


COMMUNITY_TO_GRAPH = f"""
WITH all_sightings AS MATERIALIZED (
    FROM bronze_posts
    UNION ALL BY NAME SELECT *, now() AS ingest_ts FROM ({DUMP_ROWS})
    UNION ALL BY NAME ({STREAM_TO_BRONZE})
), clean_posts AS MATERIALIZED ({_replace_bronze_source(BRONZE_TO_SILVER)}),
gold_claims AS MATERIALIZED ({_replace_bronze_source(SILVER_TO_GOLD)}),
gold_images AS MATERIALIZED ({_replace_bronze_source(IMAGES_INDEX)}),
alias_groups AS MATERIALIZED ({ALIAS_GROUPS}),
claim_ends AS (
    SELECT subreddit, source_post_id, unnest([head_canonical_id, tail_canonical_id]) AS canonical_id
    FROM gold_claims
)
SELECT subreddit, {_count_per_community("all_sightings")} AS n_bronze, {_count_per_community("clean_posts")} AS n_silver,
       {_count_per_community("gold_claims")} AS n_claims, {_count_per_community("gold_images")} AS n_images,
       {_count_per_community("alias_groups", "DISTINCT canonical_id")} AS n_entities,
       {_count_per_community("gold_claims", "DISTINCT (head_canonical_id, rel_type, tail_canonical_id)")}
           AS n_claim_edges,
       {_count_per_community("claim_ends", "DISTINCT (source_post_id, canonical_id)")} AS n_mention_edges
FROM (SELECT DISTINCT subreddit FROM all_sightings WHERE subreddit IS NOT NULL) community
"""

_EARLY_GROUPS = re.sub(r"\bentities\b", "early_entities", ALIAS_GROUPS)
_EDGE_PROPERTIES = (
    "struct_pack(n_claims, n_supports, n_contests, source_post_ids, status)"
)
_CLAIM_COLUMNS = (
    "subreddit, rel_type, source_post_id, asserter_hash, score, stance, 0 AS sentiment"
)

GRAPH_REFRESH = f"""
WITH early_posts AS MATERIALIZED (
    FROM bronze_posts WHERE ingest_ts < TIMESTAMPTZ '2025-04-19 00:00:00+00'
), all_sightings AS MATERIALIZED (
    FROM bronze_posts UNION ALL BY NAME ({STREAM_TO_BRONZE})
), early_claims AS MATERIALIZED ({SILVER_TO_GOLD.replace("bronze_posts", "early_posts")}),
early_entities AS MATERIALIZED (
    FROM entities
    WHERE entity_id IN (SELECT unnest([head_entity_id, tail_entity_id]) FROM early_claims)
), early_groups AS MATERIALIZED (SELECT entity_id, canonical_id FROM ({_EARLY_GROUPS})),
first_claims AS (
    SELECT {_CLAIM_COLUMNS}, head AS head_entity_id, tail AS tail_entity_id
    FROM early_claims
    JOIN early_groups heads(head_entity_id, head) USING (head_entity_id)
    JOIN early_groups tails(tail_entity_id, tail) USING (tail_entity_id)
), final_claims AS MATERIALIZED (
    SELECT {_CLAIM_COLUMNS}, head_canonical_id AS head_entity_id, tail_canonical_id AS tail_entity_id
    FROM ({SILVER_TO_GOLD.replace("bronze_posts", "all_sightings")})
)
SELECT subreddit, head_entity_id AS head_canonical_id, rel_type,
       tail_entity_id AS tail_canonical_id, coalesce(earlier.n_claims, 0) AS n_claims_before,
       coalesce(later.n_claims, 0) AS n_claims, coalesce(later.n_supports, 0) AS n_supports,
       coalesce(later.n_contests, 0) AS n_contests,
       coalesce(later.source_post_ids, []) AS source_post_ids, later.status AS status,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'retired'
            WHEN earlier <> later THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT {TRIPLE_KEY_SQL}, {_EDGE_PROPERTIES} AS earlier FROM ({aggregates_sql("first_claims")}))
FULL JOIN (SELECT {TRIPLE_KEY_SQL}, {_EDGE_PROPERTIES} AS later FROM ({aggregates_sql("final_claims")}))
    USING ({TRIPLE_KEY_SQL})
"""

IMAGE_FILES_TO_GRAPH = f"""
WITH depicted AS (
    SELECT image_id AS fetch_id, list(canonical_id) AS ids FROM ({DEPICTED_BY_EDGES}) GROUP BY 1
)
SELECT sha256(image_bytes) AS content_hash, max(octet_length(image_bytes)) AS n_bytes,
       count(*) AS n_fetches, count(DISTINCT url) AS n_urls, max(phash) AS phash,
       CASE WHEN count(phash) = 0 THEN 'undecodable' WHEN bool_or(represents) THEN 'indexed'
            WHEN bool_or(is_taken) THEN 'repost' ELSE 'unused' END AS file_state,
       list_sort(list_distinct(flatten(list(coalesce(ids, []))))) AS canonical_ids
FROM image_fetches
LEFT JOIN (SELECT fetch_id, phash FROM ({IMAGE_HASHES})) USING (fetch_id)
LEFT JOIN (SELECT image_id AS fetch_id, true AS represents FROM ({IMAGES_INDEX})) USING (fetch_id)
LEFT JOIN (SELECT fetch_id, true AS is_taken FROM ({LINKED_FETCHES})) USING (fetch_id)
LEFT JOIN depicted USING (fetch_id)
WHERE http_status = 200 AND octet_length(image_bytes) > 0 GROUP BY 1
"""

# Expected edges for every post, regardless of which posts the approximate search returns.
EDGES_AROUND_POSTS = f"""
WITH edges AS MATERIALIZED ({CLAIM_EDGES}), touching AS MATERIALIZED (
    SELECT * EXCLUDE (source_post_ids), unnest([head_canonical_id, tail_canonical_id]) AS via
    FROM edges
), near AS MATERIALIZED (
    SELECT post_id, 1 AS hop, touching.* FROM ({MENTION_EDGES}) JOIN touching ON via = canonical_id
), reached AS (
    FROM near
    UNION ALL
    SELECT post_id, 2, touching.*
    FROM (SELECT DISTINCT post_id, unnest([head_canonical_id, tail_canonical_id]) AS met FROM near)
    JOIN touching ON via = met
)
SELECT *, (row_number() OVER (PARTITION BY subreddit, post_id ORDER BY hop, n_claims DESC,
                              head_canonical_id, rel_type, tail_canonical_id))::INTEGER AS edge_rank
FROM (SELECT * EXCLUDE (hop, via), min(hop) AS hop FROM reached GROUP BY ALL)
QUALIFY edge_rank <= 10
"""
