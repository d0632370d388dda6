"""DuckDB reference SQL for the entity queries, using brute-force pairwise comparison."""

from claimloom.queries.shared_sql import (
    components,
    cosine_similarity,
    count_where,
    share,
    sorted_distinct,
    is_valid_vector,
)

_VECTORS_CTE = (
    f"points AS MATERIALIZED (FROM entities WHERE {is_valid_vector('embedding', 384)})"
)

_SIMILAR_PAIRS = f"""
WITH {_VECTORS_CTE}
SELECT l.entity_id AS a, r.entity_id AS b, subreddit,
       {cosine_similarity("l.embedding", "r.embedding")} AS similarity
FROM points l JOIN points r USING (subreddit) WHERE similarity >= 0.75
"""

ENTITY_NEIGHBOURS = f"""
SELECT a AS left_id, b AS right_id, subreddit, similarity FROM ({_SIMILAR_PAIRS}) WHERE a < b
"""

# Exact baseline for the approximate LSH search.
NEIGHBOURS_ACROSS_COMMUNITIES = f"""
WITH {_VECTORS_CTE}
SELECT l.entity_id AS left_id, r.entity_id AS right_id, l.subreddit = r.subreddit AS same_community,
       {cosine_similarity("l.embedding", "r.embedding")} AS similarity
FROM points l JOIN points r ON l.entity_id < r.entity_id WHERE similarity >= 0.75
"""

ENTITY_DBSCAN = f"""
WITH links AS MATERIALIZED ({_SIMILAR_PAIRS}), degrees AS (
    SELECT a AS entity_id, count(*) AS degree FROM links GROUP BY 1
), cores AS (
    SELECT entity_id AS id FROM degrees WHERE degree >= 4
), core_links AS MATERIALIZED (
    FROM links WHERE a IN (FROM cores) AND b IN (FROM cores)
), assigned AS (
    SELECT a AS entity_id, min(component) AS cluster_id
    FROM links JOIN ({components("cores", "core_links")}) ON id = b GROUP BY 1
)
SELECT entity_id, subreddit, coalesce(degree, 0) AS n_neighbours,
       CASE WHEN degree >= 4 THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END
           AS point_role,
       cluster_id
FROM entities LEFT JOIN degrees USING (entity_id) LEFT JOIN assigned USING (entity_id)
"""

ALIAS_GROUPS = f"""
WITH links AS MATERIALIZED ({_SIMILAR_PAIRS})
SELECT entity_id, subreddit, entity_name, entity_type, review_label, component AS canonical_id
FROM entities
JOIN ({components("(SELECT entity_id AS id FROM entities)", "links")}) ON id = entity_id
"""

CANONICAL_ENTITIES = f"""
WITH uses AS (
    SELECT entity_id, count(DISTINCT claim_id) AS n_claims
    FROM (SELECT claim_id, unnest([head_entity_id, tail_entity_id]) AS entity_id FROM claims)
    GROUP BY 1
)
SELECT entity_id, subreddit, canonical_id, count(*) OVER (PARTITION BY canonical_id) AS group_size,
       first(entity_id) OVER by_use AS name_entity_id,
       first(entity_name) OVER by_use AS canonical_name,
       first(entity_type) OVER by_use AS canonical_type
FROM ({ALIAS_GROUPS}) LEFT JOIN uses USING (entity_id)
WINDOW by_use AS (PARTITION BY canonical_id ORDER BY n_claims DESC NULLS LAST, entity_id)
"""

ALIAS_THRESHOLD_TUNING = f"""
WITH {_VECTORS_CTE}, pairs AS MATERIALIZED (
    SELECT l.review_label = r.review_label AS is_true,
           {cosine_similarity("l.embedding", "r.embedding")} AS similarity
    FROM points l JOIN points r USING (subreddit)
    WHERE l.entity_id < r.entity_id AND is_true IS NOT NULL
), counts AS (
    SELECT pct::INTEGER AS threshold_pct, {count_where("is_true")} AS n_true,
           {count_where("similarity >= pct / 100")} AS n_predicted,
           {count_where("is_true AND similarity >= pct / 100")} AS n_both
    FROM range(30, 95, 5) steps(pct) LEFT JOIN pairs ON true GROUP BY pct
)
SELECT *, {share("n_both", "n_predicted")} AS pair_precision,
       {share("n_both", "n_true")} AS pair_recall,
       {share("2 * n_both", "n_true + n_predicted")} AS f1,
       row_number() OVER (ORDER BY f1 DESC NULLS LAST, threshold_pct DESC) = 1 AS chosen
FROM counts
"""

CLUSTER_PURITY = f"""
WITH cells AS (
    SELECT subreddit, canonical_id, review_label, count(*) AS n
    FROM ({ALIAS_GROUPS}) WHERE review_label IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY canonical_id ORDER BY n DESC) AS place,
           count(*) OVER (PARTITION BY subreddit, review_label) AS label_groups
    FROM cells
)
SELECT subreddit, sum(n)::BIGINT AS n_reviewed, {count_where("place = 1")} AS n_groups,
       (sum(n) FILTER (place = 1))::BIGINT AS n_majority, n_majority / n_reviewed AS purity,
       {count_where("place = 2")} AS n_mixed_groups,
       count(DISTINCT review_label) FILTER (label_groups > 1) AS n_split_labels
FROM placed GROUP BY subreddit
"""

CATALOGUE_LINKS = """
SELECT entity_id, subreddit, entity_name, min(item.qid) AS qid,
       count(DISTINCT item.qid) AS n_candidates,
       CASE n_candidates WHEN 0 THEN 'native' WHEN 1 THEN 'linked' ELSE 'ambiguous' END
           AS link_status
FROM entities LEFT JOIN catalogue_labels item ON item_label = entity_name AND lang = 'en'
GROUP BY 1, 2, 3
"""

GROUPS_WITH_ITEMS = f"""
SELECT canonical_id, subreddit, name_entity_id, canonical_name, canonical_type,
       count(*) AS n_members, {sorted_distinct("entity_name")} AS aliases,
       (SELECT min(qid) FROM catalogue_labels WHERE lang = 'en' AND item_label = canonical_name)
           AS qid
FROM ({CANONICAL_ENTITIES}) JOIN entities USING (entity_id, subreddit) GROUP BY 1, 2, 3, 4, 5
"""

CATALOGUE_COVERAGE = f"""
SELECT *, n_linked / n_entities AS coverage,
       sum(n_linked) OVER community / sum(n_entities) OVER community AS community_coverage,
       community_coverage >= 0.3 AS passed
FROM (
    SELECT subreddit, canonical_type, count(*) AS n_entities, count(qid) AS n_linked,
           count(DISTINCT qid) AS n_items
    FROM ({GROUPS_WITH_ITEMS}) GROUP BY 1, 2
) WINDOW community AS (PARTITION BY subreddit)
"""

CATALOGUE_PRECISION_RECALL = f"""
WITH listed AS (
    SELECT listed_for AS subreddit, item_class AS entity_type, qid,
           lower(trim(item_label, ' ')) AS name
    FROM catalogue_labels
    WHERE listed_for IS NOT NULL AND item_class IS NOT NULL AND item_label IS NOT NULL
), extracted AS (
    SELECT subreddit, entity_type, lower(trim(entity_name, ' ')) AS name, true AS found
    FROM entities
)
SELECT subreddit, entity_type, count(DISTINCT name) FILTER (found) AS n_names,
       count(DISTINCT name) FILTER (found AND qid IS NOT NULL) AS n_correct,
       count(DISTINCT qid) AS n_items, count(DISTINCT qid) FILTER (found) AS n_found,
       {share("n_correct", "n_names")} AS name_precision, n_found / n_items AS item_recall,
       coalesce(name_precision >= 0.6, false) AS passed
FROM listed FULL JOIN extracted USING (subreddit, entity_type, name)
GROUP BY 1, 2 HAVING n_items > 0
"""
