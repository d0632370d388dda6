"""DuckDB reference SQL for the quality queries."""

from claimloom.queries.claims_sql import CLAIM_AGGREGATES
from claimloom.queries.cleaning_sql import BRONZE_TO_SILVER, CLASSIFIED_POSTS
from claimloom.queries.entities_sql import (
    ALIAS_GROUPS,
    CATALOGUE_COVERAGE,
    CATALOGUE_PRECISION_RECALL,
    CLUSTER_PURITY,
)
from claimloom.queries.extraction_sql import TRIPLES_SCHEMA_FILTER
from claimloom.queries.pictures_sql import ENTITY_IMAGE_TOPK, IMAGE_DEDUP_REDUCTION
from claimloom.queries.shared_sql import count_where, share

EXTRACTOR_AGREEMENT = f"""
WITH found AS (
    SELECT subreddit, post_id, extractor,
           CASE WHEN trim(head_name, ' ') <> '' AND trim(rel_type, ' ') <> ''
                     AND trim(tail_name, ' ') <> ''
                THEN to_json([lower(trim(head_name, ' ')), rel_type, lower(trim(tail_name, ' '))])
           END::VARCHAR AS triple
    FROM raw_triples
), taught AS (
    SELECT subreddit, post_id, list_distinct(list(triple)) AS expected
    FROM found WHERE extractor = 'teacher' GROUP BY ALL
), answered AS (
    SELECT subreddit, post_id, student, list_distinct(list(triple)) AS given
    FROM (SELECT *, unnest([extractor, 'all']) AS student FROM found WHERE extractor <> 'teacher')
    GROUP BY ALL
)
SELECT subreddit, student, count(*) AS n_posts, sum(len(expected))::BIGINT AS n_teacher,
       sum(len(given))::BIGINT AS n_student,
       sum(len(list_intersect(expected, given)))::BIGINT AS n_both,
       {share("n_both", "n_student")} AS student_precision,
       {share("n_both", "n_teacher")} AS student_recall,
       {share("2 * n_both", "n_teacher + n_student")} AS f1, coalesce(f1 >= 0.7, false) AS passed
FROM taught JOIN answered USING (subreddit, post_id) GROUP BY 1, 2
"""

SCHEMA_ADHERENCE = f"""
SELECT subreddit, schema_version, extractor, count(*) AS n_triples,
       {count_where("verdict = 'accepted'")} AS n_accepted,
       {count_where("verdict = 'no_schema'")} AS n_no_schema,
       {count_where("verdict = 'unknown_type'")} AS n_unknown_type,
       {count_where("verdict = 'unknown_relation'")} AS n_unknown_relation,
       {count_where("verdict = 'wrong_ends'")} AS n_wrong_ends,
       n_accepted / n_triples AS adherence, adherence >= 0.95 AS passed
FROM (SELECT DISTINCT * FROM ({TRIPLES_SCHEMA_FILTER}) WHERE verdict <> 'incomplete')
GROUP BY 1, 2, 3
"""

REVIEW_SAMPLE = f"""
SELECT item_kind,
       (row_number() OVER (PARTITION BY item_kind
           ORDER BY sha256('review|' || item_kind || '|' || item_id)))::INTEGER AS draw,
       item_id, subreddit
FROM (
    SELECT 'claim', claim_id::VARCHAR, subreddit, 200 FROM claims
    UNION ALL SELECT 'link', entity_id || ':' || fetch_id, subreddit, 100 FROM ({ENTITY_IMAGE_TOPK})
    UNION ALL SELECT 'cluster', canonical_id::VARCHAR, subreddit, 100 FROM ({ALIAS_GROUPS})
              GROUP BY canonical_id, subreddit HAVING count(*) > 1
) items(item_kind, item_id, subreddit, wanted) QUALIFY draw <= wanted
"""

REVIEW_PRECISION = f"""
SELECT subreddit, count(*) AS n_claims, {count_where("len(given) > 0")} AS n_reviewed,
       sum(len(given))::BIGINT AS n_verdicts, sum(len([v FOR v IN given IF v]))::BIGINT AS n_true,
       {share("n_true", "n_verdicts")} AS human_precision,
       {count_where("len(given) > 1")} AS n_multi,
       {count_where("len(given) > 1 AND list_unique(given) = 1")} AS n_agreed,
       {share("n_agreed", "n_multi")} AS agreement
FROM (SELECT subreddit, [v FOR v IN coalesce(verdicts, []) IF v IS NOT NULL] AS given FROM claims)
GROUP BY subreddit
"""


def _per_community(table: str, agg_expr: str = "count(*)") -> str:
    return f"(SELECT {agg_expr} FROM {table} WHERE subreddit = community.subreddit)"


_DROPPED_SHARE = share(count_where("outcome <> 'kept'"), "count(*)")

STAGE_CHECKS = f"""
WITH judged AS MATERIALIZED ({CLASSIFIED_POSTS}), silver AS (
    FROM judged WHERE outcome = 'kept'
), community AS (
    SELECT subreddit FROM bronze_posts UNION SELECT subreddit FROM entities
    UNION SELECT subreddit FROM claims
), measured AS (
    SELECT subreddit, [
        {_per_community("bronze_posts")}, {_per_community("judged", _DROPPED_SHARE)},
        {_per_community("silver", share("count(DISTINCT id)", "count(*)"))},
        {_per_community("entities")}, {_per_community("claims")}]::DOUBLE[] AS measures
    FROM community WHERE subreddit IS NOT NULL
)
SELECT *, coalesce(observed >= floor_value, false) AS passed FROM (
    SELECT subreddit,
           unnest(['bronze_rows', 'silver_discard', 'silver_unique_ids', 'gold_entities',
                   'gold_claims']) AS check_name,
           unnest(measures) AS observed,
           unnest([100000, 0.1, 0.95, 1000, 5000]::DOUBLE[]) AS floor_value
    FROM measured
)
"""

COMMUNITY_COMPARISON = f"""
WITH posts AS MATERIALIZED (
    SELECT subreddit, author_hash,
           count(DISTINCT subreddit) OVER (PARTITION BY author_hash) AS homes
    FROM ({BRONZE_TO_SILVER})
), typed AS (
    SELECT subreddit, entity_type,
           count(DISTINCT subreddit) OVER (PARTITION BY entity_type) AS homes
    FROM entities
), statuses AS MATERIALIZED ({CLAIM_AGGREGATES}), community AS (
    SELECT subreddit FROM posts UNION SELECT subreddit FROM entities UNION SELECT subreddit
    FROM claims
)
SELECT * EXCLUDE (n_claims, by_status), {share("n_own_types", "n_types")} AS own_type_share,
       n_claims,
       coalesce(by_status['CONSENSUS'], 0)::BIGINT AS n_consensus,
       coalesce(by_status['CONTESTED'], 0)::BIGINT AS n_contested,
       coalesce(by_status['NICHE'], 0)::BIGINT AS n_niche,
       coalesce(by_status['UNCLASSIFIED'], 0)::BIGINT AS n_unclassified
FROM (
    SELECT subreddit, {_per_community("posts")} AS n_posts,
           {_per_community("posts", "count(DISTINCT author_hash)")} AS n_authors,
           {_per_community("posts", "count(DISTINCT author_hash) FILTER (homes > 1)")}
               AS n_shared_authors,
           {_per_community("entities")} AS n_entities,
           {_per_community("typed", "count(DISTINCT entity_type)")} AS n_types,
           {_per_community("typed", "count(DISTINCT entity_type) FILTER (homes = 1)")}
               AS n_own_types,
           {_per_community("claims")} AS n_claims,
           {_per_community("statuses", "histogram(status)")} AS by_status
    FROM community
)
"""


def _metric(
    name: str, numerator: str, denominator: str, source_sql: str, target: str = "NULL"
) -> str:
    return f"""
    SELECT '{name}' AS metric, coalesce(sum({numerator}), 0)::BIGINT AS numerator,
           coalesce(sum({denominator}), 0)::BIGINT AS denominator,
           {share("numerator", "denominator")} AS metric_value, {target}::DOUBLE AS target,
           metric_value >= {target}::DOUBLE AS passed
    FROM ({source_sql})
    """


_POOLED_AGREEMENT = f"FROM ({EXTRACTOR_AGREEMENT}) WHERE student = 'all'"

GRAPH_QUALITY_REPORT = "UNION ALL".join(
    [
        _metric(
            "agreement_f1",
            "2 * n_both",
            "n_teacher + n_student",
            _POOLED_AGREEMENT,
            "0.7",
        ),
        _metric(
            "schema_adherence", "n_accepted", "n_triples", SCHEMA_ADHERENCE, "0.95"
        ),
        _metric(
            "catalogue_coverage", "n_linked", "n_entities", CATALOGUE_COVERAGE, "0.3"
        ),
        _metric(
            "entity_precision",
            "n_correct",
            "n_names",
            CATALOGUE_PRECISION_RECALL,
            "0.6",
        ),
        _metric(
            "image_reduction",
            "n_images - n_groups",
            "n_images",
            IMAGE_DEDUP_REDUCTION,
            "0.3",
        ),
        _metric("cluster_purity", "n_majority", "n_reviewed", CLUSTER_PURITY),
        _metric("human_precision", "n_true", "n_verdicts", REVIEW_PRECISION),
    ]
)
