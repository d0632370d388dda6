"""DuckDB reference SQL for the claim queries."""

from claimloom.queries.entities_sql import CANONICAL_ENTITIES
from claimloom.queries.shared_sql import (
    TRIPLE_KEY_SQL,
    count_where,
    sorted_distinct,
    tokenize,
)

STANCE_COUNTS = f"""count(*) AS n_claims, {count_where("stance = 'support'")} AS n_supports,
    {count_where("stance = 'contest'")} AS n_contests"""

_IS_CONTESTED = "n_contests >= 2 AND n_contests >= 0.3 * (n_supports + n_contests)"
_UNNEST_ENDPOINTS = (
    "unnest(list_distinct([head_entity_id, tail_entity_id])) AS entity_id"
)
_ENTITY_NAME_JOINS = """
LEFT JOIN (SELECT entity_id AS head_entity_id, entity_name AS head_name FROM entities)
    USING (head_entity_id)
LEFT JOIN (SELECT entity_id AS tail_entity_id, entity_name AS tail_name FROM entities)
    USING (tail_entity_id)
"""


def _evidence_tokens_sql(claims_table: str, key_col: str) -> str:
    return f"""
    SELECT {key_col}, words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT {key_col}, {tokenize("evidence_snippet")} AS words FROM {claims_table})
    """


def _sentiment_matches_sql(claims_table: str, key_col: str) -> str:
    return f"""
    SELECT {key_col}, term, weight,
           list_has_any(words[greatest(place - 3, 1):place - 1], negators) AS negated,
           CASE WHEN negated THEN -weight ELSE weight END AS value
    FROM ({_evidence_tokens_sql(claims_table, key_col)}) JOIN lexicon ON term = word AND kind = 'sentiment',
         (SELECT coalesce(list(term), []) AS negators FROM lexicon WHERE kind = 'negator')
    """


def sentiment_sql(claims_table: str, key_col: str) -> str:
    """Return SQL that computes lexicon-based sentiment for each row of ``claims_table``."""
    return f"""
    SELECT {key_col}, count(term) AS n_hits, {count_where("negated")} AS n_negated,
           coalesce(sum(value), 0)::BIGINT AS sentiment_score,
           ['negative', 'neutral', 'positive'][sign(sentiment_score) + 2] AS sentiment
    FROM (SELECT {key_col} FROM {claims_table}) LEFT JOIN ({_sentiment_matches_sql(claims_table, key_col)}) USING ({key_col}) GROUP BY 1
    """


def stance_sql(claims_table: str, key_col: str) -> str:
    """Return SQL that classifies the stance of each row of ``claims_table`` by cue phrases."""
    return f"""
    SELECT {key_col}, {count_where("kind = 'support'")} AS n_support_cues,
           {count_where("kind = 'contest'")} AS n_contest_cues,
           ['contest', 'neutral', 'support'][sign(n_support_cues - n_contest_cues) + 2] AS stance
    FROM (SELECT {key_col} FROM {claims_table}) LEFT JOIN (
        SELECT {key_col}, kind FROM ({_evidence_tokens_sql(claims_table, key_col)})
        JOIN (SELECT DISTINCT string_split(term, ' ') AS cue, kind FROM lexicon) ON cue[1] = word
        WHERE words[place:place + len(cue) - 1] = cue
    ) USING ({key_col}) GROUP BY 1
    """


def aggregates_sql(claims_table: str, group_cols: str = "subreddit") -> str:
    """Return SQL that aggregates claims by triple, with percentiles computed per ``group_cols``."""
    return f"""
    WITH triples AS (
        SELECT {group_cols}, head_entity_id, rel_type, tail_entity_id, {STANCE_COUNTS},
               count(DISTINCT asserter_hash) FILTER (stance = 'support') AS n_supporters,
               sum(score)::DOUBLE / count(score) AS avg_score, avg(sentiment) AS avg_sentiment,
               {sorted_distinct("source_post_id")} AS source_post_ids
        FROM {claims_table} GROUP BY ALL
    ), cutoffs AS (
        SELECT {group_cols}, list_sort(list(avg_score))[(count(*) + 1) // 2] AS median_score,
               list_sort(list(avg_score))[(9 * count(*) + 9) // 10] AS high_score
        FROM triples WHERE avg_score IS NOT NULL GROUP BY ALL
    )
    SELECT triples.*,
           CASE WHEN {_IS_CONTESTED} THEN 'CONTESTED'
                WHEN n_supporters >= 3 AND avg_score >= median_score THEN 'CONSENSUS'
                WHEN n_claims = 1 AND avg_score >= high_score THEN 'NICHE'
                ELSE 'UNCLASSIFIED' END AS status
    FROM triples LEFT JOIN cutoffs USING ({group_cols})
    """


CLAIM_SENTIMENT = sentiment_sql("claims", "claim_id")

CLAIM_STANCE = stance_sql("claims", "claim_id")

CLAIM_AGGREGATES = aggregates_sql("claims")

NEGATION_BIAS = f"""
SELECT term, negated, count(*) AS n_claims, avg(sentiment) AS avg_sentiment,
       {count_where("sentiment * value < 0")} AS n_opposite, n_opposite / n_claims AS opposite_rate
FROM (FROM ({_sentiment_matches_sql("claims", "claim_id")}) QUALIFY count(*) OVER (PARTITION BY claim_id) = 1)
JOIN claims USING (claim_id) WHERE sentiment IS NOT NULL GROUP BY 1, 2
"""

LABEL_DISTRIBUTION = """
WITH labelled AS (
    SELECT subreddit, coalesce(stance, 'unknown') AS side,
           CASE WHEN sentiment IS NULL THEN 'unknown' WHEN sentiment > 0.25 THEN 'positive'
                WHEN sentiment < -0.25 THEN 'negative' ELSE 'neutral' END AS mood
    FROM claims
), counts AS (
    SELECT subreddit, coalesce(mood, 'all') AS sentiment_class, coalesce(side, 'all') AS stance,
           count(*) AS n_claims
    FROM labelled GROUP BY subreddit, CUBE (mood, side)
)
SELECT counts.*, n_claims / total AS claim_share,
       (sentiment_class = 'all') <> (stance = 'all') AND n_claims = total AS holds_all
FROM counts JOIN (SELECT subreddit, count(*) AS total FROM claims GROUP BY 1) USING (subreddit)
"""

STREAM_CLAIM_AGGREGATES = f"""
SELECT {TRIPLE_KEY_SQL}, {STANCE_COUNTS}, count(DISTINCT asserter_hash) AS n_asserters,
       sum(score)::BIGINT AS sum_score, avg(sentiment) AS avg_sentiment,
       {sorted_distinct("source_post_id")} AS source_post_ids
FROM claims GROUP BY ALL
"""

GOLD_TIME_TRAVEL = f"""
WITH runs AS (
    SELECT run, lag(run) OVER (ORDER BY run) AS previous_run
    FROM (SELECT DISTINCT gold_version AS run FROM claims)
), snapshots AS (
    {aggregates_sql("(FROM claims JOIN runs ON gold_version <= run)", "run, subreddit")}
)
SELECT run AS gold_version, subreddit, status, count(*) AS n_triples,
       sum(n_claims)::BIGINT AS n_claims, {count_where("earlier IS NULL")} AS n_new,
       {count_where("earlier <> status")} AS n_changed
FROM snapshots JOIN runs USING (run)
LEFT JOIN (SELECT run AS previous_run, {TRIPLE_KEY_SQL}, status AS earlier FROM snapshots)
    USING (previous_run, {TRIPLE_KEY_SQL})
GROUP BY 1, 2, 3
"""

TOP_CONSENSUS_CLAIMS = f"""
SELECT subreddit, entity_id,
       (row_number() OVER (PARTITION BY subreddit, entity_id
           ORDER BY n_supporters DESC, avg_score DESC, {TRIPLE_KEY_SQL}))::INTEGER AS claim_rank,
       head_entity_id, head_name, rel_type, tail_entity_id, tail_name, n_supporters, avg_score
FROM (SELECT *, {_UNNEST_ENDPOINTS} FROM ({CLAIM_AGGREGATES}) WHERE status = 'CONSENSUS') {_ENTITY_NAME_JOINS}
QUALIFY claim_rank <= 10
"""

MOST_CONTESTED_ENTITIES = f"""
WITH triples AS (
    SELECT {TRIPLE_KEY_SQL}, {STANCE_COUNTS} FROM claims GROUP BY ALL
), tallies AS (
    SELECT subreddit, entity_id, count(*) AS n_triples, {count_where("contested")} AS n_contested,
           (sum(n_contests) FILTER (contested))::BIGINT AS n_contests
    FROM (SELECT *, {_IS_CONTESTED} AS contested, {_UNNEST_ENDPOINTS} FROM triples) GROUP BY 1, 2
)
SELECT subreddit, entity_type,
       (row_number() OVER (PARTITION BY subreddit, entity_type
           ORDER BY n_contested DESC, n_contests DESC, entity_id))::INTEGER AS entity_rank,
       entity_id, entity_name, n_triples, n_contested, n_contests
FROM tallies JOIN entities USING (subreddit, entity_id) WHERE n_contested > 0
QUALIFY entity_rank <= 10
"""

MOST_UPVOTED_CLAIMS = f"""
WITH posts AS (
    SELECT {TRIPLE_KEY_SQL}, source_post_id, coalesce(max(score), 0) AS votes
    FROM claims WHERE stance = 'support' GROUP BY ALL
), triples AS (
    SELECT {TRIPLE_KEY_SQL}, sum(votes)::BIGINT AS total_score, count(*) AS n_posts,
           first(source_post_id ORDER BY votes DESC, source_post_id) AS top_post_id
    FROM posts GROUP BY ALL
)
SELECT subreddit, rel_type,
       (row_number() OVER (PARTITION BY subreddit, rel_type
           ORDER BY total_score DESC, head_entity_id, tail_entity_id))::INTEGER AS claim_rank,
       head_entity_id, head_name, tail_entity_id, tail_name, total_score, n_posts, top_post_id
FROM triples {_ENTITY_NAME_JOINS} QUALIFY claim_rank <= 10
"""

CLAIMS_ABOUT_NAME = f"""
WITH canonical AS MATERIALIZED ({CANONICAL_ENTITIES}), ids AS (
    SELECT subreddit, entity_id, canonical_id FROM canonical
), merged AS MATERIALIZED (
    SELECT claims.* REPLACE (head AS head_entity_id, tail AS tail_entity_id)
    FROM claims
    JOIN ids heads(subreddit, head_entity_id, head) USING (subreddit, head_entity_id)
    JOIN ids tails(subreddit, tail_entity_id, tail) USING (subreddit, tail_entity_id)
), votes AS (
    SELECT {TRIPLE_KEY_SQL}, sum(votes)::BIGINT AS total_score
    FROM (SELECT {TRIPLE_KEY_SQL}, coalesce(max(score), 0) AS votes FROM merged WHERE stance = 'support'
          GROUP BY {TRIPLE_KEY_SQL}, source_post_id)
    GROUP BY ALL
), about AS (
    SELECT DISTINCT {TRIPLE_KEY_SQL}, name_key, status, n_supporters, n_contests, total_score
    FROM (SELECT *, {_UNNEST_ENDPOINTS} FROM ({aggregates_sql("merged")}) LEFT JOIN votes USING ({TRIPLE_KEY_SQL}))
    JOIN (SELECT canonical_id AS entity_id, lower(trim(entity_name, ' ')) AS name_key
          FROM ids JOIN entities USING (entity_id)) USING (entity_id)
), entries AS (
    SELECT *, 'consensus' AS ranking, n_supporters AS merit FROM about WHERE status = 'CONSENSUS'
    UNION ALL SELECT *, 'contested', n_contests FROM about WHERE status = 'CONTESTED'
    UNION ALL SELECT *, 'upvoted', total_score FROM about WHERE total_score IS NOT NULL
)
SELECT entries.subreddit, name_key, ranking,
       (row_number() OVER (PARTITION BY entries.subreddit, name_key, ranking
                           ORDER BY merit DESC, head_entity_id, rel_type, tail_entity_id))
           ::INTEGER AS claim_rank,
       head_entity_id AS head_canonical_id, heads.canonical_name AS head_name, rel_type,
       tail_entity_id AS tail_canonical_id, tails.canonical_name AS tail_name,
       status, n_supporters, n_contests, coalesce(total_score, 0) AS total_score
FROM entries
JOIN canonical heads ON heads.entity_id = head_entity_id
JOIN canonical tails ON tails.entity_id = tail_entity_id
QUALIFY claim_rank <= 10
"""
