"""DuckDB reference SQL for the extraction queries."""

from claimloom.queries.claims_sql import sentiment_sql, stance_sql
from claimloom.queries.cleaning_sql import BRONZE_TO_SILVER, pseudonymise_mentions
from claimloom.queries.discovery_sql import (
    SCHEMA_DOCUMENTS,
    SCHEMA_TABLES,
    SCHEMA_VALIDATE,
    SENTENCES,
)
from claimloom.queries.entities_sql import ALIAS_GROUPS, GROUPS_WITH_ITEMS
from claimloom.queries.shared_sql import sorted_distinct, tokenize

_TRIPLE_COLUMNS = ["head_name", "head_type", "rel_type", "tail_name", "tail_type"]
_IS_COMPLETE = " AND ".join(
    f"coalesce(trim({column}, ' '), '') <> ''" for column in _TRIPLE_COLUMNS
)
_SENTENCE_KEY = "subreddit, post_id, sentence_no"
_ENTITY_LOOKUP = """
SELECT subreddit, entity_type, lower(trim(entity_name, ' ')) AS name_key,
       min(entity_id) AS entity_id
FROM entities GROUP BY ALL
"""

TEACHER_SAMPLE = f"""
SELECT subreddit, id,
       (row_number() OVER (ORDER BY sha256('teacher|' || subreddit || '|' || id), subreddit, id))
           ::INTEGER AS draw,
       lang, length(body)::INTEGER AS n_chars
FROM ({BRONZE_TO_SILVER}) QUALIFY draw <= 5000
"""

_MENTIONS = f"""
sentences AS MATERIALIZED ({SENTENCES}), names AS (
    SELECT subreddit, {tokenize("entity_name")} AS name, entity_id, entity_type FROM entities
    QUALIFY row_number() OVER (PARTITION BY subreddit, name ORDER BY entity_id) = 1
), matches AS MATERIALIZED (
    SELECT {_SENTENCE_KEY}, token_start::INTEGER AS token_start, len(name)::INTEGER AS n_tokens,
           entity_id, entity_type
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS token_start
          FROM sentences)
    JOIN (SELECT *, name[1] AS word FROM names) USING (subreddit, word)
    WHERE words[token_start:token_start + len(name) - 1] = name
), mentions AS MATERIALIZED (
    SELECT m.* FROM matches m ANTI JOIN matches rival
      ON rival.subreddit = m.subreddit AND rival.post_id = m.post_id
     AND rival.sentence_no = m.sentence_no
     AND rival.token_start < m.token_start + m.n_tokens
     AND m.token_start < rival.token_start + rival.n_tokens
     AND (rival.n_tokens, -rival.token_start) > (m.n_tokens, -m.token_start)
)
"""

ENTITY_MENTIONS = f"WITH {_MENTIONS} FROM mentions"

SCHEMA_GROUNDING = f"""
WITH active_types AS MATERIALIZED (
    FROM ({SCHEMA_TABLES}) JOIN ({SCHEMA_VALIDATE}) USING (subreddit, schema_version)
    WHERE is_active AND section = 'entity'
      AND subreddit IN (SELECT subreddit FROM ({BRONZE_TO_SILVER}))
), dictionary AS MATERIALIZED (
    SELECT subreddit, schema_version, type_name AS entity_type,
           array_to_string({tokenize("entry")}, ' ') AS entity_name, hash(entity_name) AS entity_id,
           max(origin) AS origin
    FROM (SELECT *, unnest(examples) AS entry, 'example' AS origin FROM active_types
          UNION ALL SELECT *, unnest(alias_patterns), 'alias' FROM active_types)
    WHERE len({tokenize("entry")}) > 0 GROUP BY ALL
), {_MENTIONS.replace("FROM entities", "FROM dictionary")}, counted AS (
    SELECT subreddit, schema_version, dictionary.entity_type, entity_name AS term, origin,
           count(post_id) AS n_mentions, count(DISTINCT post_id) AS n_posts
    FROM dictionary LEFT JOIN mentions USING (subreddit, entity_id) GROUP BY ALL
)
SELECT *, (sum(n_mentions) OVER (PARTITION BY subreddit, entity_type))::BIGINT AS type_mentions,
       type_mentions >= 3 AS grounded
FROM counted
"""

_PAIRS = f"""
WITH {_MENTIONS}
SELECT {_SENTENCE_KEY}, head.token_start AS head_start, tail.token_start AS tail_start,
       head.entity_id AS head_entity_id, tail.entity_id AS tail_entity_id,
       tail_start - head_start - head.n_tokens AS gap,
       coalesce(array_to_string(words[head_start + head.n_tokens:tail_start - 1], ' '), '')
           AS connector,
       head.entity_type AS head_type, tail.entity_type AS tail_type,
       words, sentence, head.n_tokens AS head_length, tail.n_tokens AS tail_length
FROM mentions head JOIN mentions tail USING ({_SENTENCE_KEY}) JOIN sentences USING ({_SENTENCE_KEY})
WHERE head.token_start < tail.token_start AND head.entity_id <> tail.entity_id
"""

COOCCURRENCE_PAIRS = f"""
SELECT * EXCLUDE (head_type, tail_type, words, sentence, head_length, tail_length) FROM ({_PAIRS})
"""

RELATION_PATTERNS = f"""
SELECT subreddit, head_type, connector, tail_type, count(DISTINCT post_id) AS n_posts,
       count(*) AS n_occurrences,
       count(DISTINCT (head_entity_id, tail_entity_id)) AS n_entity_pairs,
       {sorted_distinct("post_id")}[1:3] AS example_post_ids
FROM ({_PAIRS}) WHERE gap BETWEEN 1 AND 5 GROUP BY 1, 2, 3, 4 HAVING n_posts >= 3
"""

HEURISTIC_TRIPLES = f"""
WITH relations AS (
    SELECT DISTINCT subreddit, schema_version, type_name AS rel_type, head_type, tail_type,
           lower(replace(type_name, '_', ' ')) AS wording
    FROM ({SCHEMA_TABLES}) JOIN ({SCHEMA_VALIDATE}) USING (subreddit, schema_version)
    WHERE is_active AND section = 'relation'
)
SELECT post_id, subreddit, 'heuristic' AS extractor, schema_version,
       array_to_string(words[head_start:head_start + head_length - 1], ' ') AS head_name, head_type,
       rel_type,
       array_to_string(words[tail_start:tail_start + tail_length - 1], ' ') AS tail_name, tail_type,
       1.0::DOUBLE AS entity_conf, len(string_split(wording, ' ')) / gap AS relation_conf,
       sentence
FROM ({_PAIRS}) JOIN relations USING (subreddit, head_type, tail_type)
WHERE gap <= 5 AND contains(' ' || connector || ' ', ' ' || wording || ' ')
"""

ENTITY_POST_LISTS = f"""
WITH sightings AS (
    SELECT DISTINCT subreddit, post_id, entity_type, trim(name, ' ') AS spelling,
           lower(spelling) AS name_key
    FROM (SELECT subreddit, post_id, unnest([head_type, tail_type]) AS entity_type,
                 unnest([head_name, tail_name]) AS name FROM raw_triples)
    WHERE trim(entity_type, ' ') <> '' AND spelling <> ''
), named AS (
    SELECT subreddit, entity_type, name_key,
           first(spelling ORDER BY uses DESC, spelling) AS display_name,
           {sorted_distinct("post_id")} AS post_ids
    FROM (SELECT *, count(*) OVER (PARTITION BY subreddit, entity_type, spelling) AS uses
          FROM sightings)
    GROUP BY ALL
)
SELECT subreddit, entity_type, name_key, display_name, entity_id, len(post_ids) AS n_posts, post_ids
FROM named LEFT JOIN ({_ENTITY_LOOKUP}) USING (subreddit, entity_type, name_key)
"""

_VALIDATED_TRIPLES = f"""
SELECT raw_triples.*,
       CASE WHEN NOT ({_IS_COMPLETE}) THEN 'incomplete'
            WHEN doc IS NULL THEN 'no_schema'
            WHEN NOT list_has_all([t.name FOR t IN entity_types], [head_type, tail_type])
                THEN 'unknown_type'
            WHEN len([r FOR r IN relation_types IF r.name = rel_type]) = 0 THEN 'unknown_relation'
            WHEN len([r FOR r IN relation_types
                      IF r.name = rel_type AND r.head = head_type AND r.tail = tail_type]) = 0
                THEN 'wrong_ends'
            ELSE 'accepted' END AS verdict
FROM raw_triples LEFT JOIN ({SCHEMA_DOCUMENTS}) USING (subreddit, schema_version)
WHERE coalesce({", ".join(_TRIPLE_COLUMNS)}) IS NOT NULL
"""

TRIPLES_SCHEMA_FILTER = f"""
SELECT subreddit, post_id, extractor, schema_version, {", ".join(_TRIPLE_COLUMNS)}, verdict
FROM ({_VALIDATED_TRIPLES})
"""


def _merge_triples_sql(triples_table: str) -> str:
    return f"""
    SELECT subreddit, post_id, head_key, rel_type, tail_key, extractor, head_type, tail_type,
           sentence, schema_version,
           CASE WHEN extractor = 'teacher' AND belief IS NOT NULL THEN least(belief * 1.2, 1)
                ELSE belief END AS confidence,
           list_sort(list_distinct(list(extractor) OVER triple)) AS extractors
    FROM (
        SELECT *, lower(trim(head_name, ' ')) AS head_key, lower(trim(tail_name, ' ')) AS tail_key,
               round(entity_conf * relation_conf
                   * CASE extractor WHEN 'teacher' THEN 1 WHEN 'model' THEN 0.8 ELSE 0.5 END, 6)
                   AS belief
        FROM {triples_table} WHERE {_IS_COMPLETE}
    )
    WINDOW triple AS (PARTITION BY subreddit, post_id, head_key, rel_type, tail_key)
    QUALIFY row_number() OVER (triple ORDER BY extractor <> 'teacher', belief DESC NULLS LAST,
        extractor, head_type, tail_type, sentence NULLS LAST, schema_version) = 1
    """


def _reify_claims_sql(triples_table: str) -> str:
    return f"""
    SELECT sha256(concat_ws('|', subreddit, post_id, head_key, rel_type, tail_key)) AS claim_key,
           subreddit, post_id AS source_post_id, head_entity_id, rel_type, tail_entity_id,
           author_hash AS asserter_hash, score, {pseudonymise_mentions("sentence")} AS evidence_snippet,
           confidence,
           schema_version AS domain_schema_version
    FROM ({_merge_triples_sql(triples_table)})
    JOIN (SELECT *, id AS post_id FROM ({BRONZE_TO_SILVER})) USING (subreddit, post_id)
    LEFT JOIN ({_ENTITY_LOOKUP}) heads(subreddit, head_type, head_key, head_entity_id)
        USING (subreddit, head_type, head_key)
    LEFT JOIN ({_ENTITY_LOOKUP}) tails(subreddit, tail_type, tail_key, tail_entity_id)
        USING (subreddit, tail_type, tail_key)
    """


TRIPLES_MERGE = _merge_triples_sql("raw_triples")

CLAIMS_REIFY = _reify_claims_sql("raw_triples")

SILVER_TO_GOLD = f"""
WITH accepted AS (
    FROM ({_VALIDATED_TRIPLES}) WHERE verdict = 'accepted'
), resolved AS MATERIALIZED (
    FROM ({_reify_claims_sql("accepted")}) WHERE head_entity_id IS NOT NULL AND tail_entity_id IS NOT NULL
), canonical AS MATERIALIZED (
    SELECT entity_id, canonical_id FROM ({ALIAS_GROUPS})
)
SELECT claim_key, subreddit, source_post_id, head_entity_id, rel_type, tail_entity_id,
       head_canonical_id, tail_canonical_id, asserter_hash, score, sentiment, stance,
       evidence_snippet, confidence, domain_schema_version, '0.1.0' AS pipeline_version
FROM resolved
JOIN canonical heads(head_entity_id, head_canonical_id) USING (head_entity_id)
JOIN canonical tails(tail_entity_id, tail_canonical_id) USING (tail_entity_id)
JOIN ({sentiment_sql("resolved", "claim_key")}) USING (claim_key)
JOIN ({stance_sql("resolved", "claim_key")}) USING (claim_key)
"""

GOLD_ENTITIES = f"""
WITH posts AS (
    SELECT entity_id, {sorted_distinct("source_post_id")} AS post_ids
    FROM (SELECT source_post_id, unnest([head_entity_id, tail_entity_id]) AS entity_id
          FROM ({SILVER_TO_GOLD}))
    GROUP BY 1
)
SELECT entity_id, subreddit, entity_type, entity_name, canonical_id, qid,
       coalesce(post_ids, []) AS post_ids
FROM ({ALIAS_GROUPS}) JOIN ({GROUPS_WITH_ITEMS}) USING (subreddit, canonical_id)
LEFT JOIN posts USING (entity_id)
"""
