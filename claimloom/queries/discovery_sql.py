"""DuckDB reference SQL for the discovery queries."""

from claimloom.queries.cleaning_sql import BRONZE_TO_SILVER
from claimloom.queries.shared_sql import (
    STOPWORDS,
    count_where,
    parse_json_object,
    matching_condition_names,
    tokenize,
)

DISCOVERY_SAMPLE = f"""
WITH silver AS MATERIALIZED ({BRONZE_TO_SILVER}), cutoffs AS (
    SELECT subreddit, list_sort(list(score))[(99 * count(*) + 99) // 100] AS cutoff
    FROM silver WHERE score IS NOT NULL GROUP BY 1
), best AS (
    SELECT subreddit, id, 'top_score' AS stratum,
           row_number() OVER (PARTITION BY subreddit ORDER BY sha256('discovery|' || id)) AS draw
    FROM silver JOIN cutoffs USING (subreddit) WHERE score >= cutoff QUALIFY draw <= 300
), turns AS (
    SELECT subreddit, id, length(body) AS n_chars,
           row_number() OVER (PARTITION BY subreddit, flair ORDER BY length(body) DESC, id) AS turn
    FROM silver ANTI JOIN best USING (subreddit, id)
), longest AS (
    SELECT subreddit, id, 'long' AS stratum,
           row_number() OVER (PARTITION BY subreddit ORDER BY turn, n_chars DESC, id) AS draw
    FROM turns QUALIFY draw <= 150
), newest AS (
    SELECT subreddit, id, 'recent' AS stratum,
           row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id) AS draw
    FROM silver ANTI JOIN best USING (subreddit, id) ANTI JOIN longest USING (subreddit, id)
    QUALIFY draw <= 50
)
SELECT subreddit, id, stratum, draw::INTEGER AS draw, score, flair
FROM (FROM best UNION ALL FROM longest UNION ALL FROM newest) JOIN silver USING (subreddit, id)
"""

EMERGING_TERMS = f"""
WITH posts AS MATERIALIZED (
    SELECT subreddit, body,
           max(created_utc) OVER (PARTITION BY subreddit) - created_utc < 604800 AS recent
    FROM ({BRONZE_TO_SILVER})
), totals AS (
    SELECT subreddit, {count_where("recent")} AS all_recent,
           {count_where("NOT recent")} AS all_earlier
    FROM posts GROUP BY 1
), terms AS (
    SELECT subreddit, term, {count_where("recent")} AS n_recent,
           {count_where("NOT recent")} AS n_earlier
    FROM (SELECT subreddit, recent, unnest(list_distinct({tokenize("body")})) AS term FROM posts)
    WHERE term NOT IN {STOPWORDS} GROUP BY 1, 2
), lifted AS (
    SELECT *, ((n_recent + 1) * (all_earlier + 1)) / ((n_earlier + 1) * (all_recent + 1)) AS lift
    FROM terms JOIN totals USING (subreddit)
)
SELECT subreddit, term,
       (row_number() OVER (PARTITION BY subreddit ORDER BY lift DESC, n_recent DESC, term))::INTEGER
           AS term_rank,
       n_recent, n_earlier, lift
FROM lifted WHERE n_recent >= 3 AND lift > 1 QUALIFY term_rank <= 20
"""

SENTENCES = f"""
SELECT subreddit, id AS post_id, author_hash, words, trim(piece, ' ') AS sentence,
       (row_number() OVER (PARTITION BY subreddit, id ORDER BY piece_no))::INTEGER AS sentence_no
FROM (
    SELECT *, {tokenize("piece")} AS words FROM (
        SELECT subreddit, id, author_hash, unnest(pieces) AS piece,
               generate_subscripts(pieces, 1) AS piece_no
        FROM (SELECT *, regexp_extract_all(body, '[^.!?]+[.!?]?') AS pieces
              FROM ({BRONZE_TO_SILVER}))
    )
) WHERE len(words) > 0
"""

RECURRING_PHRASES = f"""
WITH phrases AS (
    SELECT subreddit, post_id, author_hash, n_tokens,
           unnest([words[i:i + n_tokens - 1] FOR i IN range(1, len(words) - n_tokens + 2)]) AS run
    FROM ({SENTENCES}), (VALUES (1), (2), (3)) lengths(n_tokens)
)
SELECT subreddit, array_to_string(run, ' ') AS phrase, n_tokens, count(DISTINCT post_id) AS n_posts,
       count(*) AS n_occurrences, count(DISTINCT author_hash) AS n_authors
FROM phrases WHERE run[1] NOT IN {STOPWORDS} AND run[-1] NOT IN {STOPWORDS}
GROUP BY 1, 2, 3 HAVING n_posts >= 3
"""

SCHEMA_DOCUMENTS = f"""
SELECT subreddit, schema_version, doc,
       coalesce(from_json(doc -> 'entity_types', '[{{"name": "VARCHAR", "definition": "VARCHAR",
           "examples": ["VARCHAR"], "alias_patterns": ["VARCHAR"]}}]'), []) AS entity_types,
       coalesce(from_json(doc -> 'relation_types', '[{{"name": "VARCHAR", "head": "VARCHAR",
           "tail": "VARCHAR", "examples": ["VARCHAR"]}}]'), []) AS relation_types
FROM (SELECT *, {parse_json_object("schema_json")} AS doc FROM domain_schemas)
"""

SCHEMA_TABLES = f"""
WITH documents AS (
    SELECT *, schema_version = max(schema_version) OVER (PARTITION BY subreddit) AS is_latest
    FROM ({SCHEMA_DOCUMENTS}) WHERE doc IS NOT NULL
)
SELECT subreddit, schema_version, 'entity' AS section, entry_no::INTEGER AS entry_no,
       e.name AS type_name, e.definition, NULL AS head_type, NULL AS tail_type,
       coalesce(e.examples, []) AS examples, coalesce(e.alias_patterns, []) AS alias_patterns,
       is_latest
FROM (SELECT *, unnest(entity_types) AS e, generate_subscripts(entity_types, 1) AS entry_no
      FROM documents)
UNION ALL
SELECT subreddit, schema_version, 'relation', entry_no::INTEGER, r.name, NULL, r.head, r.tail,
       coalesce(r.examples, []), [], is_latest
FROM (SELECT *, unnest(relation_types) AS r, generate_subscripts(relation_types, 1) AS entry_no
      FROM documents)
"""


def _any_invalid(types_col: str, valid_condition: str) -> str:
    return (
        f"len([t FOR t IN {types_col} IF NOT coalesce({valid_condition}, false)]) > 0"
    )


_VIOLATIONS = matching_condition_names(
    missing_field=" OR ".join(
        f"(doc ->> '{field}') IS NULL"
        for field in (
            "subreddit",
            "discovered_at",
            "language",
            "entity_types",
            "relation_types",
        )
    ),
    bad_entity_name=_any_invalid(
        "entity_types", "regexp_full_match(t.name, '[A-Z][A-Za-z0-9]*')"
    ),
    bad_relation_name=_any_invalid(
        "relation_types", "regexp_full_match(t.name, '[A-Z][A-Z0-9_]*')"
    ),
    repeated_entity="list_unique(declared) < len(declared)",
    undeclared_end=_any_invalid(
        "relation_types",
        "list_contains(declared, t.head) AND list_contains(declared, t.tail)",
    ),
    few_examples=_any_invalid("entity_types", "len(t.examples) >= 3")
    + " OR "
    + _any_invalid("relation_types", "len(t.examples) >= 2"),
)

SCHEMA_VALIDATE = f"""
WITH checked AS (
    SELECT subreddit, schema_version,
           CASE WHEN doc IS NULL THEN ['not_json'] ELSE {_VIOLATIONS} END AS violations
    FROM (SELECT *, [t.name FOR t IN entity_types IF t.name IS NOT NULL] AS declared
          FROM ({SCHEMA_DOCUMENTS}))
)
SELECT *, len(violations) = 0 AS is_valid,
       schema_version IS NOT DISTINCT FROM
           max(schema_version) FILTER (len(violations) = 0) OVER (PARTITION BY subreddit)
               AS is_active
FROM checked
"""

SCHEMA_DIFF = f"""
WITH steps AS (
    SELECT subreddit, schema_version AS new_version,
           lag(schema_version) OVER (PARTITION BY subreddit ORDER BY schema_version) AS old_version
    FROM ({SCHEMA_DOCUMENTS}) WHERE doc IS NOT NULL QUALIFY old_version IS NOT NULL
), contents AS (
    SELECT subreddit, schema_version, section, type_name,
           list_sort(list(DISTINCT to_json([definition, head_type, tail_type])::VARCHAR)) AS content
    FROM ({SCHEMA_TABLES}) WHERE type_name IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT subreddit, new_version, section, type_name, old_version,
           max(content) FILTER (schema_version = old_version) AS earlier,
           max(content) FILTER (schema_version = new_version) AS later
    FROM steps JOIN contents USING (subreddit)
    WHERE schema_version IN (old_version, new_version) GROUP BY ALL
)
SELECT subreddit, new_version, section, type_name, old_version,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind
FROM sides WHERE earlier IS DISTINCT FROM later
"""
