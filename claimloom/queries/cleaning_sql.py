"""DuckDB reference SQL for the cleaning queries."""

from claimloom.queries.ingest_sql import POSTS_DEDUP_LATEST, STREAM_TO_BRONZE
from claimloom.queries.shared_sql import WHITESPACE_CHARS, count_where, tokenize

_TEXT = "concat_ws(chr(10), title, selftext, body)"
_TIME_IS_VALID = """coalesce(created_utc BETWEEN 1 AND 4102444800
    AND (ingest_ts IS NULL OR created_utc::HUGEINT * 1000000 <= epoch_us(ingest_ts)), false)"""
_LANGUAGE_PROFILES = """(
    SELECT coalesce(list({lang: lang, terms: terms}), []) AS profiles
    FROM (SELECT lang, list(term) AS terms FROM lexicon WHERE kind = 'stopword' GROUP BY lang)
)"""


def _salted_hash(username_expr: str) -> str:
    return f"sha256('dev-salt-change-me' || lower({username_expr}))"


def pseudonymise_mentions(text_expr: str) -> str:
    """Return SQL that hashes each mention, using a control character as the split delimiter."""
    delimited_expr = rf"regexp_replace({text_expr}, '\bu/([\w-]+)', 'u/' || chr(1) || '\1' || chr(1), 'g')"
    segment_expr = (
        f"CASE WHEN place % 2 = 0 THEN {_salted_hash('piece')} ELSE piece END"
    )
    return f"array_to_string([{segment_expr} FOR piece, place IN string_split({delimited_expr}, chr(1))], '')"


def _normalise_text(text_expr: str) -> str:
    substitutions = [
        (rf"\[([^\[\]]*)\]\([^(){WHITESPACE_CHARS}]*\)", r"\1"),
        (rf"(?i:https?://)[^{WHITESPACE_CHARS}]*", ""),
        ("[*_`~#>]", ""),
        (r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]", ""),
        (f"[{WHITESPACE_CHARS}]+", " "),
    ]
    for pattern, replacement in substitutions:
        text_expr = f"regexp_replace({text_expr}, '{pattern}', '{replacement}', 'g')"
    return f"trim({text_expr}, ' ')"


def _with_language(table: str, text_expr: str) -> str:
    hit_count_expr = (
        "len([word FOR word IN words IF list_contains(profile.terms, word)])"
    )
    return f"""
    SELECT * EXCLUDE (words, profiles, best), len(words) AS n_tokens,
           CASE WHEN best.misses < 0 THEN best.lang ELSE 'und' END AS lang,
           coalesce(-best.misses, 0) AS n_hits
    FROM (
        SELECT *,
               list_min([{{misses: -{hit_count_expr}, lang: profile.lang}} FOR profile IN profiles]) AS best
        FROM (SELECT *, {tokenize(text_expr)} AS words FROM {table}), {_LANGUAGE_PROFILES}
    )
    """


_AUTHOR_HASH = (
    f"CASE WHEN author NOT IN ('', '[deleted]') THEN {_salted_hash('author')} END"
)

POSTS_PSEUDONYMISE = f"""
SELECT subreddit, id, ingest_ts, {_AUTHOR_HASH} AS author_hash, {pseudonymise_mentions("title")} AS title,
       {pseudonymise_mentions("selftext")} AS selftext, {pseudonymise_mentions("body")} AS body, {pseudonymise_mentions("url")} AS url
FROM bronze_posts
"""

TEXT_NORMALISE = f"""
SELECT subreddit, id, ingest_ts, {_TEXT} AS body_raw, {_normalise_text(_TEXT)} AS body FROM bronze_posts
"""

LANGUAGE_DETECT = f"""
SELECT subreddit, id, ingest_ts, lang, n_hits, n_tokens, lang IN ('en', 'it') AS kept
FROM ({_with_language("bronze_posts", _TEXT)})
"""

CLASSIFIED_POSTS = f"""
WITH rewritten AS (
    SELECT *, concat_ws(chr(10), {pseudonymise_mentions("title")}, {pseudonymise_mentions("selftext")}, {pseudonymise_mentions("body")}) AS raw
    FROM ({POSTS_DEDUP_LATEST})
), cleaned AS (
    SELECT *, {_normalise_text("raw")} AS clean FROM rewritten
)
SELECT subreddit, id, kind, {_AUTHOR_HASH} AS author_hash, created_utc, score, parent_id,
       {pseudonymise_mentions("url")} AS url, flair, raw AS body_raw, clean AS body, lang,
       '0.1.0' AS pipeline_version,
       CASE WHEN selftext IN ('[deleted]', '[removed]') OR post.body IN ('[deleted]', '[removed]')
                THEN 'deleted'
            WHEN NOT {_TIME_IS_VALID} THEN 'bad_time'
            WHEN score <= 0 THEN 'low_score'
            WHEN length(clean) < 10 THEN 'too_short'
            WHEN lang NOT IN ('en', 'it') THEN 'language'
            ELSE 'kept' END AS outcome
FROM ({_with_language("cleaned", "clean")}) post
"""

BRONZE_TO_SILVER = (
    f"SELECT * EXCLUDE (outcome) FROM ({CLASSIFIED_POSTS}) WHERE outcome = 'kept'"
)

STREAM_TO_SILVER = f"""
WITH sightings AS (SELECT * FROM bronze_posts UNION ALL BY NAME ({STREAM_TO_BRONZE}))
{BRONZE_TO_SILVER.replace("bronze_posts", "sightings")}
"""

NAME_LEAK_CHECK = f"""
WITH words AS (
    SELECT subreddit, id, lower(unnest(regexp_extract_all(body_raw, '[A-Za-z0-9_-]+'))) AS word
    FROM ({BRONZE_TO_SILVER})
)
SELECT subreddit, id, count(*) AS n_leaks, count(DISTINCT word) AS n_names,
       {count_where("word = lower(author)")} > 0 AS names_own_author
FROM words JOIN ({POSTS_DEDUP_LATEST}) USING (subreddit, id)
WHERE word IN (SELECT lower(author) FROM bronze_posts) GROUP BY 1, 2
"""

QUALITY_EXPECTATIONS = f"""
WITH cleaned AS (
    SELECT *, {_normalise_text(_TEXT)} AS clean FROM bronze_posts
), checks AS (
    SELECT subreddit,
           unnest(['id_present', 'body_not_empty', 'min_length', 'timestamp_valid',
                   'language_allowed']) AS expectation,
           unnest([id IS NOT NULL, clean <> '', length(clean) >= 10, {_TIME_IS_VALID},
                   lang IN ('en', 'it')]) AS holds
    FROM ({_with_language("cleaned", "clean")})
)
SELECT subreddit, expectation, count(*) AS n_rows, {count_where("NOT holds")} AS n_failed,
       (n_rows - n_failed) / n_rows AS success_rate, n_failed = 0 AS passed
FROM checks GROUP BY 1, 2
"""

DISCARD_RATES = f"""
WITH sightings AS (
    SELECT subreddit, id, id IS NULL OR subreddit IS NULL OR created_utc IS NULL AS is_invalid
    FROM bronze_posts
), outcomes AS (
    SELECT subreddit, outcome FROM ({CLASSIFIED_POSTS})
    UNION ALL SELECT subreddit, 'quarantined' FROM sightings WHERE is_invalid
    UNION ALL SELECT subreddit, 'duplicate' FROM sightings WHERE NOT is_invalid
              QUALIFY row_number() OVER (PARTITION BY subreddit, id) > 1
), counts AS (
    SELECT false AS is_total, subreddit, outcome, count(*) AS n_rows FROM outcomes GROUP BY 2, 3
    UNION ALL SELECT true, NULL, outcome, count(*) FROM outcomes GROUP BY 3
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY is_total, subreddit) AS row_share FROM counts
"""

REPLY_THREADS = f"""
WITH RECURSIVE posts AS MATERIALIZED ({POSTS_DEDUP_LATEST}), links AS MATERIALIZED (
    SELECT child.subreddit, child.id, child.kind, parent.id AS parent
    FROM posts child LEFT JOIN posts parent
      ON parent.subreddit = child.subreddit AND child.kind = 'comment'
     AND parent.id = regexp_replace(child.parent_id, '^t[13]_', '')
), placed AS (
    SELECT subreddit, id, id AS root_id, 0 AS depth,
           CASE WHEN kind = 'comment' THEN 'orphaned' ELSE 'rooted' END AS thread_state
    FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.subreddit, links.id, root_id, depth + 1, thread_state
    FROM placed JOIN links ON links.subreddit = placed.subreddit AND links.parent = placed.id
)
SELECT subreddit, id, root_id, depth, coalesce(thread_state, 'cyclic') AS thread_state, thread_size,
       coalesce(n_replies, 0) AS n_replies, coalesce(in_silver, false) AS in_silver
FROM links
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY subreddit, root_id) AS thread_size FROM placed)
    USING (subreddit, id)
LEFT JOIN (SELECT subreddit, parent AS id, count(*) AS n_replies FROM links GROUP BY ALL)
    USING (subreddit, id)
LEFT JOIN (SELECT subreddit, id, true AS in_silver FROM ({BRONZE_TO_SILVER})) USING (subreddit, id)
"""
