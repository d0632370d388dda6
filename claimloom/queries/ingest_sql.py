"""DuckDB reference SQL for the ingestion queries."""

from claimloom.queries.shared_sql import (
    count_where,
    parse_json_object,
    matching_condition_names,
)


def _lenient_integer(field: str, sql_type: str) -> str:
    return (
        f"try_cast(trunc(try_cast(doc ->> '{field}' AS DECIMAL(38, 12))) AS {sql_type})"
    )


def _lenient_boolean(field: str) -> str:
    return f"CASE doc ->> '{field}' WHEN 'true' THEN true WHEN 'false' THEN false END"


def _strict_field(field: str, sql_type: str) -> str:
    json_types = "'BOOLEAN'" if sql_type == "BOOLEAN" else "'BIGINT', 'UBIGINT'"
    cast_expr = f"try_cast(doc ->> '{field}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '{field}') IN ({json_types}) THEN {cast_expr} END"


def _text_fields(*fields: str) -> str:
    return ", ".join(f"doc ->> '{field}' AS {field}" for field in fields)


def _null_checks(*columns: str) -> dict[str, str]:
    return {f"null_{column}": f"{column} IS NULL" for column in columns}


_KEY_NULL_CHECKS = _null_checks("id", "subreddit", "created_utc")
_REQUIRED_NULL_CHECKS = {
    **_KEY_NULL_CHECKS,
    **_null_checks("kind", "ingest_ts", "ingest_source", "pipeline_version"),
}

_PARSED_LINES = f"""
SELECT file_name, line, doc,
       {_text_fields("id", "subreddit", "author", "title", "selftext", "body")},
       {_lenient_integer("created_utc", "BIGINT")} AS created_utc,
       {_lenient_integer("score", "INTEGER")} AS score,
       {_lenient_boolean("is_self")} AS is_self,
       {_text_fields("parent_id", "permalink", "url")},
       CASE WHEN body IS NOT NULL AND title IS NULL THEN 'comment' ELSE 'post' END AS kind,
       {_lenient_boolean("over_18")} AS over_18
FROM (SELECT *, {parse_json_object("line")} AS doc FROM dump_lines WHERE trim(line, ' ') <> '')
"""

# Loaded dump rows, excluding the ingest timestamp because it differs between runs.
DUMP_ROWS = f"""
SELECT * EXCLUDE (file_name, line, doc), 'pushshift' AS ingest_source, '0.1.0' AS pipeline_version
FROM ({_PARSED_LINES})
"""

_PARSED_MESSAGES = f"""
SELECT log_partition, log_offset, log_ts, msg_value, doc,
       {_text_fields("id", "subreddit", "author", "title", "selftext", "body")},
       {_strict_field("created_utc", "BIGINT")} AS created_utc,
       {_strict_field("score", "INTEGER")} AS score,
       {_strict_field("is_self", "BOOLEAN")} AS is_self,
       {_text_fields("parent_id", "permalink", "url", "kind")},
       {_strict_field("over_18", "BOOLEAN")} AS over_18,
       try_cast(doc ->> 'ingest_ts' AS TIMESTAMPTZ) AS ingest_ts,
       {_text_fields("ingest_source", "pipeline_version")}
FROM (SELECT *, {parse_json_object("try(decode(msg_value))")} AS doc FROM log_messages)
"""

# All messages with a non-null post key: the input to deduplication.
KEYED_MESSAGES = f"""
SELECT log_partition, log_offset, log_ts, subreddit, id, score
FROM ({_PARSED_MESSAGES}) WHERE id IS NOT NULL AND subreddit IS NOT NULL
"""

DUMP_QUARANTINE = f"""
SELECT file_name, line, CASE WHEN doc IS NULL THEN ['corrupt'] ELSE
       {matching_condition_names(**_KEY_NULL_CHECKS, bad_score="(doc ->> 'score') IS NOT NULL AND score IS NULL")}
       END AS reasons
FROM ({_PARSED_LINES}) WHERE len(reasons) > 0
"""

DUMP_FIELD_PROFILE = f"""
WITH objects AS (
    SELECT file_name, {parse_json_object("line")} AS doc FROM dump_lines WHERE doc IS NOT NULL
), fields AS (
    SELECT file_name, doc, unnest(list_distinct(json_keys(doc))) AS field_name FROM objects
)
SELECT field_name,
       CASE json_type(doc, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction'
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
           ELSE lower(json_type(doc, '/' || field_name)) END AS json_type,
       count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       count(*) / (SELECT count(*) FROM objects) AS line_share,
       field_name IN ('id', 'subreddit', 'author', 'title', 'selftext', 'body', 'created_utc',
           'score', 'is_self', 'parent_id', 'permalink', 'url', 'over_18') AS in_bronze
FROM fields GROUP BY 1, 2
"""

POLL_TO_LOG = """
SELECT id AS msg_key, id, subreddit, author.name AS author, title, selftext,
       CASE WHEN listing.kind = 't1' THEN body END AS body,
       trunc(created_utc)::BIGINT AS created_utc, score, is_self,
       CASE WHEN listing.kind = 't1' THEN parent_id END AS parent_id, permalink, url,
       CASE WHEN listing.kind = 't1' THEN 'comment' ELSE 'post' END AS kind, over_18,
       polled_at AS ingest_ts, 'praw' AS ingest_source, '0.1.0' AS pipeline_version
FROM api_listings listing
"""

STREAM_TO_BRONZE = f"""
SELECT * EXCLUDE (log_partition, log_offset, log_ts, msg_value, doc) FROM ({_PARSED_MESSAGES})
"""

HYBRID_INGEST = f"""
SELECT subreddit, ingest_source, kind, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(created_utc) AS first_created, max(created_utc) AS last_created
FROM (({DUMP_ROWS}) UNION ALL BY NAME ({STREAM_TO_BRONZE})) GROUP BY ALL
"""

STREAM_DEAD_LETTERS = f"""
SELECT log_partition, log_offset, log_ts, octet_length(msg_value)::INTEGER AS n_bytes,
       CASE WHEN doc IS NULL THEN ['corrupt'] ELSE {matching_condition_names(**_REQUIRED_NULL_CHECKS)} END AS reasons
FROM ({_PARSED_MESSAGES}) WHERE len(reasons) > 0
"""

STREAM_POLL_REPORT = f"""
WITH windowed AS (
    SELECT subreddit, id, log_ts, to_timestamp(floor(epoch(ingest_ts) / 600) * 600) AS window_start
    FROM ({_PARSED_MESSAGES})
    WHERE id IS NOT NULL AND subreddit IS NOT NULL AND ingest_ts IS NOT NULL
)
SELECT subreddit, window_start, count(*) AS n_messages, count(DISTINCT id) AS n_posts,
       count(DISTINCT id) FILTER (window_start = first_window) AS n_new, max(log_ts) AS last_arrival
FROM (SELECT *, min(window_start) OVER (PARTITION BY subreddit, id) AS first_window FROM windowed)
GROUP BY ALL
"""

_CONSTRAINT_VIOLATIONS = matching_condition_names(
    **_REQUIRED_NULL_CHECKS,
    bad_kind="kind NOT IN ('post', 'comment')",
    bad_source="ingest_source NOT IN ('praw', 'pushshift')",
)

BRONZE_VALIDATE = f"""
SELECT subreddit, id, created_utc, kind, ingest_ts, ingest_source, {_CONSTRAINT_VIOLATIONS} AS reasons
FROM bronze_posts WHERE len(reasons) > 0
"""

BRONZE_DAILY_LAYOUT = f"""
SELECT subreddit,
       CASE WHEN created_utc BETWEEN 1 AND 4102444800
            THEN DATE '1970-01-01' + (created_utc // 86400)::INTEGER END AS created_date,
       count(*) AS n_rows, {count_where("kind = 'post'")} AS n_posts,
       {count_where("kind = 'comment'")} AS n_comments, max(ingest_ts) AS last_ingest_ts
FROM bronze_posts GROUP BY ALL
"""

POSTS_DEDUP_LATEST = """
SELECT * FROM bronze_posts
WHERE id IS NOT NULL AND subreddit IS NOT NULL AND created_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subreddit, id
    ORDER BY ingest_ts DESC NULLS LAST, score DESC NULLS LAST, author DESC NULLS LAST,
        title DESC NULLS LAST, selftext DESC NULLS LAST, body DESC NULLS LAST, created_utc DESC,
        is_self DESC NULLS LAST, parent_id DESC NULLS LAST, permalink DESC NULLS LAST,
        url DESC NULLS LAST, kind DESC NULLS LAST, over_18 DESC NULLS LAST,
        ingest_source DESC NULLS LAST, pipeline_version DESC NULLS LAST, flair DESC NULLS LAST
) = 1
"""

LINEAGE_REPORT = f"""
SELECT subreddit, ingest_source, pipeline_version, {count_where("NOT is_current")} AS n_rows,
       {count_where("id IS NULL OR subreddit IS NULL OR created_utc IS NULL")} AS n_invalid,
       {count_where("is_current")} AS n_current, n_rows - n_invalid - n_current AS n_superseded,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM (
    SELECT *, false AS is_current FROM bronze_posts
    UNION ALL SELECT *, true FROM ({POSTS_DEDUP_LATEST})
) GROUP BY 1, 2, 3
"""

SOURCE_OVERLAP = f"""
WITH posts AS (
    SELECT subreddit, id, count(*) AS sightings, count(DISTINCT score) AS scores,
           {count_where("ingest_source = 'pushshift'")} > 0 AS dumped,
           {count_where("ingest_source = 'praw'")} > 0 AS polled
    FROM bronze_posts WHERE id IS NOT NULL AND subreddit IS NOT NULL GROUP BY 1, 2
)
SELECT subreddit, sum(sightings)::BIGINT AS n_rows, count(*) AS n_posts,
       {count_where("dumped AND NOT polled")} AS n_dump_only,
       {count_where("polled AND NOT dumped")} AS n_poll_only,
       {count_where("dumped AND polled")} AS n_both,
       {count_where("NOT dumped AND NOT polled")} AS n_neither,
       {count_where("scores > 1")} AS n_score_differs,
       n_posts / n_rows AS unique_id_rate, n_posts / n_rows < 0.95 AS needs_dedup
FROM posts GROUP BY subreddit
"""
