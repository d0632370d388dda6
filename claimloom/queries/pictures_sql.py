"""DuckDB reference SQL for the image queries, using brute-force pairwise comparison."""

from claimloom.queries.cleaning_sql import BRONZE_TO_SILVER
from claimloom.queries.shared_sql import (
    WHITESPACE_CHARS,
    components,
    cosine_similarity,
    count_where,
    share,
    is_valid_vector,
)

HAS_CLIP_VECTOR = is_valid_vector("clip_embedding", 512)

_IS_DECODABLE = r"""coalesce(http_status = 200 AND octet_length(image_bytes) = 1037
    AND starts_with(hex(image_bytes), hex('P5\x0A32 32\x0A255\x0A'::BLOB)), false)"""

IMAGE_URLS = rf"""
WITH found AS (
    SELECT DISTINCT subreddit, id AS post_id, rtrim(unnest(regexp_extract_all(
        concat_ws(' ', url, body_raw), '(?i:https?://)[^{WHITESPACE_CHARS}()\[\]"]*')), '.,!?*~`') AS url
    FROM ({BRONZE_TO_SILVER})
), split AS (
    SELECT *, regexp_extract(url, '//([^/?#]*)(.*)', ['host', 'rest']) AS parts FROM found
)
SELECT subreddit, post_id, url,
       CASE WHEN lower(parts.host) = 'img.forum.example' THEN 'native'
            WHEN lower(parts.host) IN ('pichost.example', 'i.pichost.example') THEN 'hosted'
            WHEN lower(parts.host) = 'forum.example' AND starts_with(parts.rest, '/gallery/')
                THEN 'gallery' END AS host_class
FROM split WHERE host_class IS NOT NULL
"""

IMAGE_FETCH_BACKLOG = f"""
WITH attempts AS (
    SELECT url, count(*) AS tries, max(fetched_at) AS last_attempt_at,
           first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status,
           bool_or({_IS_DECODABLE}) AS done
    FROM image_fetches GROUP BY url
)
SELECT url, n_posts, coalesce(tries, 0) AS n_attempts, last_attempt_at, last_status,
       CASE WHEN tries IS NULL THEN 'new' WHEN done THEN 'done'
            WHEN last_status BETWEEN 400 AND 499 AND last_status <> 429 THEN 'gone'
            WHEN tries >= 3 THEN 'exhausted' ELSE 'retry' END AS fetch_state,
       CASE WHEN fetch_state = 'retry' THEN last_attempt_at + to_seconds(60 * 2 ** tries) END
           AS retry_at
FROM (SELECT url, count(*) AS n_posts FROM ({IMAGE_URLS}) GROUP BY url)
LEFT JOIN attempts USING (url)
"""

_HASHED_FETCHES = f"""
WITH decodable AS MATERIALIZED (
    SELECT *, hex(image_bytes) AS digits FROM image_fetches WHERE {_IS_DECODABLE}
), pixels AS (
    SELECT fetch_id, i // 32 AS y, i % 32 AS x,
           ('0x' || digits[27 + 2 * i:28 + 2 * i])::INTEGER AS grey
    FROM decodable, range(1024) places(i)
), across AS (
    SELECT fetch_id, y, v, sum(grey * cos(pi() * v * (2 * x + 1) / 64)) AS partial
    FROM pixels, range(8) frequencies(v) GROUP BY ALL
), coefficients AS (
    SELECT fetch_id, u, v, sum(partial * cos(pi() * u * (2 * y + 1) / 64)) AS value
    FROM across, range(8) frequencies(u) GROUP BY ALL
), hashes AS (
    SELECT fetch_id,
           bit_or((value - middle > 0.000001)::UBIGINT << (63 - 8 * u - v)::UBIGINT) AS bits
    FROM (SELECT *, median(value) OVER (PARTITION BY fetch_id) AS middle FROM coefficients)
    GROUP BY 1
)
SELECT *, lpad(lower(hex(bits)), 16, '0') AS phash FROM decodable JOIN hashes USING (fetch_id)
"""

_LATEST_FETCHES = f"""
FROM ({_HASHED_FETCHES})
QUALIFY row_number() OVER (
    PARTITION BY subreddit, post_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def _group_near_duplicates_sql(
    fetches_sql: str, may_link: str = "l.subreddit = r.subreddit"
) -> str:
    return f"""
    WITH pictures AS MATERIALIZED ({fetches_sql}), links AS MATERIALIZED (
        SELECT l.fetch_id AS a, r.fetch_id AS b FROM pictures l, pictures r
        WHERE {may_link} AND bit_count(xor(l.bits, r.bits)::HUGEINT) <= 6
    )
    SELECT pictures.*, component AS group_id
    FROM pictures
    JOIN ({components("(SELECT fetch_id AS id FROM pictures)", "links")}) ON id = fetch_id
    """


IMAGE_HASHES = f"SELECT fetch_id, subreddit, url, phash FROM ({_HASHED_FETCHES})"

IMAGE_NEAR_DUPLICATES = f"""
SELECT fetch_id, group_id, count(*) OVER reposts AS group_size,
       count(DISTINCT subreddit) OVER reposts AS n_communities,
       bit_count(xor(bits, arg_min(bits, fetch_id) OVER reposts)::HUGEINT)::INTEGER
           AS bits_from_representative
FROM ({_group_near_duplicates_sql(_HASHED_FETCHES, may_link="true")}) WINDOW reposts AS (PARTITION BY group_id)
"""

IMAGE_DEDUP_REDUCTION = f"""
SELECT subreddit, count(*) AS n_images, count(DISTINCT url) AS n_urls,
       count(DISTINCT image_bytes) AS n_files, count(DISTINCT phash) AS n_hashes,
       count(DISTINCT group_id) AS n_groups, (n_images - n_groups) / n_images AS reduction,
       reduction >= 0.3 AS passed
FROM ({_group_near_duplicates_sql(_LATEST_FETCHES)}) GROUP BY subreddit
"""

LINKED_FETCHES = (
    f"FROM ({_LATEST_FETCHES}) SEMI JOIN ({IMAGE_URLS}) USING (subreddit, post_id, url)"
)

IMAGES_INDEX = f"""
SELECT fetch_id AS image_id, subreddit, phash, url, {HAS_CLIP_VECTOR} AS has_embedding,
       count(*) OVER reposts AS n_copies,
       list_sort(list_distinct(list(post_id) OVER reposts)) AS post_ids
FROM ({_group_near_duplicates_sql(LINKED_FETCHES)})
WINDOW reposts AS (PARTITION BY group_id) QUALIFY fetch_id = min(fetch_id) OVER reposts
"""

ENTITY_IMAGE_TOPK = f"""
WITH names AS MATERIALIZED (
    FROM entities WHERE {HAS_CLIP_VECTOR}
), pictures AS MATERIALIZED (
    FROM image_fetches WHERE {HAS_CLIP_VECTOR}
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY subreddit, url)
), scored AS (
    SELECT entity_id, subreddit, fetch_id, url,
           {cosine_similarity("names.clip_embedding", "pictures.clip_embedding")} AS similarity
    FROM names JOIN pictures USING (subreddit)
)
SELECT entity_id,
       (row_number() OVER (PARTITION BY entity_id ORDER BY similarity DESC, fetch_id))::INTEGER
           AS image_rank,
       subreddit, fetch_id, url, similarity
FROM scored WHERE similarity >= 0.28 QUALIFY image_rank <= 5
"""

LINK_THRESHOLD_TUNING = f"""
WITH names AS MATERIALIZED (
    FROM entities WHERE {HAS_CLIP_VECTOR}
), pictures AS MATERIALIZED (
    FROM image_fetches WHERE {HAS_CLIP_VECTOR} AND review_correct IS NOT NULL
), reviews AS (
    SELECT review_correct, {cosine_similarity("names.clip_embedding", "pictures.clip_embedding")} AS similarity
    FROM pictures JOIN names ON entity_id = review_entity_id
), counts AS (
    SELECT pct::INTEGER AS threshold_pct, {count_where("similarity >= pct / 100")} AS n_links,
           {count_where("review_correct AND similarity >= pct / 100")} AS n_correct,
           {share("n_correct", "n_links")} AS link_precision,
           {share("n_correct", count_where("review_correct"))} AS link_recall
    FROM range(10, 42, 2) steps(pct) LEFT JOIN reviews ON true GROUP BY pct
)
SELECT *, threshold_pct IS NOT DISTINCT FROM
          (SELECT min(threshold_pct) FROM counts WHERE link_precision >= 0.7) AS chosen
FROM counts
"""
