"""Image URL extraction, fetch tracking, near-duplicate detection and entity matching."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.basics import (
    any_of,
    first_matching_rule,
    array_or_empty,
    is_at_least,
)
from claimloom.functions.pictures import (
    ImageHosts,
    hash_to_hex,
    host_class,
    is_thumbnail,
    contains_host,
    perceptual_hash,
    extract_urls,
)
from claimloom.functions.vectors import cosine, is_valid_vector, packed
from claimloom.operators.clustering import cluster_by_hamming_distance
from claimloom.operators.entities import to_entity_points
from claimloom.operators.frames import count_by, join_vectors, join_lookup
from claimloom.operators.ranking import top_k
from claimloom.operators.similarity import top_k_matches, nearest
from claimloom.operators.thresholds import counts_at_thresholds
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, IMAGE_DIMENSIONS
from claimloom.sources.scratch import materialise
from claimloom.targets import IMAGE_REDUCTION, LINK_PRECISION

LINK_KEY = ["subreddit", "post_id", "url"]
IMAGE_KEY = ["subreddit", "image_id"]
# Images whose perceptual hashes differ by at most this many bits are near-duplicates.
MAX_HAMMING_DISTANCE = 6
# Minimum similarity for an entity name to match an image.
MATCH_THRESHOLD = 0.28
MATCHES_PER_ENTITY = 5

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff (``base_seconds * 2^attempts``) and attempt limit for failed URLs."""

    max_attempts: int = 3
    base_seconds: int = 60


def extract_image_urls(
    silver_df: DataFrame, hosts: ImageHosts = ImageHosts()
) -> DataFrame:
    """Return one row per post and distinct image or gallery URL in its link or body."""
    text_cols = [F.col("url"), F.col("body_raw")]
    urls = F.array_union(*[array_or_empty(extract_urls(text)) for text in text_cols])
    return (
        silver_df.filter(any_of(contains_host(text, hosts) for text in text_cols))
        .select("subreddit", F.col("id").alias("post_id"), F.explode(urls).alias("url"))
        .withColumn("host_class", host_class(F.col("url"), hosts))
        .filter(F.isnotnull("host_class"))
    )


def is_decodable() -> Column:
    """Check whether a fetch succeeded and returned one complete thumbnail. Never null."""
    return F.col("http_status").eqNullSafe(HTTP_OK) & is_thumbnail(F.col("image_bytes"))


def get_unusable_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the fetches with no decodable image, each with a failure ``reason``."""
    status = F.col("http_status")
    reasons = {
        "timeout": status.isNull(),
        "http_error": status != HTTP_OK,
        "empty_body": F.coalesce(F.length("image_bytes"), F.lit(0)) == 0,
    }
    failed_df = fetches_df.filter(~is_decodable()).withColumn(
        "reason", first_matching_rule(reasons, "undecodable")
    )
    return failed_df.select(
        "fetch_id", *LINK_KEY, "fetched_at", "http_status", "reason"
    )


def add_perceptual_hashes(fetches_df: DataFrame) -> DataFrame:
    """Return the decodable fetches with their perceptual hash as ``bits`` and as hex ``phash``."""
    hashed_df = fetches_df.filter(is_decodable()).withColumn(
        "bits", perceptual_hash(F.col("image_bytes"))
    )
    return hashed_df.withColumn("phash", hash_to_hex("bits"))


def get_latest_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the latest fetch for each post and URL."""
    return top_k(fetches_df, LINK_KEY, [F.desc("fetched_at"), F.desc("fetch_id")], 1)


def build_fetch_backlog(
    links_df: DataFrame,
    fetches_df: DataFrame,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Classify each linked URL as ``new``, ``done``, ``gone``, ``exhausted`` or ``retry``."""
    attempts_df = fetches_df.groupBy("url").agg(
        F.count("*").alias("n_attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "http_status")).alias("last"),
        F.bool_or(is_decodable()).alias("done"),
    )
    n_attempts = F.col("n_attempts")
    status = F.col("last.http_status")
    state = first_matching_rule(
        {
            "new": n_attempts.isNull(),
            "done": F.col("done"),
            "gone": status.between(400, 499) & (status != HTTP_TOO_MANY_REQUESTS),
            "exhausted": n_attempts >= retry_policy.max_attempts,
        },
        otherwise="retry",
    )
    backoff_micros = (
        F.pow(F.lit(2), n_attempts) * retry_policy.base_seconds * 1_000_000
    ).try_cast("long")
    retry_at = F.timestamp_micros(F.unix_micros("last.fetched_at") + backoff_micros)
    return (
        count_by(links_df, ["url"], "n_posts")
        .join(attempts_df, "url", "left")
        .select(
            "url",
            "n_posts",
            F.coalesce(n_attempts, F.lit(0)).alias("n_attempts"),
            F.col("last.fetched_at").alias("last_attempt_at"),
            status.alias("last_status"),
            state.alias("fetch_state"),
            F.when(state == "retry", retry_at).alias("retry_at"),
        )
    )


def group_near_duplicates(
    hashed_df: DataFrame,
    partition_cols: Sequence[str],
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Add ``group_id``, the minimum ``fetch_id`` in each cluster. Pass only the columns needed."""
    items_df = materialise(
        hashed_df.withColumnRenamed("fetch_id", "id"), "picture-hashes"
    )
    return cluster_by_hamming_distance(
        items_df, partition_cols, max_distance
    ).withColumnRenamed("id", "fetch_id")


def near_duplicates(
    fetches_df: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Assign each decodable fetch to a near-duplicate group across all communities."""
    hashed_df = add_perceptual_hashes(fetches_df).select(
        "fetch_id", "subreddit", "bits"
    )
    members_df = materialise(
        group_near_duplicates(hashed_df, [], max_distance), "repost-groups"
    )
    groups_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("subreddit").alias("n_communities"),
        F.min_by("bits", "fetch_id").alias("group_bits"),
    )
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("group_bits")))
    return join_lookup(members_df, groups_df, "group_id", "inner").select(
        "fetch_id",
        "group_id",
        "group_size",
        "n_communities",
        distance.alias("bits_from_representative"),
    )


def compute_dedup_reduction(
    fetches_df: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Count images per community after deduplicating by URL, bytes, hash and near-duplicate group."""
    hashed_df = add_perceptual_hashes(fetches_df).select(
        "fetch_id",
        *LINK_KEY,
        "fetched_at",
        "bits",
        F.sha2("image_bytes", 256).alias("file"),
    )
    dedup_keys = {
        "n_urls": "url",
        "n_files": "file",
        "n_hashes": "bits",
        "n_groups": "group_id",
    }
    reduction = (F.col("n_images") - F.col("n_groups")) / F.col("n_images")
    return (
        group_near_duplicates(
            get_latest_fetches(hashed_df), COMMUNITY_PARTITION_COLUMNS, max_distance
        )
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_images"),
            *[
                F.count_distinct(column).alias(name)
                for name, column in dedup_keys.items()
            ],
        )
        .withColumns({"reduction": reduction, "passed": reduction >= IMAGE_REDUCTION})
    )


def link_posts_to_images(
    links_df: DataFrame, fetches_df: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each link's latest decodable fetch with an ``image_id`` deduplicated per community."""
    hashed_df = add_perceptual_hashes(fetches_df).select(
        "fetch_id", *LINK_KEY, "fetched_at", "bits"
    )
    latest_df = (
        get_latest_fetches(hashed_df)
        .join(links_df, LINK_KEY, "left_semi")
        .drop("url", "fetched_at")
    )
    return group_near_duplicates(
        latest_df, COMMUNITY_PARTITION_COLUMNS, max_distance
    ).withColumnRenamed("group_id", "image_id")


def build_image_index(post_images_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Build one row per image in :func:`link_posts_to_images`, with bytes, embedding and location.

    The aggregation shuffles only ids and hashes; wide columns are read only for the images that
    remain after deduplication.
    """
    groups_df = post_images_df.groupBy("image_id").agg(
        hash_to_hex(F.min_by("bits", "fetch_id")).alias("phash"),
        F.count("*").alias("n_copies"),
    )
    return groups_df.join(
        fetches_df.withColumnRenamed("fetch_id", "image_id"), "image_id"
    ).select(
        "image_id",
        "subreddit",
        "phash",
        "url",
        is_valid_vector("clip_embedding", IMAGE_DIMENSIONS).alias("has_embedding"),
        "n_copies",
        F.col("clip_embedding").alias("embedding"),
        "image_bytes",
        *{"storage_location"}.intersection(fetches_df.columns),
    )


def to_image_vectors(fetches_df: DataFrame) -> DataFrame:
    """Project fetches to the ``(subreddit, id, vector)`` schema the similarity operators expect."""
    return fetches_df.select(
        "subreddit",
        F.col("fetch_id").alias("id"),
        F.col("clip_embedding").alias("vector"),
    )


def _top_k_images(
    names_df: DataFrame, images_df: DataFrame, k: int, threshold: float
) -> DataFrame:
    candidates_df = nearest(
        names_df, images_df, COMMUNITY_PARTITION_COLUMNS, k, IMAGE_DIMENSIONS, threshold
    )
    return top_k_matches(candidates_df, COMMUNITY_PARTITION_COLUMNS, k, "image_rank")


def match_entities_to_images(
    entities_df: DataFrame,
    fetches_df: DataFrame,
    k: int = MATCHES_PER_ENTITY,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Match each entity name to the ``k`` most similar fetched images in its community."""
    first_per_url_df = (
        fetches_df.filter(is_valid_vector("clip_embedding", IMAGE_DIMENSIONS))
        .groupBy("subreddit", "url")
        .agg(F.min("fetch_id").alias("fetch_id"))
    )
    first_ids_df = materialise(first_per_url_df.select("fetch_id"), "first-fetches")
    image_vectors_df = to_image_vectors(fetches_df.join(first_ids_df, "fetch_id"))
    matches_df = _top_k_images(
        to_entity_points(entities_df, "clip_embedding"), image_vectors_df, k, threshold
    )
    matches_df = matches_df.withColumnsRenamed(
        {"left_id": "entity_id", "right_id": "fetch_id"}
    )
    return join_lookup(
        matches_df, fetches_df.select("fetch_id", "url"), "fetch_id", "inner"
    ).select("entity_id", "image_rank", "subreddit", "fetch_id", "url", "similarity")


def match_canonical_entities_to_images(
    canonical_df: DataFrame,
    entities_df: DataFrame,
    images_df: DataFrame,
    k: int = MATCHES_PER_ENTITY,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Match each canonical entity's name to the ``k`` most similar indexed images."""

    def pack_valid_vectors(vectors_df: DataFrame) -> DataFrame:
        valid_df = vectors_df.filter(is_valid_vector("vector", IMAGE_DIMENSIONS))
        return valid_df.withColumn("vector", packed("vector"))

    name_ids_df = canonical_df.filter(F.col("entity_id") == F.col("name_entity_id"))
    name_ids_df = name_ids_df.select(F.col("entity_id").alias("id"), "canonical_id")
    names_df = join_vectors(
        pack_valid_vectors(to_entity_points(entities_df, "clip_embedding")),
        name_ids_df,
        "id",
    ).select("subreddit", F.col("canonical_id").alias("id"), "vector")
    image_vectors_df = images_df.select(
        "subreddit", F.col("image_id").alias("id"), F.col("embedding").alias("vector")
    )
    candidates_df = nearest(
        names_df,
        pack_valid_vectors(image_vectors_df),
        COMMUNITY_PARTITION_COLUMNS,
        k,
        None,
        threshold,
    )
    matches_df = top_k_matches(
        candidates_df, COMMUNITY_PARTITION_COLUMNS, k, "image_rank"
    ).withColumnsRenamed(
        {
            "left_id": "canonical_id",
            "right_id": "image_id",
            "similarity": "clip_similarity",
        }
    )
    return join_lookup(
        matches_df, images_df.select("image_id", "phash"), "image_id", "inner"
    ).select(
        "canonical_id",
        "image_id",
        "subreddit",
        "image_rank",
        "phash",
        "clip_similarity",
    )


def tune_match_threshold(
    fetches_df: DataFrame,
    entities_df: DataFrame,
    threshold_pcts: Sequence[int] = range(10, 42, 2),
) -> DataFrame:
    """Compute precision and recall at each threshold from human-labelled entity-image links.

    The lowest threshold that meets the precision target is flagged as ``chosen``.
    """
    has_embedding = is_valid_vector("clip_embedding", IMAGE_DIMENSIONS)
    names_df = entities_df.filter(has_embedding).select(
        F.col("entity_id").alias("review_entity_id"),
        F.col("clip_embedding").alias("name_vector"),
    )
    labelled_df = fetches_df.filter(F.isnotnull("review_correct") & has_embedding)
    reviews_df = join_lookup(labelled_df, names_df, "review_entity_id", "inner").select(
        "review_correct", cosine("clip_embedding", "name_vector").alias("similarity")
    )
    reviews_df = materialise(reviews_df, "link-reviews")
    n_correct = F.col("n_correct")
    total_correct = reviews_df.agg(F.count_if("review_correct")).scalar()
    passing_threshold = F.when(
        is_at_least(F.col("link_precision"), LINK_PRECISION), F.col("threshold_pct")
    )
    # An unpartitioned window is safe here because there is only one row per threshold.
    min_passing_threshold = F.min(passing_threshold).over(Window.partitionBy())
    return (
        counts_at_thresholds(
            reviews_df,
            threshold_pcts,
            n_links=F.lit(1),
            n_correct=F.col("review_correct"),
        )
        .withColumn("link_precision", F.try_divide(n_correct, "n_links"))
        .withColumn("link_recall", F.try_divide(n_correct, total_correct))
        .withColumn("chosen", F.col("threshold_pct").eqNullSafe(min_passing_threshold))
    )
