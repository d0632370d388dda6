"""Image queries: URL extraction, downloads, deduplication and entity matching."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import pictures
from claimloom.operators.embeddings import share_picture_vectors
from claimloom.plans import pictures as jobs
from claimloom.queries.inputs import Inputs
from claimloom.sources.store import Store


def image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract image and gallery URLs from the silver posts."""
    return pictures.extract_image_urls(Inputs(spark, data_dir).silver())


def image_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch state of each image URL: new, done, retry, gone or exhausted."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "downloads")
    urls = pictures.extract_image_urls(inputs.silver())
    return jobs.plan_downloads(urls, inputs["image_fetches"], store)


def image_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 64-bit perceptual hash of every downloaded image."""
    store = Store.temporary(spark, "hashes")
    jobs.hash_pictures(Inputs(spark, data_dir)["image_fetches"], store)
    return store.read(jobs.HASHES)


def image_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate images across all communities."""
    return pictures.near_duplicates(Inputs(spark, data_dir)["image_fetches"])


def image_dedup_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much deduplication reduces each community's image count."""
    return pictures.compute_dedup_reduction(Inputs(spark, data_dir)["image_fetches"])


def image_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every image with the embedding shared by its near-duplicate group."""
    return share_picture_vectors(Inputs(spark, data_dir)["image_fetches"])


def images_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold image table: one image per near-duplicate group, with the group's post IDs."""
    inputs = Inputs(spark, data_dir)
    gold = Store.temporary(spark, "gold")
    jobs.build_image_index(
        pictures.extract_image_urls(inputs.silver()), inputs["image_fetches"], gold
    )
    return jobs.read_images(gold).drop("embedding", "storage_location")


def entity_image_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar downloaded images for each entity name in its community."""
    inputs = Inputs(spark, data_dir)
    return pictures.match_entities_to_images(
        inputs["entities"], inputs["image_fetches"]
    )


def link_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest similarity threshold that meets target precision on human-reviewed links."""
    inputs = Inputs(spark, data_dir)
    return pictures.tune_match_threshold(inputs["image_fetches"], inputs["entities"])
