"""Text embeddings, nearest-neighbour search and context retrieval for question answering."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.entities import to_entity_points
from claimloom.operators.pictures import to_image_vectors
from claimloom.operators.retrieval import (
    assemble_context,
    find_nearest_posts,
    find_nearest_posts_by_text,
    select_text_vectors,
)
from claimloom.plans.gold import ENRICHED_POSTS, enrich_posts
from claimloom.plans.search import build_indexes, search_indexes
from claimloom.queries.inputs import Inputs
from claimloom.sources.store import Store


def posts_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold post table: every silver post with a 384-dimensional text embedding."""
    gold = Store.temporary(spark, "gold")
    enrich_posts(Inputs(spark, data_dir).silver(), gold)
    return gold.read(ENRICHED_POSTS)


def post_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each question's five nearest posts within its community using exact search."""
    return find_nearest_posts(Inputs(spark, data_dir)["text_vectors"])


def vector_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index posts, entities and images, then look up each question's nearest posts and entities."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "indexes")
    vectors_by_target = {
        "post": select_text_vectors(inputs["text_vectors"], "post"),
        "entity": to_entity_points(inputs["entities"]),
        "picture": to_image_vectors(inputs["image_fetches"]),
    }
    build_indexes(vectors_by_target, store)
    questions = select_text_vectors(inputs["text_vectors"], "question")
    return search_indexes(questions, store, ["post", "entity"])


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 20 claims within two hops of each question's nearest posts."""
    inputs = Inputs(spark, data_dir)
    return assemble_context(
        find_nearest_posts(inputs["text_vectors"]), inputs["claims"]
    )


def retrieve_context_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve context using each question's text instead of an external model's embedding."""
    inputs = Inputs(spark, data_dir)
    gold = Store.temporary(spark, "gold")
    enrich_posts(inputs.silver(), gold)
    questions = inputs["text_vectors"].filter("kind = 'question'")
    questions = questions.withColumnRenamed("text_id", "question_id")
    hits = find_nearest_posts_by_text(questions, gold.read(ENRICHED_POSTS))
    return assemble_context(hits, inputs["claims"])
