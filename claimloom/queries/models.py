"""Model training and batch inference queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.basics import bind
from claimloom.functions.text import tokenize, words_and_pairs
from claimloom.operators import students
from claimloom.operators.inference import score_in_batches
from claimloom.operators.text_models import as_batch_model, feature_numbers, hash_terms
from claimloom.plans.training import train_student
from claimloom.queries.inputs import Inputs
from claimloom.schemas import POST_KEY
from claimloom.sources.scratch import materialise
from claimloom.sources.store import Store


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and classify every document."""
    documents = Inputs(spark, data_dir).spread("documents")
    return train_student(
        students.LANGUAGE, documents, Store.temporary(spark, "language-model")
    )


def student_relation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a relation classifier on the teacher's triples and classify every candidate pair."""
    raw_triples = Inputs(spark, data_dir)["raw_triples"]
    return train_student(
        students.RELATION, raw_triples, Store.temporary(spark, "relation-model")
    )


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on the external model's scores and score every claim."""
    claims = Inputs(spark, data_dir).spread("claims")
    return train_student(
        students.SENTIMENT, claims, Store.temporary(spark, "sentiment-model")
    )


def stance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a stance classifier on the external model's labels and classify every claim."""
    claims = Inputs(spark, data_dir).spread("claims")
    return train_student(
        students.STANCE, claims, Store.temporary(spark, "stance-model")
    )


def model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on the claims and score all silver posts in batches of 64."""
    inputs = Inputs(spark, data_dir)
    student = students.SENTIMENT
    model = student.fit(
        materialise(student.examples(inputs.spread("claims")), "examples")
    )
    terms = bind(tokenize("body"), words_and_pairs).alias("terms")
    posts = hash_terms(inputs.silver().select(*POST_KEY, terms)).withColumn(
        "features", feature_numbers()
    )
    predictions = score_in_batches(
        posts, as_batch_model(model), ["features"], "sentiment double"
    )
    clamped_sentiment = F.greatest(F.least("sentiment", F.lit(1.0)), F.lit(-1.0))
    return predictions.select(*POST_KEY, clamped_sentiment.alias("sentiment"))
