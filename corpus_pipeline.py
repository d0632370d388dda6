"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the folder of input tables. All but
the last return the columns of ``documents``. Every stage drops extra columns, returns an empty
result for empty input, and processes texts without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.minhash import drop_near_duplicates
from claimloom.llm.mixing import Mixture
from claimloom.llm.packing import pack, with_piece_texts
from claimloom.llm.queries import MIXTURE_CONFIG, train_toxicity_model
from claimloom.llm.staging import staged
from claimloom.llm.substrings import remove_repeats
from claimloom.llm.toxicity import score_toxicity
from claimloom.session import build_session
from claimloom.sources.tables import Tables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars")).select(
        COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep null or empty texts."""
    scored = score_toxicity(docs.select(COLUMNS), train_toxicity_model(spark, sf_dir))
    return scored.filter("predicted = 0").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group, and all rows with no words or a null id."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 50+ words, dropping documents that lose every word."""
    cleaned = remove_repeats(docs.select(COLUMNS))
    return _recompute_char_counts(
        cleaned.filter("n_removed = 0 OR n_removed < n_words")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per mixture epoch that samples it, excluding texts with no words."""
    return _recompute_char_counts(
        Mixture(docs.select(COLUMNS), MIXTURE_CONFIG).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each piece's text and sequence position."""
    texts = docs.select("doc_id", "text")
    return with_piece_texts(pack(texts), texts).drop("row_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output for the next."""

    @staged
    def run_stage(docs: DataFrame, stage_index: int) -> DataFrame:
        return STAGES[stage_index][1](spark, docs, sf_dir)

    docs = Tables(spark, sf_dir).spread("documents")
    for stage_index in range(len(STAGES)):
        docs = run_stage(docs, stage_index)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
