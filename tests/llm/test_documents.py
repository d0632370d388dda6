"""Tests for the helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F

from claimloom.llm.documents import BATCH_BYTES_CONFIG_KEY, limit_text_batches


def test_long_texts_use_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    limit_text_batches(spark)
    texts_df = spark.range(200, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    batch_sizes = [
        row.n for row in texts_df.mapInArrow(get_batch_sizes, "n long").collect()
    ]
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 25


def test_preserves_existing_session_batch_limit(spark):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "5000000")
    try:
        limit_text_batches(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "5000000"
    finally:
        spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
