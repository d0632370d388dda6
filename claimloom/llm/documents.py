"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.words import text_chunks
from claimloom.sources.scratch import materialise

_WORD = r"[^\x20\x09-\x0D]+"
_NUMBERS_PER_ROW = 4096

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Spark's default batch of 10,000 documents is copied several times in off-heap executor memory.
    The limit stays set on the session because plans are evaluated lazily. Results are unaffected.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 2 << 20)


def count_words(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace; return 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")


def has_words(text_col: str = "text") -> Column:
    """Check that the text has at least one word, as defined by :func:`count_words`."""
    return F.col(text_col).rlike(_WORD)


def split_words(text: str | Column) -> Column:
    """Split text into words, as defined by :func:`count_words`."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def other_columns(
    df: DataFrame, exclude: Iterable[str], within: str = ""
) -> list[Column]:
    """Return the columns of ``df`` not in ``exclude``, as fields of struct ``within`` if given."""
    excluded = {name.lower() for name in exclude}
    prefix = f"{within}." if within else ""
    escaped = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [F.col(f"{prefix}`{name}`") for name in escaped]


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key shared only by duplicate rows, even if ids are null or not unique."""
    metadata_json = F.to_json(F.struct(other_columns(docs, ["text"])))
    return F.concat_ws(
        ":", "doc_id", F.hex(F.xxhash64("text", F.isnull("text"), metadata_json))
    )


def deduplicate_with_row_key(docs: DataFrame) -> DataFrame:
    """Deduplicate rows and return ``(row_key, row)``, with the original row as a struct."""
    keyed_df = docs.select(row_key(docs).alias("row_key"), F.struct("*").alias("row"))
    return keyed_df.dropDuplicates(["row_key"])


def compute_row_sizes(
    docs: DataFrame, size_col: str | None, *extra_cols: str
) -> DataFrame:
    """Materialise ``(doc_id, row_key, size, *extra_cols, n_copies)`` for each distinct row.

    The text is omitted. ``size_col`` names a column of token counts; without it, words are
    counted. A null counts as 0.
    """
    n_tokens = (
        F.greatest(F.col(size_col).cast("long"), F.lit(0))
        if size_col
        else count_words()
    )
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    sizes = docs.select(
        doc_id, row_key(docs).alias("row_key"), n_tokens.alias("size"), *extra_cols
    )
    return materialise(
        sizes.groupBy(sizes.columns).agg(F.count("*").alias("n_copies")), "sizes"
    )


def with_text_fields(
    docs: DataFrame,
    compute: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns that ``compute`` derives from a chunk of UTF-8 texts.

    Only the text is sent to the Python worker, and only once, however the new columns are filtered.
    """
    limit_text_batches(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def text_fields(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(chunk), arrow_schema)
            for chunk in text_chunks(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    derived_cols = F.inline(F.array(text_fields(F.col("text").cast("binary"))))
    return docs.select(*other_columns(docs, spark_schema.names), derived_cols)


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0. Large counts are split across tasks."""
    offsets = F.sequence(
        F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(_NUMBERS_PER_ROW)
    )
    chunks = df.where(F.col(count_col) > 0).withColumn(index_col, F.explode(offsets))
    chunk_end = F.least(F.col(index_col) + _NUMBERS_PER_ROW, F.col(count_col)) - 1
    # Partitions look small before the explode, so set their number to stop AQE coalescing them.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.where(F.col(count_col) > 1).repartition(
        n_partitions, *chunks.columns
    )
    replicated = repartitioned.withColumn(
        index_col, F.explode(F.sequence(index_col, chunk_end))
    )
    return replicated.union(chunks.where(F.col(count_col) == 1))


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))
