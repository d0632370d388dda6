"""Read and write table parts, the Parquet folders that make up a stored table."""

from collections.abc import Sequence
from typing import TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.schemas import create_empty_df

# Spark reads an empty partition value back as null and fails on one too long for a folder name.
# Rows with an unsafe subreddit name go to the null partition and store the name in a data column.
_SAFE_PARTITION_PATTERN = r"^(?!__HIVE)[\w.-]{1,100}\z"
_UNSAFE_SUBREDDIT_COLUMN = "_odd_subreddit"


class Part(TypedDict):
    """Part metadata: its id, row count, and number of rows with an unsafe subreddit name."""

    id: str
    rows: int
    odd_names: int


def write_part(
    df: DataFrame,
    table_folder: str,
    part_id: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    arranged: bool = False,
) -> Part:
    """Write ``df`` to a new part folder, collecting row counts in the same pass.

    Unless ``arranged`` is set, rows are first rebalanced by the partition columns, so a small
    partition produces one file and a skewed one is split across tasks according to its size.
    """
    unsafe_name = F.lit(None)
    if "subreddit" in partition_by:
        subreddit = F.col("subreddit")
        is_safe = subreddit.rlike(_SAFE_PARTITION_PATTERN)
        df = df.withColumns(
            {
                "subreddit": F.when(is_safe, subreddit),
                _UNSAFE_SUBREDDIT_COLUMN: F.when(~is_safe, subreddit),
            }
        )
        unsafe_name = F.col(_UNSAFE_SUBREDDIT_COLUMN)
    if partition_by and not arranged:
        df = df.hint("rebalance", *partition_by)
    counts = Observation()
    df = df.observe(
        counts, F.count("*").alias("rows"), F.count(unsafe_name).alias("odd_names")
    )
    sort_columns = list(dict.fromkeys([*partition_by, *sort_by]))
    if sort_columns:
        df = df.sortWithinPartitions(sort_columns)
    df.write.partitionBy(*partition_by).parquet(f"{table_folder}/part={part_id}")
    return Part(id=part_id, **counts.get)


def read_parts(
    spark: SparkSession,
    table_folder: str,
    parts: Sequence[Part],
    schema: StructType,
    with_files: bool = False,
) -> DataFrame:
    """Read the given parts in one scan, adding ``file`` and ``file_bytes`` if ``with_files``.

    Filters on partition columns prune the scan.
    """
    paths = [f"{table_folder}/part={part['id']}" for part in parts if part["rows"]]
    metadata = {
        "file": F.col("_metadata.file_path"),
        "file_bytes": F.col("_metadata.file_size"),
    }
    metadata = metadata if with_files else {}
    if not paths:
        return create_empty_df(spark, schema).withColumns(
            dict.fromkeys(metadata, F.lit(None))
        )
    reader = spark.read.option("basePath", table_folder)
    columns = [*schema.names, *metadata]
    if not any(part["odd_names"] for part in parts):
        return (
            reader.schema(schema).parquet(*paths).withColumns(metadata).select(columns)
        )
    reader = reader.schema(
        StructType(list(schema)).add(_UNSAFE_SUBREDDIT_COLUMN, "string")
    )
    df = reader.parquet(*paths).withColumns(metadata)
    restored = df.filter(F.isnull("subreddit")).withColumn(
        "subreddit", F.col(_UNSAFE_SUBREDDIT_COLUMN)
    )
    return df.filter(F.isnotnull("subreddit")).union(restored).select(columns)
