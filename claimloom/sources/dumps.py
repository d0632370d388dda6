"""Read and write archive dumps: plain or compressed JSON Lines files."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A dump is either a single file or a ``dump=<name>`` partition directory of part files.
_DUMP_FOLDER = "dump"


def _decode_percent_encoding(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def list_dumps(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of every dump in a file, directory or glob without reading its contents."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select("path")


def read_dumps(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read non-blank lines from a file, directory or glob as ``(file_name, line)`` rows.

    Gzip files are not splittable, so each is decompressed by a single task and the lines are
    rebalanced across the cluster before parsing. A list is treated as literal file paths.
    """
    if not isinstance(path, str):
        path = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", literal_path) for literal_path in path
        ]
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    file_path = F.col("_metadata.file_path")
    partition_value = F.regexp_extract(file_path, f"/{_DUMP_FOLDER}=([^/]+)/[^/]+$", 1)
    file_name = F.when(
        partition_value != "",
        _decode_percent_encoding(_decode_percent_encoding(partition_value)),
    ).otherwise(_decode_percent_encoding(F.substring_index(file_path, "/", -1)))
    return (
        lines.filter(F.trim("value") != "")
        .select(file_name.alias("file_name"), F.col("value").alias("line"))
        .hint("rebalance")
    )


def write_dumps(lines: DataFrame, path: str) -> None:
    """Write ``(file_name, line)`` rows as gzipped dumps under a new directory.

    This lets :func:`read_dumps` reload archived or repaired lines. A dump too large for one task
    is split into multiple part files.
    """
    (
        lines.select(F.col("file_name").alias(_DUMP_FOLDER), "line")
        .hint("rebalance", _DUMP_FOLDER)
        .write.partitionBy(_DUMP_FOLDER)
        .text(path, compression="gzip")
    )
