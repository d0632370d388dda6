"""Steps that give back their disk space as soon as their result is stored."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop a write's shuffle files when it ends, not at a later garbage collection."""
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a step at once, keep its result in the shared folder, and free all else that it wrote."""

    @wraps(step)
    def run(rows: DataFrame, *arguments: Any, **options: Any) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, step.__name__.strip("_"))
        with scratch_scope(spark), _eager_shuffle_cleanup(spark):
            result = step(rows, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
