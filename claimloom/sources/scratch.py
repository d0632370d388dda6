"""Intermediate tables in the cluster's shared checkpoint folder.

Reused results and the outputs of iterative steps are written to Parquet and read back. This
truncates the lineage, tolerates executor loss, and gives the optimiser accurate size statistics
and column pruning for downstream queries.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimloom.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    configured = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


@cache
def _get_application_folder(context: SparkContext, shared_folder: str) -> str:
    return Folder(context, shared_folder).child_until_exit("claimloom")


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(
        spark.sparkContext, _get_checkpoint_folder(spark)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this block on exit. Commit results inside the block."""
    with Folder(spark.sparkContext, _get_current_folder(spark)).temporary_child(
        "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when its :func:`scratch_scope` or the application exits."""
    return f"{_get_current_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialise ``df`` and return it with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialised = materialise(df.observe(observation, metric.alias("value")), label)
    return materialised, observation.get["value"]


def materialise_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialise ``df`` and return it with its row count."""
    return materialise_with_metric(df, label, F.count("*"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that low-parallelism stages don't idle executors."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
