"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimloom.queries import (
    claims,
    cleaning,
    discovery,
    entities,
    extraction,
    graph,
    ingest,
    models,
    pictures,
    quality,
    retrieval,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    ingest,
    cleaning,
    discovery,
    extraction,
    models,
    claims,
    entities,
    pictures,
    graph,
    retrieval,
    quality,
]


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules by name, in pipeline order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
