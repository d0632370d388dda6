"""Shared fixtures: a local Spark session, sample data and precomputed query results."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from claimloom.operators.lexicon import Lexicon
from claimloom.queries.index import all_queries
from claimloom.session import build_session
from claimloom.sources.store import Store
from tests.support.awkward import write_edge_case_tables
from tests.support.rows import LEXICON_ROWS, table

_MAX_CONCURRENT_QUERIES = 3

# Each example runs a Spark job, so property tests use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run query result tests last to give the background queries time to finish."""
    items.sort(key=lambda item: "query" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("claimloom tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(sample_data: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_data / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", autouse=True)
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run each selected test's ``query`` on the edge-case data and yield futures by query name.

    Jobs this small are mostly query planning and leave cores idle, so they run alongside other tests.
    """
    query_tests = [
        item for item in request.session.items if "query" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["query"] for item in query_tests)
    data_dir = request.getfixturevalue("awkward_data") if query_names else None

    def run_query(name: str) -> pa.Table:
        return all_queries()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def lexicon(spark: SparkSession) -> Lexicon:
    return Lexicon(table("lexicon", LEXICON_ROWS))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
