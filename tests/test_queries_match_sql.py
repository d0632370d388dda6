"""Every query with a reference SQL statement returns exactly the same rows as that statement."""

import importlib
import importlib.util
from collections.abc import Iterator

import pytest

from claimloom.queries.index import all_queries
from tests.support.compare import assert_same_rows, run_sql


def _discover_sql_statements() -> Iterator[tuple[str, str]]:
    for name, query in all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            if statement := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                yield name, statement


SQL_STATEMENTS = dict(_discover_sql_statements())


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(query, results, awkward_data):
    assert_same_rows(
        results[query].result(), run_sql(SQL_STATEMENTS[query], awkward_data)
    )
