"""Helpers for comparing Spark results with those of equivalent DuckDB queries."""

import math
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in an in-process DuckDB with views over the Parquet files and ``tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _normalise_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[float]]:
        non_floats = [None if isinstance(value, float) else value for value in row]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(
        (tuple(map(_normalise_value, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _is_close(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates and ignoring row order."""
    assert found.column_names == expected.column_names
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_to_sorted_rows(found), _to_sorted_rows(expected)):
        assert all(
            map(_is_close, row, expected_row)
        ), f"{row} differs from {expected_row}"
