"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "services",
    "service_metrics",
    "incidents",
    "service_payloads",
    "metric_payloads",
    "incident_payloads",
    "raw_objects",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
        )
    return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Return the rows sorted by non-float values first, so the order is robust to floating-point error."""

    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(result if isinstance(result, list) else rows_of(result), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, comparing floats within a tolerance and all other values exactly."""

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result. A trailing ORDER BY also checks row order."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    to_rows = rows_of if re.search(r"ORDER BY [\w\s,]+$", query) else sorted_rows
    # Compare temporal values as strings, since Python's datetime cannot represent a window start before year 1.
    comparison_schema = pa.schema(
        f.with_type(pa.string()) if pa.types.is_temporal(f.type) else f
        for f in expected.schema
    )
    assert_same_rows(
        to_rows(actual.cast(comparison_schema)),
        to_rows(expected.cast(comparison_schema)),
    )
