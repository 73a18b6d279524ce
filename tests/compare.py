"""Helpers for comparing results as multisets of rows and running DuckDB queries."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from logkiln.plans import sql
from logkiln.sources.datasets import TABLE_SCHEMAS

Result = DataFrame | pa.Table | Iterable[Sequence]


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection loaded with the tables in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.from_arrow(pq.read_table(Path(data_dir) / f"{name}.parquet")).create(
            name
        )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, query: str) -> pa.Table:
    """Run a query, expanding any shared subqueries it references."""
    return connection.sql(sql.expand_subqueries(query)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def rows(result: Result) -> list[tuple]:
    """Return rows as tuples, preserving their order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance, and NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> list[str]:
    def format_value(value: object) -> str:
        if isinstance(value, float):
            return f"{value:.6g}"
        return repr(value.timestamp() if hasattr(value, "timestamp") else value)

    return [format_value(value) for value in row]
