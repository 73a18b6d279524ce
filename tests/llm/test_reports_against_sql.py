"""Tests that reports with an equivalent DuckDB query match its results exactly."""

from pathlib import Path

import duckdb
import pytest

from logkiln.llm import plans, sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (plans.passage_removals, sql.PASSAGE_REMOVALS),
        (plans.near_duplicates, sql.NEAR_DUPLICATES),
        (plans.probe_neighbours, sql.PROBE_NEIGHBOURS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_duckdb_on_sample_data(spark, sample_dir, report, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(str(Path(sample_dir, f"{name}.parquet"))).create(name)
    actual = report(spark, sample_dir).toArrow()
    expected = connection.sql(statement).to_arrow_table()
    assert actual.column_names == expected.column_names and actual.num_rows
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
