"""Check that every query with a DuckDB reference statement returns exactly the same result."""

import re
from pathlib import Path

import pytest

from logkiln.plans import sql
from logkiln.plans.catalog import all_queries
from tests.compare import (
    assert_same_rows,
    create_duckdb_connection,
    get_physical_plan,
    run_sql,
)

QUERIES = all_queries()
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
    actual = result_df.toArrow()
    expected = run_sql(create_duckdb_connection(data_dir), sql.load_statement(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", sql.names())
def test_matches_duckdb_on_sample_data(spark, sample_dir, name):
    assert check(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.usefixtures("as_if_large")
def test_matches_duckdb_on_edge_case_data(spark, awkward_dir, name):
    assert check(spark, name, awkward_dir) > 0


def test_docs_list_every_query_with_its_output_columns(empty_dir):
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented_columns = dict(re.findall(r"### (\w+)[^#]+- Returns:([^#]+)", docs))
    assert list(documented_columns) == list(QUERIES)
    connection = create_duckdb_connection(empty_dir)
    for name in sql.names():
        columns = run_sql(connection, sql.load_statement(name)).column_names
        assert re.findall(r"\w+", documented_columns[name]) == columns
