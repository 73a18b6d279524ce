"""Check that sketch estimates stay within their stated error bounds."""

import pytest

from logkiln.operators.sketches import (
    build_daily_user_sketches,
    estimate_distinct_counts,
    estimate_rolling_users,
)
from logkiln.plans import reports
from tests.builders import make_event, create_df
from tests.compare import create_duckdb_connection, rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def keyed(result, key_length):
    return {row[:key_length]: row[key_length:] for row in rows(result)}


def assert_counts_and_estimates_match(actual, expected):
    assert actual.keys() == expected.keys()
    for key, (count, *exact_values) in expected.items():
        assert actual[key][0] == count
        assert list(actual[key][1:]) == [
            pytest.approx(value, rel=0.03) for value in exact_values
        ]


def test_approx_distinct_counts(spark, data_dir):
    reference_sql = """
        SELECT service_name, count(*), count(DISTINCT event_id), count(DISTINCT user_id),
          count(DISTINCT message)
        FROM cold_events GROUP BY 1"""
    assert_counts_and_estimates_match(
        keyed(reports.approx_distinct_counts(spark, data_dir), 1),
        keyed(run_sql(create_duckdb_connection(data_dir), reference_sql), 1),
    )


def test_approx_distinct_counts_at_high_cardinality(spark):
    events = spark.range(300_000).selectExpr(
        "'a' AS service_name",
        "string(id) AS event_id",
        "string(NULL) AS user_id",
        "'' AS message",
    )
    expected = {("a",): (300_000, 300_000, 0, 1)}
    assert_counts_and_estimates_match(
        keyed(estimate_distinct_counts(events), 1), expected
    )


def test_approx_rolling_affected_users(spark, data_dir):
    reference_sql = """
        WITH hit AS (
          SELECT service_name, timestamp::DATE AS day, user_id FROM cold_events
          WHERE severity IN ('ERROR', 'CRITICAL') AND timestamp IS NOT NULL AND user_id <> '')
        SELECT service_name, day, count(*), count(DISTINCT user_id),
          (SELECT count(DISTINCT user_id) FROM hit week
           WHERE week.service_name IS NOT DISTINCT FROM hit.service_name
             AND week.day BETWEEN hit.day - 6 AND hit.day)
        FROM hit GROUP BY service_name, day"""
    assert_counts_and_estimates_match(
        keyed(reports.approx_rolling_affected_users(spark, data_dir), 2),
        keyed(run_sql(create_duckdb_connection(data_dir), reference_sql), 2),
    )


def test_merging_same_day_sketches_deduplicates_users(spark):
    def build_sketch(user_ids):
        error_events = [
            make_event(severity="ERROR", user_id=user_id) for user_id in user_ids
        ]
        return build_daily_user_sketches(create_df(spark, error_events))

    assert [
        row[2:]
        for row in rows(
            estimate_rolling_users(build_sketch("ab").union(build_sketch("bc")))
        )
    ] == [(4, 3, 3)]


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    reference_sql = (
        "SELECT service_name, metric, list(reading) FROM {{readings}} GROUP BY ALL"
    )
    series = keyed(run_sql(create_duckdb_connection(data_dir), reference_sql), 2)
    actual = keyed(reports.approx_metric_percentiles(spark, data_dir), 2)
    assert actual.keys() == series.keys()
    for key, (values,) in series.items():
        count, *estimates = actual[key]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.001) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.001) * count
            )
