"""Tests that retrying a task after a partial failure causes no data loss or duplicates."""

import pytest

from logkiln.jobs.end_to_end import build_ingest_job
from logkiln.operators.scoring import DEFAULT_RULE
from logkiln.scaling.ordered import with_input_position
from logkiln.scratch import materialize
from logkiln.sources.datasets import open_topic, read_table
from logkiln.sources.tiers import hot_tier
from tests.builders import fail_first_task_attempt
from tests.compare import assert_same_rows


def test_streaming_ingest_preserves_row_count_on_task_retry(
    spark, tmp_path, awkward_dir
):
    topic = open_topic(spark, awkward_dir)
    job = build_ingest_job(
        spark,
        str(tmp_path),
        topic,
        lambda df: fail_first_task_attempt(DEFAULT_RULE(df)),
    )
    job.drain()
    assert job.hot.read().count() == job.cold.read().count() == topic.read().count()


def test_bulk_load_writes_rows_exactly_once_on_task_retry(spark, tmp_path, awkward_dir):
    events_df = read_table(spark, awkward_dir, "hot_events")
    table = hot_tier(spark, str(tmp_path))
    table.load(fail_first_task_attempt(events_df))
    assert_same_rows(table.read().select(events_df.columns), events_df)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_is_stable_on_task_retry(spark):
    input_df = spark.range(900, numPartitions=3).selectExpr("id", "id DIV 300 AS piece")
    result_df = with_input_position(
        fail_first_task_attempt(input_df), [], "piece"
    ).select("id", "position")
    assert_same_rows(result_df, [(n, n + 1) for n in range(900)])


def test_materialized_result_is_independent_of_source_and_cache(spark, tmp_path):
    spark.range(10, numPartitions=1).write.parquet(str(tmp_path / "source"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "source")))
    for file in tmp_path.rglob("*.parquet"):
        file.unlink()
    spark.catalog.clearCache()
    assert materialized_df.count() == 10
