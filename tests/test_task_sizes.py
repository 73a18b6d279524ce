"""Test task memory usage and shuffle volume using synthetic events."""

import uuid
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from logkiln import session
from logkiln.jobs import maintenance
from logkiln.operators import tiers, verdicts
from logkiln.plans import learning
from logkiln.scaling.joins import bloom_prefilter
from logkiln.schemas import EVENT_SCHEMA, LABEL_SCHEMA
from logkiln.scratch import BROADCAST_LIMIT_SETTING, materialize_and_measure
from logkiln.sources.tiers import archive, hot_tier
from tests.builders import (
    at,
    build_message_rows,
    make_event,
    create_df,
    session_settings,
    write_data_folder,
)
from tests.compare import assert_same_rows, rows

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages.extend(
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def create_sequential_events(spark, num_events, **columns):
    """Create events with sequential IDs from 0. Overrides in `columns` can reference `id`."""
    field_values = make_event(F.col("id"), **columns)
    typed_columns = (
        F.lit(field_values[field.name]).cast(field.dataType).alias(field.name)
        for field in EVENT_SCHEMA
    )
    return spark.range(num_events, numPartitions=1).select(*typed_columns)


def build_label_rows(event_ids):
    return [
        {
            "label_id": event_id,
            "event_id": str(event_id),
            "label": "NORMAL",
            "labelled_at": at(),
        }
        for event_id in event_ids
    ]


def get_peak_write_memory(stages):
    return max(stage.peakExecutionMemory() for stage in stages if stage.outputRecords())


@pytest.mark.parametrize("tier", [hot_tier, archive])
def test_compaction_does_not_buffer_output_rows_in_memory(spark, tmp_path, tier):
    table = tier(spark, str(tmp_path / "tier"))
    for _ in range(2):
        table.load(create_sequential_events(spark, 1000))
    with recorded_stages(spark) as stages:
        maintenance.compact(table)
    assert get_peak_write_memory(stages) == 0
    assert rows(maintenance.file_inventory(table).select("rows")) == [(2000,)]


def test_compaction_limits_partitions_per_task(spark, tmp_path, monkeypatch):
    table = archive(spark, str(tmp_path / "tier"))
    for _ in range(2):
        table.load(create_sequential_events(spark, 80, service_name=F.col("id")))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    maintenance.compact(table)
    files_per_task = Counter(
        file.name.split("-")[1] for file in tmp_path.rglob("*.parquet")
    )
    assert files_per_task.total() == 80 and max(files_per_task.values()) < 16
    assert table.read().count() == 160


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            lambda events_df: tiers.summarize_tier(events_df, "severity").select(
                "distinct_ids"
            ),
            20_000,
        ),
        (
            lambda events_df: tiers.find_missing_events(
                events_df, events_df.filter("event_id != '7'")
            ),
            "7",
        ),
    ],
)
def test_event_id_aggregation_uses_small_input_splits(
    spark, tmp_path, monkeypatch, job, expected
):
    table = hot_tier(spark, str(tmp_path / "tier"))
    with session_settings(spark, {"parquet.block.size": "8192"}):
        table.load(create_sequential_events(spark, 20_000))
    monkeypatch.setattr(
        session, "SMALL_TASK_BYTES", table.root.size() // 8, raising=False
    )

    with session_settings(spark, {SPLIT_SIZE_KEY: "1G"}), recorded_stages(
        spark
    ) as stages:
        result_df = job(table.read().select("event_id", "severity", "timestamp"))
        assert rows(result_df.select(result_df.columns[0])) == [(expected,)]
        assert spark.conf.get(SPLIT_SIZE_KEY) == "1G"
    scan_stages = [
        stage
        for stage in stages
        if stage.inputRecords() and stage.shuffleWriteRecords()
    ]
    assert max(stage.inputRecords() / stage.numTasks() for stage in scan_stages) < 5000


@pytest.mark.parametrize("job", [verdicts.labelled_events, verdicts.threshold_sweep])
def test_unlabelled_events_are_filtered_before_shuffle(spark, job):
    events_df = create_sequential_events(spark, 20_000)
    labels_df = create_df(spark, build_label_rows(range(0, 20_000, 50)), LABEL_SCHEMA)
    low_broadcast_limit_conf = {BROADCAST_LIMIT_SETTING: "10000"}
    with session_settings(spark, low_broadcast_limit_conf), recorded_stages(
        spark
    ) as stages:
        result_rows = rows(job(events_df, labels_df))
    assert_same_rows(job(events_df.filter("event_id % 50 = 0"), labels_df), result_rows)
    assert result_rows and max(stage.shuffleWriteRecords() for stage in stages) < 4000


@pytest.mark.parametrize("limit", ["-1", "500", "1000000"])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark, limit):
    keys_df = spark.range(3000).selectExpr(
        "id", "nullif(string(id), '0') AS key", "1 AS _word"
    )
    matching_df = keys_df.filter("id % 10 = 0")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        filtered_df = bloom_prefilter(
            keys_df.union(keys_df),
            materialize_and_measure(matching_df.select("key")),
            ["key"],
        )
    assert_same_rows(filtered_df.filter("id % 10 = 0"), matching_df.union(matching_df))


def test_training_for_stream_scoring_scans_archive_once(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        cold_events=[make_event(str(event_id)) for event_id in range(5000)],
        event_labels=build_label_rows(range(5)),
        topic_messages=build_message_rows([{"event_id": "new"}]),
    )
    with recorded_stages(spark) as stages:
        scored_df = learning.stream_model_scoring(spark, data_dir)
    assert rows(scored_df.select("event_id", "ai_category")) == [("new", "NORMAL")]
    assert sum(stage.inputRecords() >= 5000 for stage in stages) == 1
