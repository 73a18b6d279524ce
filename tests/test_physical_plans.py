"""Tests for scan pruning, shuffle counts and the absence of per-row Python, which keep large jobs cheap."""

import re
from contextlib import contextmanager
from unittest.mock import Mock, patch

import pytest

from logkiln.jobs.publishing import publish_log_table
from logkiln.jobs.serving import refresh_from_hot_tier
from logkiln.operators import dashboard
from logkiln.operators.enrichment import enrich
from logkiln.operators.filters import DEFAULT_VIEW, EventFilter
from logkiln.plans.catalog import all_queries
from logkiln.schemas import EVENT_SCHEMA, LABEL_SCHEMA, MESSAGE_SCHEMA
from logkiln.sources.datasets import read_table
from logkiln.sources.stored_set import BucketedSet
from logkiln.sources.tiers import archive, hot_tier
from logkiln.sources.topics import FolderTopic
from logkiln.streaming import monitors, upsert
from logkiln.streaming.control import await_all
from logkiln.streaming.reviews import AlertReviewTracker
from tests.builders import (
    FileStreamSource,
    at,
    build_message_rows,
    make_event,
    create_df,
)
from tests.compare import assert_same_rows, get_physical_plan, rows

DAY_IN_MINUTES = 24 * 60


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(all_queries()[name](spark, sample_dir))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files so that any attempt to read them fails the test."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"x" * len(content))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def find_plan_line(plan, prefix):
    (line,) = {line for line in plan.splitlines() if line.startswith(prefix)}
    return line


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("scan_log_files", 0),
        ("parse_log_lines", 0),
        ("score_events_by_rule", 0),
        ("filter_events", 0),
        ("alert_feed", 0),
        ("health_summary", 1),
        ("events_per_minute", 1),
        ("metric_stats_hourly", 1),
        ("approx_distinct_counts", 1),
    ],
)
def test_shuffle_count(plan_of, name, expected):
    assert count_shuffles(plan_of(name)) == expected


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("health_summary", "severity ai_category"),
        ("events_per_minute", "timestamp event_id"),
        ("error_budget_burn", "timestamp service_name severity"),
        ("topic_offset_audit", "topic_partition topic_offset appended_at"),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    assert (
        re.findall(r"[<,](\w+):", find_plan_line(plan_of(name), "ReadSchema"))
        == columns.split()
    )


def test_snapshot_pushes_down_filters_and_timestamp_lower_bound(plan_of):
    plan = plan_of("event_timeline")
    pushed_filters = find_plan_line(plan, "PushedFilters")
    assert (
        "In(severity" in pushed_filters
        and "GreaterThanOrEqual(timestamp" in pushed_filters
    )
    assert "TakeOrderedAndProject" in plan


def test_filtering_enriched_events_does_not_repeat_parsing(spark, sample_dir):
    events = enrich(read_table(spark, sample_dir, "topic_messages"))
    alerts = events.filter("ai_category = 'ANOMALY' AND timestamp IS NOT NULL")
    for expensive_expr in ("from_json(", "RLIKE(", "lower("):
        assert (
            get_physical_plan(alerts).count(expensive_expr)
            == get_physical_plan(events).count(expensive_expr)
            > 0
        )


def test_archive_scan_prunes_date_and_service_partitions(spark, tmp_path):
    table = archive(spark, str(tmp_path), by_date=True)
    other_day_events = [
        make_event(timestamp=at(days * DAY_IN_MINUTES)) for days in (-1, 1)
    ]
    table.load(
        create_df(
            spark,
            [make_event("wanted"), make_event(service_name="CSI"), *other_day_events],
        )
    )
    for file in tmp_path.rglob("*.parquet"):
        if "event_date=2024-03-01/service_name=CBS" not in str(file):
            # Deliberately corrupt the file so that reading it fails the test.
            file.write_bytes(b"no longer Parquet")
    event_filter = EventFilter(services=["CBS"], since=at(-60), until=at(60))
    assert rows(event_filter.apply(table.read()).select("event_id")) == [("wanted",)]


def test_publishing_scans_log_table_once(spark, sample_dir):
    topic = Mock()
    publish_log_table(read_table(spark, sample_dir, "log_files"), topic)
    plan = get_physical_plan(topic.publish.call_args.args[0])
    assert plan.count(") Scan parquet") == 1 and not count_shuffles(plan)


@pytest.mark.usefixtures("as_if_large")
def test_search_hits_are_checkpointed_once(spark, sample_dir):
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        all_queries()["search_messages"](spark, sample_dir)
    assert (
        sum("message" in call.args[0].columns for call in checkpoint_spy.call_args_list)
        == 1
    )


def test_upserted_tier_pushes_down_filters_and_excludes_replaced_rows(spark, tmp_path):
    hot = hot_tier(spark, str(tmp_path / "hot"))
    source = FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    old_event = make_event("old", severity="ERROR", processing_time=at(-DAY_IN_MINUTES))
    upsert.bootstrap_hot_tier(
        hot, create_df(spark, [old_event, make_event("calmed", severity="ERROR")])
    )
    unaffected_files = set(tmp_path.rglob("written_date=2024-02-29/*.parquet"))
    source.deliver(build_message_rows([{"event_id": "calmed", "severity": "INFO"}]))
    await_all(
        upsert.upsert_topic(
            FolderTopic(spark, str(source.folder)), hot, f"{tmp_path}/state"
        )
    )

    plan = get_physical_plan(DEFAULT_VIEW.apply(hot.read()))
    assert "In(severity" in find_plan_line(
        plan, "PushedFilters"
    ) and not count_shuffles(plan)
    assert rows(refresh_from_hot_tier(hot).events.select("event_id")) == [("old",)]
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_refresh_derives_lower_bound_from_latest_partition_and_is_exact(
    spark, tmp_path
):
    hot = hot_tier(spark, str(tmp_path / "hot"))
    yesterday = at(-DAY_IN_MINUTES)
    processed_today = [
        make_event(f"e{minute}", at(minute)) for minute in (-9999, 1, 2, 3)
    ]
    processed_yesterday = [
        make_event(f"e{minute}", at(minute), processing_time=yesterday)
        for minute in (-999, 4)
    ]
    hot.load(create_df(spark, processed_today + processed_yesterday))
    with unreadable(tmp_path.rglob("written_date=2024-02-29/*.parquet")):
        latest_df = dashboard.scan_latest_events(
            hot.read(), 2, recent_parts=hot.recent_parts()
        )
    assert "GreaterThanOrEqual(timestamp" in find_plan_line(
        get_physical_plan(latest_df), "PushedFilters"
    )
    assert rows(latest_df.select("event_id")) == [("e4",), ("e3",)]


def test_alert_batch_prunes_history_partitions_for_other_days(spark, tmp_path):
    alerts = FileStreamSource(spark, tmp_path / "alerts", EVENT_SCHEMA)
    labels = FileStreamSource(spark, tmp_path / "labels", LABEL_SCHEMA)
    notifications = monitors.notifications(spark, f"{tmp_path}/sent")
    reviews = AlertReviewTracker(spark, f"{tmp_path}/reviews")

    def process_alerts(*day_offsets):
        timestamps = [at(offset * DAY_IN_MINUTES) for offset in day_offsets]
        alerts.deliver(
            [
                make_event("e", ts, processing_time=ts, severity="CRITICAL")
                for ts in timestamps
            ]
        )
        await_all(
            notifications.follow(alerts.stream(), f"{tmp_path}/throttling"),
            reviews.follow(alerts.stream(), labels.stream(), f"{tmp_path}/reviewing"),
        )

    process_alerts(-5, 0)
    march_1_epoch_day = 19_783
    with unreadable(tmp_path.rglob(f"section={march_1_epoch_day}/*.parquet")):
        process_alerts(-5, 5)
    assert_same_rows(notifications.read().select("alert_count"), [(2,), (1,), (1,)])
    assert reviews.read().count() == 3


def test_bucketed_set_lookup_prunes_buckets(spark, tmp_path):
    members_df = spark.range(2_000).selectExpr("string(id) AS pattern")
    BucketedSet(str(tmp_path), members_df, bucket_bytes=5_000)
    lookup_df = spark.createDataFrame([("7",), ("unseen",)], "pattern string")
    num_buckets = len(list(tmp_path.rglob("bucket=*")))
    bucket_ids = rows(lookup_df.selectExpr(f"pmod(xxhash64(pattern), {num_buckets})"))
    required_dirs = {f"bucket={bucket_id}" for (bucket_id,) in bucket_ids}
    with unreadable(
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name not in required_dirs
    ):
        missing_df = BucketedSet(str(tmp_path), members_df.limit(0)).lacking(lookup_df)
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(missing_df)
        assert rows(missing_df) == [("unseen",)] and num_buckets > 10
