"""Test that streaming results match batch results across micro-batches, a crash and a restart."""

import time
from dataclasses import replace
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logkiln.jobs.end_to_end import build_ingest_job
from logkiln.operators import dashboard
from logkiln.operators.codec import decode
from logkiln.operators.enrichment import enrich
from logkiln.operators.filters import DEFAULT_VIEW, MATCH_ALL
from logkiln.operators.patterns import get_distinct_patterns
from logkiln.plans import sql
from logkiln.plans.ingestion import stream_dedupe_messages, stream_two_tiers
from logkiln.plans.live import stream_throttle_alerts
from logkiln.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from logkiln.sources.datasets import TABLE_SCHEMAS, read_table
from logkiln.sources.parquet_table import ParquetTable
from logkiln.sources.tiers import hot_tier
from logkiln.sources.topics import FolderTopic
from logkiln.streaming import dedupe, monitors, notices, replay, upsert
from logkiln.streaming.control import await_all, consume
from logkiln.streaming.dashboard import LiveDashboard
from logkiln.streaming.ingest import publish_lines
from logkiln.streaming.reviews import AlertReviewTracker
from tests import awkward_data
from tests.builders import (
    FileStreamSource,
    at,
    build_message_rows,
    make_event,
    remove_last_commit,
    create_df,
    session_settings,
)
from tests.compare import (
    assert_same_rows,
    create_duckdb_connection,
    collect_records,
    rows,
    run_sql,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": 1}


class StreamRecoveryHarness:
    """Streams the edge-case tables in three chunks, simulating a crash after the second."""

    def __init__(self, spark, base_dir, data_dir):
        self.spark = spark
        self.folder = base_dir
        self.data_dir = data_dir
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self._feeds = []

    def feed(self, table_name, order=None):
        records = awkward_data.generate_tables()[table_name]
        records = sorted(records, key=order) if order else records
        chunk_size = len(records) // 3
        source = FileStreamSource(
            self.spark, self.folder / table_name, TABLE_SCHEMAS[table_name]
        )
        self._feeds.append(
            (
                source,
                [
                    records[:chunk_size],
                    records[chunk_size : 2 * chunk_size],
                    records[2 * chunk_size :],
                ],
            )
        )
        return source

    def topic(self, order=None):
        topic_dir = self.feed("topic_messages", order).folder
        return FolderTopic(self.spark, str(topic_dir), ONE_FILE_PER_TRIGGER)

    def run(self, start):
        for source, chunks in self._feeds:
            source.deliver(*chunks[:2])
        await_all(start())
        remove_last_commit(self.folder / "checkpoint")
        for source, chunks in self._feeds:
            source.deliver(chunks[2])
        await_all(start())

    def check(self, actual_df, query_name):
        expected = run_sql(
            create_duckdb_connection(self.data_dir), sql.load_statement(query_name)
        )
        assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.fixture
def trial(spark, tmp_path, awkward_dir):
    return StreamRecoveryHarness(spark, tmp_path, awkward_dir)


@pytest.mark.parametrize(
    ("open_monitor", "query"),
    [
        (monitors.status_board, "stream_service_status"),
        (monitors.error_rates, "stream_error_rate_windows"),
        (monitors.alert_episodes, "stream_alert_episodes"),
    ],
)
def test_event_monitors_match_batch_after_restart(spark, trial, open_monitor, query):
    events_df = trial.feed("hot_events").stream()
    trial.run(
        lambda: open_monitor(spark, trial.output).follow(events_df, trial.checkpoint)
    )
    trial.check(open_monitor(spark, trial.output).read(), query)


def test_notifications_match_batch_after_restart(spark, trial):
    events_df = trial.feed(
        "hot_events", order=lambda row: row["timestamp"] or at(0)
    ).stream()
    trial.run(
        lambda: monitors.notifications(spark, trial.output).follow(
            events_df, trial.checkpoint
        )
    )
    trial.check(
        monitors.notifications(spark, trial.output).read(), "stream_throttle_alerts"
    )


def test_late_alert_merges_into_notification_only_within_throttle_window(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "events", EVENT_SCHEMA)
    batches = [(30,), (0, 20, 21), (40,), (39, -10)]
    source.deliver(
        *(
            [make_event(timestamp=at(minute), severity="CRITICAL") for minute in batch]
            for batch in batches
        )
    )
    monitor = monitors.notifications(spark, str(tmp_path / "sent"))
    await_all(monitor.follow(source.stream(), str(tmp_path / "checkpoint")))
    expected = [(at(-10), 1), (at(0), 1), (at(20), 1), (at(30), 3), (at(40), 1)]
    assert_same_rows(monitor.read().select("sent_at", "alert_count"), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (stream_throttle_alerts, "hot_events"),
        (stream_dedupe_messages, "topic_messages"),
    ],
)
def test_order_dependent_queries_handle_interleaved_files_in_small_batches(
    spark, trial, query, table
):
    records = awkward_data.generate_tables()[table][::-1]
    source = FileStreamSource(
        spark, trial.folder / f"{table}.parquet", TABLE_SCHEMAS[table]
    )
    source.deliver(*(records[offset::4] for offset in range(4)))
    await_all_patch = patch.object(replay, "await_all", wraps=await_all)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ), await_all_patch as await_all_spy:
        trial.check(query(spark, str(trial.folder), batch_bytes=1), query.__name__)
    assert await_all_spy.call_count == 3


def test_new_patterns_match_batch_after_restart(spark, trial):
    known_patterns_df = get_distinct_patterns(
        read_table(spark, trial.data_dir, "cold_events")
    )
    open_monitor = partial(
        monitors.new_patterns, spark, trial.output, known_patterns_df
    )
    events_df = decode(trial.topic().read_stream())
    trial.run(lambda: open_monitor().follow(events_df, trial.checkpoint))
    trial.check(open_monitor().read(), "stream_new_patterns")


def test_alert_routing_matches_batch_after_restart(spark, trial):
    topic = trial.topic()
    destinations = notices.open_alert_destinations(spark, trial.output)
    trial.run(lambda: notices.route_alerts(topic, destinations, trial.checkpoint))
    trial.check(destinations.read(), "stream_route_alerts")
    partition_dirs = sorted(
        path.name for path in (trial.folder / "output").glob("ai_category=*")
    )
    assert partition_dirs == ["ai_category=ANOMALY", "ai_category=CRITICAL_ANOMALY"]


def test_saved_search_notifications_match_batch_after_restart(spark, trial):
    topic = trial.topic()
    sink = notices.open_search_notices(spark, trial.output)
    searches_df = read_table(spark, trial.data_dir, "saved_searches")
    trial.run(
        lambda: notices.watch_searches(topic, searches_df, sink, trial.checkpoint)
    )
    trial.check(sink.read(), "stream_search_watch")


def test_deduplication_matches_batch_after_restart(spark, trial):
    topic = trial.topic(order=lambda row: (row["appended_at"], row["record_id"]))
    sink = dedupe.open_deduplicated_events(spark, trial.output)
    trial.run(lambda: dedupe.deduplicate_topic(topic, sink, trial.checkpoint))
    trial.check(sink.read(), "stream_dedupe_messages")
    assert "RocksDB" in (trial.folder / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_upserts_match_batch_after_restart(spark, trial):
    topic = trial.topic()

    def start_query():
        hot_table = hot_tier(spark, trial.output)
        upsert.bootstrap_hot_tier(
            hot_table, read_table(spark, trial.data_dir, "hot_events")
        )
        return upsert.upsert_topic(topic, hot_table, trial.checkpoint)

    trial.run(start_query)
    trial.check(
        upsert.read_with_origin(hot_tier(spark, trial.output)), "hot_tier_upsert"
    )


def test_alert_reviews_match_batch_after_restart(spark, trial):
    streams = [
        trial.feed(table_name).stream() for table_name in ("hot_events", "event_labels")
    ]
    trial.run(
        lambda: AlertReviewTracker(spark, trial.output).follow(
            *streams, trial.checkpoint
        )
    )
    trial.check(AlertReviewTracker(spark, trial.output).read(), "stream_alert_reviews")


def test_log_lines_are_published_exactly_once_after_restart(spark, trial):
    lines_df = trial.feed("log_lines").stream()
    topic = FolderTopic(spark, trial.output)
    trial.run(lambda: publish_lines(lines_df, ["line_id"], topic, trial.checkpoint))
    expected = run_sql(
        create_duckdb_connection(trial.data_dir),
        sql.load_statement("stream_publish_log_lines"),
    )
    compared_columns = ["event_id", "message"]
    assert_same_rows(
        decode(topic.read()).select(compared_columns), expected.select(compared_columns)
    )
    assert topic.read().select("record_id").distinct().count() == expected.num_rows


def test_live_dashboard_matches_batch_and_rejects_view_change(spark, trial):
    open_dashboard = partial(LiveDashboard, spark, trial.output, size=9)
    source = trial.feed("hot_events")
    trial.run(
        lambda: open_dashboard().follow(
            source.stream(), trial.checkpoint, interval=None
        )
    )
    expected = dashboard.refresh(
        read_table(spark, trial.data_dir, "hot_events"), DEFAULT_VIEW, 9
    )
    assert_same_rows(open_dashboard().read().events, expected.events)
    assert_same_rows(open_dashboard().read().panels, expected.panels)
    with pytest.raises(ValueError, match="was started with the view"):
        open_dashboard(view=MATCH_ALL).follow(
            source.stream(), trial.checkpoint, interval=None
        )


@pytest.mark.parametrize("seconds", [4, 61])
def test_live_dashboard_rejects_out_of_range_refresh_interval(spark, trial, seconds):
    with pytest.raises(ValueError, match="5 to 60"):
        events_df = trial.feed("hot_events").stream()
        LiveDashboard(spark, trial.output).follow(events_df, trial.checkpoint, seconds)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_every_message_is_written_to_both_tiers(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected_sql = """
        WITH unscored AS {{decoded}}
        SELECT tier, timestamp, event_id,
          if(tier = 'cold', nullif(event_type, ''), event_type),
          if(tier = 'cold', nullif(service_name, ''), service_name),
          severity, message, cpu_usage, memory_usage_mb, disk_io_rate, network_latency_ms,
          user_id, score, category
        FROM (SELECT *, unnest(['hot', 'cold']) AS tier FROM {{by_rule}})"""
    stored_df = stream_two_tiers(spark, data_dir).filter("processing_time IS NOT NULL")
    assert_same_rows(
        stored_df.drop("processing_time"),
        run_sql(create_duckdb_connection(data_dir), expected_sql),
    )


@pytest.mark.parametrize(
    ("starts", "backlog", "expected"),
    [
        (["latest", "latest"], ["old"], ["new"]),
        (["latest", "latest"], ["older", "old"], ["new"]),
        (["latest", "latest"], [], ["new"]),
        (["earliest", "latest"], ["old"], ["new", "old"]),
    ],
)
def test_starting_position_applies_only_to_first_run(
    spark, tmp_path, starts, backlog, expected
):
    source = FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    topic = FolderTopic(spark, str(source.folder), ONE_FILE_PER_TRIGGER)
    sink = hot_tier(spark, str(tmp_path / "hot"))
    for start, event_ids in zip(starts, [backlog, ["new"]], strict=True):
        source.deliver(
            *(build_message_rows([{"event_id": event_id}]) for event_id in event_ids)
        )
        await_all(
            consume(topic, enrich, sink, str(tmp_path / "checkpoint"), start=start)
        )
    assert sorted(row["event_id"] for row in collect_records(sink.read())) == expected


def test_running_job_ingests_new_messages(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    job = build_ingest_job(spark, str(tmp_path))
    queries = job.start(hot_interval=0, cold_interval=0.5)
    try:
        source.deliver(
            build_message_rows([{"event_id": "a", "service_name": "x" * 5000}])
        )
        deadline = time.monotonic() + 60
        while job.hot.read().isEmpty() or job.cold.read().isEmpty():
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
    finally:
        for query in queries:
            query.stop()
    assert rows(job.cold.read().select("service_name")) == [("x" * 5000,)]


def test_writer_failure_propagates_and_stops_other_writers(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "events", EVENT_SCHEMA)
    source.deliver([make_event()])

    def start_query(table_name, events_df):
        table = ParquetTable(spark, str(tmp_path / table_name), EVENT_SCHEMA)
        return table.append_stream(
            events_df, str(tmp_path / f"{table_name}-checkpoint"), interval=0
        )

    healthy_query = start_query("healthy", source.stream())
    failing_query = start_query(
        "failing", source.stream().filter(F.raise_error("disk full").isNull())
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_writer_startup_failure_leaves_no_active_queries(spark, tmp_path):
    FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    append_only_table = ParquetTable(spark, str(tmp_path / "loaded"), EVENT_SCHEMA)
    job = replace(build_ingest_job(spark, str(tmp_path)), cold=append_only_table)
    job.cold.load(create_df(spark, [make_event()]))
    with pytest.raises(ValueError, match="would hide"):
        job.start(hot_interval=0, cold_interval=0)
    assert not spark.streams.active
