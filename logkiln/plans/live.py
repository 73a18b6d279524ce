"""Streaming queries that monitor events: live tables, alert routing and saved searches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.events import health_counts, is_alert
from logkiln.operators.codec import decode
from logkiln.operators.patterns import get_distinct_patterns
from logkiln.operators.throttling import THROTTLE_KEYS
from logkiln.scratch import new_scratch_path
from logkiln.sources.datasets import open_topic, read_table, stream_table
from logkiln.streaming import monitors, notices
from logkiln.streaming.control import await_all
from logkiln.streaming.dashboard import LiveDashboard
from logkiln.streaming.replay import replay_in_order
from logkiln.streaming.reviews import AlertReviewTracker


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the default dashboard as events arrive, and summarize its final snapshot."""
    scratch_dir = new_scratch_path(spark, "dashboard")
    dashboard = LiveDashboard(spark, scratch_dir)
    events = stream_table(spark, data_dir, "hot_events")
    await_all(dashboard.follow(events, f"{scratch_dir}/checkpoint", interval=None))
    return dashboard.read().events.agg(
        *health_counts(),
        F.min("timestamp").alias("oldest_time"),
        F.max("timestamp").alias("newest_time"),
    )


def stream_events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute event counts directly from the topic."""
    events = decode(
        open_topic(spark, data_dir).read_stream(), ["timestamp", "event_id"]
    )
    return _run_monitor_to_completion(monitors.minute_trend, events)


def stream_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts and the latest event for each service."""
    return _run_monitor_to_completion(
        monitors.status_board, stream_table(spark, data_dir, "hot_events")
    )


def stream_error_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's error rate over five-minute sliding windows."""
    return _run_monitor_to_completion(
        monitors.error_rates, stream_table(spark, data_dir, "hot_events")
    )


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each service's alerts into episodes, so that each incident is reported once."""
    return _run_monitor_to_completion(
        monitors.alert_episodes, stream_table(spark, data_dir, "hot_events")
    )


def stream_throttle_alerts(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Throttle incoming alerts to at most one notification per service and type in ten minutes."""
    scratch_dir = new_scratch_path(spark, "notifications")
    monitor = monitors.notifications(spark, f"{scratch_dir}/table")
    start_query = partial(monitor.follow, checkpoint=f"{scratch_dir}/checkpoint")
    order = ["timestamp", "event_id"]
    alerts = read_table(spark, data_dir, "hot_events").filter(is_alert())
    replay_df = alerts.select(*order, *THROTTLE_KEYS, "severity", "ai_category")
    replay_in_order(replay_df, order, start_query, batch_bytes)
    return monitor.read()


def stream_new_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect message patterns on the topic that do not appear in the archive."""
    known_patterns = get_distinct_patterns(read_table(spark, data_dir, "cold_events"))
    events = decode(
        open_topic(spark, data_dir).read_stream(), ["service_name", "message"]
    )
    return _run_monitor_to_completion(
        partial(monitors.new_patterns, known=known_patterns), events
    ).drop("first_record")


def stream_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the topic's anomalies to one destination per category, and return the routed alerts."""
    scratch_dir = new_scratch_path(spark, "alerts")
    destinations = notices.open_alert_destinations(spark, f"{scratch_dir}/alerts")
    topic = open_topic(spark, data_dir)
    await_all(notices.route_alerts(topic, destinations, f"{scratch_dir}/checkpoint"))
    return destinations.read()


def stream_search_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification for every incoming message that matches a saved search."""
    scratch_dir = new_scratch_path(spark, "watch")
    topic = open_topic(spark, data_dir)
    searches = read_table(spark, data_dir, "saved_searches")
    store = notices.open_search_notices(spark, f"{scratch_dir}/notices")
    await_all(
        notices.watch_searches(topic, searches, store, f"{scratch_dir}/checkpoint")
    )
    return store.read()


def stream_alert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which alerts analysts confirmed, dismissed, or did not review within a day."""
    scratch_dir = new_scratch_path(spark, "reviews")
    tracker = AlertReviewTracker(spark, scratch_dir)
    events = stream_table(spark, data_dir, "hot_events")
    labels = stream_table(spark, data_dir, "event_labels")
    await_all(tracker.follow(events, labels, f"{scratch_dir}/checkpoint"))
    return tracker.read()


def _run_monitor_to_completion(
    monitor_factory: Callable[[SparkSession, str], monitors.Monitor], events: DataFrame
) -> DataFrame:
    scratch_dir = new_scratch_path(events.sparkSession, "monitor")
    monitor = monitor_factory(events.sparkSession, f"{scratch_dir}/table")
    await_all(monitor.follow(events, f"{scratch_dir}/checkpoint"))
    return monitor.read()
