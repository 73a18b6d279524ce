"""Queries for alerting, incident detection and notification throttling over stored events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logkiln.functions.times import utc
from logkiln.operators import (
    alerts,
    budgets,
    incidents,
    metrics,
    outages,
    throttling,
    trends,
    verdicts,
)
from logkiln.sources.datasets import read_table


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all anomalies and critical events in the hot tier, with a message preview."""
    event_columns = ["event_id", "timestamp", "service_name", "event_type", "severity"]
    alert_columns = ["ai_score", "ai_category", "reason", "preview"]
    return alerts.select_alerts(read_table(spark, data_dir, "hot_events")).select(
        *event_columns, *alert_columns
    )


def alert_last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the last known resource metrics of its service."""
    return alerts.with_last_readings(read_table(spark, data_dir, "hot_events"))


def throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to one notification every ten minutes per service and event type."""
    return throttling.throttle(read_table(spark, data_dir, "hot_events"))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into incidents, which can span services linked by shared users."""
    return incidents.group_incidents(read_table(spark, data_dir, "hot_events"))


def error_propagation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how users' errors tend to propagate between services, for root cause analysis."""
    return incidents.failure_paths(read_table(spark, data_dir, "cold_events"))


def silent_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in each service's logs."""
    return outages.find_logging_gaps(read_table(spark, data_dir, "hot_events"))


def service_availability(
    spark: SparkSession,
    data_dir: str,
    since: datetime = utc(2024, 2, 15),
    until: datetime = utc(2024, 3, 15),
) -> DataFrame:
    """Compute each service's daily uptime from its service-unavailable and healthy events."""
    return outages.compute_daily_availability(
        read_table(spark, data_dir, "cold_events"), since, until
    )


def outage_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resource events in the ten minutes before each service-unavailable event."""
    return outages.count_outage_precursors(read_table(spark, data_dir, "cold_events"))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per service and minute, flagging spikes relative to the preceding hour."""
    return trends.detect_failure_spikes(read_table(spark, data_dir, "cold_events"))


def error_budget_burn(
    spark: SparkSession, data_dir: str, budget: float = 0.05
) -> DataFrame:
    """Compute each service's error budget burn rate and flag when it should trigger a page."""
    return budgets.burn_rates(read_table(spark, data_dir, "cold_events"), budget)


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each service's resource metrics."""
    return metrics.detect_outliers(read_table(spark, data_dir, "cold_events"))


def alert_review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily alert review outcomes, mean time to review and confirmation rate."""
    history = verdicts.build_case_history(
        read_table(spark, data_dir, "hot_events"),
        read_table(spark, data_dir, "event_labels"),
    )
    return verdicts.compute_daily_turnaround(verdicts.compute_alert_outcomes(history))
