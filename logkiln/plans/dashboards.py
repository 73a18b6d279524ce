"""Dashboard queries over the hot tier."""

from pyspark.sql import DataFrame, SparkSession

from logkiln.operators import dashboard, search
from logkiln.operators.filters import (
    DEFAULT_VIEW,
    EventFilter,
    find_unlisted_filter_values,
)
from logkiln.sources.datasets import read_table

_DEFAULT_SEVERITY_FILTER = EventFilter(severities=DEFAULT_VIEW.severities)
_CORE_SERVICE_FILTER = EventFilter(
    severities=DEFAULT_VIEW.severities,
    services=("CBS", "auth-service", "frontend-api"),
    event_types=("WINDOWS_LOG", "APPLICATION_ERROR", "SERVICE_UNAVAILABLE"),
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    view: EventFilter = DEFAULT_VIEW,
    size: int = dashboard.SNAPSHOT_SIZE,
) -> DataFrame:
    """Compute all dashboard panels from a single snapshot of the latest matching events."""
    return dashboard.refresh(
        read_table(spark, data_dir, "hot_events"), view, size
    ).panels


def latest_events(
    spark: SparkSession, data_dir: str, size: int = dashboard.FETCH_SIZE
) -> DataFrame:
    """Return the latest events with all their fields and no filters applied."""
    return dashboard.list_latest_events(read_table(spark, data_dir, "hot_events"), size)


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default dashboard's event table, oldest first."""
    return dashboard.timeline(read_table(spark, data_dir, "hot_events"))


def filter_events(
    spark: SparkSession, data_dir: str, view: EventFilter = _CORE_SERVICE_FILTER
) -> DataFrame:
    """Return all events matching the selected severities, services and types, for export."""
    return view.apply(read_table(spark, data_dir, "hot_events"))


def latest_events_per_service(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return each service's latest warnings and errors, regardless of other services' volume."""
    latest = dashboard.latest_per_service(
        read_table(spark, data_dir, "hot_events"), size, _DEFAULT_SEVERITY_FILTER
    )
    display_columns = [
        "timestamp",
        "event_id",
        "event_type",
        "severity",
        "message",
        "ai_category",
    ]
    return latest.select("service_name", "position", *display_columns)


def views_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health counts for all open dashboards in a single job."""
    return dashboard.summarize_views(
        read_table(spark, data_dir, "hot_events"),
        read_table(spark, data_dir, "dashboard_views"),
    )


def search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for every saved search, newest first."""
    return search.run_searches(
        read_table(spark, data_dir, "hot_events"),
        read_table(spark, data_dir, "saved_searches"),
    )


def unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find severities, services and event types missing from the dashboard filter options."""
    return find_unlisted_filter_values(read_table(spark, data_dir, "hot_events"))
