"""Dashboard queries and aggregations.

A dashboard aggregates a snapshot of the latest matching events rather than the full table.
Unpartitioned windows in this module are applied only to such bounded snapshots.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.events import (
    HEALTH_COLUMNS,
    health_counts,
    is_anomaly,
    is_critical,
    is_error,
    newest_first,
    all_not_null,
    recency_sort_columns,
)
from logkiln.functions.times import (
    MINUTE,
    format_utc_seconds,
    time_bucket_index,
    time_bucket_start,
)
from logkiln.operators.filters import DEFAULT_VIEW, MATCH_ALL, EventFilter
from logkiln.operators.trends import fill_minutes, per_minute
from logkiln.scaling.fan_in import limit_partitions
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import top_n_per_key
from logkiln.schemas import EVENT_COLUMNS, FACETS
from logkiln.scratch import materialize, materialize_and_measure

FETCH_SIZE = 1000
SNAPSHOT_SIZE = 500

PANELS_SCHEMA = "panel string, label string, position int, event_count bigint"

_MINUTE_LABEL_LENGTH = len("2024-03-01 08:00")


@dataclass(frozen=True)
class Dashboard:
    """The result of a refresh: the snapshot's `events`, oldest first, and its aggregated `panels`."""

    events: DataFrame
    panels: DataFrame


def scan_latest_events(
    events: DataFrame,
    size: int,
    view: EventFilter = MATCH_ALL,
    tiebreakers: Sequence[str] = (),
    recent_parts: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest `size` matching events from a stored table.

    The first scan reads only the timestamp and filter columns to find a lower time bound. It stops
    at the first predicate in `recent_parts` that matches enough events. The second scan uses file
    statistics to skip older data.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    return take_latest_events(
        _filter_recent_minutes(view.apply(events), size, recent_parts),
        size,
        tiebreakers,
    )


def take_latest_events(
    events: DataFrame, size: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest `size` events in a single pass, using a per-task top-N."""
    return (
        limit_partitions(events)
        .select(*EVENT_COLUMNS)
        .orderBy(*newest_first(tiebreakers))
        .limit(size)
    )


def list_latest_events(
    events: DataFrame, size: int = FETCH_SIZE, view: EventFilter = MATCH_ALL
) -> DataFrame:
    """Return the latest matching events, numbered by `position`, newest first."""
    return _rank_events(scan_latest_events(events, size, view), newest_first())


def timeline(
    events: DataFrame,
    size: int = SNAPSHOT_SIZE,
    view: EventFilter = DEFAULT_VIEW,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the latest matching events, numbered by `position`, oldest first."""
    return rank_oldest_first(
        scan_latest_events(events, size, view, tiebreakers), tiebreakers
    )


def rank_oldest_first(
    snapshot: DataFrame, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add a `position` row number to a snapshot's events, oldest first."""
    return _rank_events(
        snapshot, [F.asc(name) for name in recency_sort_columns(tiebreakers)]
    )


def latest_per_service(
    events: DataFrame, size: int, view: EventFilter = MATCH_ALL
) -> DataFrame:
    """Return the latest matching events per service, so noisy services cannot crowd out others."""
    return top_n_per_key(view.apply(events), ["service_name"], newest_first(), size)


def refresh(
    events: DataFrame,
    view: EventFilter = DEFAULT_VIEW,
    size: int = SNAPSHOT_SIZE,
    tiebreakers: Sequence[str] = (),
    recent_parts: Sequence[Column] = (),
) -> Dashboard:
    """Build a dashboard from one materialized snapshot, so panels agree despite concurrent writes."""
    snapshot = materialize(
        rank_oldest_first(
            scan_latest_events(events, size, view, tiebreakers, recent_parts),
            tiebreakers,
        )
    )
    return Dashboard(snapshot, panels(snapshot))


def panels(snapshot: DataFrame) -> DataFrame:
    """Union a snapshot's health counts, type and severity distributions, and per-minute trend."""
    snapshot = snapshot.coalesce(1)
    trend = fill_minutes(per_minute(snapshot)).select(
        F.lit("minute").alias("panel"),
        F.substring(format_utc_seconds("minute"), 1, _MINUTE_LABEL_LENGTH).alias(
            "label"
        ),
        F.col("position").cast("int"),
        "event_count",
    )
    return _aggregate_panel_counts(snapshot).unionByName(trend)


def summarize_views(
    events: DataFrame, views: DataFrame, size: int = SNAPSHOT_SIZE
) -> DataFrame:
    """Compute health counts for every view's snapshot, using two scans in total.

    Events with the same severity, service and type match the same views, and only the latest
    `size` of them can appear in any snapshot, so only those are joined to the views.
    """
    facet_counts = events.groupBy(*FACETS).agg(F.count("*").alias("events"))
    view_matches = materialize_and_measure(_join_matching_views(facet_counts, views))
    totals = view_matches.rows.groupBy("view_id").agg(
        F.sum("events").alias("matching_events")
    )

    latest_by_facets = top_n_per_key(events, FACETS, newest_first(), size)
    candidates = skew_safe_join(latest_by_facets, view_matches, FACETS)
    snapshot_stats = (
        top_n_per_key(candidates, ["view_id"], newest_first(), size)
        .groupBy("view_id")
        .agg(*health_counts(), F.min("timestamp").alias("oldest_time"))
    )
    return (
        views.select("view_id")
        .join(totals, "view_id", "left")
        .join(snapshot_stats, "view_id", "left")
        .fillna(0, ["matching_events", *HEALTH_COLUMNS])
    )


def _filter_recent_minutes(
    events: DataFrame, size: int, predicates: Sequence[Column]
) -> DataFrame:
    """Filter to recent minutes holding at least `size` events, or return all if there are too few."""
    minute = time_bucket_index("timestamp", MINUTE).alias("minute")
    for predicate in (*predicates, F.lit(True)):
        counts = (
            events.filter(predicate & all_not_null("timestamp")).groupBy(minute).count()
        )
        running_total = 0
        for minute_index, count in counts.orderBy(F.desc("minute")).take(size):
            running_total += count
            if running_total >= size:
                return events.filter(
                    F.col("timestamp") >= time_bucket_start(F.lit(minute_index), MINUTE)
                )
    return events


def _rank_events(snapshot: DataFrame, order: list[Column]) -> DataFrame:
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return snapshot.select(position, *EVENT_COLUMNS)


def _aggregate_panel_counts(snapshot: DataFrame) -> DataFrame:
    """Compute the summary counts and the event type and severity distributions in a single pass."""
    always_true = F.lit(True)
    conditions = dict(
        total=always_true,
        critical=is_critical(),
        error=is_error(),
        anomaly=is_anomaly(),
    )

    def build_entry(
        panel: str, label: Column, condition: Column, sort_index: int = 0
    ) -> Column:
        fields = {
            "panel": F.lit(panel),
            "label": label,
            "place": F.lit(sort_index),
            "counts": condition,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    panel_entries = F.array(
        *(
            build_entry("summary", F.lit(name), conditions[name], i)
            for i, name in enumerate(conditions)
        ),
        *(
            build_entry(column, F.col(column), always_true)
            for column in ("event_type", "severity")
        ),
    )

    # A placeholder row ensures that an empty snapshot still produces summary rows with zero counts.
    placeholder = snapshot.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("is_event")
    )
    panel_window = Window.partitionBy("panel").orderBy(
        "place", F.desc("event_count"), "label"
    )
    return (
        snapshot.withColumn("is_event", always_true)
        .unionByName(placeholder, allowMissingColumns=True)
        .coalesce(1)
        .select("is_event", F.inline(panel_entries))
        .filter(all_not_null("label"))
        .groupBy("panel", "label", "place")
        .agg(F.count_if(F.col("is_event") & F.col("counts")).alias("event_count"))
        .select(
            "panel",
            "label",
            F.row_number().over(panel_window).alias("position"),
            "event_count",
        )
    )


def _join_matching_views(facet_counts: DataFrame, views: DataFrame) -> DataFrame:
    """Equi-join facet combinations to matching views, using a null join key for 'any service'."""
    any_service = F.array(F.lit(None).cast("string"))
    selected_services = F.array_distinct(F.array_compact("service_names"))
    view_keys = F.when(F.size("service_names") == 0, any_service).otherwise(
        selected_services
    )
    event_keys = F.array_union(F.array("service_name"), any_service)

    def matches_filter(filter_column: str, column: str) -> Column:
        return (F.size(filter_column) == 0) | F.array_contains(
            filter_column, F.col(column)
        )

    return (
        skew_safe_join(
            facet_counts.withColumn("service", F.explode(event_keys)),
            views.withColumn("service", F.explode(view_keys)).drop("service_names"),
            ["service"],
        )
        .filter(
            matches_filter("severities", "severity")
            & matches_filter("event_types", "event_type")
        )
        .select("view_id", *facet_counts.columns)
    )
