"""Select alerts, enrich them with recent metrics, and sessionize them into episodes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import is_alert, is_anomaly, is_critical, all_not_null
from logkiln.functions.numbers import finite
from logkiln.functions.text import preview
from logkiln.functions.times import MINUTE, to_micros, micros_between, time_bucket_index
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import compute_running_aggregates
from logkiln.scaling.sessions import (
    covering_span_aggregates,
    compute_slot_spans,
    with_session_start,
)
from logkiln.schemas import METRICS
from logkiln.scratch import materialize

EPISODE_GAP = 5 * MINUTE

EPISODES_SCHEMA = (
    "service_name string, first_time timestamp, last_time timestamp, "
    "alert_count bigint, critical_count bigint, peak_score double"
)


def select_alerts(events: DataFrame) -> DataFrame:
    """Filter events to alerts and add `reason` and `preview`. Supports streaming DataFrames."""
    reason = (
        F.when(is_anomaly() & is_critical(), "both")
        .when(is_anomaly(), "anomaly")
        .otherwise("critical")
    )
    return events.filter(is_alert()).withColumns(
        {"reason": reason, "preview": preview("message")}
    )


def with_last_readings(
    events: DataFrame, max_age: timedelta = 15 * MINUTE
) -> DataFrame:
    """Return every alert with its service's latest finite value of each metric within `max_age`.

    This is an as-of join that avoids building alert-reading pairs: both are aggregated to one
    row per service and timestamp, and the readings are then forward-filled.
    """
    join_keys = ["service_name", "timestamp"]
    has_reading = F.coalesce(*METRICS).isNotNull()

    def attach_timestamp(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct("timestamp", value.alias("value")))

    def get_value_if_recent(reading: Column) -> Column:
        age = micros_between(reading["timestamp"], "timestamp")
        return F.when(age <= to_micros(max_age), reading["value"])

    timeline = materialize(
        events.filter(all_not_null(*join_keys) & (is_alert() | has_reading))
        .groupBy(*join_keys)
        .agg(
            F.bool_or(is_alert()).alias("alerted"),
            *(
                attach_timestamp(F.max(finite(metric))).alias(metric)
                for metric in METRICS
            ),
        )
    )
    forward_filled = compute_running_aggregates(
        timeline,
        keys=["service_name"],
        order=["timestamp"],
        block=time_bucket_index("timestamp", MINUTE),
        folds=dict.fromkeys(METRICS, F.max),
    )
    latest_readings = forward_filled.filter("alerted").select(
        *join_keys,
        *(get_value_if_recent(F.col(metric)).alias(metric) for metric in METRICS),
    )
    alerts = events.filter(is_alert()).select(
        "event_id", "timestamp", "service_name", "severity"
    )
    return skew_safe_join(alerts, latest_readings, join_keys, "left")


def episodes(events: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize each service's alerts, starting a new episode when inactivity exceeds `gap`."""
    spans = compute_slot_spans(
        events.filter(is_alert()),
        ["service_name"],
        gap,
        F.count("*").alias("alert_count"),
        F.count_if(is_critical()).alias("critical_count"),
        F.max("ai_score").alias("peak_score"),
    )
    return merge_episodes(spans, gap)


def merge_episodes(parts: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Merge each service's partial episodes that overlap or are at most `gap` apart."""
    return (
        with_session_start(parts, ["service_name"], gap)
        .groupBy("service_name", "session_start")
        .agg(
            *covering_span_aggregates(),
            F.sum("alert_count").alias("alert_count"),
            F.sum("critical_count").alias("critical_count"),
            F.max("peak_score").alias("peak_score"),
        )
        .drop("session_start")
    )
