"""Group alerts into incidents, transitively linking those close in time with a shared service or user.

To avoid a pairwise self-join, each service's alerts are sessionized first. The service sessions
become graph nodes, and each user session connects the service sessions it shares alerts with.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.events import is_alert, is_failure, all_not_null
from logkiln.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
)
from logkiln.scaling.components import connected_components
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import with_previous
from logkiln.scaling.sessions import (
    covering_span_aggregates,
    compute_slot_spans,
    with_session_start,
)
from logkiln.scratch import materialize


def group_incidents(events: DataFrame, gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Return one row per incident with its time span and its alert, service and user counts."""
    alerts = events.filter(is_alert() & all_not_null("timestamp")).select(
        "event_id",
        "timestamp",
        F.nullif("service_name", F.lit("")).alias("service"),
        F.nullif("user_id", F.lit("")).alias("user"),
    )
    has_link_key = all_not_null("service") | all_not_null("user")

    # Pre-aggregate to one cell per service, user and time slot, as those alerts are all connected.
    cells = compute_slot_spans(
        alerts.filter(has_link_key),
        ["service", "user"],
        gap,
        F.min("event_id").alias("least_event_id"),
        F.count("*").alias("alert_count"),
    )
    cells = materialize(cells.withColumn("cell", F.monotonically_increasing_id()))
    cells = _with_session_node(cells, gap)
    components = connected_components(_build_user_session_edges(cells, gap))
    linked_incidents = (
        skew_safe_join(cells, components, ["node"], "left")
        .groupBy(F.coalesce("component", "node").alias("incident"))
        .agg(
            *covering_span_aggregates(),
            F.min("least_event_id").alias("least_event_id"),
            F.sum("alert_count").alias("alert_count"),
            F.count_distinct("service").alias("service_count"),
            F.count_distinct("user").alias("user_count"),
        )
        .drop("incident")
    )
    singleton_incidents = alerts.filter(~has_link_key).select(
        F.col("timestamp").alias("first_time"),
        F.col("timestamp").alias("last_time"),
        F.col("event_id").alias("least_event_id"),
        F.lit(1).alias("alert_count"),
        F.lit(0).alias("service_count"),
        F.lit(0).alias("user_count"),
    )
    return linked_incidents.unionByName(singleton_incidents)


def failure_paths(events: DataFrame, max_delay: timedelta = 5 * MINUTE) -> DataFrame:
    """Count cross-service transitions between each user's consecutive failures.

    A one-way transition seen for many users suggests that the second service depends on the first.
    """
    has_user_and_service = (F.col("user_id") != "") & (F.col("service_name") != "")
    sort_keys = ["timestamp", "service_name"]
    failures = events.filter(
        is_failure() & has_user_and_service & all_not_null("timestamp")
    )
    distinct_failures = materialize(failures.select("user_id", *sort_keys).distinct())
    from_service = F.col("previous.service_name")
    delay = micros_between("previous.timestamp", "timestamp")
    return (
        with_previous(
            distinct_failures,
            ["user_id"],
            sort_keys,
            time_bucket_index("timestamp", HOUR),
        )
        .filter(
            (from_service != F.col("service_name"))
            & delay.between(1, to_micros(max_delay))
        )
        .groupBy(
            from_service.alias("from_service"),
            F.col("service_name").alias("to_service"),
        )
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.avg(delay / to_micros(SECOND)).alias("mean_delay_seconds"),
        )
    )


def _with_session_node(cells: DataFrame, gap: timedelta) -> DataFrame:
    """Add `node`: the minimum cell ID in the service session, or the cell's own ID if it has none."""
    sessionized = _with_session_min(cells, "service", "cell", gap)
    return sessionized.withColumn("node", F.coalesce("least", "cell")).drop("least")


def _build_user_session_edges(cells: DataFrame, gap: timedelta) -> DataFrame:
    """Build an edge from each node in a user session to that session's minimum node."""
    sessionized = _with_session_min(
        cells.filter(all_not_null("user")), "user", "node", gap
    )
    return sessionized.select(F.col("node").alias("a"), F.col("least").alias("b"))


def _with_session_min(
    cells: DataFrame, key: str, column: str, gap: timedelta
) -> DataFrame:
    """Sessionize cells by `key` and add `least`, the minimum of `column` in each session."""
    slot_keys = [key, "slot"]
    keyed_cells = cells.filter(all_not_null(key))
    spans = keyed_cells.groupBy(*slot_keys).agg(
        *covering_span_aggregates(), F.min(column).alias("least")
    )
    session_min = F.min("least").over(Window.partitionBy(key, "session_start"))
    sessions = with_session_start(spans, [key], gap).select(
        *slot_keys, session_min.alias("least")
    )
    return skew_safe_join(cells, sessions, slot_keys, "left")
