"""Service outage analysis: logging gaps, daily availability and outage precursors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null
from logkiln.functions.numbers import floor_div, sum_or_zero
from logkiln.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_time,
    time_bucket_index,
    time_bucket_start,
)
from logkiln.scaling.ordered import compute_running_aggregates, with_previous
from logkiln.scaling.sessions import compute_slot_spans
from logkiln.scratch import materialize

_OUTAGE_EVENT_TYPE = "SERVICE_UNAVAILABLE"
_PRECURSOR_EVENT_TYPES = {
    "cpu_spikes": "CPU_SPIKE",
    "memory_leaks": "MEMORY_LEAK",
    "disk_overloads": "DISK_OVERLOAD",
    "latency_events": "NETWORK_LATENCY",
}


def find_logging_gaps(events: DataFrame, gap_threshold: timedelta = HOUR) -> DataFrame:
    """Find intervals longer than `gap_threshold` in which a service logged nothing.

    A gap is `ongoing` if it is still open at the latest event across all services.
    """
    service_events = events.filter(all_not_null("service_name"))
    spans = materialize(
        compute_slot_spans(service_events, ["service_name"], gap_threshold)
    )
    max_event_time = spans.agg(F.max("last_time")).scalar()
    next_span_start = F.lead("first_time").over(
        Window.partitionBy("service_name").orderBy("slot")
    )
    gap_micros = micros_between("last_time", "silent_until")
    return (
        spans.withColumn("resumed", next_span_start)
        .withColumn("silent_until", F.coalesce("resumed", max_event_time))
        .filter(gap_micros > to_micros(gap_threshold))
        .select(
            "service_name",
            F.col("last_time").alias("silent_from"),
            "silent_until",
            floor_div(gap_micros, to_micros(SECOND)).alias("silent_seconds"),
            F.col("resumed").isNull().alias("ongoing"),
        )
    )


def compute_daily_availability(
    events: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Compute each service's outage count and availability per UTC day overlapping the period.

    A service is down from an outage event, however old, until its next non-outage INFO event.
    Outage events take precedence on timestamp ties. Only state changes are summed: a change at the
    start of a day applies to the whole day, and multi-day outages need not be exploded by day.
    """
    time = F.col("timestamp")
    day = F.col("day")
    change = F.col("change")
    first_day = time_bucket_index(timestamp_literal(since), DAY)
    last_day = time_bucket_index(
        shift_time(timestamp_literal(until), -timedelta.resolution), DAY
    )
    valid_events = events.filter(all_not_null("service_name", "timestamp"))
    is_outage_event = F.col("event_type").eqNullSafe(_OUTAGE_EVENT_TYPE)
    states = materialize(
        valid_events.filter(is_outage_event | (F.col("severity") == "INFO"))
        .filter(time < time_bucket_start(last_day + 1, DAY))
        .groupBy("service_name", "timestamp")
        .agg(F.max(is_outage_event.cast("int")).alias("down"))
    )
    state_changes = (
        with_previous(
            states,
            ["service_name"],
            ["timestamp"],
            time_bucket_index(time, HOUR),
            "down",
        )
        .withColumn("change", F.col("down") - F.coalesce("previous.down", F.lit(0)))
        .filter(change != 0)
        .withColumn("effective", F.greatest(time, time_bucket_start(first_day, DAY)))
        .withColumn("day", time_bucket_index("effective", DAY))
        .select(
            "service_name",
            day,
            change,
            ((change > 0) & (time == F.col("effective"))).alias("is_outage"),
            (
                change * micros_between("effective", time_bucket_start(day + 1, DAY))
            ).alias("rest_of_day"),
        )
    )
    days = F.when(first_day <= last_day, F.sequence(first_day, last_day))
    date_spine = (
        valid_events.select("service_name")
        .distinct()
        .withColumn("day", F.explode(days))
    )
    down_at_start = (
        F.sum(change).over(Window.partitionBy("service_name").orderBy(day)) - change
    )
    return (
        state_changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("service_name", day)
        .agg(
            F.count_if("is_outage").alias("outage_count"),
            *(sum_or_zero(name).alias(name) for name in ("change", "rest_of_day")),
        )
        .filter(day <= last_day)
        .select(
            "service_name",
            F.date_from_unix_date(day.cast("int")).alias("event_date"),
            "outage_count",
            (down_at_start * to_micros(DAY) + F.col("rest_of_day")).alias("down_us"),
        )
        .withColumn("availability", 1 - F.col("down_us") / to_micros(DAY))
    )


def count_outage_precursors(
    events: DataFrame, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count a service's resource events in the `lookback` window before each outage timestamp.

    A range join would pair every outage event with every event in a burst. Instead, each count is
    the difference between the service's running totals at the two ends of the window.
    """
    event_type = F.col("event_type")
    event_micros = F.col("at")
    counts_by_time = materialize(
        events.filter(all_not_null("service_name", "timestamp"))
        .filter(event_type.isin(_OUTAGE_EVENT_TYPE, *_PRECURSOR_EVENT_TYPES.values()))
        .groupBy("service_name", F.unix_micros("timestamp").alias("at"))
        .agg(
            F.count_if(event_type == _OUTAGE_EVENT_TYPE).alias("report_count"),
            *(
                F.count_if(event_type == value).alias(name)
                for name, value in _PRECURSOR_EVENT_TYPES.items()
            ),
        )
    )
    precursors = counts_by_time.filter(F.greatest(*_PRECURSOR_EVENT_TYPES) > 0).select(
        "service_name",
        event_micros,
        *_PRECURSOR_EVENT_TYPES,
        event_micros.alias("last_at"),
    )
    lookback_bounds = (
        counts_by_time.filter(F.col("report_count") > 0)
        .select("service_name", "report_count", event_micros.alias("outage_at"))
        .withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn(
            "at",
            F.col("outage_at") - (F.col("side") < 0).cast("long") * to_micros(lookback),
        )
    )
    running_totals = compute_running_aggregates(
        precursors.unionByName(lookback_bounds, allowMissingColumns=True),
        keys=["service_name"],
        order=[event_micros, F.asc_nulls_last("side")],
        block=floor_div(event_micros, to_micros(MINUTE)),
        folds={**dict.fromkeys(_PRECURSOR_EVENT_TYPES, F.sum), "last_at": F.max},
    )
    in_lookback = F.col("last_at") >= F.col("outage_at") - to_micros(lookback)
    return (
        running_totals.filter(all_not_null("side"))
        .groupBy("service_name", F.timestamp_micros("outage_at").alias("outage_time"))
        .agg(
            F.max("report_count").alias("report_count"),
            *(
                sum_or_zero(F.col("side") * F.col(name)).alias(name)
                for name in _PRECURSOR_EVENT_TYPES
            ),
            F.max(F.when(in_lookback, F.timestamp_micros("last_at"))).alias(
                "last_precursor_time"
            ),
        )
    )
