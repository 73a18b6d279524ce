"""Reconcile the hot tier with the archive. They are written independently, so they can drift.

The tiers are unioned and aggregated rather than joined: duplicate rows are combined before the
shuffle, and an id duplicated in both tiers does not cause a many-to-many fan-out.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null, severity_counts, time_range
from logkiln.functions.text import fingerprint
from logkiln.functions.times import (
    HOUR,
    SECOND,
    floor_time,
    in_period,
    to_micros,
    micros_between,
    shift_time,
    time_bounds,
    utc_date,
)
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.quantiles import compute_percentiles
from logkiln.schemas import CONTENT_COLUMNS, EVENT_COLUMNS, HEADER_COLUMNS
from logkiln.scratch import materialize, materialize_and_measure
from logkiln.session import small_tasks

HOT = "hot"
COLD = "cold"


def union_tiers(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Union the events of both tiers, adding a `tier` column that identifies the source."""
    return hot.select(F.lit(HOT).alias("tier"), *EVENT_COLUMNS).unionByName(
        cold.select(F.lit(COLD).alias("tier"), *EVENT_COLUMNS)
    )


def summarize_tier(events: DataFrame, *group_keys: str) -> DataFrame:
    """Return the row count, distinct event id count and event time range for each group."""
    summary = events.groupBy(*group_keys).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("event_id").alias("distinct_ids"),
        *time_range(),
    )
    with small_tasks(events.sparkSession):
        return materialize(summary)


def find_tier_mismatches(
    hot: DataFrame, cold: DataFrame, written_since: datetime | None
) -> DataFrame:
    """Return event ids that are missing from one tier or differ in content or row count.

    `written_since` is the start of the hot tier's history. Processing times and scores are
    tier-specific and are excluded from the content comparison.
    """
    hot_rows = F.col("hot_rows")
    cold_rows = F.col("cold_rows")
    is_comparable = all_not_null("event_id") & in_period(
        "processing_time", written_since, None
    )
    status = (
        F.when(cold_rows == 0, "hot_only")
        .when(hot_rows == 0, "cold_only")
        .when(F.col("one_sided"), "content_differs")
        .when(hot_rows != cold_rows, "count_differs")
    )
    return (
        _count_rows_per_tier(
            union_tiers(hot, cold).filter(is_comparable), CONTENT_COLUMNS
        )
        .groupBy("event_id")
        .agg(
            F.sum(hot_rows).alias("hot_rows"),
            F.sum(cold_rows).alias("cold_rows"),
            F.bool_or((hot_rows == 0) | (cold_rows == 0)).alias("one_sided"),
        )
        .select("event_id", status.alias("status"), hot_rows, cold_rows)
        .filter(all_not_null("status"))
    )


def compute_daily_history(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Count distinct events across both tiers per UTC day, with a breakdown by tier."""
    in_hot = F.col("hot_rows") > 0
    in_cold = F.col("cold_rows") > 0
    return (
        _count_rows_per_tier(union_tiers(hot, cold), HEADER_COLUMNS)
        .groupBy(utc_date("timestamp").alias("event_date"))
        .agg(
            *severity_counts(),
            F.count_if(~in_cold).alias("hot_only"),
            F.count_if(~in_hot).alias("cold_only"),
            F.count_if(in_hot & in_cold).alias("in_both"),
        )
    )


def compute_ingest_latency(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-time to processing-time lag per tier and service."""
    timestamped_events = union_tiers(hot, cold).filter(all_not_null("timestamp"))
    lag = micros_between("timestamp", "processing_time")
    counts = {
        "event_count": F.count("*"),
        "negative_count": F.count_if(lag < 0),
        "sub_second_count": F.count_if((lag >= 0) & (lag < to_micros(SECOND))),
    }
    group_keys = ["tier", "service_name"]
    percentiles = {"p50_lag_us": 50, "p99_lag_us": 99}
    aggregates = [count.alias(name) for name, count in counts.items()]
    report = compute_percentiles(
        timestamped_events,
        group_keys,
        lag,
        percentiles,
        *aggregates,
        F.max(lag).alias("max_lag_us"),
    )
    return report.select(*group_keys, *counts, *percentiles, "max_lag_us")


def filter_to_matching_hours(events: DataFrame, other: DataFrame) -> DataFrame:
    """Filter `events` to the hours present in `other`. Null timestamps form their own bucket.

    The range predicate enables file skipping. A single outlier timestamp can widen the range to
    years, so a semi join on the exact hours is applied as well.
    """
    hour = floor_time("timestamp", HOUR).alias("_hour")
    hours = materialize_and_measure(other.select(hour).distinct())
    first_hour, last_hour = time_bounds(hours.rows, "_hour")
    in_range = ~all_not_null("timestamp") | F.col("timestamp").between(
        first_hour, shift_time(last_hour, HOUR)
    )
    candidates = events.filter(in_range).select("*", hour)
    return skew_safe_join(candidates, hours, ["_hour"], "left_semi").drop("_hour")


def find_missing_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in `df` that are missing from `other`, using null-safe equality."""
    return (
        df.select(*keys, F.lit(False).alias("found"))
        .unionByName(other.select(*keys, F.lit(True).alias("found")))
        .groupBy(*keys)
        .agg(F.bool_or("found").alias("found"))
        .filter(~F.col("found"))
        .drop("found")
    )


def find_missing_rows(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is missing from `other`, preserving duplicates."""
    with small_tasks(df.sparkSession):
        missing_keys = materialize_and_measure(find_missing_keys(df, other, keys))
    return skew_safe_join(df, missing_keys, keys, "left_semi")


def find_missing_events(events: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose non-null event id is missing from `other`. Only ids are compared."""
    events_with_id = events.filter(all_not_null("event_id"))
    return find_missing_rows(
        events_with_id, other.filter(all_not_null("event_id")), ["event_id"]
    )


def _count_rows_per_tier(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    fingerprinted = events.withColumn("message", fingerprint(F.col("message")))
    return fingerprinted.groupBy(*columns).agg(
        F.count_if(F.col("tier") == HOT).alias("hot_rows"),
        F.count_if(F.col("tier") == COLD).alias("cold_rows"),
    )
