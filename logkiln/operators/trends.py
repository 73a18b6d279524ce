"""Event volume over time.

Events are always pre-aggregated by time bucket. Downstream window functions see one row per
bucket, so window size depends on the length of the period rather than the number of events.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.events import is_failure, all_not_null
from logkiln.functions.numbers import sum_or_zero
from logkiln.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    in_period,
    timestamp_literal,
    to_micros,
    time_bucket_index,
    time_bucket_start,
)

_MINUTES_PER_TASK = 1_000_000


def per_minute(events: DataFrame) -> DataFrame:
    """Count events with a non-null id for each UTC minute in the input. Supports streaming."""
    return (
        events.filter(all_not_null("timestamp"))
        .groupBy(floor_time("timestamp", MINUTE).alias("minute"))
        .agg(F.count("event_id").alias("event_count"))
    )


def fill_minutes(counts: DataFrame) -> DataFrame:
    """Zero-fill gaps in `per_minute` counts and add a 1-based `position` for each minute.

    A single outlier timestamp can widen the range to centuries, so the time spine is generated
    as a distributed range. `counts` is read twice.
    """
    minute_index = time_bucket_index("minute", MINUTE)
    start, end = (
        bound or 0
        for bound in counts.agg(F.min(minute_index), F.max(minute_index) + 1).first()
    )
    num_partitions = (end - start) // _MINUTES_PER_TASK + 1
    time_spine = counts.sparkSession.range(
        start, end, numPartitions=num_partitions
    ).select(
        time_bucket_start(F.col("id"), MINUTE).alias("minute"),
        (F.col("id") - start + 1).alias("position"),
    )
    return time_spine.join(counts, "minute", "left").fillna(0, ["event_count"])


def explode_hours(since: datetime, until: datetime) -> Column:
    """Return a generator column with the index of every UTC hour overlapping [since, until)."""
    if until <= since:
        raise ValueError("the period must end after it starts")
    inclusive_end = until - timedelta(microseconds=1)
    return F.explode(
        F.sequence(
            *(
                time_bucket_index(timestamp_literal(bound), HOUR)
                for bound in (since, inclusive_end)
            )
        )
    )


def count_hourly_by_service(
    events: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Count hourly events and failures per service in a period, with a rolling 24h error rate."""
    counts = (
        events.filter(
            all_not_null("service_name") & in_period("timestamp", since, until)
        )
        .groupBy("service_name", time_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("event_id").alias("event_count"),
            F.count_if(all_not_null("event_id") & is_failure()).alias("error_count"),
        )
    )
    window_24h = Window.partitionBy("service_name").orderBy("hour").rowsBetween(-23, 0)
    error_rate = F.try_divide(
        F.sum("error_count").over(window_24h), F.sum("event_count").over(window_24h)
    )
    return fill_hours(counts, since, until).select(
        "service_name",
        time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        "event_count",
        "error_count",
        error_rate.alias("error_share_24h"),
    )


def fill_hours(counts: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Zero-fill `counts` so that each `service_name` has a row for every `hour` of the period."""
    measures = [name for name in counts.columns if name not in ("service_name", "hour")]
    time_spine = (
        counts.select("service_name")
        .distinct()
        .withColumn("hour", explode_hours(since, until))
    )
    return (
        counts.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("service_name", "hour")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )


def detect_failure_spikes(
    events: DataFrame, baseline_minutes: int = 60, factor: int = 10, min_errors: int = 3
) -> DataFrame:
    """Count failures per service and minute, and flag spikes.

    A spike has at least `min_errors` failures and exceeds `factor` times the trailing mean.
    Minutes without failures count as zero in the baseline.
    """
    error_count = F.col("error_count")
    prior_count = F.col("prior_count")
    baseline_window = (
        Window.partitionBy("service_name")
        .orderBy(time_bucket_index("minute", MINUTE))
        .rangeBetween(-baseline_minutes, -1)
    )
    return (
        events.filter(is_failure() & all_not_null("service_name", "timestamp"))
        .groupBy("service_name", floor_time("timestamp", MINUTE).alias("minute"))
        .agg(F.count("*").alias("error_count"))
        .withColumn(
            "prior_count",
            F.coalesce(F.sum(error_count).over(baseline_window), F.lit(0)),
        )
        .withColumn(
            "spike",
            (error_count >= min_errors)
            & (error_count * baseline_minutes > prior_count * factor),
        )
    )


def sliding_error_rates(
    events: DataFrame, length: timedelta = 5 * MINUTE, step: timedelta = MINUTE
) -> DataFrame:
    """Compute each service's error rate over sliding windows. Supports streaming."""
    sliding_window = F.window(
        "timestamp",
        f"{to_micros(length)} microseconds",
        f"{to_micros(step)} microseconds",
    )
    return (
        events.groupBy("service_name", sliding_window)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_failure()).alias("error_count"),
        )
        .select(
            "service_name",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "event_count",
            "error_count",
            (F.col("error_count") / F.col("event_count")).alias("error_rate"),
        )
    )
