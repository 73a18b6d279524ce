"""Hourly volume forecasts: each service's mean scaled by daily and weekly seasonal factors."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null
from logkiln.functions.times import (
    DAY,
    HOUR,
    in_period,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from logkiln.operators.trends import fill_hours
from logkiln.scratch import materialize

_SATURDAY = 5


def forecast_hourly(
    events: DataFrame,
    train_start: datetime,
    train_end: datetime,
    horizon: timedelta = 7 * DAY,
    service_weight: float = 0.3,
) -> DataFrame:
    """Return `expected_count` and `actual_count` per service and hour after the training period.

    A single spike can distort a service's seasonality, so it is weighted by `service_weight` and
    blended with the global seasonality across all services.
    """
    forecast_end = train_end + horizon
    counts_df = materialize(
        events.filter(
            all_not_null("service_name")
            & in_period("timestamp", train_start, forecast_end)
        )
        .groupBy("service_name", time_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(F.count("*").alias("actual_count"))
    )
    is_training = F.col("hour") < time_bucket_index(timestamp_literal(train_end), HOUR)
    hourly_df = fill_hours(counts_df, train_start, forecast_end).withColumn(
        "seen", F.when(is_training, F.col("actual_count"))
    )

    # One row per hour of the period regardless of data volume, so this is safe to broadcast.
    global_seasonality_df = (
        hourly_df.groupBy("hour")
        .agg(F.sum("seen").alias("seen"))
        .select("hour", _seasonal_factor().alias("shared_rhythm"))
    )
    level = F.avg("seen").over(Window.partitionBy("service_name"))
    seasonality = service_weight * _seasonal_factor("service_name") + (
        1 - service_weight
    ) * F.col("shared_rhythm")
    return (
        hourly_df.join(F.broadcast(global_seasonality_df), "hour")
        .withColumns({"level": level, "expected_count": level * seasonality})
        .filter(~is_training & (F.col("level") > 0))
        .select(
            "service_name",
            _hour_start().alias("hour_start"),
            "actual_count",
            "expected_count",
        )
    )


def _hour_start() -> Column:
    return time_bucket_start(F.col("hour"), HOUR)


def _seasonal_factor(*series_keys: str) -> Column:
    """Multiply the hour-of-day and weekday/weekend factors, each relative to the series mean."""

    def ratio_to_mean(season: Column) -> Column:
        seasonal_mean = F.avg("seen").over(Window.partitionBy(*series_keys, season))
        series_mean = F.avg("seen").over(Window.partitionBy(*series_keys))
        return F.coalesce(F.try_divide(seasonal_mean, series_mean), F.lit(1.0))

    is_weekend = F.weekday(utc_date(_hour_start())) >= _SATURDAY
    return ratio_to_mean(F.pmod("hour", F.lit(24))) * ratio_to_mean(is_weekend)
