"""Summary statistics and outlier detection for CPU, memory, disk and network metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null
from logkiln.functions.numbers import finite
from logkiln.functions.times import HOUR, floor_time
from logkiln.scaling.fan_in import limit_partitions
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.quantiles import compute_medians, value_counts
from logkiln.schemas import METRICS
from logkiln.scratch import materialize_and_measure

SERIES_KEYS = ("service_name", "metric")

# Upper quartile of the standard normal distribution; makes MAD-based scores comparable to z-scores.
_MAD_TO_Z = 0.6745


def unpivot_metrics(events: DataFrame, *keep: str) -> DataFrame:
    """Unpivot the metric columns into one row per finite value.

    The result contains `service_name`, the `keep` columns, `metric` and `reading`.
    """
    id_columns = ["service_name", *keep]
    return (
        events.filter(F.coalesce(*METRICS).isNotNull())
        .select(
            *id_columns,
            *(finite(metric).cast("double").alias(metric) for metric in METRICS),
        )
        .unpivot(id_columns, list(METRICS), "metric", "reading")
        .filter(all_not_null("reading"))
    )


def unpivot_metrics_with_hour(events: DataFrame) -> DataFrame:
    """Unpivot metrics for events with a non-null timestamp, adding the UTC hour as `hour_start`."""
    timestamped_events = events.filter(all_not_null("timestamp"))
    return unpivot_metrics(
        timestamped_events.withColumn("hour_start", floor_time("timestamp", HOUR)),
        "hour_start",
    )


def compute_hourly_stats(events: DataFrame) -> DataFrame:
    """Compute the count, minimum, mean and maximum of readings per service, hour and metric."""
    return (
        unpivot_metrics_with_hour(events)
        .groupBy("service_name", "hour_start", "metric")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("reading").alias("min_value"),
            F.avg("reading").alias("mean_value"),
            F.max("reading").alias("max_value"),
        )
    )


def profile_metrics(
    events: DataFrame, probabilities: list[float]
) -> tuple[int, dict[str, list[float]]]:
    """Return the event count and the approximate quantiles of each metric.

    A metric with no finite readings maps to an empty list.
    """
    quantile_exprs = (
        F.percentile_approx(finite(m).cast("double"), probabilities).alias(m)
        for m in METRICS
    )
    profile = (
        limit_partitions(events)
        .agg(F.count("*").alias("events"), *quantile_exprs)
        .first()
    )
    return profile["events"], {metric: profile[metric] or [] for metric in METRICS}


def detect_outliers(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return readings whose absolute robust z-score exceeds `threshold`, per service and metric.

    The score (Iglewicz and Hoaglin, 1993) uses the exact median and median absolute deviation
    (MAD), both of which are robust to outliers. A series with a MAD of zero yields no outliers.
    """
    histogram = materialize_and_measure(
        value_counts(unpivot_metrics(events), SERIES_KEYS, F.col("reading"))
    )
    histogram_with_median = skew_safe_join(
        histogram.rows, compute_medians(histogram, SERIES_KEYS), SERIES_KEYS
    )
    absolute_deviations = histogram_with_median.select(
        *SERIES_KEYS,
        F.col("median").alias("centre"),
        F.abs(F.col("value") - F.col("median")).alias("value"),
        "weight",
    )
    series_stats = compute_medians(
        absolute_deviations, [*SERIES_KEYS, "centre"]
    ).select(
        *SERIES_KEYS, F.col("centre").alias("median"), F.col("median").alias("mad")
    )
    robust_z = F.try_divide(_MAD_TO_Z * (F.col("reading") - F.col("median")), "mad")
    return (
        skew_safe_join(
            unpivot_metrics(events, "event_id", "timestamp"), series_stats, SERIES_KEYS
        )
        .select(
            "event_id",
            "timestamp",
            *SERIES_KEYS,
            "reading",
            "median",
            robust_z.alias("robust_z"),
        )
        .filter(F.abs("robust_z") > threshold)
    )
