"""Identify typical load states by clustering service-hours on CPU, memory, disk and latency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null
from logkiln.operators.metrics import unpivot_metrics_with_hour
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.quantiles import (
    compute_medians,
    with_cumulative_counts,
    value_counts,
)
from logkiln.schemas import METRICS
from logkiln.scratch import materialize

_SERVICE_HOUR_KEY = ("service_name", "hour_start")


def hourly_profiles(events: DataFrame) -> DataFrame:
    """Compute each metric's exact median for every service and hour that has all four metrics."""
    group_cols = [*_SERVICE_HOUR_KEY, "metric"]
    readings_df = unpivot_metrics_with_hour(events.filter(all_not_null("service_name")))
    return (
        compute_medians(
            value_counts(readings_df, group_cols, F.col("reading")), group_cols
        )
        .groupBy(*_SERVICE_HOUR_KEY)
        .agg(*(_value_for_metric(metric, "median").alias(metric) for metric in METRICS))
        .filter(all_not_null(*METRICS))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each profile a `cluster` using k-means.

    Each median is first quantile-transformed to the fraction of profiles at or below it. This puts
    the metrics on a common scale and prevents an outlier from forming its own cluster.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))

    unpivoted_df = profiles.unpivot(
        list(_SERVICE_HOUR_KEY), list(METRICS), "metric", "value"
    )
    cdf_df = with_cumulative_counts(
        value_counts(unpivoted_df, ["metric"], F.col("value")), ["metric"]
    ).select("metric", "value", (F.col("cumulative") / F.col("total")).alias("share"))
    features_df = materialize(
        skew_safe_join(unpivoted_df, cdf_df, ["metric", "value"])
        .groupBy(*_SERVICE_HOUR_KEY)
        .agg(
            *(_value_for_metric(metric, "value").alias(metric) for metric in METRICS),
            F.array(*(_value_for_metric(metric, "share") for metric in METRICS)).alias(
                "point"
            ),
        )
    ).withColumn("point", array_to_vector(F.col("point")))

    # The default solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.003, solver="row")
    k_means.setFeaturesCol("point").setPredictionCol("cluster")
    return k_means.fit(features_df).transform(features_df).drop("point")


def _value_for_metric(metric: str, column: str) -> Column:
    """Return an aggregate expression that selects `column` from the group's row for `metric`."""
    return F.max(F.when(F.col("metric") == metric, F.col(column)))
