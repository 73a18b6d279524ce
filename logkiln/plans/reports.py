"""Health, volume and message reports over a whole tier."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logkiln.functions.times import utc
from logkiln.operators import baselines, health, metrics, patterns, sketches, trends
from logkiln.scratch import materialize, new_scratch_path
from logkiln.sources.datasets import read_table
from logkiln.sources.parquet_table import ParquetTable


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four health counts over the whole archive."""
    return health.summarize(read_table(spark, data_dir, "cold_events"))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events by type, most frequent first."""
    return health.distribution(read_table(spark, data_dir, "cold_events"), "event_type")


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events by severity, most frequent first."""
    return health.distribution(read_table(spark, data_dir, "cold_events"), "severity")


def service_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive's health counts by service and day, with subtotals."""
    return health.rollup_by_service_and_day(read_table(spark, data_dir, "cold_events"))


def user_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the failures affecting each user, and where they occurred most often."""
    return health.by_user(read_table(spark, data_dir, "cold_events"))


def events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events per minute of event time."""
    return trends.per_minute(read_table(spark, data_dir, "cold_events"))


def events_per_minute_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hot tier events per minute, filling in missing minutes for plotting."""
    counts = materialize(trends.per_minute(read_table(spark, data_dir, "hot_events")))
    return trends.fill_minutes(counts).select("minute", "event_count")


def service_trend_dense(
    spark: SparkSession,
    data_dir: str,
    since: datetime = utc(2024, 2, 15),
    until: datetime = utc(2024, 3, 15),
) -> DataFrame:
    """Return gap-filled hourly event and error counts for every service in the archive."""
    return trends.count_hourly_by_service(
        read_table(spark, data_dir, "cold_events"), since, until
    )


def metric_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resource metrics into hourly statistics per service."""
    return metrics.compute_hourly_stats(read_table(spark, data_dir, "cold_events"))


def clipped_metric_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline range per service and metric, with outliers clipped."""
    return baselines.clipped_baselines(read_table(spark, data_dir, "cold_events"))


def message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each service's recurring message patterns, with numbers masked."""
    return patterns.rank_patterns(read_table(spark, data_dir, "cold_events"))


def significant_error_words(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Rank words associated with each service's errors, to suggest search and scoring keywords."""
    return patterns.rank_failure_words(read_table(spark, data_dir, "cold_events"), size)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct events, users and messages per service."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "cold_events"))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each service's metrics."""
    return sketches.estimate_metric_percentiles(
        read_table(spark, data_dir, "cold_events")
    )


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message texts that each account for at least 0.5% of archived messages."""
    return sketches.find_frequent_messages(read_table(spark, data_dir, "cold_events"))


def approx_rolling_affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of users affected by errors, then estimate daily and weekly counts."""
    schema = StructType.fromDDL(sketches.USER_SKETCHES_SCHEMA)
    store = ParquetTable(spark, new_scratch_path(spark, "user-sketches"), schema)
    store.load(
        sketches.build_daily_user_sketches(read_table(spark, data_dir, "cold_events"))
    )
    return sketches.estimate_rolling_users(store.read())
