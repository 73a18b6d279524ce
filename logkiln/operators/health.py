"""Health counts and distributions over any set of events, from a snapshot to the whole archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import HEALTH_COLUMNS, health_counts, all_not_null
from logkiln.functions.numbers import sum_or_zero
from logkiln.functions.times import utc_date
from logkiln.scaling.ordered import numbered

# Indexed by the grouping id of a cube over service and date.
_ROLLUP_LEVELS = ["service_day", "service", "day", "all"]


def summarize(events: DataFrame) -> DataFrame:
    """Return one row with the total, critical, error and anomalous event counts."""
    return events.agg(*health_counts())


def count_by(events: DataFrame, column: str) -> DataFrame:
    """Return the `event_count` for each non-null value of a column."""
    return (
        events.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("event_count"))
    )


def distribution(events: DataFrame, column: str) -> DataFrame:
    """Return the `count_by` result with a `position` that ranks values by descending frequency."""
    ranked = numbered(count_by(events, column), [], [F.desc("event_count"), column])
    return ranked.withColumn("position", F.col("position").cast("int"))


def rollup_by_service_and_day(events: DataFrame) -> DataFrame:
    """Roll up health counts by service and UTC day. `level` distinguishes subtotals from null keys."""
    group_keys = ["service_name", "event_date"]
    totals = [sum_or_zero(name).alias(name) for name in HEALTH_COLUMNS]
    daily_groups = events.withColumn("event_date", utc_date("timestamp")).groupBy(
        *group_keys
    )
    level = F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level")
    cube = daily_groups.agg(*health_counts()).cube(*group_keys).agg(level, *totals)

    # A cube over empty input has no grand total row, so add a placeholder.
    grand_total = events.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level")
    )
    with_grand_total = cube.unionByName(grand_total, allowMissingColumns=True)
    return with_grand_total.groupBy("level", *group_keys).agg(*totals)


def by_user(events: DataFrame) -> DataFrame:
    """Return health counts per non-empty user id, with the service where they had most failures."""
    failure_count = F.col("critical_events") + F.col("error_events")
    service_sort_key = F.when(
        all_not_null("service_name") & (failure_count > 0),
        F.struct(-failure_count, "service_name"),
    )
    return (
        events.filter(F.col("user_id") != "")
        .groupBy("user_id", "service_name")
        .agg(*health_counts(), F.max("timestamp").alias("last_seen"))
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in HEALTH_COLUMNS),
            F.count("service_name").alias("service_count"),
            F.max("last_seen").alias("last_seen"),
            F.min(service_sort_key)["service_name"].alias("worst_service"),
        )
    )
