"""Approximate aggregations using fixed-size sketches, to avoid shuffling the whole archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.evaluation import is_in
from logkiln.functions.events import is_failure, all_not_null
from logkiln.functions.times import utc_date
from logkiln.operators.metrics import SERIES_KEYS, unpivot_metrics
from logkiln.scaling.fan_in import limit_partitions
from logkiln.scratch import materialize

USER_SKETCHES_SCHEMA = (
    "service_name string, event_date date, error_rows bigint, users binary"
)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_distinct_counts(events: DataFrame) -> DataFrame:
    """Return each service's exact row count and approximate distinct ID, user and message counts."""
    source_cols = {
        "approx_ids": "event_id",
        "approx_users": "user_id",
        "approx_messages": "message",
    }
    by_service = limit_partitions(events).groupBy("service_name")
    return by_service.agg(
        F.count("*").alias("event_count"),
        *(
            F.hll_sketch_estimate(_build_hll_sketch(column)).alias(name)
            for name, column in source_cols.items()
        ),
    )


def estimate_metric_percentiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles per service and metric."""
    estimates = F.percentile_approx(
        "reading", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        unpivot_metrics(limit_partitions(events))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("reading_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def find_frequent_messages(events: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return messages with a relative frequency of at least `1 / inverse_support`, with counts.

    Pass one keeps `2 * inverse_support` counters per task (Karp, Shenker and Papadimitriou, 2003)
    and has no false negatives. Pass two counts only those candidates, so rare messages never shuffle.
    """
    messages = events.filter(all_not_null("message")).withColumn(
        "hash", F.xxhash64("message")
    )
    candidate_hashes = (
        limit_partitions(messages)
        .freqItems(["hash"], 1 / (2 * inverse_support))
        .first()[0]
    )
    candidate_message = F.when(is_in("hash", candidate_hashes), F.col("message")).alias(
        "message"
    )
    counts = materialize(
        messages.groupBy(candidate_message).agg(F.count("*").alias("approx_count"))
    )
    return counts.withColumn(
        "total_messages", counts.agg(F.sum("approx_count")).scalar()
    ).filter(
        all_not_null("message")
        & (F.col("approx_count") * inverse_support >= F.col("total_messages"))
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Count failures with a user ID and build an HLL sketch of those users, per service and UTC day."""
    return (
        limit_partitions(events)
        .filter(is_failure() & all_not_null("timestamp") & (F.col("user_id") != ""))
        .groupBy("service_name", utc_date("timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("error_rows"),
            _build_hll_sketch("user_id").alias("users"),
        )
    )


def estimate_rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day affected users from `build_daily_user_sketches` output.

    A day may have several sketches, for example when late-arriving events were sketched separately.
    """
    is_same_day = F.col("age") == 0

    def estimate_union(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy("service_name", F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("error_rows"))).alias("error_rows"),
            estimate_union(F.when(is_same_day, F.col("users"))).alias(
                "approx_users_day"
            ),
            estimate_union(F.col("users")).alias("approx_users_week"),
        )
        .filter(all_not_null("error_rows"))
    )


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
