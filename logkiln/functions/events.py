"""Event predicates (error, anomaly, alert), aggregates and sort keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logkiln.schemas import EVENT_COLUMNS
from logkiln.vocabulary import ANOMALY, CRITICAL_ANOMALY

HEALTH_COLUMNS = ("total_events", "critical_events", "error_events", "anomaly_events")


def is_critical() -> Column:
    """Check whether the severity is CRITICAL."""
    return F.col("severity") == "CRITICAL"


def is_error() -> Column:
    """Check whether the severity is exactly ERROR."""
    return F.col("severity") == "ERROR"


def is_failure() -> Column:
    """Check whether the severity is ERROR or CRITICAL."""
    return F.col("severity").isin("ERROR", "CRITICAL")


def is_anomaly() -> Column:
    """Check whether the event is classified as an anomaly or a critical anomaly."""
    return F.col("ai_category").isin(ANOMALY, CRITICAL_ANOMALY)


def is_alert() -> Column:
    """Check whether the event should trigger an alert because it is anomalous or critical."""
    return is_anomaly() | is_critical()


def all_not_null(*col_names: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    condition = F.lit(True)
    for col_name in col_names:
        condition &= F.col(col_name).isNotNull()
    return condition


def severity_counts() -> list[Column]:
    """Return total, critical and error count aggregates. The error count excludes critical events."""
    return [
        F.count("*").alias("total_events"),
        F.count_if(is_critical()).alias("critical_events"),
        F.count_if(is_error()).alias("error_events"),
    ]


def health_counts() -> list[Column]:
    """Return aggregates for the four dashboard summary metrics in `HEALTH_COLUMNS`."""
    return [*severity_counts(), F.count_if(is_anomaly()).alias("anomaly_events")]


def time_range(time_col: Column | str = "timestamp") -> list[Column]:
    """Return min and max timestamp aggregates, aliased as `first_time` and `last_time`."""
    return [F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")]


def recency_sort_columns(tiebreakers: Sequence[str] = ()) -> list[str]:
    """Return deterministic oldest-first sort keys: timestamp, `tiebreakers`, then all other columns."""
    return list(dict.fromkeys(["timestamp", *tiebreakers, *EVENT_COLUMNS]))


def newest_first(tiebreakers: Sequence[str] = ()) -> list[Column]:
    """Return descending sort expressions for `recency_sort_columns`, with null timestamps last."""
    return [
        F.desc_nulls_last(col_name) for col_name in recency_sort_columns(tiebreakers)
    ]


def write_order() -> Column:
    """Return a struct of all event columns except the id that sorts by processing time first."""
    other_cols = (
        col_name
        for col_name in EVENT_COLUMNS
        if col_name not in ("processing_time", "event_id")
    )
    return F.struct("processing_time", *other_cols)
