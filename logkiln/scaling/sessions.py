"""Sessionization: split each key's events wherever inactivity exceeds a given gap.

Rows are pre-aggregated to one span per key and time slot. Slots are as long as the gap, so a
session cannot be split within one. The window that merges the spans then processes one row per
slot, regardless of how many events the key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null, time_range
from logkiln.functions.times import to_micros, micros_between, time_bucket_index


def compute_slot_spans(
    df: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Compute `first_time`, `last_time` and the given aggregates per key and `slot`."""
    slot = time_bucket_index("timestamp", gap).alias("slot")
    return (
        df.filter(all_not_null("timestamp"))
        .groupBy(*keys, slot)
        .agg(*time_range(), *aggregates)
    )


def covering_span_aggregates() -> list[Column]:
    """Return aggregates for the earliest start and latest end of a group of spans."""
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `session_start`, the start time of each span's session. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    max_prev_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prev_end.isNull() | (
        micros_between(max_prev_end, "first_time") > to_micros(gap)
    )
    marked_df = spans.withColumn(
        "session_start", F.when(is_new_session, F.col("first_time"))
    )
    return marked_df.withColumn("session_start", F.max("session_start").over(window))
