"""Deduplicate rows by event id. Rows with a null id are never treated as duplicates.

Uses aggregation instead of a window, so partial aggregation reduces a hot key to one row per
task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null, write_order
from logkiln.schemas import EVENT_COLUMNS

ARRIVAL_ORDER_COLUMNS = ("appended_at", "record_id")


def get_latest_writes(
    events: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest written row per non-null event id, with that id's row count in `copies`.

    `extra_columns` are passed through and must have the same values in all rows of an id.
    """
    return (
        events.filter(all_not_null("event_id"))
        .groupBy("event_id", *extra_columns)
        .agg(F.max(write_order()).alias("winner"), F.count("*").alias("copies"))
        .select("*", "winner.*")
        .select(*EVENT_COLUMNS, *extra_columns, "copies")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the result of `get_latest_writes` plus all rows with a null event id."""
    null_id_events = events.filter(~all_not_null("event_id")).select(
        *EVENT_COLUMNS, F.lit(1).alias("copies")
    )
    return get_latest_writes(events).unionByName(null_id_events)


def arrival_order(deliveries: DataFrame) -> Column:
    """Return the full row as a struct that sorts by arrival order in the topic."""
    return F.struct(
        *ARRIVAL_ORDER_COLUMNS,
        *(name for name in deliveries.columns if name not in ARRIVAL_ORDER_COLUMNS)
    )


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the decoded message that reached the topic first for each non-null event id."""
    return (
        deliveries.filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(F.min(arrival_order(deliveries)).alias("winner"))
        .select("winner.*")
        .select(*deliveries.columns)
    )
