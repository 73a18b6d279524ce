"""Upsert events into the hot tier by event id, so retries and replays replace the existing row.

The tier is plain Parquet, so reads cost no more than on an append-only table. Upserts are
copy-on-write: each micro-batch scans the stored ids and rewrites the files with replaced rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.events import all_not_null
from logkiln.functions.times import utc_date
from logkiln.operators.duplicates import (
    ARRIVAL_ORDER_COLUMNS,
    arrival_order,
    deduplicate_events,
)
from logkiln.operators.enrichment import enrich
from logkiln.operators.scoring import DEFAULT_RULE, Classifier
from logkiln.scaling.joins import broadcast_if_small
from logkiln.schemas import EVENT_COLUMNS
from logkiln.scratch import materialize, materialize_and_measure
from logkiln.sources.parquet_table import MaintainedTable
from logkiln.sources.topics import Topic


def bootstrap_hot_tier(hot: MaintainedTable, events: DataFrame) -> None:
    """If the tier is empty, load the latest record for each id and all rows with a null id."""
    hot.staging.finish_interrupted()
    if hot.read().isEmpty():
        deduplicated = deduplicate_events(events).withColumn(
            "day", utc_date("processing_time")
        )
        hot.load(deduplicated.hint("rebalance", "day"))


def upsert_topic(
    topic: Topic,
    hot: MaintainedTable,
    checkpoint: str,
    interval: float | None = None,
    classifier: Classifier = DEFAULT_RULE,
    clock: Column | None = None,
) -> StreamingQuery:
    """Upsert the latest event for each id by topic arrival order, regardless of batch order.

    All messages with a null id are kept. Pause this stream while another job rewrites the tier.
    """
    events = enrich(topic.read_stream(), classifier, ARRIVAL_ORDER_COLUMNS, clock)
    return hot.follow(events, partial(_upsert, hot), checkpoint, interval)


def read_with_origin(hot: MaintainedTable) -> DataFrame:
    """Return the current events with an `origin` column: 'stored', 'updated' or 'inserted'."""
    origin = (
        F.when(~all_not_null("record_id"), "stored")
        .when(F.col("was_loaded"), "updated")
        .otherwise("inserted")
    )
    return hot.read_files().select(*EVENT_COLUMNS, origin.alias("origin"))


def _upsert(hot: MaintainedTable, arrivals: DataFrame, batch: int) -> None:
    incoming = materialize(_get_latest_deliveries(arrivals))
    incoming_keys = materialize_and_measure(
        incoming.filter(all_not_null("event_id")).select(
            "event_id", F.struct(*ARRIVAL_ORDER_COLUMNS).alias("offer")
        )
    )

    # A single scan of the stored ids counts rows per file and finds those matching an incoming key.
    # Bootstrapped rows have null arrival columns, so they sort before every message.
    is_matched = all_not_null("offer")
    match_stats = materialize(
        hot.read_files()
        .join(broadcast_if_small(incoming_keys), "event_id", "left")
        .groupBy(
            "file",
            F.when(is_matched, F.col("event_id")).alias("event_id"),
            (is_matched & (F.struct(*ARRIVAL_ORDER_COLUMNS) < F.col("offer"))).alias(
                "is_replaced"
            ),
        )
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(F.coalesce("was_loaded", F.lit(True))).alias("was_loaded"),
        )
    )
    files_to_rewrite = (
        match_stats.groupBy("file")
        .agg(
            F.bool_or("is_replaced").alias("changes"),
            F.sum(F.when(F.col("is_replaced"), 0).otherwise(F.col("rows"))).alias(
                "rows"
            ),
        )
        .filter("changes")
    )
    matched_keys = materialize_and_measure(
        match_stats.filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(
            F.bool_and("is_replaced").alias("wins"),
            F.bool_or("was_loaded").alias("was_loaded"),
        )
    )
    upserts = (
        incoming.join(broadcast_if_small(matched_keys), "event_id", "left")
        .fillna({"wins": True, "was_loaded": False})
        .filter("wins")
    )

    def drop_replaced_rows(existing: DataFrame) -> DataFrame:
        joined = existing.join(broadcast_if_small(incoming_keys), "event_id", "left")
        return joined.filter(
            ~is_matched | (F.struct(*ARRIVAL_ORDER_COLUMNS) >= F.col("offer"))
        )

    hot.rewrite(files_to_rewrite, drop_replaced_rows, adding=upserts, batch=batch)


def _get_latest_deliveries(events: DataFrame) -> DataFrame:
    """Return the latest event for each id, deduplicating by `record_id` when the id is null."""
    fallback_key = F.when(~all_not_null("event_id"), F.col("record_id"))
    latest = F.max(arrival_order(events)).alias("last")
    return events.groupBy("event_id", fallback_key).agg(latest).select("last.*")
