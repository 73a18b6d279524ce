"""Data quality checks for a topic: validation, detail key profiling, lateness and offset gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.numbers import floor_div
from logkiln.functions.times import HOUR, MINUTE, to_micros, micros_between
from logkiln.operators.codec import decode, get_detail, parse_envelopes
from logkiln.scaling.ordered import compute_running_aggregates
from logkiln.schemas import DETAIL_COLUMNS, METRICS
from logkiln.scratch import materialize

OK = "ok"
BLOCK_OFFSETS = 16_384

_LATENESS_THRESHOLDS = {
    "out_of_order": timedelta(0),
    "over_1_minute": MINUTE,
    "over_10_minutes": 10 * MINUTE,
    "over_1_hour": HOUR,
}


def validate(messages: DataFrame) -> DataFrame:
    """Decode the messages and add `status`: each one's most severe validation error, or 'ok'."""
    has_invalid_metric = F.lit(False)
    for metric in METRICS:
        has_invalid_metric |= get_detail(metric).isNotNull() & F.col(metric).isNull()
    status = (
        F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(F.coalesce("event_id", F.lit("")) == "", "no_event_id")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(F.col("bad_details"), "bad_details")
        .when(has_invalid_metric, "bad_metric")
        .otherwise(OK)
    )
    return decode(messages).withColumn("status", status)


def profile_detail_keys(messages: DataFrame) -> DataFrame:
    """Count occurrences and null values of each `details` key per event type.

    `kept` indicates whether the key is one of the `DETAIL_COLUMNS`.
    """
    non_null_keys = F.map_keys(
        F.map_filter("details", lambda _, value: value.isNotNull())
    )
    key = F.col("detail_key")
    return (
        parse_envelopes(messages, ["event_type", "details"])
        .withColumn("filled_keys", non_null_keys)
        .withColumn("detail_key", F.explode(F.array_distinct(F.map_keys("details"))))
        .groupBy("event_type", key)
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(~F.array_contains("filled_keys", key)).alias("null_count"),
            key.isin(*DETAIL_COLUMNS).alias("kept"),
            F.min("appended_at").alias("first_arrival"),
        )
    )


def compute_lateness(
    messages: DataFrame, offsets_per_block: int = BLOCK_OFFSETS
) -> DataFrame:
    """Measure event lateness against the running maximum event time of each topic partition.

    This is the delay that a watermark must allow for.
    """
    decoded = decode(messages, ["timestamp"])
    event_times = materialize(
        decoded.select("topic_partition", "topic_offset", "record_id", "timestamp")
    )
    with_running_max = compute_running_aggregates(
        event_times.withColumn("newest", F.col("timestamp")),
        keys=["topic_partition"],
        order=["topic_offset", "record_id"],
        block=floor_div(F.col("topic_offset"), offsets_per_block),
        folds={"newest": F.max},
    )
    lateness = micros_between("timestamp", "newest")
    return with_running_max.groupBy("topic_partition").agg(
        F.count("*").alias("message_count"),
        F.count("timestamp").alias("timed_count"),
        *(
            F.count_if(lateness > to_micros(threshold)).alias(name)
            for name, threshold in _LATENESS_THRESHOLDS.items()
        ),
        F.max(lateness).alias("max_lateness_us"),
    )


def compute_offset_coverage(messages: DataFrame) -> DataFrame:
    """Return each topic partition's offset range and counts of missing and duplicate offsets.

    Offsets are dense, so bitmaps are used for exact distinct counts: each message costs one bit
    in the shuffle, and its payload is never read.
    """
    offset = F.col("topic_offset")
    distinct_offset_count = F.bitmap_count(
        F.bitmap_construct_agg(F.bitmap_bit_position(offset))
    )
    return (
        messages.groupBy("topic_partition", F.bitmap_bucket_number(offset))
        .agg(
            F.count("*").alias("messages"),
            distinct_offset_count.alias("offsets"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            F.max("appended_at").alias("arrival"),
        )
        .groupBy("topic_partition")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.max("last") - F.min("first") + 1 - F.sum("offsets")).alias(
                "missing_offsets"
            ),
            (F.sum("messages") - F.sum("offsets")).alias("repeated_offsets"),
            F.max("arrival").alias("last_arrival"),
        )
    )
