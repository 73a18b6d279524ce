"""Batch queries over topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.jobs import publishing, screening
from logkiln.operators import topic_quality
from logkiln.operators.codec import decode, get_detail
from logkiln.operators.scoring import DEFAULT_RULE
from logkiln.schemas import CONTENT_COLUMNS, DETAIL_COLUMNS, HEADER_COLUMNS
from logkiln.scratch import new_scratch_path
from logkiln.sources.datasets import read_table
from logkiln.sources.topics import FolderTopic


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into typed columns. Malformed messages are kept, with null fields."""
    return decode(read_table(spark, data_dir, "topic_messages")).select(
        "record_id",
        *HEADER_COLUMNS,
        F.array_size(F.map_keys("details")).alias("detail_count"),
        get_detail("raw_log").alias("raw_log"),
    )


def flatten_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the resource metrics and user from each message's details into typed columns."""
    decoded = decode(read_table(spark, data_dir, "topic_messages"), ["details"])
    return decoded.select("record_id", *DETAIL_COLUMNS)


def score_events_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and categorize each message with the default rule."""
    fields = ["event_id", "severity", "message", "details"]
    events = DEFAULT_RULE(decode(read_table(spark, data_dir, "topic_messages"), fields))
    return events.select("record_id", "event_id", "ai_score", "ai_category")


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages as events, quarantine the rest, and return each message's status."""
    store = screening.screened_messages(spark, new_scratch_path(spark, "screening"))
    store.load(screening.screen(read_table(spark, data_dir, "topic_messages")))
    return store.read().select("record_id", "status")


def detail_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys that producers send in `details`, to show which ones enrichment drops."""
    return topic_quality.profile_detail_keys(
        read_table(spark, data_dir, "topic_messages")
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order events in each topic partition."""
    return topic_quality.compute_lateness(read_table(spark, data_dir, "topic_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for completeness: every offset must appear exactly once."""
    return topic_quality.compute_offset_coverage(
        read_table(spark, data_dir, "topic_messages")
    )


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive for replay, and return each raw message with its decoded fields."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publishing.republish(read_table(spark, data_dir, "cold_events"), topic)
    return decode(topic.read()).select(F.col("value").cast("string"), *CONTENT_COLUMNS)
