"""Stateless streams for alert routing and saved search notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logkiln.functions.text import preview
from logkiln.operators.alerts import select_alerts
from logkiln.operators.codec import decode
from logkiln.operators.scoring import DEFAULT_RULE, Classifier
from logkiln.operators.search import match_searches
from logkiln.sources.parquet_table import ParquetTable
from logkiln.sources.topics import Topic
from logkiln.streaming.control import consume

_ALERT_SCHEMA = (
    "record_id bigint, event_id string, timestamp timestamp, service_name string, "
    "severity string, ai_score double, ai_category string, preview string"
)
_NOTICE_SCHEMA = "search_id bigint, record_id bigint, event_id string, timestamp timestamp, preview string"


def open_alert_destinations(spark: SparkSession, path: str) -> ParquetTable:
    """Open the alert output table, partitioned as `ai_category=<category>` under `path`."""
    return ParquetTable(spark, path, StructType.fromDDL(_ALERT_SCHEMA), ["ai_category"])


def route_alerts(
    topic: Topic,
    destinations: ParquetTable,
    checkpoint: str,
    interval: float | None = None,
    classifier: Classifier = DEFAULT_RULE,
) -> StreamingQuery:
    """Classify the topic's events and append each alert to its category's partition."""

    def extract_alerts(messages: DataFrame) -> DataFrame:
        return select_alerts(classifier(decode(messages)))

    return consume(topic, extract_alerts, destinations, checkpoint, interval)


def open_search_notices(spark: SparkSession, path: str) -> ParquetTable:
    """Open the output table for saved search matches."""
    return ParquetTable(spark, path, StructType.fromDDL(_NOTICE_SCHEMA))


def watch_searches(
    topic: Topic,
    searches: DataFrame,
    notices: ParquetTable,
    checkpoint: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Append a notice for each match between a message and a saved search.

    The searches are read once, when the stream starts.
    """

    def find_matches(messages: DataFrame) -> DataFrame:
        events = decode(messages, ["timestamp", "event_id", "message"])
        return match_searches(events, searches).withColumn(
            "preview", preview("message")
        )

    return consume(topic, find_matches, notices, checkpoint, interval)
