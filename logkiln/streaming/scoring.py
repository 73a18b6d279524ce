"""Score a streaming topic with a saved model."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logkiln.models.classifier import EventClassifier
from logkiln.operators.enrichment import enrich
from logkiln.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from logkiln.sources.parquet_table import ParquetTable
from logkiln.sources.topics import Topic
from logkiln.streaming.control import consume, pin_checkpoint_setting


def open_scored_events(spark: SparkSession, path: str) -> ParquetTable:
    """Open the scored events table, where each row has the `record_id` of its source message."""
    return ParquetTable(
        spark, path, StructType([MESSAGE_SCHEMA["record_id"], *EVENT_SCHEMA])
    )


def score_with_model(
    topic: Topic,
    model_path: str,
    store: ParquetTable,
    checkpoint: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Classify each message with the model saved at `model_path` and append it to `store`.

    Restarting with a different model is rejected, so all scores in a store remain comparable.
    """
    classifier = EventClassifier.load(topic.spark, model_path)
    pin_checkpoint_setting(topic.spark, checkpoint, "model", classifier.model.uid)
    to_events = partial(enrich, classifier=classifier, keep=["record_id"])
    return consume(topic, to_events, store, checkpoint, interval)
