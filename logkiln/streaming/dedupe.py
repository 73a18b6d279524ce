"""Streaming deduplication by event id, with no limit on how late a retry can arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logkiln.functions.events import all_not_null
from logkiln.operators.codec import decode
from logkiln.operators.duplicates import ARRIVAL_ORDER_COLUMNS, arrival_order
from logkiln.schemas import CONTENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA
from logkiln.session import default_settings
from logkiln.sources.live_table import LiveTable
from logkiln.sources.topics import Topic
from logkiln.streaming.control import start_merge_stream

_DELIVERY_SCHEMA = StructType(
    [
        *(MESSAGE_SCHEMA[c] for c in ARRIVAL_ORDER_COLUMNS),
        *(EVENT_SCHEMA[c] for c in CONTENT_COLUMNS),
    ]
)

# State holds every id ever seen, which would outgrow Spark's default on-heap state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def open_deduplicated_events(spark: SparkSession, path: str) -> LiveTable:
    """Open the output table for deduplicated events."""
    return LiveTable(spark, path, _DELIVERY_SCHEMA)


def to_deliveries(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping their arrival order columns."""
    return decode(messages).select(*_DELIVERY_SCHEMA.names)


def deduplicate_topic(
    topic: Topic, store: LiveTable, checkpoint: str, interval: float | None = None
) -> StreamingQuery:
    """Apply `keep_first` to a live topic, whose micro-batches are in arrival order."""
    messages = topic.read_stream()
    ids = decode(messages, ["event_id"])
    return keep_first(to_deliveries(messages), store, checkpoint, interval, ids)


def keep_first(
    deliveries: DataFrame,
    store: LiveTable,
    checkpoint: str,
    interval: float | None = None,
    ids: DataFrame | None = None,
) -> StreamingQuery:
    """Append the first delivery of each event id, and all deliveries with a null id, to a store.

    The state store counts messages per id, so a micro-batch never reads history: an id is new if
    its batch count equals its running count. `dropDuplicates` would keep an arbitrary duplicate
    within a batch rather than the first, and would shuffle all rows of a hot key to one task.

    Counting takes a second pass over just the ids. `ids` can supply a cheaper projection of the
    same stream for that pass.
    """
    rows_with_id = (deliveries if ids is None else ids).filter(all_not_null("event_id"))
    counts = rows_with_id.groupBy("event_id").agg(F.count("*").alias("so_far"))
    candidates = deliveries.select(
        "event_id", arrival_order(deliveries).alias("delivery")
    )
    combined = candidates.unionByName(counts, allowMissingColumns=True)
    with default_settings(deliveries.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_merge_stream(
            store, combined, checkpoint, interval, _get_first_deliveries
        )


def _get_first_deliveries(batch: DataFrame) -> DataFrame:
    """Deduplicate a batch's deliveries using the running counts of their ids."""
    is_missing_id = ~all_not_null("event_id")
    is_new = F.count("delivery") == F.max("so_far")
    return (
        batch.groupBy("event_id", F.when(is_missing_id, F.col("delivery.record_id")))
        .agg(F.min("delivery").alias("first"), is_new.alias("is_new"))
        .filter(is_missing_id | F.col("is_new"))
        .select("first.*")
    )
