"""Kafka and file-backed topics that connect the log publisher to the ingest job."""

from collections.abc import Mapping
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from logkiln.schemas import MESSAGE_SCHEMA
from logkiln.session import get_shuffle_partitions
from logkiln.sources.filesystem import Location
from logkiln.sources.parquet_table import ParquetTable
from logkiln.sources.streams import batch_limit_options, stream_writer

DEFAULT_TOPIC = "monitoring_logs"

StartingOffsets = Literal["earliest", "latest"]


class Topic(Protocol):
    """Accepts rows with a binary `value` and reads them back with `MESSAGE_SCHEMA`."""

    spark: SparkSession

    # Whether `read_stream` natively supports starting from the latest offsets.
    can_seek: bool

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of unkeyed messages."""

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, interval: float | None = None
    ) -> StreamingQuery:
        """Start publishing a stream of unkeyed messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self, start: StartingOffsets = "earliest") -> DataFrame:
        """Read the topic as a stream. `start` is ignored once the consumer has a checkpoint."""


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options` are passed through to it.

    Writes are acknowledged by all in-sync replicas. Publishing is at-least-once.
    """

    can_seek = True

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self._connection = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def producer_options(self) -> dict[str, str]:
        """Return the connector's write options."""
        return {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            **self._connection,
        }

    def consumer_options(self, start: StartingOffsets = "earliest") -> dict[str, str]:
        """Return the connector's read options."""
        return {"subscribe": self.name, "startingOffsets": start, **self._connection}

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select("value").write
        writer.save(format="kafka", mode="append", **self.producer_options())

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, interval: float | None = None
    ) -> StreamingQuery:
        writer = stream_writer(messages.select("value"), checkpoint, interval)
        return writer.start(format="kafka", **self.producer_options())

    def read(self) -> DataFrame:
        return self._fetch(self.spark.read, "earliest")

    def read_stream(self, start: StartingOffsets = "earliest") -> DataFrame:
        return self._fetch(self.spark.readStream, start)

    def _fetch(
        self, reader: DataFrameReader | DataStreamReader, start: StartingOffsets
    ) -> DataFrame:
        # Without `minPartitions`, each Kafka partition is read by one task, regardless of its size.
        parallel_reader = reader.option(
            "minPartitions", get_shuffle_partitions(self.spark)
        )
        return from_kafka_records(
            parallel_reader.load(format="kafka", **self.consumer_options(start))
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the connector's columns. `record_id` packs the partition above a 48-bit offset."""
    return records.select(
        (F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")).alias(
            "record_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("appended_at"),
        "value",
    )


class FolderTopic:
    """A Parquet-backed topic: either a dump of a Kafka topic or a brokerless queue.

    The directory is written either by one stream or by batch jobs. Without stored partitions and
    offsets, each file acts as a partition and its row indexes as offsets. Streams read the oldest
    files first. `limits` overrides the micro-batch size, for example with `maxFilesPerTrigger`.
    """

    can_seek = False

    def __init__(
        self, spark: SparkSession, path: str, limits: Mapping[str, int] | None = None
    ) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        self._table = ParquetTable(spark, path, MESSAGE_SCHEMA[-2:])
        self._limits = batch_limit_options(spark) if limits is None else limits

    def publish(self, messages: DataFrame) -> None:
        self._table.load(_stamped(messages))

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, interval: float | None = None
    ) -> StreamingQuery:
        return self._table.append_stream(_stamped(messages), checkpoint, interval)

    def restore(self, dump: DataFrame) -> None:
        """Append messages from another topic, preserving partitions, offsets and arrival times."""
        ParquetTable(self.spark, str(self._root), MESSAGE_SCHEMA).load(dump)

    def read(self) -> DataFrame:
        return _with_topic_positions(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(str(self._root))
        )

    def read_stream(self, start: StartingOffsets = "earliest") -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(**self._limits)
        return _with_topic_positions(reader.parquet(self._root.as_stream_source()))


def topic_from_address(spark: SparkSession, address: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port][/name][?option=value]` or a directory."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    _, servers, path, options, _ = urlsplit(address)
    return KafkaTopic(
        spark, servers, path.strip("/") or DEFAULT_TOPIC, dict(parse_qsl(options))
    )


def _stamped(messages: DataFrame) -> DataFrame:
    return messages.select(F.current_timestamp().alias("appended_at"), "value")


def _with_topic_positions(df: DataFrame) -> DataFrame:
    file_name = F.col("_metadata.file_name")
    row_index = F.col("_metadata.row_index")
    fallbacks = {
        "record_id": F.shiftrightunsigned(F.xxhash64(file_name), 2) + row_index,
        "topic_partition": F.shiftrightunsigned(F.hash(file_name), 1),
        "topic_offset": row_index,
    }
    positions = (
        F.coalesce(column, value).alias(column) for column, value in fallbacks.items()
    )
    return df.select(*positions, "appended_at", "value")
