"""Event storage tiers: a hot tier for dashboards and an archive for history."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from logkiln.functions.numbers import finite
from logkiln.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    in_period,
    format_utc_iso,
    parse_time,
    utc_date,
)
from logkiln.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, METRICS
from logkiln.sources.parquet_table import MaintainedTable
from logkiln.sources.streams import stream_writer

ARCHIVE_PARTITIONS = ("service_name", "event_type")
DEFAULT_INDEX = "monitoring_data"

# Metadata added by upserts: when a row arrived, and whether its id was in the initial load.
_UPSERT_METADATA_FIELDS = (
    MESSAGE_SCHEMA["appended_at"],
    MESSAGE_SCHEMA["record_id"],
    StructField("was_loaded", BooleanType()),
)
_TIMESTAMP_COLUMNS = ("timestamp", "processing_time")
_DOCUMENT_ID = "document_id"


class EventStore(Protocol):
    """The storage tier interface used by the ingest job and the dashboards."""

    def read(self) -> DataFrame:
        """Read all stored events."""

    def append_stream(
        self, df: DataFrame, checkpoint: str, interval: float | None = None
    ) -> StreamingQuery:
        """Start appending a stream of events."""


class HotStore(EventStore, Protocol):
    """A tier that serves dashboard queries."""

    def recent_parts(self) -> Sequence[Column]:
        """Return progressively wider filters that read recent events without a full scan."""


class ParquetHotStore(MaintainedTable):
    """A Parquet-backed hot tier, with the same layout for appends and upserts."""

    def recent_parts(self) -> Sequence[Column]:
        """Return partition filters for the latest one, two and eight write dates."""
        days = sorted(
            name.partition("=")[2] for name in self.root.matches("written_date=[0-9]*")
        )
        start_dates = (
            date.fromisoformat(days[-count]) for count in (1, 2, 8) if count < len(days)
        )
        return [F.col("written_date") >= start_date for start_date in start_dates]


def hot_tier(spark: SparkSession, path: str) -> ParquetHotStore:
    """Open the Parquet hot tier, partitioned by write date because retention is based on it.

    A micro-batch has a single write date, so writes need no shuffle.
    """
    derived = {"written_date": utc_date("processing_time")}
    schema = _event_schema_with_date("written_date")
    return ParquetHotStore(
        spark, path, schema, ["written_date"], derived, notes=_UPSERT_METADATA_FIELDS
    )


def archive(spark: SparkSession, path: str, by_date: bool = False) -> MaintainedTable:
    """Open the archive, partitioned by event date (if `by_date`), then service and event type."""
    if not by_date:
        return MaintainedTable(
            spark, path, EVENT_SCHEMA, ARCHIVE_PARTITIONS, gather=True
        )
    derived = {"event_date": utc_date("timestamp")}
    partitions = ["event_date", *ARCHIVE_PARTITIONS]
    return MaintainedTable(
        spark,
        path,
        _event_schema_with_date("event_date"),
        partitions,
        derived,
        gather=True,
    )


def normalize_partition_values(events: DataFrame) -> DataFrame:
    """Replace empty service names and event types with null, matching archive reads."""
    return events.withColumns(
        {name: F.nullif(name, F.lit("")) for name in ARCHIVE_PARTITIONS}
    )


class ElasticsearchHotStore:
    """An Elasticsearch-backed hot tier. Requires the Elasticsearch connector on the classpath.

    `options` go to the connector; pass credentials there or as `spark.es.*` settings. Appends are
    at-least-once. `{"es.mapping.id": "event_id"}` makes them upserts for events that have an id.
    """

    FORMAT = "org.elasticsearch.spark.sql"

    def __init__(
        self,
        spark: SparkSession,
        nodes: str,
        index: str = DEFAULT_INDEX,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.options = {"es.nodes": nodes, "es.resource": index, **(options or {})}

    def read(self) -> DataFrame:
        """Read all events from the index."""
        return from_documents(
            self.spark.read.format(self.FORMAT).options(**self.options).load()
        )

    def recent_parts(self) -> Sequence[Column]:
        """Return filters for the last minute, hour and day, which the connector pushes down."""
        now = datetime.now(UTC)
        return [
            in_period("timestamp", now - lookback, None)
            for lookback in (MINUTE, HOUR, DAY)
        ]

    def append_stream(
        self, df: DataFrame, checkpoint: str, interval: float | None = None
    ) -> StreamingQuery:
        """Start indexing a stream of events."""
        documents = to_documents(df)
        options = dict(self.options)
        if options.get("es.mapping.id") == "event_id":
            options["es.mapping.id"] = _DOCUMENT_ID
        else:
            documents = documents.drop(_DOCUMENT_ID)
        return stream_writer(documents, checkpoint, interval).start(
            format=self.FORMAT, **options
        )


def to_documents(events: DataFrame) -> DataFrame:
    """Convert events to documents that an index accepts, even with dynamic mapping.

    Timestamps become ISO strings, which are detected as dates. NaN and infinite metrics become null.
    `document_id` is the same for equal event ids, and is never null, empty or too long.
    """
    timestamps = {
        name: F.concat(format_utc_iso(name), F.lit("Z")) for name in _TIMESTAMP_COLUMNS
    }
    finite_metrics = {metric: finite(metric) for metric in METRICS}
    document_id = F.coalesce(F.sha2("event_id", 256), F.expr("uuid()")).alias(
        _DOCUMENT_ID
    )
    return events.withColumns(timestamps | finite_metrics).select(
        *EVENT_SCHEMA.names, document_id
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Convert documents to events, accepting timestamps as dates, strings or epoch milliseconds.

    A field absent from every document is unmapped in the index and is read as null.
    """
    dtypes = dict(documents.dtypes)
    parsers = {"bigint": F.timestamp_millis, "string": parse_time}
    timestamps = {
        c: parsers[dtypes[c]](F.col(c))
        for c in _TIMESTAMP_COLUMNS
        if dtypes.get(c) in parsers
    }
    unmapped = {name: F.lit(None) for name in EVENT_SCHEMA.names if name not in dtypes}
    typed_columns = (F.col(field.name).cast(field.dataType) for field in EVENT_SCHEMA)
    return documents.withColumns(timestamps | unmapped).select(*typed_columns)


def hot_tier_at(spark: SparkSession, address: str) -> HotStore:
    """Open the hot tier at `es://host:port[,host:port][/index][?option=value]` or a Parquet path."""
    if not address.startswith("es://"):
        return hot_tier(spark, address)
    _, nodes, path, options, _ = urlsplit(address)
    return ElasticsearchHotStore(
        spark, nodes, path.strip("/") or DEFAULT_INDEX, dict(parse_qsl(options))
    )


def _event_schema_with_date(column: str) -> StructType:
    return StructType([*EVENT_SCHEMA, StructField(column, DateType())])
