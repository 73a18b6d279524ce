"""Schema definitions. Every read uses an explicit schema rather than schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The JSON payload published to the topic.
ENVELOPE_SCHEMA = _build_schema(
    timestamp=StringType(),
    event_id=StringType(),
    event_type=StringType(),
    service_name=StringType(),
    severity=StringType(),
    message=StringType(),
    details=MapType(StringType(), StringType()),
)

# An enriched, classified event, as stored in the hot and cold tiers.
EVENT_SCHEMA = _build_schema(
    timestamp=TimestampType(),
    event_id=StringType(),
    event_type=StringType(),
    service_name=StringType(),
    severity=StringType(),
    message=StringType(),
    processing_time=TimestampType(),
    cpu_usage=DoubleType(),
    memory_usage_mb=IntegerType(),
    disk_io_rate=DoubleType(),
    network_latency_ms=IntegerType(),
    user_id=StringType(),
    ai_score=DoubleType(),
    ai_category=StringType(),
)

# A message consumed from the topic: its partition, offset, append time and raw payload.
MESSAGE_SCHEMA = _build_schema(
    record_id=LongType(),
    topic_partition=IntegerType(),
    topic_offset=LongType(),
    appended_at=TimestampType(),
    value=BinaryType(),
)

LOG_FILE_SCHEMA = _build_schema(
    file_id=LongType(),
    file_path=StringType(),
    read_at=TimestampType(),
    content=BinaryType(),
)

LOG_LINE_SCHEMA = _build_schema(
    line_id=LongType(),
    file_path=StringType(),
    line_no=LongType(),
    read_at=TimestampType(),
    value=StringType(),
)

# An analyst's label for an event. A null label means undecided.
LABEL_SCHEMA = _build_schema(
    label_id=LongType(),
    event_id=StringType(),
    label=StringType(),
    labelled_at=TimestampType(),
)

DASHBOARD_VIEW_SCHEMA = _build_schema(
    view_id=LongType(),
    severities=ArrayType(StringType()),
    service_names=ArrayType(StringType()),
    event_types=ArrayType(StringType()),
)

SAVED_SEARCH_SCHEMA = _build_schema(
    search_id=LongType(),
    query_text=StringType(),
    from_time=TimestampType(),
    to_time=TimestampType(),
)

ENVELOPE_FIELDS = tuple(ENVELOPE_SCHEMA.names)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
HEADER_COLUMNS = (
    "timestamp",
    "event_id",
    "event_type",
    "service_name",
    "severity",
    "message",
)
METRICS = ("cpu_usage", "memory_usage_mb", "disk_io_rate", "network_latency_ms")
DETAIL_COLUMNS = (*METRICS, "user_id")

# The columns supplied by the producer, excluding those a storage tier adds on write.
CONTENT_COLUMNS = (*HEADER_COLUMNS, *DETAIL_COLUMNS)

# The columns that dashboards filter on.
FACETS = ("severity", "service_name", "event_type")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a helper column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
