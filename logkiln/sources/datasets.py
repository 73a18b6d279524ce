"""Readers for a data directory with one `<name>.parquet` file or directory per monitoring table."""

from pyspark.sql import DataFrame, SparkSession

from logkiln import schemas
from logkiln.sources.filesystem import Location
from logkiln.sources.streams import batch_limit_options
from logkiln.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "log_files": schemas.LOG_FILE_SCHEMA,
    "log_lines": schemas.LOG_LINE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "hot_events": schemas.EVENT_SCHEMA,
    "cold_events": schemas.EVENT_SCHEMA,
    "event_labels": schemas.LABEL_SCHEMA,
    "dashboard_views": schemas.DASHBOARD_VIEW_SCHEMA,
    "saved_searches": schemas.SAVED_SEARCH_SCHEMA,
}

_TYPICAL_ROW_GROUP_BYTES = 64 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `log_files`, repartitioning it if it is too small for the scan to use all cores.

    Spark cannot split a row group, and one that contains whole files can hold millions of lines.
    """
    df = read_table(spark, data_dir, "log_files")
    num_cores = spark.sparkContext.defaultParallelism
    size = Location(spark, table_path(data_dir, "log_files")).size()
    return (
        df.repartition(num_cores, "file_id")
        if size < num_cores * _TYPICAL_ROW_GROUP_BYTES
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `TABLE_SCHEMAS` as a stream that also picks up newly added files."""
    source = Location(spark, table_path(data_dir, table_name)).as_stream_source()
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**batch_limit_options(spark))
        .parquet(source)
    )


def open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the `topic_messages` table for consumption like a live topic.

    Files in a dump may not be in arrival order. If order matters, see `streaming.replay`.
    """
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))
