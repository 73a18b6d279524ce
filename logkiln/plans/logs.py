"""Queries over raw log files and tailed log lines."""

from pyspark.sql import DataFrame, SparkSession

from logkiln.jobs.publishing import publish_log_table
from logkiln.operators import log_parsing, log_quality, log_structure
from logkiln.operators.codec import get_detail, parse_envelopes
from logkiln.schemas import HEADER_COLUMNS
from logkiln.scratch import new_scratch_path
from logkiln.sources.datasets import read_log_files, read_table, stream_table
from logkiln.sources.topics import FolderTopic, Topic
from logkiln.streaming.control import await_all
from logkiln.streaming.ingest import publish_lines


def scan_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split log files into numbered lines, handling any line endings and invalid bytes."""
    files = read_table(spark, data_dir, "log_files")
    return log_parsing.split_lines(files.select("file_id", "content"))


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tailed line into an event. Lines that fail to parse become unparsed events."""
    return log_parsing.parse_lines(read_table(spark, data_dir, "log_lines")).select(
        "line_id",
        "timestamp",
        "event_type",
        "service_name",
        "severity",
        "message",
        "raw_log",
    )


def log_times_to_utc(
    spark: SparkSession, data_dir: str, source_zone: str = "America/New_York"
) -> DataFrame:
    """Convert each tailed line's timestamp to UTC, for hosts that log in local time."""
    timestamped_df = log_parsing.with_event_time(
        read_table(spark, data_dir, "log_lines"), source_zone
    )
    return timestamped_df.select("line_id", "parsed", "event_time")


def stitch_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge log entries with their continuation lines, so that a multiline error is one record."""
    return log_structure.merge_multiline_records(
        read_table(spark, data_dir, "log_lines")
    )


def parse_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse success rate per file. The default dashboard hides unparsed lines."""
    return log_quality.summarize_parse_quality(read_table(spark, data_dir, "log_lines"))


def unparsed_line_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures by cause, and the errors each cause hides from the dashboard."""
    return log_quality.count_unparsed_by_cause(read_table(spark, data_dir, "log_lines"))


def error_context_lines(
    spark: SparkSession, data_dir: str, reach: int = 2
) -> DataFrame:
    """Return every logged error with `reach` lines of context before and after it."""
    return log_structure.get_failure_context(
        read_table(spark, data_dir, "log_lines"), reach
    )


def log_sequence_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities between consecutive lines to detect out-of-order steps."""
    return log_structure.compute_transition_probabilities(
        read_table(spark, data_dir, "log_lines")
    )


def log_clock_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect backward clock jumps in log files, which keep later lines out of the latest events."""
    return log_structure.detect_clock_jumps(read_table(spark, data_dir, "log_lines"))


def publish_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line of every log file to a topic, and return the published messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish_log_table(read_log_files(spark, data_dir), topic)
    return _read_published_messages(topic)


def stream_publish_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tailed lines to a topic, and return the published messages."""
    scratch_dir = new_scratch_path(spark, "tail")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    lines = stream_table(spark, data_dir, "log_lines")
    await_all(publish_lines(lines, ["line_id"], topic, f"{scratch_dir}/checkpoint"))
    return _read_published_messages(topic)


def _read_published_messages(topic: Topic) -> DataFrame:
    return parse_envelopes(topic.read()).select(
        *HEADER_COLUMNS, get_detail("raw_log").alias("raw_log")
    )
