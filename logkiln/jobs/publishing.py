"""Jobs that publish log file lines to the topic, or republish stored events for replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.numbers import floor_div
from logkiln.operators.codec import encode, events_to_envelopes
from logkiln.operators.log_parsing import split_lines, to_envelopes
from logkiln.sources.log_files import read_log_lines
from logkiln.sources.topics import Topic

FILE_LINE_KEY = ["file_id", "line_no"]

_REPARTITION_LINES = 1024


def publish_log_path(path: str, topic: Topic, source_zone: str = "UTC") -> None:
    """Publish one message per line of the log files at `path`, which must exist."""
    lines = read_log_lines(topic.spark, path)
    topic.publish(encode(to_envelopes(lines, FILE_LINE_KEY, source_zone)))


def publish_log_table(
    files: DataFrame, topic: Topic, source_zone: str = "UTC", spread: bool = False
) -> None:
    """Publish one message per line from a table of whole files, in a single scan.

    Each file is one row, so its lines are parsed by the task that reads it. If file sizes are
    skewed, set `spread` to repartition the lines across all tasks first, at the cost of a shuffle.
    """
    lines = split_lines(files)
    if spread:
        lines = lines.repartition(
            "file_id", floor_div(F.col("line_no"), _REPARTITION_LINES)
        )
    topic.publish(encode(to_envelopes(lines, FILE_LINE_KEY, source_zone)))


def republish(events: DataFrame, topic: Topic) -> None:
    """Republish stored events in their producers' message format, so history can be replayed."""
    topic.publish(encode(events_to_envelopes(events)))
