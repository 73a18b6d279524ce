"""Data quality metrics for log parsing: parse coverage and causes of parse failures.

The default dashboard hides unparsed lines, so whatever they report goes unnoticed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import time_range
from logkiln.operators.log_parsing import (
    WHITESPACE_REGEX,
    TIMESTAMP_REGEX,
    WORD_REGEX,
    is_parsable,
    extract_timestamp,
)

_BLANK_LINE_REGEX = rf"\A(?:{WHITESPACE_REGEX})?\z"

# Parse failure cause -> regex for the start of the line. The first match takes precedence.
_UNPARSED_CAUSE_REGEXES = {
    "blank": _BLANK_LINE_REGEX,
    "byte_order_mark": r"\A\ufeff",
    "indented_header": rf"\A{WHITESPACE_REGEX}{TIMESTAMP_REGEX}",
    "fractional_seconds": rf"\A{TIMESTAMP_REGEX}[.,]\d",
    "source_not_a_word": rf"\A{TIMESTAMP_REGEX}, {WORD_REGEX}{WHITESPACE_REGEX}(?!\z)",
    "other_header": r"\A\d{4}-",
}

_FAILURE_LEVEL_REGEX = (
    rf"\A\W*+{TIMESTAMP_REGEX}[\d.,]*+[ \t]++(?i:error|critical)[ \t]"
)


def summarize_parse_quality(lines: DataFrame) -> DataFrame:
    """Return each file's time range and counts of unparsed, blank and invalid-timestamp lines."""
    parsed, time = F.col("parsed"), F.col("time")
    return (
        lines.withColumn("parsed", is_parsable())
        .withColumn("time", F.when(parsed, extract_timestamp()))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~parsed).alias("unparsed_lines"),
            F.count_if(~parsed & F.col("value").rlike(_BLANK_LINE_REGEX)).alias(
                "blank_lines"
            ),
            F.count_if(parsed & time.isNull()).alias("bad_time_lines"),
            (F.count_if(~parsed) / F.count("*")).alias("unparsed_share"),
            *time_range(time),
        )
    )


def count_unparsed_by_cause(lines: DataFrame) -> DataFrame:
    """Count unparsed lines by `cause`, to show which log format change would help the most.

    Lines that don't begin with a date, such as stack frames, have the cause 'no_header'.
    `hidden_failures` counts the lines whose raw text shows an ERROR or CRITICAL level.
    """
    value = F.col("value")
    cause_exprs = (
        F.when(value.rlike(regex), cause)
        for cause, regex in _UNPARSED_CAUSE_REGEXES.items()
    )
    return (
        lines.filter(~is_parsable())
        .groupBy(F.coalesce(*cause_exprs, F.lit("no_header")).alias("cause"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_path").alias("file_count"),
            F.count_if(value.rlike(_FAILURE_LEVEL_REGEX)).alias("hidden_failures"),
            F.min("line_id").alias("example_line_id"),
        )
    )
