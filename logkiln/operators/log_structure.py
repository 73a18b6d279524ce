"""Line sequence analysis: multiline records, failure context, pattern transitions and clock jumps.

One file can hold a large share of all lines, so files are partitioned into blocks to limit skew.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.evaluation import with_column_once
from logkiln.functions.events import is_failure, all_not_null
from logkiln.functions.numbers import floor_div
from logkiln.functions.text import mask_numbers
from logkiln.functions.times import MINUTE, SECOND, to_micros, micros_between
from logkiln.operators.log_parsing import (
    is_parsable,
    extract_message,
    extract_service,
    extract_severity,
    extract_timestamp,
)
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import split_into_blocks, with_previous
from logkiln.scratch import materialize

BLOCK_LINES = 16_384

_FILE_ORDER = ("line_no", "line_id")


def merge_multiline_records(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Merge each parsable line with the unparsed lines that follow it, such as a stack trace.

    Unparsed lines at the top of a file form their own record. The text is shuffled once,
    and single-line records, the common case, bypass the aggregation.
    """
    block_keys = ["block_hash", "file_path", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy(*_FILE_ORDER)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    tagged_lines = (
        _with_record_block(lines.withColumn("opens", is_parsable()), block_lines)
        # Paths share long prefixes, so a hash as the leading sort key makes sorting much faster.
        .withColumn("block_hash", F.xxhash64("file_path", "block"))
        .withColumn("record", F.count_if("opens").over(running_window))
        .withColumn(
            "is_alone", F.col("opens") & F.lead("opens", 1, True).over(block_window)
        )
    )
    sorted_lines = F.sort_array(F.collect_list(_file_order_struct("value")))
    merged_records = (
        tagged_lines.filter(~F.col("is_alone"))
        .groupBy(*block_keys, "record")
        .agg(sorted_lines.alias("members"), F.count("*").alias("line_count"))
        .withColumn("line_id", F.col("members")[0]["line_id"])
        .withColumn("value", F.col("members")[0]["value"])
        .withColumn("full_text", F.array_join("members.value", "\n"))
    )
    single_line_records = tagged_lines.filter("is_alone").withColumns(
        {"line_count": F.lit(1), "full_text": F.col("value")}
    )
    return single_line_records.unionByName(
        merged_records, allowMissingColumns=True
    ).select(
        "line_id",
        "file_path",
        extract_severity().alias("severity"),
        extract_service().alias("service_name"),
        "line_count",
        "full_text",
    )


def get_failure_context(lines: DataFrame, reach: int = 2) -> DataFrame:
    """Return the lines within `reach` line numbers of an ERROR or CRITICAL line, like `grep -C`.

    Each line appears once, with its `distance` to the nearest failure. Failures are exploded into
    the surrounding line numbers and joined back on them, so no file has to be sorted.
    """
    if reach < 0:
        raise ValueError("reach must not be negative")
    context_positions = (
        lines.withColumn("severity", extract_severity())
        .filter(is_failure())
        .withColumn("step", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
        .groupBy("file_path", (F.col("line_no") + F.col("step")).alias("line_no"))
        .agg(F.min(F.abs("step")).alias("distance"))
    )
    context_lines = skew_safe_join(lines, context_positions, ["file_path", "line_no"])
    return context_lines.select("line_id", "file_path", "line_no", "distance", "value")


def compute_transition_probabilities(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Compute the probability of each parsable line's pattern given the preceding pattern.

    Probabilities are estimated across all files. A low `probability` marks an unusual transition.
    """
    pattern = mask_numbers(extract_message()).alias("pattern")
    line_patterns = materialize(
        lines.filter(is_parsable()).select("file_path", *_FILE_ORDER, pattern)
    )
    lagged = _with_previous_line(line_patterns, "pattern", block_lines)
    transitions = materialize(
        lagged.filter(F.col("previous").isNotNull()).select(
            "line_id", F.col("previous.pattern").alias("previous_pattern"), "pattern"
        )
    )

    pair_keys = ["previous_pattern", "pattern"]
    pair_counts = materialize(
        transitions.groupBy(*pair_keys).agg(F.count("*").alias("pair_count"))
    )
    outgoing_counts = pair_counts.groupBy("previous_pattern").agg(
        F.sum("pair_count").alias("departures")
    )
    probabilities = skew_safe_join(
        pair_counts, outgoing_counts, ["previous_pattern"]
    ).select(
        *pair_keys,
        "pair_count",
        (F.col("pair_count") / F.col("departures")).alias("probability"),
    )
    return skew_safe_join(transitions, probabilities, pair_keys)


def detect_clock_jumps(
    lines: DataFrame, tolerance: timedelta = MINUTE, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return lines timestamped more than `tolerance` before the file's previous valid timestamp.

    After such a jump, a machine's events sort behind older ones and never reach a dashboard.
    """
    time = F.when(is_parsable(), extract_timestamp())
    timestamped_lines = with_column_once(lines, "line_time", time).filter(
        all_not_null("line_time")
    )
    line_times = materialize(
        timestamped_lines.select("file_path", *_FILE_ORDER, "line_time")
    )
    backward_jump_micros = micros_between("line_time", "previous.line_time")
    return (
        _with_previous_line(line_times, "line_time", block_lines)
        .filter(backward_jump_micros > to_micros(tolerance))
        .select(
            "line_id",
            "file_path",
            "line_no",
            F.col("previous.line_time").alias("previous_time"),
            "line_time",
            floor_div(backward_jump_micros, to_micros(SECOND)).alias("seconds_back"),
        )
    )


def _with_previous_line(lines: DataFrame, lag_col: str, block_lines: int) -> DataFrame:
    block = floor_div(F.col("line_no"), block_lines)
    return with_previous(lines, ["file_path"], _FILE_ORDER, block, lag_col)


def _file_order_struct(*payload_cols: str) -> Column:
    """Build a struct that sorts lines into file order."""
    return F.struct(*_FILE_ORDER, *payload_cols)


def _with_record_block(lines: DataFrame, block_lines: int) -> DataFrame:
    """Add `block`, assigning continuation lines to the block where their record starts."""
    block = F.col("block")
    first_start = F.col("first_start")
    lines_with_block, block_summaries = split_into_blocks(
        lines,
        ["file_path"],
        _FILE_ORDER,
        floor_div(F.col("line_no"), block_lines),
        F.min(F.when(F.col("opens"), _file_order_struct())).alias("first_start"),
    )
    file_window = Window.partitionBy("file_path").orderBy(block)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_start_block = F.max(F.when(first_start.isNotNull(), block)).over(
        preceding_window
    )
    open_block = F.coalesce(last_start_block, F.min(block).over(preceding_window))
    continuation_blocks = block_summaries.withColumn("open_block", open_block).filter(
        all_not_null("open_block")
    )
    precedes_first_start = first_start.isNull() | (_file_order_struct() < first_start)
    return (
        skew_safe_join(
            lines_with_block, continuation_blocks, ["file_path", "block"], "left"
        )
        .withColumn(
            "block",
            F.coalesce(F.when(precedes_first_start, F.col("open_block")), block),
        )
        .drop("first_start", "open_block")
    )
