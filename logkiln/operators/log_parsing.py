"""Parse raw log files into event envelopes.

A parsable line looks like `2024-03-01 08:00:00, Info CBS Package staged`: timestamp, level, source
and message. Any other line is kept as an unparsed event, so every line produces one event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import decode_utf8_lenient, strip
from logkiln.functions.times import format_utc_iso, parse_time
from logkiln.schemas import ENVELOPE_SCHEMA

# Java regex fragments for the parts of a parsable line.
TIMESTAMP_REGEX = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
WORD_REGEX = r"[\p{L}\p{N}_]++"
WHITESPACE_REGEX = r"\p{IsWhite_Space}++"
_TIMESTAMP_LENGTH = len("2024-03-01 08:00:00")

# Matches the header before the message. Captures the level (group 1) and the source (group 2).
_HEADER_REGEX = rf"\A{TIMESTAMP_REGEX}, ({WORD_REGEX}){WHITESPACE_REGEX}({WORD_REGEX})(?:{WHITESPACE_REGEX}|\z)"

# Also captures the message (group 3), up to any line feed and excluding trailing whitespace.
_LINE_REGEX = _HEADER_REGEX + r"((?:[^\n]*\P{IsWhite_Space})?)"


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's `content` into one row per line, with a 1-based `line_no` and `value`.

    Lines end at LF, CRLF, CR or end of file. Invalid UTF-8 bytes are dropped.
    """
    text = decode_utf8_lenient(F.col("content"))
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    passthrough_cols = [name for name in files.columns if name != "content"]

    # With plain `posexplode`, Spark would infer a filter that splits every file a second time.
    return (
        files.select(*passthrough_cols, F.split(text, "\n").alias("pieces"))
        .withColumn("last", F.size("pieces"))
        .select(*passthrough_cols, "last", F.posexplode_outer("pieces"))
        .withColumns({"line_no": F.col("pos").cast("long") + 1, "value": F.col("col")})
        .filter((F.col("line_no") < F.col("last")) | (F.col("value") != ""))
        .select(*passthrough_cols, "line_no", "value")
    )


def is_parsable() -> Column:
    """Return whether the line in `value` parses. The timestamp is checked for format only."""
    return F.col("value").rlike(_HEADER_REGEX)


def extract_severity() -> Column:
    """Extract the log level in upper case, or UNKNOWN if the line does not parse."""
    return F.upper(_extract_header_field(1))


def extract_service() -> Column:
    """Extract the source service, or 'unknown' if the line does not parse."""
    return _extract_header_field(2)


def extract_message() -> Column:
    """Extract the message from a parsable line."""
    return F.regexp_extract("value", _LINE_REGEX, 3)


def extract_timestamp(source_tz: str = "UTC") -> Column:
    """Parse a line's timestamp as local time in `source_tz`, returning null if it is invalid.

    Times in a DST gap shift forward; ambiguous times resolve to the earlier instant.
    """
    as_utc = parse_time(F.substring("value", 1, _TIMESTAMP_LENGTH))
    return as_utc if source_tz == "UTC" else F.to_utc_timestamp(as_utc, source_tz)


def parse_lines(lines: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Add `parsed`, the envelope's text fields and `raw_log` to lines with `value` and `read_at`.

    Unparsed lines have no timestamp and fall back to `read_at`. Consumers assume UTC,
    so parsed timestamps in any other `source_tz` are converted here.
    """
    line_timestamp = F.substring("value", 1, _TIMESTAMP_LENGTH)
    if source_tz != "UTC":
        line_timestamp = F.coalesce(
            format_utc_iso(extract_timestamp(source_tz)), line_timestamp
        )

    # Field name -> (value for parsed lines, fallback for unparsed lines).
    fields = {
        "timestamp": (line_timestamp, format_utc_iso("read_at")),
        "event_type": ("WINDOWS_LOG", "UNPARSED_LOG"),
        "message": (extract_message(), F.col("raw_log")),
    }
    parsed = F.col("parsed")
    field_cols = {
        name: F.when(parsed, value).otherwise(fallback)
        for name, (value, fallback) in fields.items()
    }
    flagged_lines = lines.withColumns(
        {"parsed": is_parsable(), "raw_log": strip(F.col("value"))}
    )
    header_cols = {"service_name": extract_service(), "severity": extract_severity()}
    return flagged_lines.withColumns(field_cols | header_cols)


def with_event_time(lines: DataFrame, source_tz: str) -> DataFrame:
    """Add `parsed` and `event_time`: the line's timestamp, or `read_at` for unparsed lines."""
    event_time = F.when(F.col("parsed"), extract_timestamp(source_tz)).otherwise(
        F.col("read_at")
    )
    return lines.withColumn("parsed", is_parsable()).withColumn(
        "event_time", event_time
    )


def to_envelopes(
    lines: DataFrame, id_cols: Sequence[str], source_tz: str = "UTC"
) -> DataFrame:
    """Build one envelope per line, with a deterministic event ID derived from `id_cols`.

    The ID depends on the line's position, not its content or send time. Identical lines are
    therefore separate events, and a replay produces the same IDs.
    """
    prefix = F.when(F.col("parsed"), "winlog").otherwise("unparsed_winlog")
    return (
        parse_lines(lines, source_tz)
        .withColumn("event_id", F.concat_ws("_", prefix, *id_cols))
        .withColumn("details", F.struct("raw_log"))
        .select(*ENVELOPE_SCHEMA.names)
    )


def _extract_header_field(group: int) -> Column:
    matches = F.regexp_extract_all("value", F.lit(_HEADER_REGEX), group)
    return F.coalesce(F.get(matches, 0), F.lit("unknown"))
