"""JSON serialization and deserialization of events, for batch and streaming DataFrames.

Malformed messages are never dropped and never raise an error: unparseable values become null.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from logkiln.functions.evaluation import with_column_once
from logkiln.functions.numbers import to_double, to_int
from logkiln.functions.times import format_utc_iso, parse_time
from logkiln.schemas import DETAIL_COLUMNS, ENVELOPE_SCHEMA, ENVELOPE_FIELDS

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxStringLen": str(2**31 - 1),
}
_CORRUPT_RECORD_FIELD = StructField("fault", StringType())

# Messages are parsed inside a JSON frame with this sentinel. It is random so it cannot be spoofed.
_SENTINEL = secrets.token_hex(5)
_FRAME_START = f'{{"{_SENTINEL}":['
_FRAME_END = f',{{"event_id":"{_SENTINEL}"}}]}}'

# Matches unquoted floats as normalized by the JSON parser: 1e3 becomes 1000.0, 12345678.9 becomes
# 1.23456789E7, and NaN is quoted.
_NORMALIZED_FLOAT_PATTERN = r'\A(?:-?\d++\.\d++(?:E-?\d++)?|"(?:NaN|-?Infinity)")\z'

# In valid JSON, captures the text before the next unquoted float, then the float itself.
_NEXT_FLOAT_PATTERN = (
    r"""\G((?:[^"\d+NI-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)"""
    r"([+-]?[\dNI][\w.+-]*+)"
)

# Keys of `details` whose original text matters, and keys where only the numeric value does.
_VERBATIM_DETAIL_KEYS = ("memory_usage_mb", "network_latency_ms", "user_id", "raw_log")
_FLOAT_DETAIL_KEYS = ("cpu_usage", "disk_io_rate")


def encode(envelopes: DataFrame) -> DataFrame:
    """Serialize each envelope to `value`, a single-line UTF-8 JSON object with nulls omitted.

    `details` may be a map or a struct.
    """
    return envelopes.select(
        F.to_json(F.struct(*ENVELOPE_FIELDS)).cast("binary").alias("value")
    )


def events_to_envelopes(events: DataFrame) -> DataFrame:
    """Convert stored events back to envelopes, nesting the metrics and user id in `details`."""
    details = F.struct(
        *(F.col(name).cast("string").alias(name) for name in DETAIL_COLUMNS)
    )
    envelopes = events.withColumns(
        {"timestamp": format_utc_iso("timestamp"), "details": details}
    )
    return envelopes.select(*ENVELOPE_FIELDS)


def parse_envelopes(
    messages: DataFrame, fields: Sequence[str] = ENVELOPE_FIELDS
) -> DataFrame:
    """Parse `value` and add the raw envelope `fields` and two validation flags.

    `is_object` is true if `value` is exactly one complete JSON object; otherwise all fields are null.
    `bad_details` is true if that object has a `details` value that is not an object.
    """
    parsed = with_column_once(messages, "_parsed", _parse_json_value(fields))
    return parsed.selectExpr(
        "*",
        *(f"_parsed.envelope.{name}" for name in fields),
        "_parsed IS NOT NULL AS is_object",
        "_parsed.has_fault IS TRUE AS bad_details",
    ).drop("_parsed")


def decode(messages: DataFrame, fields: Sequence[str] = ENVELOPE_FIELDS) -> DataFrame:
    """Apply `parse_envelopes`, parse `timestamp`, and extract metrics and user id from `details`.

    Spark cannot prune unused fields from this JSON parsing, so pass only the `fields` you need.
    """
    events = parse_envelopes(messages, fields)
    if "timestamp" in fields:
        events = with_column_once(events, "timestamp", parse_time(F.col("timestamp")))
    return events.withColumns(_detail_columns()) if "details" in fields else events


def get_detail(key: str) -> Column:
    """Return the value of `key` in `details`, or null if it is missing."""
    return F.col("details")[key]


def _parse_json_value(fields: Sequence[str]) -> Column:
    """Parse `value` into a struct of `envelope` and `has_fault`, or null if it is not an object.

    `from_json` ignores trailing content and returns partial results for malformed input. Framing
    detects both: the sentinel is the second array element only after exactly one complete value.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    framed = F.concat(F.lit(_FRAME_START), text, F.lit(_FRAME_END))
    schema = StructType(
        [field for field in ENVELOPE_SCHEMA if field.name in (*fields, "event_id")]
    )

    def parse_frame(*struct_fields: StructField) -> Column:
        return F.from_json(
            framed, StructType([*struct_fields, _CORRUPT_RECORD_FIELD]), _JSON_OPTIONS
        )

    def extract_envelope(frame: Column) -> Column:
        envelope = F.get(frame[_SENTINEL], 0)
        is_corrupt = frame["fault"].isNotNull()
        is_frame_intact = envelope.isNotNull() & (
            F.get(frame[_SENTINEL], 1)["event_id"] == _SENTINEL
        )

        # Reparse only the few corrupt records, to distinguish invalid syntax from mistyped details.
        is_object = is_frame_intact & (~is_corrupt | parse_frame()["fault"].isNull())
        restored = _restore_float_literals(envelope, schema).alias("envelope")
        return F.when(is_object, F.struct(restored, is_corrupt.alias("has_fault")))

    return F.transform(
        F.array(parse_frame(StructField(_SENTINEL, ArrayType(schema)))),
        extract_envelope,
    )[0]


def _restore_float_literals(envelope: Column, schema: StructType) -> Column:
    """Restore the original text of unquoted floats, since normalization could make ids collide.

    The few messages that may be affected are reparsed with all their floats quoted.
    """
    string_fields = {name: envelope[name] for name in schema.names if name != "details"}
    candidates = [text for name, text in string_fields.items() if name != "timestamp"]
    details = envelope["details"] if "details" in schema.names else None
    if details is not None:
        candidates += [details[key] for key in _VERBATIM_DETAIL_KEYS]
        candidates += [
            F.when(details[key].startswith('"'), details[key])
            for key in _FLOAT_DETAIL_KEYS
        ]

    def may_be_normalized(text: Column) -> Column:
        # Run the cheap checks first so that nearly all values skip the regex.
        return (
            (text < ":")
            & (text.contains(".") | text.startswith('"'))
            & text.rlike(_NORMALIZED_FLOAT_PATTERN)
        )

    def restore_fields(reparsed: Column) -> Column:
        def restore_detail(key: Column, text: Column) -> Column:
            is_known_key = key.isin(*_VERBATIM_DETAIL_KEYS, *_FLOAT_DETAIL_KEYS)
            return F.when(
                is_known_key & text.rlike(_NORMALIZED_FLOAT_PATTERN),
                reparsed["details"][key],
            ).otherwise(text)

        fields = [
            F.when(text.rlike(_NORMALIZED_FLOAT_PATTERN), reparsed[name])
            .otherwise(text)
            .alias(name)
            for name, text in string_fields.items()
        ]
        if details is not None:
            fields.append(F.transform_values(details, restore_detail).alias("details"))
        return F.struct(*fields)

    quoted_json = F.regexp_replace(
        F.col("value").cast("string"), _NEXT_FLOAT_PATTERN, '$1"$2"'
    )
    restored = F.transform(
        F.array(F.from_json(quoted_json, schema, _JSON_OPTIONS)), restore_fields
    )[0]
    return F.when(
        F.exists(F.array(*candidates), may_be_normalized), restored
    ).otherwise(envelope)


def _detail_columns() -> dict[str, Column]:
    return {
        "cpu_usage": to_double(get_detail("cpu_usage")),
        "memory_usage_mb": _parse_int_metric("memory_usage_mb"),
        "disk_io_rate": to_double(get_detail("disk_io_rate")),
        "network_latency_ms": _parse_int_metric("network_latency_ms"),
        "user_id": get_detail("user_id"),
    }


def _parse_int_metric(key: str) -> Column:
    text = get_detail(key)
    return F.when(text.contains("."), to_int(text)).otherwise(text.try_cast("int"))
