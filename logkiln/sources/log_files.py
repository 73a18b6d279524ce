"""Read raw log files as numbered lines: `file_id`, `file_path`, `read_at`, `line_no`, `value`.

`read_at` is the file's modification time, and `file_id` is a hash of that time and the path. Both
are stable across reads of the same file and change when log rotation reuses the file name.

Splitting follows `split_lines` regardless of file size. Compressed files are decompressed and
their byte order mark (BOM) is stripped. Spark cannot read names starting with `_` or `.`, so
these are skipped with a warning.
"""

import warnings
from codecs import BOM_UTF8
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions.text import decode_utf8_lenient
from logkiln.operators.log_parsing import split_lines
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import with_input_position
from logkiln.sources.filesystem import Location
from logkiln.sources.streams import batch_limit_options

WHOLE_FILE_BYTES = 128 * 1024 * 1024

# File extensions that Spark's text reader decompresses automatically.
_COMPRESSED_SUFFIX_REGEX = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def read_log_lines(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the lines of a single file, or of all files under a directory.

    Files up to `whole_file_bytes` are read whole. Larger files are split across tasks, and
    compressed files are read incrementally. This only affects speed and memory use.
    """
    source = _require_location(spark, path).as_pattern()
    is_large = F.col("_metadata.file_size") > max(whole_file_bytes, len(BOM_UTF8))
    read_by_line = is_large | _is_compressed()
    files = spark.read.text(source, wholetext=True, recursiveFileLookup=True)
    lines = _split_whole_files(files.filter(~read_by_line))
    records = spark.read.text(source, lineSep="\n", recursiveFileLookup=True).filter(
        read_by_line
    )
    return lines if records.isEmpty() else lines.unionByName(_split_records(records))


def stream_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from closed files as they are moved into a directory. Each must be under 2 GB."""
    source = _require_location(spark, path).as_stream_source()
    reader = spark.readStream.options(**batch_limit_options(spark))
    return _split_whole_files(
        reader.text(source, wholetext=True, recursiveFileLookup=True)
    )


def _require_location(spark: SparkSession, path: str) -> Location:
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"no log files at {path}")
    if hidden := _list_hidden_names(location):
        warnings.warn(
            f"skipping {len(hidden)} hidden names at {path}: {hidden[:10]}",
            stacklevel=3,
        )
    return location


def _list_hidden_names(location: Location) -> list[str]:
    """List the hidden paths Spark will skip, excluding its own checksum and marker files."""
    basename = str(location).rpartition("/")[2]
    names = [basename] if location.is_file() and basename.startswith(("_", ".")) else []
    for depth in count():
        if not location.has_match("*/" * depth + "*"):
            return [name for name in names if not name.endswith((".crc", "_SUCCESS"))]
        names += location.matches("*/" * depth + "[_.]*")


def _is_compressed() -> Column:
    return F.col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_REGEX)


def _file_columns() -> list[Column]:
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    digest = F.md5(F.concat_ws("@", path, F.unix_micros(modified_at)))
    return [
        digest.alias("file_id"),
        path.alias("file_path"),
        modified_at.alias("read_at"),
    ]


def _split_whole_files(files: DataFrame) -> DataFrame:
    raw = F.col("value").cast("binary")
    strip_bom = _is_compressed() & (
        F.substr(raw, F.lit(1), F.lit(len(BOM_UTF8))) == BOM_UTF8
    )
    content = F.when(strip_bom, F.substr(raw, F.lit(len(BOM_UTF8) + 1))).otherwise(raw)
    return split_lines(files.select(*_file_columns(), content.alias("content")))


def _split_records(records: DataFrame) -> DataFrame:
    """Convert LF-delimited records, which Spark reads in input splits, into numbered lines.

    Carriage returns are handled only after invalid bytes are dropped, to match whole-file reads.
    """
    text, is_first = F.col("text"), F.col("pos") == 0
    exploded_df = records.select(
        *_file_columns(),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.when(~_is_compressed(), F.col("_metadata.file_size")).alias("file_bytes"),
        (F.octet_length("value") + 1).alias("bytes"),
        decode_utf8_lenient(F.col("value")).alias("text"),
    ).select(
        "*", F.posexplode_outer(F.split(F.regexp_replace(text, r"\r\z", ""), "\r"))
    )
    line_stats = {"bytes": F.when(is_first, F.col("bytes")), "is_void": text == ""}
    lines = with_input_position(
        exploded_df.withColumns(line_stats).drop("text"), ["file_id"], "range_start"
    )

    # The reader strips the BOM and does not report whether the file ends with a newline. Infer
    # both from the file size minus the bytes counted: +3 for a BOM, -1 for no trailing newline.
    byte_diff = F.max("file_bytes") - F.sum("bytes")
    file_stats_df = lines.groupBy("file_id").agg(
        (byte_diff > 0).alias("has_mark"),
        F.when(byte_diff.isin(-1, len(BOM_UTF8) - 1), F.max("position")).alias(
            "open_line"
        ),
    )
    bom = F.when(
        F.col("has_mark") & (F.col("position") == 1), BOM_UTF8.decode()
    ).otherwise("")
    return (
        skew_safe_join(lines, file_stats_df, ["file_id"])
        .filter("NOT (is_void AND position <=> open_line)")
        .withColumns({"line_no": F.col("position"), "value": F.concat(bom, "col")})
        .select("file_id", "file_path", "read_at", "line_no", "value")
    )
