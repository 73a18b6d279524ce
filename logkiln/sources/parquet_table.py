"""Plain partitioned Parquet tables that any reader can load with just a path and schema."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logkiln.functions.evaluation import is_in
from logkiln.functions.events import all_not_null
from logkiln.schemas import create_empty_df
from logkiln.scratch import materialize_and_measure
from logkiln.session import (
    SMALL_TASK_BYTES,
    PARQUET_TIMESTAMP_SETTINGS,
    default_settings,
)
from logkiln.sources.filesystem import Location
from logkiln.sources.staging import StagingArea
from logkiln.sources.streams import discard_batch, stream_writer

_STREAM_METADATA_DIR = "_spark_metadata"
_DATA_FILE_GLOB = "[^_.]*"

_FILE_COLUMNS = [
    StructField("file", StringType()),
    StructField("file_bytes", LongType()),
]
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MAX_DIR_NAME_BYTES = 255

# Approximate number of files per rewrite step. Bounds the number of file names held in memory.
FILES_PER_STEP = 2_000

# Maximum number of files a rewrite task writes concurrently. This avoids an in-memory sort by
# partition, which Spark still falls back to when a task writes to more partitions than this.
MAX_OPEN_FILES = 16
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
}

# A writer buffers one row group per open file. It is also the smallest unit a task can read.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(SMALL_TASK_BYTES // 2)}


class ParquetTable:
    """A Parquet table at `path` with the given `schema`, partitioned by `partition_by`.

    `derived` provides expressions for partition columns that are not in the input, and `notes`
    are optional extra columns that are stored when present.
    With `gather`, rows are shuffled by the partition columns before writing. Use it for tables
    with many partitions, where every task would otherwise write a small file to each one.

    The table is append-only, written by either one stream or batch jobs. To combine the two or
    rewrite files, see `MaintainedTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
        gather: bool = False,
        notes: Sequence[StructField] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.root = Location(spark, path)
        self._derived = dict(derived or {})
        self._gather = gather
        self._notes = StructType(list(notes))
        self._spare_columns = {
            name: f"exact_{name}"
            for name in partition_by
            if schema[name].dataType == StringType()
        }

    def existing(self) -> Self:
        """Return this table, or raise if its path is missing, so a typo is not read as empty."""
        if not self.root.exists():
            raise FileNotFoundError(f"no table at {self.root}")
        return self

    def read(
        self, exact: bool = False, among: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """Read all rows.

        Partition values that are not valid directory names, such as very long strings, are stored
        in a fallback column in the null partition and restored on read. Empty strings stay null
        unless `exact` is set. A filter on a string partition column therefore also scans the null
        partition. Pass the filter values as `among` to prune it when it cannot contain them.
        """
        return self.read_files(exact, among).select(*self.schema.names)

    def read_files(
        self, exact: bool = False, among: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """Like `read`, plus `notes`, `file` and `file_bytes`. Filters on the last two prune files."""
        fields = [*self.schema, *self._notes]
        fallback_cols = self._spare_columns
        if not self.root.has_match(_DATA_FILE_GLOB):
            return create_empty_df(self.spark, StructType([*fields, *_FILE_COLUMNS]))
        read_schema = StructType(
            [*fields, *(StructField(c, StringType()) for c in fallback_cols.values())]
        )
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 1
        )
        df = self.spark.read.schema(read_schema).parquet(self.root.as_pattern())
        df = df.withColumns(
            {"file": relative_path, "file_bytes": F.col("_metadata.file_size")}
        )
        if not fallback_cols:
            return df

        has_partition_values = all_not_null(*fallback_cols)
        fallback_df = df.filter(~has_partition_values)
        for name, values in (among or {}).items():
            if name in fallback_cols and values:
                all_valid = F.least(
                    F.lit(True),
                    *(_is_valid_partition_value(name, F.lit(v)) for v in values),
                )
                fallback_df = fallback_df.filter(
                    F.col(name).isin(*values) | ~(all_valid | all_not_null(name))
                )
        restored_cols = {
            name: F.coalesce(
                name, fallback_col if exact else F.nullif(fallback_col, F.lit(""))
            )
            for name, fallback_col in fallback_cols.items()
        }
        return (
            df.filter(has_partition_values)
            .union(fallback_df.withColumns(restored_cols))
            .drop(*fallback_cols.values())
        )

    def load(self, rows: DataFrame) -> None:
        """Append `rows` in a batch write."""
        if (self.root / _STREAM_METADATA_DIR).exists():
            raise ValueError(
                f"{self.root} is written by a stream, which would hide these rows"
            )
        self._write(self._gathered(self._storable(rows)), self.root)

    def append_stream(
        self, rows: DataFrame, checkpoint: str, interval: float | None = None
    ) -> StreamingQuery:
        """Append a stream with exactly-once semantics across failures and restarts."""
        if not (self.root / _STREAM_METADATA_DIR).exists() and self.root.has_match(
            _DATA_FILE_GLOB
        ):
            raise ValueError(
                f"{self.root} holds loaded files, which a stream would hide"
            )
        if self.root.has_match(f"{_STREAM_METADATA_DIR}/[0-9]*"):
            self._require_progress(checkpoint)
        writer = stream_writer(
            self._gathered(self._storable(rows)), checkpoint, interval
        )
        return writer.partitionBy(*self.partition_by).start(
            str(self.root), format="parquet"
        )

    def _require_progress(self, checkpoint: str) -> None:
        """Reject a fresh checkpoint, whose reused batch IDs the table would silently skip."""
        if not Location(self.spark, checkpoint).has_match("offsets/[0-9]*"):
            raise ValueError(
                f"{self.root} was written from another checkpoint than {checkpoint}"
            )

    def _storable(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns, moving invalid partition values to fallback columns."""
        partition_exprs = {}
        for name, fallback_col in self._spare_columns.items():
            is_valid = _is_valid_partition_value(name, F.col(name))
            partition_exprs |= {
                name: F.when(is_valid, F.col(name)),
                fallback_col: F.when(~is_valid, F.col(name)),
            }
        note_cols = (name for name in self._notes.names if name in rows.columns)
        return (
            rows.withColumns(self._derived)
            .select(*self.schema.names, *note_cols)
            .withColumns(partition_exprs)
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns if `gather` is set. Spark splits large partitions."""
        return rows.hint("rebalance", *self.partition_by) if self._gather else rows

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        with default_settings(
            rows.sparkSession, PARQUET_TIMESTAMP_SETTINGS | _ROW_GROUP_OPTIONS
        ):
            rows.write.mode("append").partitionBy(*self.partition_by).parquet(
                str(output_dir)
            )


class MaintainedTable(ParquetTable):
    """A table that one stream appends to while one batch job appends or rewrites files.

    The metadata log of Spark's file sink would hide the batch job's files from readers. All writes
    go through `StagingArea` instead, and the table directory contains only the current rows.
    """

    @cached_property
    def staging(self) -> StagingArea:
        """The staging area that commits changes to the table and receives replaced files."""
        if (self.root / _STREAM_METADATA_DIR).exists() or (
            self.root / "_revisions"
        ).exists():
            raise ValueError(
                f"{self.root} is not plain Parquet; load its rows into a new folder"
            )
        return StagingArea(self.root, depth=len(self.partition_by))

    def load(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append all of `rows`, or none if interrupted. `batch` is a stream's micro-batch ID."""
        with self.staging.change(batch) as change:
            self._write(self._gathered(self._storable(rows)), change.new_step())

    def append_stream(
        self, rows: DataFrame, checkpoint: str, interval: float | None = None
    ) -> StreamingQuery:
        return self.follow(rows, self.load, checkpoint, interval)

    def follow(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        checkpoint: str,
        interval: float | None = None,
    ) -> StreamingQuery:
        """Start a stream in which `write_batch` commits each micro-batch exactly once, under its ID."""
        if self.staging.batches():
            self._require_progress(checkpoint)

        def write_once(batch_df: DataFrame, batch: int) -> None:
            self.staging.finish_interrupted()
            if batch in self.staging.batches():
                discard_batch(batch_df)
            else:
                write_batch(batch_df, batch)

        return (
            stream_writer(rows, checkpoint, interval).foreachBatch(write_once).start()
        )

    def rewrite(
        self,
        files: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        adding: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Rewrite the given files by applying `transform` to their rows, and append `adding`.

        `files` lists each `file`, the number of `rows` expected to remain, and optionally a `bin`
        that groups files to transform together. Output row counts are validated before the commit,
        and a mismatch leaves the table unchanged. Files with no remaining rows are not read.
        """
        plan = materialize_and_measure(files)
        table_df = self.read_files(exact=True)
        num_steps = math.ceil(plan.count / FILES_PER_STEP)
        file_step = F.pmod(
            F.hash("bin" if "bin" in files.columns else "file"), F.lit(num_steps)
        )
        with self.staging.change(batch) as change:
            if adding is not None:
                self._write(self._gathered(self._storable(adding)), change.new_step())
            for step in range(num_steps):
                step_files = plan.rows.filter(file_step == step)
                row_counts = dict(step_files.select("file", "rows").collect())
                step_dir = change.new_step(replacing=map(unquote, row_counts))
                df = transform(
                    table_df.filter(
                        is_in("file", [file for file in row_counts if row_counts[file]])
                    )
                )
                with default_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                    self._write(self._storable(df), step_dir)
                actual_count = (
                    self.spark.read.schema(self.schema)
                    .parquet(step_dir.as_pattern())
                    .count()
                )
                if actual_count != (expected_count := sum(row_counts.values())):
                    raise RuntimeError(
                        f"{step_dir} holds {actual_count} rows instead of {expected_count}"
                    )


def _is_valid_partition_value(name: str, value: Column) -> Column:
    """Check that the value round-trips as a directory name, where escaping can triple its size."""
    max_bytes = _MAX_DIR_NAME_BYTES - len(f"{name}=")
    escaped = F.url_encode(F.translate(value, "* ", "//"))
    is_within_limit = (F.octet_length(value) <= max_bytes // 3) | (
        F.length(escaped) <= max_bytes
    )
    return (
        ~value.isin("", _NULL_PARTITION_VALUE) & ~value.contains("\0") & is_within_limit
    )
