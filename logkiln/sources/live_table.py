"""A merge-on-read Parquet table that a stream updates through `foreachBatch`.

Parquet files are immutable, and rewriting the table for every micro-batch would cost more the
longer the stream runs. Each batch therefore writes only its changes, to a part directory named
`batches_<first>_<last>_<attempt>` with a sibling `.done` marker, and readers merge the parts.
Periodically, a batch also compacts the most recent parts to keep their number small.
"""

import time
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logkiln.schemas import create_empty_df
from logkiln.sources.filesystem import Location

# Reduces rows from multiple batches, identified by the `batch` column, to the rows to retain.
Merge = Callable[[DataFrame], DataFrame]

_DONE_MARKER = ".done"
_SECTION = "section"

# Compacting more than this would stall the micro-batch that runs the compaction.
_MAX_COMPACTION_BYTES = 16 * 2**30


def upsert_by_key(*keys: str) -> Merge:
    """Return a merge function that upserts by keeping each key's row from the latest batch."""

    def merge(df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), "batch").alias("row")
        return df.groupBy(*keys).agg(latest_row).select("row.*")

    return merge


class _Part(NamedTuple):
    first: int
    last: int
    name: str


class LiveTable:
    """A table at `path` that supports a single streaming writer and concurrent readers.

    Writes are idempotent per batch, which gives the stream exactly-once semantics. Without a
    `merge` function, rows are simply appended. Parts superseded by compaction are deleted after
    `grace_seconds`, if this instance wrote them. `section` is an integer partition expression,
    such as a day, that lets readers prune partitions. Rows to be merged must share a section.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Merge = lambda rows: rows,
        max_parts: int = 8,
        grace_seconds: float = 900,
        section: Column | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Location(spark, path)
        self._merge = merge
        self._section = section
        self._max_parts = max_parts
        self._grace_seconds = grace_seconds
        self._own_folders: dict[str, Location] = {}
        self._retired: list[tuple[float, Location]] = []

    def read(self, sections: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the given sections, as of the last committed batch."""
        parts = self._parts()
        df = self._scan(parts, sections)
        return (self._merge(df) if len(parts) > 1 else df).select(*self.schema.names)

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or `None` if there is none."""
        parts = self._parts()
        return parts[0].last if parts else None

    def update(self, changes: DataFrame, batch: int) -> None:
        """Merge a batch's changes into the table. They must already be merged within the batch."""
        parts = self._parts()
        if self._holds(parts, batch):
            return
        parts_to_compact = self._worth_absorbing(parts)
        if parts_to_compact:
            changes = self._merge(
                self._stamped(changes, batch).union(self._scan(parts_to_compact))
            )
        self._write(changes, batch, parts_to_compact)

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Overwrite the table with `rows`."""
        parts = self._parts()
        if not self._holds(parts, batch):
            self._write(rows, batch, parts)

    def _holds(self, parts: Sequence[_Part], batch: int) -> bool:
        if parts and parts[0].last > batch:
            raise ValueError(
                f"{self._root} is ahead of the checkpoint; they don't belong together"
            )
        return bool(parts) and parts[0].last == batch

    def _parts(self) -> list[_Part]:
        """List the committed parts that have not been superseded, newest first."""
        names = (
            name.removesuffix(_DONE_MARKER)
            for name in self._root.names()
            if name.endswith(_DONE_MARKER)
        )
        committed_parts = [
            _Part(*map(int, name.split("_")[1:3]), name) for name in names
        ]
        parts: list[_Part] = []
        for part in sorted(committed_parts, key=lambda part: part.last, reverse=True):
            if not parts or part.last < parts[-1].first:
                parts.append(part)
        return parts

    def _worth_absorbing(self, parts: Sequence[_Part]) -> Sequence[_Part]:
        """Select recent parts to compact, stopping at a much larger one to limit write amplification."""
        if len(parts) < self._max_parts:
            return []
        selected, total_bytes = [], 0
        for part in parts:
            size = (self._root / part.name).size()
            if (
                selected and size > 2 * total_bytes
            ) or total_bytes + size > _MAX_COMPACTION_BYTES:
                break
            selected.append(part)
            total_bytes += size
        return selected

    def _stamped(self, rows: DataFrame, batch: int) -> DataFrame:
        return rows.select(*self.schema.names, F.lit(batch).cast("long").alias("batch"))

    def _scan(
        self, parts: Sequence[_Part], sections: Collection[int] | None = None
    ) -> DataFrame:
        file_schema = StructType([*self.schema, StructField("batch", LongType())])
        dirs = [self._root / part.name for part in parts]
        if sections is not None:
            section_names = {f"{_SECTION}={section}" for section in sections}
            dirs = [
                part / name
                for part in dirs
                for name in part.names()
                if name in section_names
            ]
        if not dirs:
            return create_empty_df(self.spark, file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *map(str, dirs), recursiveFileLookup=True
        )

    def _write(
        self, rows: DataFrame, batch: int, superseded_parts: Sequence[_Part]
    ) -> None:
        first_batch = superseded_parts[-1].first if superseded_parts else batch
        name = f"batches_{first_batch}_{batch}_{uuid.uuid4().hex}"
        output_df = self._stamped(rows, batch)
        partition_cols = []
        if self._section is not None:
            output_df = output_df.withColumn(_SECTION, self._section).hint(
                "rebalance", _SECTION
            )
            partition_cols = [_SECTION]
        output_df.write.parquet(f"{self._root}/{name}", partitionBy=partition_cols)
        (self._root / f"{name}{_DONE_MARKER}").create()
        self._own_folders[name] = self._root / name
        self._retire(superseded_parts)

    def _retire(self, superseded_parts: Sequence[_Part]) -> None:
        now = time.monotonic()
        owned_names = [
            part.name for part in superseded_parts if part.name in self._own_folders
        ]
        self._retired += [
            (now + self._grace_seconds, self._own_folders.pop(name))
            for name in owned_names
        ]
        while self._retired and self._retired[0][0] <= now:
            _, part_dir = self._retired.pop(0)
            Location(self.spark, f"{part_dir}{_DONE_MARKER}").remove()
            part_dir.remove()
