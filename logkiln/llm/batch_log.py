"""Append-only Parquet output in named batches, each committed atomically and at most once.

    <path>/<attempt>/<table>/*.parquet
    <path>/<number>_<attempt>_<batch id>.done     commit marker, created last

Attempts without a commit marker are ignored. A base batch supersedes all earlier batches, so reads
start at the latest base.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logkiln.schemas import create_empty_df
from logkiln.sources.filesystem import Location

_DONE_SUFFIX = ".done"
_BASE_PREFIX = "base-"


class BatchLog:
    """A log of the batches under `path`. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, path)

    def __contains__(self, batch_id: str) -> bool:
        return self.folder_of(batch_id) is not None

    def folder_of(self, batch_id: str) -> str | None:
        """Return the folder containing a batch's tables, or None if it has not been committed."""
        folders = {
            encoded_id: f"{self._root}/{attempt}"
            for _, attempt, encoded_id in self._committed()
        }
        return folders.get(quote(batch_id, safe=""))

    def read(self, table: str, schema: str, only_last: bool = False) -> DataFrame:
        """Read a table from the latest base onward, or from just the latest batch if `only_last`."""
        attempts = [attempt for _, attempt, _ in self._committed()]
        if not attempts:
            return create_empty_df(self.spark, StructType.fromDDL(schema))
        base_indices = (
            index
            for index, attempt in enumerate(attempts)
            if attempt.startswith(_BASE_PREFIX)
        )
        start_index = -1 if only_last else max(base_indices, default=0)
        folders = (
            f"{self._root}/{attempt}/{table}" for attempt in attempts[start_index:]
        )
        return self.spark.read.schema(schema).parquet(*folders)

    @contextmanager
    def writing(self, batch_id: str, as_base: bool = False) -> Iterator[str]:
        """Yield a folder for a batch's tables, and commit it if the block exits without an error.

        Read the batch's dependencies inside the block so that concurrent commits are detected.
        """
        sequence_number = len(self._committed())
        attempt = (_BASE_PREFIX if as_base else "") + uuid.uuid4().hex
        yield f"{self._root}/{attempt}"
        if len(self._committed()) != sequence_number:
            raise RuntimeError(
                f"another job committed to {self._root} meanwhile; run this again"
            )
        (
            self._root
            / f"{sequence_number:09d}_{attempt}_{quote(batch_id, safe='')}{_DONE_SUFFIX}"
        ).create()

    def _committed(self) -> list[list[str]]:
        markers = (name for name in self._root.names() if name.endswith(_DONE_SUFFIX))
        return [name.removesuffix(_DONE_SUFFIX).split("_", 2) for name in markers]
