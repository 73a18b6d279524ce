"""Ordered replay of a table, for streaming queries whose results depend on arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logkiln.scratch import new_scratch_path
from logkiln.session import get_shuffle_partitions
from logkiln.sources.filesystem import Location
from logkiln.sources.streams import default_batch_bytes
from logkiln.streaming.control import Transform, await_all


def replay_in_order(
    rows: DataFrame,
    order: Sequence[str],
    start_query: Callable[[DataFrame], StreamingQuery],
    batch_bytes: int | None = None,
    prepare: Transform = lambda rows: rows,
) -> None:
    """Replay `rows` as a stream, preserving `order` across micro-batches.

    A table's files can have overlapping key ranges, so the rows are range-partitioned by `order`,
    transformed by `prepare` and staged. The files are then moved to the stream's source directory
    about `batch_bytes` at a time. `start_query` is called for each group of files, and must resume
    from the same checkpoint, process the available data and stop.
    """
    spark = rows.sparkSession
    target_bytes = batch_bytes or default_batch_bytes(spark)
    scratch_dir = Location(spark, new_scratch_path(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    source_dir = scratch_dir / "released"
    partitioned = prepare(
        rows.repartitionByRange(get_shuffle_partitions(spark), *order)
    )
    partitioned.write.parquet(str(staging_dir))

    files = sorted(
        staging_dir.matches("part-*"), key=lambda name: -int(name.split("-")[1])
    )
    while files:
        moved_bytes = 0
        while files and moved_bytes < target_bytes:
            name = files.pop()
            moved_bytes += (staging_dir / name).size()
            (staging_dir / name).move(source_dir / name)
        await_all(
            start_query(
                spark.readStream.schema(partitioned.schema).parquet(str(source_dir))
            )
        )
    scratch_dir.remove()
