"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logkiln.sources.filesystem import Location
from logkiln.sources.live_table import LiveTable
from logkiln.sources.streams import discard_batch, stream_writer
from logkiln.sources.tiers import EventStore
from logkiln.sources.topics import StartingOffsets, Topic

Transform = Callable[[DataFrame], DataFrame]

_POLL_SECONDS = 1


def start_all(
    start_fns: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start several queries. If one fails to start, stop those already running."""
    queries: list[StreamingQuery] = []
    try:
        for start in start_fns:
            queries.append(start())
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If any fails, stop the others and raise its error."""
    active = list(queries)
    try:
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active:
            query.stop()


def pin_checkpoint_setting(
    spark: SparkSession, checkpoint: str, setting: str, value: str
) -> None:
    """Store a setting with a checkpoint, and raise if a restart uses a different value."""
    setting_file = Location(spark, checkpoint) / f"pinned-{setting}"
    if not setting_file.exists():
        setting_file.create(value)
    elif (pinned := setting_file.read_bytes().decode()) != value:
        raise ValueError(
            f"{checkpoint} was started with the {setting} {pinned}, not {value}"
        )


def consume(
    topic: Topic,
    transform: Transform,
    store: EventStore,
    checkpoint: str,
    interval: float | None = None,
    start: StartingOffsets = "earliest",
) -> StreamingQuery:
    """Apply a stateless `transform` to the topic's messages and append the result to a store.

    With `start="latest"`, the first run skips the existing backlog. Restarts resume from the
    checkpoint, so messages that arrive between runs are not missed.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    df = transform(topic.read_stream(start))
    subscribed_marker = Location(topic.spark, checkpoint) / "subscribed"
    if not subscribed_marker.exists():
        if start == "latest" and not topic.can_seek:
            # An empty run checkpoints the backlog as processed without reading its files.
            await_all(store.append_stream(df.limit(0), checkpoint))
        subscribed_marker.create()
    return store.append_stream(df, checkpoint, interval)


def start_merge_stream(
    table: LiveTable,
    df: DataFrame,
    checkpoint: str,
    interval: float | None = None,
    reduce_batch: Transform = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Merge the new and updated rows from each micro-batch of `df` into a table."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() == batch_id:
            discard_batch(batch_df)
        else:
            table.update(reduce_batch(batch_df), batch_id)

    writer = stream_writer(df, checkpoint, interval).outputMode("update")
    return writer.foreachBatch(merge_batch).start()
