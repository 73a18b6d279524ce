"""Shared settings for stream readers and writers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logkiln.session import estimate_parallelism

_BATCH_BYTES_PER_CORE = 2**30


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size limit in bytes."""
    return estimate_parallelism(spark) * _BATCH_BYTES_PER_CORE


def batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file source options that split a backlog into bounded, checkpointed micro-batches."""
    return {"maxBytesPerTrigger": default_batch_bytes(spark)}


def stream_writer(
    df: DataFrame, checkpoint: str, interval: float | None
) -> DataStreamWriter:
    """Return a writer that resumes from `checkpoint` and triggers every `interval` seconds.

    With 0, micro-batches run back to back. With `None`, it processes the available data and stops.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(interval * 1000)} milliseconds")


def discard_batch(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink; its state is committed only if it runs."""
    batch_df.write.save(format="noop", mode="append")
