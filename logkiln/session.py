"""SparkSession setup for logkiln jobs. The library also works with a user-provided session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default, INT96, has no Parquet statistics, which prevents data skipping on time filters.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

SETTINGS = {
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Let Spark delete its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream has its own session. A shared class loader lets them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SMALL_TASK_BYTES = 32 * 2**20
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(
    app_name: str = "logkiln",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_parallelism(spark: SparkSession) -> int:
    """Estimate task concurrency, using shuffle partitions as a proxy under dynamic allocation."""
    return max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 2
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session.

    A streaming query started inside the block retains them.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target size of scan and shuffle partitions at `SMALL_TASK_BYTES`.

    Use when grouping by a high-cardinality key. A task holds every key it reads in memory, where
    they take far more space than in a compressed file. The job must run inside the block.
    """
    keys_to_cap = [
        key
        for key in _PARTITION_SIZE_SETTINGS
        if _parse_bytes(spark.conf.get(key)) > SMALL_TASK_BYTES
    ]
    original_settings = {key: spark.conf.get(key, None) for key in keys_to_cap}
    for key in keys_to_cap:
        spark.conf.set(key, SMALL_TASK_BYTES)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
