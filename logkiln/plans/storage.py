"""Reconciliation and maintenance of the two tiers. Jobs that modify a tier run on a copy of it."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logkiln.functions.times import DAY, in_period, utc, utc_date
from logkiln.jobs import maintenance, rewrites
from logkiln.jobs.screening import quarantine
from logkiln.operators import tiers
from logkiln.operators.filters import EventFilter
from logkiln.operators.scoring import DEFAULT_RULE, Classifier
from logkiln.scaling.joins import null_safe_join
from logkiln.schemas import EVENT_SCHEMA
from logkiln.scratch import materialize, new_scratch_path
from logkiln.sources.datasets import read_table
from logkiln.sources.parquet_table import MaintainedTable
from logkiln.sources.tiers import (
    ARCHIVE_PARTITIONS,
    archive,
    normalize_partition_values,
    hot_tier,
)
from logkiln.sources.topics import FolderTopic
from logkiln.streaming.ingest import TwoTierIngest

# Both tiers should contain the same events from this time onward.
_HOT_SINCE = utc(2024, 3, 1)

_SERVICE_HISTORY_FILTER = EventFilter(
    services=("auth-service", "edge/cache v2", "Répertoire", "007"),
    event_types=("APPLICATION_ERROR", "SERVICE_UNAVAILABLE", "WINDOWS_LOG"),
    since=utc(2024, 2, 20),
    until=utc(2024, 3, 12),
)


def reconcile_tiers(
    spark: SparkSession, data_dir: str, hot_since: datetime = _HOT_SINCE
) -> DataFrame:
    """Return the events that differ between the two tiers, with the type of mismatch."""
    return tiers.find_tier_mismatches(*_read_both_tiers(spark, data_dir), hot_since)


def history_across_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily health counts over the deduplicated events of both tiers."""
    return tiers.compute_daily_history(*_read_both_tiers(spark, data_dir))


def ingest_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingest latency per tier against the sub-second target."""
    return tiers.compute_ingest_latency(*_read_both_tiers(spark, data_dir))


def archive_scan(
    spark: SparkSession, data_dir: str, wanted: EventFilter = _SERVICE_HISTORY_FILTER
) -> DataFrame:
    """Read archived events matching the filter, pruning partitions by service and event type."""
    return wanted.apply(_copy_archive(spark, data_dir).read(among=wanted.choices))


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from the topic, and count the rows added to each partition."""
    store = _copy_archive(spark, data_dir)
    quarantine_store = quarantine(spark, new_scratch_path(spark, "quarantine"))
    added_df = maintenance.backfill(
        read_table(spark, data_dir, "topic_messages"), store, quarantine_store
    )
    rows_added = F.count_if("is_added")
    rows_after = F.count_if(~F.col("is_added"))
    return (
        store.read()
        .select(*ARCHIVE_PARTITIONS, F.lit(False).alias("is_added"))
        .union(
            normalize_partition_values(added_df).select(
                *ARCHIVE_PARTITIONS, F.lit(True)
            )
        )
        .groupBy(*ARCHIVE_PARTITIONS)
        .agg(
            (rows_after - rows_added).alias("rows_before"),
            rows_added.alias("rows_added"),
            rows_after.alias("rows_after"),
        )
    )


def repair_tiers(
    spark: SparkSession, data_dir: str, hot_since: datetime = _HOT_SINCE
) -> DataFrame:
    """Copy each tier's missing events from the other tier, and return the copied rows."""
    return maintenance.repair(*_copy_tiers(spark, data_dir), hot_since)


def expire_hot_tier(
    spark: SparkSession, data_dir: str, retention: timedelta = 7 * DAY
) -> DataFrame:
    """Apply retention to the hot tier without data loss, and report row outcomes per day."""
    return maintenance.expire(*_copy_tiers(spark, data_dir), retention)


def dedupe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive by event id, recording each id's original row count in `copies`."""
    events = read_table(spark, data_dir, "cold_events")
    return rewrites.deduplicate(events, new_scratch_path(spark, "archive")).read()


def rescore_archive(
    spark: SparkSession, data_dir: str, classifier: Classifier = DEFAULT_RULE
) -> DataFrame:
    """Rewrite the archive with a classifier's scores, and report the category changes."""
    events = read_table(spark, data_dir, "cold_events")
    return rewrites.rescore(events, new_scratch_path(spark, "archive"), classifier)


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
    appends: int = 4,
) -> DataFrame:
    """Build the archive in several appends, compact it, and summarize each partition."""
    events = read_table(spark, data_dir, "cold_events")
    store = archive(spark, new_scratch_path(spark, "archive"))
    for batch_df in _split_by_processing_time(events, appends):
        store.load(batch_df)

    files_before = materialize(_count_files_per_partition(store, "files_before"))
    maintenance.compact(store, target_bytes)
    file_counts = null_safe_join(
        files_before,
        _count_files_per_partition(store, "files_after"),
        ARCHIVE_PARTITIONS,
    )
    return null_safe_join(
        tiers.summarize_tier(store.read(), *ARCHIVE_PARTITIONS),
        file_counts,
        ARCHIVE_PARTITIONS,
    )


def erase_user_events(
    spark: SparkSession,
    data_dir: str,
    users: Sequence[str] = ("svc-batch", "u1", "u7", "u20"),
) -> DataFrame:
    """Delete the given users' events from both tiers, and report the deletions per partition."""
    hot_report, cold_report = (
        maintenance.erase_users(store, users).select(F.lit(tier).alias("tier"), "*")
        for tier, store in zip(
            (tiers.HOT, tiers.COLD), _copy_tiers(spark, data_dir), strict=True
        )
    )
    return hot_report.union(cold_report)


def tier_upkeep_cycle(
    spark: SparkSession,
    data_dir: str,
    pause: datetime = utc(2024, 3, 17),
    hot_since: datetime = _HOT_SINCE,
    retention: timedelta = 7 * DAY,
) -> DataFrame:
    """Ingest until `pause`, run repair, expiry and compaction, resume, and summarize both tiers.

    Demonstrates that maintenance and streaming can share the tiers, which remain plain Parquet.
    """
    scratch_dir = new_scratch_path(spark, "system")
    hot = hot_tier(spark, f"{scratch_dir}/hot")
    cold = archive(spark, f"{scratch_dir}/archive")
    for store, events in zip(
        (hot, cold), _read_both_tiers(spark, data_dir), strict=True
    ):
        store.load(normalize_partition_values(events))
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    ingest = TwoTierIngest(
        topic,
        hot,
        cold,
        hot_checkpoint=f"{scratch_dir}/checkpoints/hot",
        cold_checkpoint=f"{scratch_dir}/checkpoints/cold",
        classifier=lambda events: DEFAULT_RULE(normalize_partition_values(events)),
        clock=F.col("appended_at"),
    )
    messages = read_table(spark, data_dir, "topic_messages")

    topic.restore(messages.filter(in_period("appended_at", None, pause)))
    ingest.drain()
    maintenance.repair(hot, cold, hot_since)
    maintenance.expire(hot, cold, retention)
    maintenance.compact(cold)
    maintenance.compact(hot)
    topic.restore(messages.filter(in_period("appended_at", pause, None)))
    ingest.drain()

    tier_dfs = (_read_tier_parquet(spark, str(store.root)) for store in (hot, cold))
    stored_events = tiers.union_tiers(*tier_dfs).withColumn(
        "written_date", utc_date("processing_time")
    )
    return tiers.summarize_tier(
        stored_events, "tier", "written_date", *ARCHIVE_PARTITIONS
    ).drop("first_time")


def _read_tier_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a tier as plain Parquet, restoring partition values too long for a directory name."""
    fallback_fields = {
        name: StructField(f"exact_{name}", StringType()) for name in ARCHIVE_PARTITIONS
    }
    df = spark.read.schema(
        StructType([*EVENT_SCHEMA, *fallback_fields.values()])
    ).parquet(path)
    return df.withColumns(
        {name: F.coalesce(name, field.name) for name, field in fallback_fields.items()}
    )


def _read_both_tiers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "hot_events"), read_table(
        spark, data_dir, "cold_events"
    )


def _copy_archive(spark: SparkSession, data_dir: str) -> MaintainedTable:
    store = archive(spark, new_scratch_path(spark, "archive"))
    store.load(read_table(spark, data_dir, "cold_events"))
    return store


def _copy_tiers(
    spark: SparkSession, data_dir: str
) -> tuple[MaintainedTable, MaintainedTable]:
    hot = hot_tier(spark, new_scratch_path(spark, "hot"))
    hot.load(read_table(spark, data_dir, "hot_events"))
    return hot, _copy_archive(spark, data_dir)


def _count_files_per_partition(store: MaintainedTable, name: str) -> DataFrame:
    partitions = store.read_files().groupBy(*store.partition_by)
    return partitions.agg(F.count_distinct("file").alias(name))


def _split_by_processing_time(events: DataFrame, count: int) -> list[DataFrame]:
    """Split the events into processing time ranges with roughly equal row counts."""
    processing_micros = F.unix_micros("processing_time")
    quantiles = [step / count for step in range(1, count)]
    bounds = (
        events.agg(F.percentile_approx(processing_micros, quantiles)).first()[0] or []
    )
    bound_filters = [
        F.col("processing_time") >= F.timestamp_micros(F.lit(bound)) for bound in bounds
    ]
    range_filters = pairwise([F.lit(True), *bound_filters, F.lit(False)])
    return [events.filter(gte_start & ~gte_end) for gte_start, gte_end in range_filters]
