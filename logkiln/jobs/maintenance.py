"""Maintenance jobs for the storage tiers: backfill, repair, retention, erasure and compaction.

After each job a tier is plain Parquet containing only its current rows. An interrupted job is safe
to rerun: it first completes any pending change (see `sources.staging`).
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.evaluation import is_in
from logkiln.functions.events import all_not_null
from logkiln.functions.numbers import floor_div, sum_or_zero
from logkiln.functions.times import (
    DAY,
    in_period,
    timestamp_literal,
    shift_time,
    time_bounds,
    utc_date,
)
from logkiln.operators.duplicates import ARRIVAL_ORDER_COLUMNS, get_first_deliveries
from logkiln.operators.enrichment import enrich
from logkiln.operators.scoring import DEFAULT_RULE, Classifier
from logkiln.operators.tiers import (
    find_missing_events,
    filter_to_matching_hours,
    find_missing_rows,
    union_tiers,
)
from logkiln.scaling.joins import skew_safe_join
from logkiln.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA
from logkiln.scratch import materialize, materialize_and_measure
from logkiln.sources.parquet_table import (
    FILES_PER_STEP,
    MAX_OPEN_FILES,
    MaintainedTable,
)
from logkiln.sources.tiers import ARCHIVE_PARTITIONS, normalize_partition_values

TARGET_FILE_BYTES = 128 * 1024 * 1024

# An expired row counts as already archived if an archive row matches it on these columns.
_EVENT_MATCH_COLUMNS = ("event_id", "timestamp", "severity", "message")


def backfill(
    messages: DataFrame,
    archive: MaintainedTable,
    quarantine: MaintainedTable,
    classifier: Classifier = DEFAULT_RULE,
) -> DataFrame:
    """Archive the first delivery of each event id missing from the archive, and return those events.

    Messages without an event id cannot be checked against the archive, so each is written once to
    `quarantine`. Callers must exclude messages that a running ingest job has yet to archive.
    """
    _finish_interrupted(archive, quarantine)
    is_missing_id = ~all_not_null("event_id")
    events = materialize(
        enrich(messages, classifier, keep=MESSAGE_SCHEMA.names).withColumn(
            "value", F.when(is_missing_id, F.col("value"))
        )
    )
    to_quarantine = events.filter(is_missing_id).join(
        quarantine.read(), "record_id", "left_anti"
    )
    quarantine.load(to_quarantine.withColumn("status", F.lit("no_event_id")))

    # Deduplicate both sides on event_id first, so heavily repeated ids cannot skew the join.
    first_deliveries = get_first_deliveries(
        events.select(*ARRIVAL_ORDER_COLUMNS, *EVENT_COLUMNS)
    )
    archived_ids = archive.read().select("event_id").distinct().hint("merge")
    new_events = materialize(
        first_deliveries.join(archived_ids, "event_id", "left_anti").select(
            *EVENT_COLUMNS
        )
    )
    archive.load(new_events)
    return new_events


def repair(
    hot: MaintainedTable,
    archive: MaintainedTable,
    hot_since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Copy events missing from one tier from the other. Returns the copied rows and their `target`.

    Only rows written at or after `hot_since` (default: the hot tier's oldest write) are copied to
    the hot tier, so expired rows are not restored. Rows written at or after `until` are skipped.
    Set `until` while the ingest job is running, or a lagging tier would get in-flight rows twice.
    """
    _finish_interrupted(hot, archive)
    hot_rows, archive_rows = (
        table.read(exact=True).select(*EVENT_COLUMNS) for table in (hot, archive)
    )
    hot_start = (
        timestamp_literal(hot_since)
        if hot_since
        else time_bounds(hot_rows, "processing_time")[0]
    )
    is_before_cutoff = in_period("processing_time", None, until)
    recent_archive_rows = archive_rows.filter(
        is_before_cutoff & (F.col("processing_time") >= hot_start)
    )
    missing_from_hot = materialize(
        find_missing_events(recent_archive_rows, hot_rows).distinct()
    )
    missing_from_archive = materialize(
        find_missing_events(hot_rows.filter(is_before_cutoff), archive_rows).distinct()
    )
    archive.load(missing_from_archive)
    hot.load(missing_from_hot)
    return union_tiers(missing_from_hot, missing_from_archive).withColumnRenamed(
        "tier", "target"
    )


def expire(
    hot: MaintainedTable, archive: MaintainedTable, retention: timedelta = 7 * DAY
) -> DataFrame:
    """Delete hot tier rows written more than `retention` before the tier's latest write.

    Expired rows missing from the archive are archived first. Only files that also contain unexpired
    rows are rewritten. Returns the kept, dropped and moved row counts per `written_date`.
    """
    _finish_interrupted(hot, archive)
    hot_rows = hot.read_files()
    _, latest_write = time_bounds(hot_rows, "processing_time")
    cutoff = shift_time(latest_write, -retention)
    is_expired = (F.col("written_date") <= utc_date(cutoff)) & (
        F.col("processing_time") < cutoff
    )
    removal_counts = _count_removals_by_file(hot_rows, is_expired, "written_date")

    expired = hot_rows.filter(is_expired)
    archived = filter_to_matching_hours(archive.read(), expired)
    missing_from_archive = materialize(
        find_missing_rows(expired, archived, _EVENT_MATCH_COLUMNS)
    )
    archive.load(missing_from_archive)
    _delete_rows(hot, is_expired, removal_counts)

    moved_flags = missing_from_archive.select("written_date", F.lit(1).alias("moved"))
    return (
        removal_counts.unionByName(moved_flags, allowMissingColumns=True)
        .groupBy("written_date")
        .agg(
            F.sum("kept").alias("kept_rows"),
            (F.sum("removed") - sum_or_zero("moved")).alias("dropped_rows"),
            sum_or_zero("moved").alias("moved_rows"),
        )
    )


def erase_users(table: MaintainedTable, user_ids: Sequence[str]) -> DataFrame:
    """Delete all events of the given users from a tier, rewriting only the affected files.

    Returns audit counts per service and event type: `rows_before` and `rows_erased`, plus
    `rows_after` and `users_after` from re-reading the tier. Replaced files from earlier runs are
    retained outside the tier in `table.staging.superseded`; delete them to complete the erasure.
    """
    if isinstance(user_ids, str):
        raise TypeError("give a list of users, not a single string")
    _finish_interrupted(table)
    should_erase = is_in("user_id", sorted(set(user_ids)))
    removal_counts = _count_removals_by_file(
        normalize_partition_values(table.read_files()),
        should_erase,
        *ARCHIVE_PARTITIONS
    )
    _delete_rows(table, should_erase, removal_counts)

    remaining_counts = (
        normalize_partition_values(table.read())
        .groupBy(*ARCHIVE_PARTITIONS, "user_id")
        .count()
    )
    return materialize(
        removal_counts.unionByName(remaining_counts, allowMissingColumns=True)
        .groupBy(*ARCHIVE_PARTITIONS)
        .agg(
            sum_or_zero(F.col("kept") + F.col("removed")).alias("rows_before"),
            sum_or_zero("removed").alias("rows_erased"),
            sum_or_zero("count").alias("rows_after"),
            F.count("user_id").alias("users_after"),
        )
    )


def file_inventory(table: MaintainedTable) -> DataFrame:
    """Return one row per data `file` with its `folder`, `file_bytes` and number of `rows`."""
    folder = F.substring_index("file", "/", len(table.partition_by)).alias("folder")
    grouped_by_file = table.read_files().groupBy("file", "file_bytes")
    return grouped_by_file.agg(F.count("*").alias("rows")).select(folder, "*")


def find_small_files(
    table: MaintainedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the `file_inventory` of files up to half the target size, without opening others."""
    return file_inventory(table).filter(F.col("file_bytes") <= target_bytes // 2)


def compact(table: MaintainedTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge each partition's small files into files of about `target_bytes`.

    Larger files are left untouched, so the cost scales with recent appends rather than table size.
    Returns the `find_small_files` result from before compaction.
    """
    _finish_interrupted(table)
    small_files = materialize(find_small_files(table, target_bytes))
    file_bytes = F.col("file_bytes")
    preceding_bytes = (
        F.sum(file_bytes).over(Window.partitionBy("folder").orderBy("file"))
        - file_bytes
    )
    bin_window = Window.partitionBy("folder", "bin")
    plan = materialize_and_measure(
        small_files.withColumn("bin", floor_div(preceding_bytes, target_bytes))
        .withColumn("members", F.count("*").over(bin_window))
        .filter(F.col("members") > 1)
        .select("file", "rows", file_bytes, F.hash("folder", "bin").alias("bin"))
    )
    if plan.count:
        # Use several tasks per full bin so that two bins rarely hash to the same task and file.
        # Also keep the bins per task within the open file limit, above which a task sorts its rows.
        total_bytes, num_bins = plan.rows.agg(
            F.sum(file_bytes), F.count_distinct("bin")
        ).first()
        num_tasks = 4 * max(
            min(total_bytes // target_bytes, FILES_PER_STEP),
            min(num_bins, FILES_PER_STEP) // MAX_OPEN_FILES,
            table.spark.sparkContext.defaultParallelism,
        )
        table.rewrite(
            plan.rows,
            lambda df: skew_safe_join(df, plan, ["file"]).repartition(num_tasks, "bin"),
        )
    return small_files


def _finish_interrupted(*tables: MaintainedTable) -> None:
    for table in tables:
        table.staging.finish_interrupted()


def _count_removals_by_file(
    df: DataFrame, delete_condition: Column, *group_columns: str
) -> DataFrame:
    """Count the `kept` and `removed` rows per file and group."""
    removed_count = F.count_if(delete_condition)
    aggregations = [
        (F.count("*") - removed_count).alias("kept"),
        removed_count.alias("removed"),
    ]
    return materialize(df.groupBy("file", *group_columns).agg(*aggregations))


def _delete_rows(
    table: MaintainedTable, delete_condition: Column, removal_counts: DataFrame
) -> None:
    counts_by_file = (
        removal_counts.groupBy("file")
        .sum("kept", "removed")
        .toDF("file", "rows", "removed")
    )
    table.rewrite(
        counts_by_file.filter("removed > 0"),
        lambda df: df.filter(~delete_condition.eqNullSafe(True)),
    )
