"""Maintenance commands for the storage tiers. Do not run them concurrently on the same tier."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from logkiln.cli.options import ARCHIVE_OPTIONS, open_archive, load_classifier, command
from logkiln.functions.times import in_period
from logkiln.jobs import maintenance, rewrites, screening
from logkiln.operators.health import count_by, summarize
from logkiln.schemas import EVENT_SCHEMA
from logkiln.sources.parquet_table import MaintainedTable
from logkiln.sources.tiers import ARCHIVE_PARTITIONS, hot_tier
from logkiln.sources.topics import topic_from_address


@command("topic", *ARCHIVE_OPTIONS, "quarantine", "model", "until")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the archive with missing events that reached the topic before --until."""
    messages_df = (
        topic_from_address(spark, args.topic)
        .read()
        .filter(in_period("appended_at", None, args.until))
    )
    archive = open_archive(spark, args)
    quarantine = screening.quarantine(spark, args.quarantine)
    summarize(
        maintenance.backfill(
            messages_df, archive, quarantine, load_classifier(spark, args)
        )
    ).show()


@command("hot", *ARCHIVE_OPTIONS, "since", "until")
def repair(spark: SparkSession, args: Namespace) -> None:
    """Copy missing events written before --until between tiers; --since limits copies to the hot tier."""
    copied_df = maintenance.repair(*_open_tiers(spark, args), args.since, args.until)
    count_by(copied_df, "target").show()


@command("hot", *ARCHIVE_OPTIONS, "retention-days", "rows")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove expired rows from the hot tier, archiving any that are missing from the archive."""
    report_df = maintenance.expire(
        *_open_tiers(spark, args), timedelta(days=args.retention_days)
    )
    report_df.orderBy("written_date").show(args.rows)


@command(*ARCHIVE_OPTIONS, "target-mb")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the archive."""
    _compact(open_archive(spark, args), args.target_mb)


@command("hot", "target-mb")
def compact_hot(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the hot tier."""
    _compact(hot_tier(spark, args.hot).existing(), args.target_mb)


@command("hot", *ARCHIVE_OPTIONS, "users", "rows")
def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the given users' events from both tiers, and print an erasure report for each tier."""
    for table in _open_tiers(spark, args):
        report_df = maintenance.erase_users(table, args.users)
        report_df.filter("rows_erased > 0").orderBy(*ARCHIVE_PARTITIONS).show(args.rows)
        if table.staging.superseded.exists():
            print(
                f"Erased rows remain in {table.staging.superseded} until you delete it."
            )


@command("table")
def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the location of a tier's superseded files and their total size in bytes."""
    superseded_dir = (
        MaintainedTable(spark, args.table, EVENT_SCHEMA).existing().staging.superseded
    )
    print(
        superseded_dir,
        superseded_dir.size() if superseded_dir.exists() else 0,
        sep="\n",
    )


@command(*ARCHIVE_OPTIONS, "output")
def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Write a new archive deduplicated by event id."""
    deduped_df = rewrites.deduplicate(
        open_archive(spark, args).read(exact=True), args.output
    ).read()
    deduped_df.selectExpr("sum(copies) AS rows_before", "count(*) AS rows_after").show()


@command(*ARCHIVE_OPTIONS, "output", "model")
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Write a new archive with recomputed scores, and print the category changes."""
    events_df = open_archive(spark, args).read(exact=True)
    rewrites.rescore(events_df, args.output, load_classifier(spark, args)).show()


def _open_tiers(
    spark: SparkSession, args: Namespace
) -> tuple[MaintainedTable, MaintainedTable]:
    return hot_tier(spark, args.hot).existing(), open_archive(spark, args)


def _compact(table: MaintainedTable, target_mb: int) -> None:
    target_bytes = target_mb * 1024 * 1024
    small_files_before = maintenance.compact(table, target_bytes).count()
    small_files_after = maintenance.find_small_files(table, target_bytes).count()
    print(
        f"under half the target size: {small_files_before} files before, {small_files_after} after"
    )
