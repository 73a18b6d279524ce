"""Streaming ingestion into the storage tiers, including stop and restart scenarios."""

from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.functions.events import all_not_null
from logkiln.functions.times import in_period, utc
from logkiln.jobs.end_to_end import run_end_to_end, build_ingest_job
from logkiln.jobs.serving import refresh_from_hot_tier
from logkiln.operators.codec import decode
from logkiln.operators.duplicates import ARRIVAL_ORDER_COLUMNS
from logkiln.operators.enrichment import enrich
from logkiln.operators.health import summarize
from logkiln.operators.tiers import COLD, HOT, summarize_tier, union_tiers
from logkiln.schemas import (
    CONTENT_COLUMNS,
    EVENT_SCHEMA,
    HEADER_COLUMNS,
    MESSAGE_SCHEMA,
)
from logkiln.scratch import materialize, new_scratch_path
from logkiln.sources.datasets import open_topic, read_log_files, read_table
from logkiln.sources.parquet_table import ParquetTable
from logkiln.sources.tiers import archive, hot_tier
from logkiln.sources.topics import FolderTopic, StartingOffsets
from logkiln.streaming import dedupe, upsert
from logkiln.streaming.control import await_all, consume
from logkiln.streaming.replay import replay_in_order

# The arrival times at which a replay of the topic is interrupted.
_PAUSE_TIMES = (utc(2024, 3, 16), utc(2024, 3, 17))


def logs_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log files end to end and return per-stage row counts and dashboard counts."""
    job = build_ingest_job(spark, new_scratch_path(spark, "system"))
    dashboard = run_end_to_end(read_log_files(spark, data_dir), job)
    stages = {"published_rows": job.topic, "hot_rows": job.hot, "cold_rows": job.cold}
    row_counts = (
        stage.read().agg(F.count("*")).scalar().alias(name)
        for name, stage in stages.items()
    )
    return summarize(dashboard.events).select(*row_counts, "*")


def stream_two_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream enriched, classified events into a new hot tier and archive and return their union."""
    job = build_ingest_job(
        spark, new_scratch_path(spark, "system"), open_topic(spark, data_dir)
    )
    job.drain()
    return union_tiers(job.hot.read(), job.cold.read())


def stream_resume_after_stop(
    spark: SparkSession, data_dir: str, pauses: tuple[datetime, datetime] = _PAUSE_TIMES
) -> DataFrame:
    """Replay the topic in three runs and return the tier counts after each run.

    The archive is offline during the second run. This recovery scenario shows that a lagging
    tier catches up without data loss or duplicates.
    """
    scratch_dir = new_scratch_path(spark, "system")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    first_pause, second_pause = pauses
    runs = [
        (None, first_pause, [HOT, COLD]),
        (first_pause, second_pause, [HOT]),
        (second_pause, None, [HOT, COLD]),
    ]
    report = None
    for run_no, (since, until, tiers) in enumerate(runs, start=1):
        topic.restore(_read_messages_between(spark, data_dir, since, until))
        job = build_ingest_job(spark, scratch_dir, topic)
        job.drain(tiers)
        counts = _count_tier_events(job.hot.read(), run_no, HOT)
        counts = materialize(
            counts.unionByName(_count_tier_events(job.cold.read(), run_no, COLD))
        )
        report = counts if report is None else report.unionByName(counts)
    return report


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    pauses: tuple[datetime, datetime] = _PAUSE_TIMES,
    start: StartingOffsets = "latest",
) -> DataFrame:
    """Consume a topic from its latest offsets, stop and restart, and return the consumed records.

    This recovery scenario shows that only the initial backlog is skipped; messages that arrive
    while the stream is stopped are still consumed.
    """
    scratch_dir = new_scratch_path(spark, "subscription")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    position_columns = ["record_id", "topic_partition", "topic_offset"]
    schema = StructType(
        [
            *(MESSAGE_SCHEMA[c] for c in position_columns),
            *(EVENT_SCHEMA[c] for c in CONTENT_COLUMNS),
        ]
    )
    sink = ParquetTable(spark, f"{scratch_dir}/events", schema)
    for since, until in zip((None, *pauses), (*pauses, None), strict=True):
        topic.restore(_read_messages_between(spark, data_dir, since, until))
        await_all(
            consume(topic, decode, sink, f"{scratch_dir}/checkpoint", start=start)
        )
    return sink.read().select(*position_columns, "event_id", "timestamp")


def archive_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic partitioned by event date and summarize each partition."""
    scratch_dir = new_scratch_path(spark, "dated-archive")
    sink = archive(spark, f"{scratch_dir}/archive", by_date=True)
    await_all(
        consume(open_topic(spark, data_dir), enrich, sink, f"{scratch_dir}/checkpoint")
    )
    return summarize_tier(sink.read(), "event_date")


def hot_tier_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a hot tier copy by event id and return each row with its origin."""
    scratch_dir = new_scratch_path(spark, "keyed-hot")
    hot = hot_tier(spark, f"{scratch_dir}/hot")
    upsert.bootstrap_hot_tier(hot, read_table(spark, data_dir, "hot_events"))
    await_all(
        upsert.upsert_topic(
            open_topic(spark, data_dir), hot, f"{scratch_dir}/checkpoint"
        )
    )
    return upsert.read_with_origin(hot).select(*CONTENT_COLUMNS, "origin")


def serve_during_ingest(
    spark: SparkSession, data_dir: str, pauses: tuple[datetime, datetime] = _PAUSE_TIMES
) -> DataFrame:
    """Refresh the default dashboard from a hot tier before, between and after upsert runs.

    Returns the rows of every snapshot. Each snapshot's panels are written alongside the tier.
    """
    scratch_dir = new_scratch_path(spark, "served-hot")
    hot = hot_tier(spark, f"{scratch_dir}/hot")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")

    def take_snapshot(refresh_no: int) -> DataFrame:
        dashboard = refresh_from_hot_tier(hot)
        dashboard.panels.write.parquet(f"{scratch_dir}/panels/refresh_no={refresh_no}")
        return dashboard.events.select(F.lit(refresh_no).alias("refresh_no"), "*")

    upsert.bootstrap_hot_tier(hot, read_table(spark, data_dir, "hot_events"))
    snapshots = take_snapshot(0)
    checkpoint = f"{scratch_dir}/checkpoint"
    for refresh_no, (since, until) in enumerate(
        pairwise((None, *pauses, None)), start=1
    ):
        topic.restore(_read_messages_between(spark, data_dir, since, until))
        await_all(
            upsert.upsert_topic(topic, hot, checkpoint, clock=F.col("appended_at"))
        )
        snapshots = snapshots.union(take_snapshot(refresh_no))
    return snapshots


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Deduplicate redelivered messages in the stream and return the first delivery of each."""
    scratch_dir = new_scratch_path(spark, "dedupe")
    sink = dedupe.open_deduplicated_events(spark, f"{scratch_dir}/events")
    start_query = partial(
        dedupe.keep_first, store=sink, checkpoint=f"{scratch_dir}/checkpoint"
    )
    messages = read_table(spark, data_dir, "topic_messages")
    replay_in_order(
        messages,
        ARRIVAL_ORDER_COLUMNS,
        start_query,
        batch_bytes,
        prepare=dedupe.to_deliveries,
    )
    return sink.read().select("record_id", *HEADER_COLUMNS)


def _read_messages_between(
    spark: SparkSession, data_dir: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    messages = read_table(spark, data_dir, "topic_messages")
    return messages.filter(in_period("appended_at", since, until))


def _count_tier_events(events: DataFrame, run_no: int, tier: str) -> DataFrame:
    return events.agg(
        F.lit(run_no).alias("run_no"),
        F.lit(tier).alias("tier"),
        F.count("*").alias("event_count"),
        F.count_distinct("event_id").alias("distinct_ids"),
        F.count_if(~all_not_null("timestamp")).alias("timeless_events"),
        F.max("timestamp").alias("newest_time"),
    )
