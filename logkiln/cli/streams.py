"""Streaming commands that run until stopped or, with `--drain`, until the backlog is processed."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from logkiln.cli.options import (
    ARCHIVE_OPTIONS,
    STREAM_OPTIONS,
    VIEW_OPTIONS,
    load_classifier,
    command,
    get_trigger_interval,
    build_event_filter,
)
from logkiln.jobs.publishing import FILE_LINE_KEY
from logkiln.jobs.screening import screen, screened_messages
from logkiln.operators.enrichment import enrich
from logkiln.operators.tiers import COLD, HOT
from logkiln.schemas import SAVED_SEARCH_SCHEMA
from logkiln.sources import tiers
from logkiln.sources.log_files import stream_log_lines
from logkiln.sources.topics import topic_from_address
from logkiln.streaming import dedupe, notices
from logkiln.streaming.control import await_all, consume
from logkiln.streaming.dashboard import LiveDashboard
from logkiln.streaming.ingest import TwoTierIngest, publish_lines
from logkiln.streaming.monitors import EVENT_MONITORS
from logkiln.streaming.upsert import upsert_topic


@command("logs", "topic", "source-zone", *STREAM_OPTIONS)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory for closed log files and publish each one once."""
    lines_df = stream_log_lines(spark, args.logs)
    topic = topic_from_address(spark, args.topic)
    source_zone = args.source_zone
    await_all(
        publish_lines(
            lines_df,
            FILE_LINE_KEY,
            topic,
            args.checkpoint,
            get_trigger_interval(args),
            source_zone,
        )
    )


@command(
    "topic",
    "hot",
    *ARCHIVE_OPTIONS,
    "model",
    "start",
    "tiers",
    *STREAM_OPTIONS,
    "archive-interval",
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Enrich and classify the topic's events, and write them to the hot tier and the archive."""
    job = TwoTierIngest(
        topic=topic_from_address(spark, args.topic),
        hot=tiers.hot_tier_at(spark, args.hot),
        cold=tiers.archive(spark, args.archive, args.by_date),
        hot_checkpoint=f"{args.checkpoint}/{HOT}",
        cold_checkpoint=f"{args.checkpoint}/{COLD}",
        classifier=load_classifier(spark, args),
        start_at=args.start,
    )
    await_all(
        *job.start(
            get_trigger_interval(args),
            get_trigger_interval(args, "archive_interval"),
            args.tiers,
        )
    )


@command("topic", "output", "model", *STREAM_OPTIONS)
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert events into a hot tier by event id, so a retry replaces the earlier delivery."""
    topic = topic_from_address(spark, args.topic)
    hot_store = tiers.hot_tier(spark, args.output)
    await_all(
        upsert_topic(
            topic,
            hot_store,
            args.checkpoint,
            get_trigger_interval(args),
            load_classifier(spark, args),
        )
    )


@command("topic", "output", *STREAM_OPTIONS)
def drop_retries(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate by event id, storing only the first delivery."""
    topic = topic_from_address(spark, args.topic)
    store = dedupe.open_deduplicated_events(spark, args.output)
    await_all(
        dedupe.deduplicate_topic(
            topic, store, args.checkpoint, get_trigger_interval(args)
        )
    )


@command("topic", "output", *STREAM_OPTIONS)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Store the topic's valid messages as events, and quarantine the invalid ones."""
    topic = topic_from_address(spark, args.topic)
    store = screened_messages(spark, args.output)
    await_all(
        consume(topic, screen, store, args.checkpoint, get_trigger_interval(args))
    )


@command(
    "topic", "output", *VIEW_OPTIONS, "size", "model", "checkpoint", "refresh", "drain"
)
def live_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a dashboard's snapshot and panels directly from the topic."""
    dashboard = LiveDashboard(spark, args.output, build_event_filter(args), args.size)
    await_all(
        dashboard.follow(
            _read_event_stream(spark, args),
            args.checkpoint,
            get_trigger_interval(args, "refresh"),
        )
    )


@command("kind", "topic", "output", "model", *STREAM_OPTIONS)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the trend, status board, error rates, alert episodes or notifications."""
    table = EVENT_MONITORS[args.kind](spark, args.output)
    await_all(
        table.follow(
            _read_event_stream(spark, args), args.checkpoint, get_trigger_interval(args)
        )
    )


@command("topic", "output", "model", *STREAM_OPTIONS)
def route_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's alerts to one directory per category."""
    topic = topic_from_address(spark, args.topic)
    destinations = notices.open_alert_destinations(spark, args.output)
    classifier = load_classifier(spark, args)
    await_all(
        notices.route_alerts(
            topic, destinations, args.checkpoint, get_trigger_interval(args), classifier
        )
    )


@command("topic", "searches", "output", *STREAM_OPTIONS)
def watch_searches(spark: SparkSession, args: Namespace) -> None:
    """Append a notification for every incoming message that matches a saved search."""
    topic = topic_from_address(spark, args.topic)
    store = notices.open_search_notices(spark, args.output)
    searches_df = spark.read.schema(SAVED_SEARCH_SCHEMA).parquet(args.searches)
    await_all(
        notices.watch_searches(
            topic, searches_df, store, args.checkpoint, get_trigger_interval(args)
        )
    )


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return enrich(
        topic_from_address(spark, args.topic).read_stream(),
        load_classifier(spark, args),
    )
