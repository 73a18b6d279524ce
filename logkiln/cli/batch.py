"""Batch commands for publishing events, querying them and training classifiers."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from logkiln.cli.options import (
    ARCHIVE_OPTIONS,
    VIEW_OPTIONS,
    open_archive,
    load_classifier,
    command,
    deliver,
    open_hot_tier,
    parse_query_params,
    read_live_table,
    build_event_filter,
)
from logkiln.jobs import publishing
from logkiln.jobs.end_to_end import run_end_to_end, build_ingest_job
from logkiln.jobs.serving import refresh_from_hot_tier
from logkiln.jobs.training import train_and_test
from logkiln.operators.dashboard import Dashboard, list_latest_events
from logkiln.operators.filters import MATCH_ALL
from logkiln.operators.search import contains_query_words
from logkiln.operators.verdicts import labelled_events
from logkiln.plans.catalog import all_queries
from logkiln.schemas import LABEL_SCHEMA
from logkiln.sources.filesystem import Location
from logkiln.sources.topics import topic_from_address


@command("logs", "output", *VIEW_OPTIONS, "size", "model", "rows")
def run(spark: SparkSession, args: Namespace) -> None:
    """Ingest log files via a topic into both tiers under one directory, and print the dashboard."""
    ingest_job = build_ingest_job(
        spark, args.output, classifier=load_classifier(spark, args)
    )
    _print_dashboard(
        run_end_to_end(args.logs, ingest_job, build_event_filter(args), args.size),
        args.rows,
    )


@command("logs", "topic", "source-zone")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one JSON event per log line."""
    publishing.publish_log_path(
        args.logs, topic_from_address(spark, args.topic), args.source_zone
    )


@command(*ARCHIVE_OPTIONS, "topic", *VIEW_OPTIONS)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish archived events so that a consumer can replay history."""
    publishing.republish(
        _read_archived_events(spark, args), topic_from_address(spark, args.topic)
    )


@command("hot", *VIEW_OPTIONS, "size", "rows")
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard panels and latest events from the hot tier."""
    _print_dashboard(
        refresh_from_hot_tier(
            open_hot_tier(spark, args), build_event_filter(args), args.size
        ),
        args.rows,
    )


@command("hot", "words", *VIEW_OPTIONS, "size", "save", "rows")
def search(spark: SparkSession, args: Namespace) -> None:
    """Search the hot tier for the latest events whose message contains all the given words."""
    matches_df = (
        open_hot_tier(spark, args).read().filter(contains_query_words(args.words))
    )
    deliver(
        list_latest_events(matches_df, args.size, build_event_filter(args, MATCH_ALL)),
        args,
    )


@command(*ARCHIVE_OPTIONS, *VIEW_OPTIONS, "save", "rows")
def history(spark: SparkSession, args: Namespace) -> None:
    """Read all matching events from the archive, using partition pruning."""
    deliver(_read_archived_events(spark, args), args)


@command("what", "table", "save", "rows")
def show(spark: SparkSession, args: Namespace) -> None:
    """Read a table maintained by `monitor`, `live-dashboard`, `upsert` or `drop-retries`."""
    if not Location(spark, args.table).exists():
        raise FileNotFoundError(f"no table at {args.table}")
    deliver(read_live_table(spark, args.what, args.table), args)


@command(*ARCHIVE_OPTIONS, "labels", "learn-until", "output")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on analyst labels, save it, and print its evaluation metrics."""
    labels_df = spark.read.schema(LABEL_SCHEMA).parquet(args.labels)
    labelled_df = labelled_events(open_archive(spark, args).read(exact=True), labels_df)
    train_and_test(labelled_df, args.learn_until, args.output)
    spark.read.json(f"{args.output}/quality").show()


@command("name", "data", "set", "save", "rows")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory."""
    query_fn = all_queries()[args.name]
    deliver(
        query_fn(spark, args.data, **parse_query_params(query_fn, args.set or [])), args
    )


def _read_archived_events(spark: SparkSession, args: Namespace) -> DataFrame:
    event_filter = build_event_filter(args, MATCH_ALL)
    return event_filter.apply(
        open_archive(spark, args).read(among=event_filter.choices)
    )


def _print_dashboard(result: Dashboard, rows: int) -> None:
    is_trend = result.panels["panel"] == "minute"
    result.panels.filter(~is_trend).orderBy("panel", "position").show(rows)
    result.panels.filter(is_trend).orderBy("position", ascending=False).show(rows)
    result.events.orderBy("position", ascending=False).show(rows, truncate=80)
