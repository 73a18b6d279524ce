"""Shared CLI options, and helpers that resolve them to stores, filters and classifiers."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logkiln.functions.times import from_iso
from logkiln.models.classifier import EventClassifier
from logkiln.operators.dashboard import SNAPSHOT_SIZE
from logkiln.operators.filters import DEFAULT_VIEW, EventFilter
from logkiln.operators.scoring import DEFAULT_RULE, Classifier
from logkiln.operators.tiers import COLD, HOT
from logkiln.plans.catalog import Query, all_queries
from logkiln.sources import tiers
from logkiln.sources.parquet_table import MaintainedTable
from logkiln.streaming.dashboard import DEFAULT_REFRESH, LiveDashboard
from logkiln.streaming.dedupe import open_deduplicated_events
from logkiln.streaming.monitors import EVENT_MONITORS
from logkiln.streaming.upsert import read_with_origin

Action = Callable[[SparkSession, Namespace], None]

# Groups of options that are always used together.
ARCHIVE_OPTIONS = ("archive", "by-date")
STREAM_OPTIONS = ("checkpoint", "interval", "drain")
VIEW_OPTIONS = ("severities", "services", "event-types", "since", "until")

# Readers for the output tables of streaming queries other than monitors.
_LIVE_TABLE_READERS = {
    "panels": lambda spark, path: LiveDashboard(spark, path).read().panels,
    "snapshot": lambda spark, path: LiveDashboard(spark, path).read().events,
    "upserts": lambda spark, path: read_with_origin(tiers.hot_tier(spark, path)),
    "first-deliveries": lambda spark, path: open_deduplicated_events(
        spark, path
    ).read(),
}

# String parsers for query parameters, keyed by type annotation.
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: from_iso,
    timedelta: lambda days: timedelta(days=float(days)),
}


def _required_arg(help_text: str, **kwargs: object) -> dict[str, object]:
    return {"help": help_text, "required": True, **kwargs}


def _optional_arg(
    help_text: str, default: object = None, **kwargs: object
) -> dict[str, object]:
    full_help = help_text if default is None else f"{help_text} (default: %(default)s)"
    return {"help": full_help, "default": default, **kwargs}


def _flag_arg(help_text: str) -> dict[str, object]:
    return {"help": help_text, "action": "store_true"}


OPTIONS = {
    # Input and output locations
    "logs": _required_arg("a log file, or a folder of them"),
    "topic": _required_arg("kafka://host:port/name, or a folder in its place"),
    "hot": _required_arg("the hot tier: a folder, or es://host:port/index"),
    "archive": _required_arg("the archive's folder"),
    "by-date": _flag_arg("the archive is partitioned by event date first"),
    "quarantine": _required_arg("the folder for messages that are set aside"),
    "labels": _required_arg("a Parquet table of analysts' verdicts"),
    "searches": _required_arg("a Parquet table of saved searches"),
    "table": _required_arg("the folder of a table that this program wrote"),
    "output": _required_arg("the folder to write to"),
    # Streaming
    "checkpoint": _required_arg("the folder in which a stream keeps its progress"),
    "start": _optional_arg(
        "where to begin at first", "earliest", choices=["earliest", "latest"]
    ),
    "tiers": _optional_arg(
        "the tiers to write", [HOT, COLD], nargs="+", choices=[HOT, COLD]
    ),
    "drain": _flag_arg("process what has arrived, then stop"),
    "interval": _optional_arg("seconds between micro-batches", 0, type=float),
    "archive-interval": _optional_arg("the same for the archive", 60, type=float),
    "refresh": _optional_arg("seconds between refreshes", DEFAULT_REFRESH, type=float),
    "kind": _required_arg("the table to keep current", choices=EVENT_MONITORS),
    "what": _required_arg(
        "what the table holds", choices=[*EVENT_MONITORS, *_LIVE_TABLE_READERS]
    ),
    # Events
    "source-zone": _optional_arg("the time zone of the times in the logs", "UTC"),
    "model": _optional_arg("a saved classifier, to use instead of the scoring rule"),
    "severities": _optional_arg("severities to take; give none for all", nargs="*"),
    "services": _optional_arg("services to take; give none for all", nargs="*"),
    "event-types": _optional_arg("event types to take; give none for all", nargs="*"),
    "since": _optional_arg("the first time included, in UTC", type=from_iso),
    "until": _optional_arg("the first time excluded, in UTC", type=from_iso),
    "size": _optional_arg("how many newest events", SNAPSHOT_SIZE, type=int),
    "words": _required_arg("the words that a message must have"),
    # Training and maintenance
    "learn-until": _required_arg("later verdicts only test the model", type=from_iso),
    "retention-days": _optional_arg("how long the hot tier keeps a row", 7, type=float),
    "users": _required_arg("the ids of the users whose events must go", nargs="+"),
    "target-mb": _optional_arg("the size of a compacted file", 128, type=int),
    # Queries
    "name": _required_arg(
        "a query from `logkiln list`", choices=all_queries(), metavar="NAME"
    ),
    "data": _required_arg("a folder with one <table>.parquet per table"),
    "set": _optional_arg(
        "the query's parameters; lengths of time in days", nargs="+", metavar="K=V"
    ),
    "save": _optional_arg(
        "write the result as Parquet to this new folder instead of printing it"
    ),
    "rows": _optional_arg("how many rows to print", 20, type=int),
}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand and the names of the `OPTIONS` it accepts."""

    name: str
    help: str
    options: tuple[str, ...]
    run: Action


def command(*options: str) -> Callable[[Action], Command]:
    """Turn a function into a subcommand of the same name, using its docstring as help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, options, func
    )


def open_archive(spark: SparkSession, args: Namespace) -> MaintainedTable:
    """Open the archive, which must already exist."""
    return tiers.archive(spark, args.archive, args.by_date).existing()


def open_hot_tier(spark: SparkSession, args: Namespace) -> tiers.HotStore:
    """Open the hot tier, which must already exist."""
    store = tiers.hot_tier_at(spark, args.hot)
    return store.existing() if isinstance(store, MaintainedTable) else store


def load_classifier(spark: SparkSession, args: Namespace) -> Classifier:
    """Load the model given by `--model`, or return the default scoring rule if it is unset."""
    return EventClassifier.load(spark, args.model) if args.model else DEFAULT_RULE


def get_trigger_interval(args: Namespace, option: str = "interval") -> float | None:
    """Return the micro-batch trigger interval in seconds, or `None` if `--drain` is set."""
    return None if args.drain else getattr(args, option)


def build_event_filter(
    args: Namespace, default: EventFilter = DEFAULT_VIEW
) -> EventFilter:
    """Return the default filter with any command-line overrides applied."""
    overrides = {
        name: value
        for name in vars(default)
        if (value := getattr(args, name)) is not None
    }
    return replace(default, **overrides)


def parse_query_params(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse strings such as `since=2024-03-01` into keyword arguments for a query."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    parsers = {
        p.name: parser
        for p in parameters
        if (parser := _PARAMETER_PARSERS.get(p.annotation))
    }
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} takes {sorted(parsers)} here, not {name!r}"
            )
        kwargs[name] = parsers[name](raw_value)
    return kwargs


def read_live_table(spark: SparkSession, table_type: str, path: str) -> DataFrame:
    """Read the current contents of the streaming output table at `path`."""
    if table_type in EVENT_MONITORS:
        return EVENT_MONITORS[table_type](spark, path).read()
    return _LIVE_TABLE_READERS[table_type](spark, path)


def deliver(result_df: DataFrame, args: Namespace) -> None:
    """Write the full result as Parquet if `--save` is set, otherwise print its first rows."""
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=80)
