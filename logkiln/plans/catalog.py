"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logkiln.plans import (
    alerting,
    dashboards,
    ingestion,
    learning,
    live,
    logs,
    messages,
    reports,
    storage,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    logs,
    messages,
    ingestion,
    dashboards,
    live,
    reports,
    alerting,
    storage,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
