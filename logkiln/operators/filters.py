"""Filter events by severity, service, type and time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.times import in_period, timestamp_literal, utc_date
from logkiln.schemas import FACETS
from logkiln.vocabulary import EVENT_TYPES, SERVICES, SEVERITIES


@dataclass(frozen=True)
class EventFilter:
    """Conditions combined with AND. Strings match exactly; an empty list adds no condition."""

    severities: Sequence[str] = ()
    services: Sequence[str] = ()
    event_types: Sequence[str] = ()
    since: datetime | None = None
    until: datetime | None = None

    def __post_init__(self) -> None:
        if any(isinstance(values, str) for values in self.choices.values()):
            raise TypeError("a filter takes lists of values, not a single string")

    def __str__(self) -> str:
        """Return a canonical description of the filter, with values sorted and deduplicated."""
        normalized = {
            name: sorted(set(values), key=str) for name, values in self.choices.items()
        }
        in_clauses = (
            f"{name} in {values}" for name, values in normalized.items() if values
        )
        bounds = (
            f"{bound} {time}"
            for bound in ("since", "until")
            if (time := getattr(self, bound))
        )
        return " and ".join([*in_clauses, *bounds]) or "everything"

    @property
    def choices(self) -> dict[str, Sequence[str]]:
        """The selected filter values, keyed by column name."""
        return dict(
            zip(FACETS, (self.severities, self.services, self.event_types), strict=True)
        )

    def condition(self) -> Column:
        """Build a filter expression that supports predicate pushdown and partition pruning."""
        predicate = in_period("timestamp", self.since, self.until)
        for name, values in self.choices.items():
            if values:
                predicate &= F.col(name).isin(*values)
        return predicate

    def apply(self, events: DataFrame) -> DataFrame:
        """Return the matching events, pruning partitions by `event_date` if that column exists."""
        filtered = events.filter(self.condition())
        if "event_date" in events.columns:
            if self.since is not None:
                filtered = filtered.filter(
                    F.col("event_date") >= utc_date(timestamp_literal(self.since))
                )
            if self.until is not None:
                filtered = filtered.filter(
                    F.col("event_date") <= utc_date(timestamp_literal(self.until))
                )
        return filtered


MATCH_ALL = EventFilter()

# The dashboard's initial filter selection.
DEFAULT_VIEW = EventFilter(
    severities=("ERROR", "CRITICAL", "WARNING"), event_types=("WINDOWS_LOG",)
)

ALL_CHOICES = EventFilter(SEVERITIES, SERVICES, EVENT_TYPES)


def find_unlisted_filter_values(
    events: DataFrame, filter_options: EventFilter = ALL_CHOICES
) -> DataFrame:
    """Find observed severities, services and types missing from `filter_options`, including nulls."""
    is_listed = F.lit(False)
    for name, values in filter_options.choices.items():
        is_listed |= (F.col("field") == name) & F.col("value").isin(list(values))
    return (
        events.groupBy(*FACETS)
        .agg(
            F.count("*").alias("events"),
            F.min("processing_time").alias("first"),
            F.max("processing_time").alias("last"),
        )
        .unpivot(["events", "first", "last"], list(FACETS), "field", "value")
        .filter(F.col("value").isNull() | ~is_listed)
        .groupBy("field", "value")
        .agg(
            F.sum("events").alias("event_count"),
            F.min("first").alias("first_written"),
            F.max("last").alias("last_written"),
        )
    )
