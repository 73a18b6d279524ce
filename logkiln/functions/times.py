"""Time arithmetic in UTC.

`date_trunc`, `to_date` and `date_format` depend on the session time zone. These helpers use epoch
microseconds instead, so a job produces the same results wherever it runs.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?"


def utc(year: int, month: int, day: int, *time_of_day: int) -> datetime:
    """Build a UTC datetime from a date and an optional hour, minute, second and microsecond."""
    return datetime(year, month, day, *time_of_day, tzinfo=UTC)


def from_iso(text: str) -> datetime:
    """Parse an ISO date or datetime, assuming UTC if it has no time zone."""
    return _ensure_timezone(datetime.fromisoformat(text))


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. A naive `datetime` is treated as UTC."""
    return F.lit(_ensure_timezone(dt))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_time(time_col: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed offset. Adding an interval would apply the session's DST rules."""
    return F.timestamp_micros(F.unix_micros(time_col) + to_micros(offset))


def time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Collect a column's min and max timestamps as literals that can be pushed down to other scans."""
    bounds = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    return min_time, max_time


def time_bucket_index(time_col: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(time_col), to_micros(bucket_size))


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return F.timestamp_micros(bucket_index.cast("long") * to_micros(bucket_size))


def floor_time(time_col: Column | str, bucket_size: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other time bucket."""
    return time_bucket_start(time_bucket_index(time_col, bucket_size), bucket_size)


def utc_date(time_col: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(time_col, DAY).cast("int"))


def days_around(
    df: DataFrame, time_col: str, before: timedelta, after: timedelta
) -> set[int]:
    """Collect the UTC epoch days that overlap `[time_col - before, time_col + after]` for any row."""
    day_bounds = (
        time_bucket_index(shift_time(time_col, offset), DAY)
        for offset in (-before, after)
    )
    day_ranges = (
        df.filter(F.col(time_col).isNotNull()).select(*day_bounds).distinct().collect()
    )
    return {
        day
        for first_day, last_day in day_ranges
        for day in range(first_day, last_day + 1)
    }


def in_period(time_col: str, since: datetime | None, until: datetime | None) -> Column:
    """Check whether `since <= time_col < until`. `None` leaves that side unbounded."""
    condition = F.lit(True)
    if since is not None:
        condition &= F.col(time_col) >= timestamp_literal(since)
    if until is not None:
        condition &= F.col(time_col) < timestamp_literal(until)
    return condition


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no `Z` or offset. Return null if invalid."""
    text_with_zone = F.when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_LOCAL_TIMESTAMP_PATTERN + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"), text)
    return text_with_zone.try_cast("timestamp")


def format_utc_seconds(time_col: Column | str) -> Column:
    """Format a timestamp in UTC with second precision: `2024-03-08 09:00:00`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", time_bucket_index(time_col, SECOND), epoch).cast(
        "string"
    )


def format_utc_iso(time_col: Column | str) -> Column:
    """Format a timestamp in UTC with microsecond precision: `2024-03-08T09:00:00.000000`."""
    fraction = F.pmod(F.unix_micros(time_col), F.lit(to_micros(SECOND))).cast("string")
    return F.concat(
        F.replace(format_utc_seconds(time_col), F.lit(" "), F.lit("T")),
        F.lit("."),
        F.lpad(fraction, 6, "0"),
    )


def _ensure_timezone(dt: datetime) -> datetime:
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)
