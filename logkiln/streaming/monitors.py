"""Tables updated incrementally from an event stream, such as the trend and the status board.

None of them uses a watermark, so late events are never dropped. Their state grows with time and
the number of services, not with event volume.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.events import health_counts, is_alert
from logkiln.functions.times import (
    DAY,
    days_around,
    to_micros,
    micros_between,
    time_bucket_index,
)
from logkiln.operators.alerts import (
    EPISODE_GAP,
    EPISODES_SCHEMA,
    episodes,
    merge_episodes,
)
from logkiln.operators.patterns import with_pattern
from logkiln.operators.throttling import THROTTLE_KEYS, THROTTLE_INTERVAL, throttle
from logkiln.operators.trends import per_minute, sliding_error_rates
from logkiln.scaling.joins import skew_safe_join
from logkiln.scratch import materialize
from logkiln.sources.live_table import LiveTable, upsert_by_key
from logkiln.sources.stored_set import BucketedSet
from logkiln.streaming.control import Transform, start_merge_stream


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Monitor:
    """A table and the transforms that update it from an event stream.

    `on_stream` is applied to the stream itself and may aggregate in Spark's state store.
    `on_batch` is applied to each micro-batch, for operations that streaming plans do not support.
    """

    table: LiveTable
    on_stream: Transform = _identity
    on_batch: Transform = _identity

    def follow(
        self, events: DataFrame, checkpoint: str, interval: float | None = None
    ) -> StreamingQuery:
        """Update the table every `interval` seconds, or drain the backlog and stop if `None`."""
        return start_merge_stream(
            self.table, self.on_stream(events), checkpoint, interval, self.on_batch
        )

    def read(self) -> DataFrame:
        """Read the table as of the last micro-batch."""
        return self.table.read()


def minute_trend(spark: SparkSession, path: str) -> Monitor:
    """Track event counts per minute. A late event updates the count for its event-time minute."""
    schema = "minute timestamp, event_count bigint"
    return Monitor(
        LiveTable(spark, path, schema, upsert_by_key("minute")), on_stream=per_minute
    )


def error_rates(spark: SparkSession, path: str) -> Monitor:
    """Track each service's error rate over five-minute windows that slide every minute."""
    schema = (
        "service_name string, window_start timestamp, window_end timestamp, "
        "event_count bigint, error_count bigint, error_rate double"
    )
    table = LiveTable(
        spark, path, schema, upsert_by_key("service_name", "window_start")
    )
    return Monitor(table, on_stream=sliding_error_rates)


def status_board(spark: SparkSession, path: str) -> Monitor:
    """Track each service's running health counts and latest event by event time, not arrival."""
    schema = (
        "service_name string, total_events bigint, critical_events bigint, error_events bigint, "
        "anomaly_events bigint, last_time timestamp, last_event_id string, last_severity string"
    )

    def aggregate_status(events: DataFrame) -> DataFrame:
        last = F.struct(
            F.col("timestamp").alias("last_time"),
            F.col("event_id").alias("last_event_id"),
            F.col("severity").alias("last_severity"),
        )
        aggregated = events.groupBy("service_name").agg(
            *health_counts(), F.max(last).alias("last")
        )
        return aggregated.select("*", "last.*").drop("last")

    table = LiveTable(spark, path, schema, upsert_by_key("service_name"), max_parts=1)
    return Monitor(table, on_stream=aggregate_status)


def alert_episodes(
    spark: SparkSession, path: str, gap: timedelta = EPISODE_GAP
) -> Monitor:
    """Track each service's alert episodes, including open ones. A late alert can merge two.

    `session_window` would shuffle all of a service's alerts to one task, and emits a session only
    after the watermark has closed it.
    """
    required_columns = [
        "service_name",
        "timestamp",
        "severity",
        "ai_score",
        "ai_category",
    ]
    return Monitor(
        LiveTable(spark, path, EPISODES_SCHEMA, partial(merge_episodes, gap=gap)),
        on_stream=partial(_select_alerts, columns=required_columns),
        on_batch=partial(episodes, gap=gap),
    )


def notifications(
    spark: SparkSession, path: str, wait: timedelta = THROTTLE_INTERVAL
) -> Monitor:
    """Throttle alerts to one notification per service and event type per `wait`, with alert counts.

    This matches the batch result if micro-batches arrive in event-time order. Notifications cannot
    be retracted, so a late alert is added to the earliest one less than `wait` away, or gets its own
    if there is none. Each micro-batch reads only the history for the days it affects.
    """
    schema = (
        "service_name string, event_type string, sent_at timestamp, "
        "alert_count bigint, critical_count bigint"
    )

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("alert_count", "critical_count"))
        return partial_counts.groupBy(*THROTTLE_KEYS, "sent_at").agg(*sums)

    def throttle_batch(batch_df: DataFrame) -> DataFrame:
        alerts = materialize(batch_df)
        event_time = F.col("timestamp")

        # A bucket of length `wait` has at most one notification, which can cover adjacent buckets.
        bucket = time_bucket_index("sent_at", wait)
        sent_times = (
            table.read(days_around(alerts, "timestamp", wait, wait))
            .withColumn("slot", F.explode(F.sequence(bucket - 1, bucket + 1)))
            .groupBy(*THROTTLE_KEYS, "slot")
            .agg(F.collect_list("sent_at").alias("nearby"))
        )
        bucketed_alerts = alerts.withColumn("slot", time_bucket_index(event_time, wait))
        in_range = F.filter(
            "nearby", lambda ts: F.abs(micros_between(ts, event_time)) < to_micros(wait)
        )
        effective_time = F.coalesce(F.array_min(in_range), event_time)
        joined = skew_safe_join(
            bucketed_alerts, sent_times, [*THROTTLE_KEYS, "slot"], "left"
        )
        return throttle(joined.withColumn("timestamp", effective_time), wait)

    table = LiveTable(
        spark, path, schema, merge_counts, section=time_bucket_index("sent_at", DAY)
    )
    required_columns = [*THROTTLE_KEYS, "timestamp", "severity", "ai_category"]
    return Monitor(
        table,
        on_stream=partial(_select_alerts, columns=required_columns),
        on_batch=throttle_batch,
    )


def new_patterns(spark: SparkSession, path: str, known: DataFrame) -> Monitor:
    """Track message patterns that are not in `known`, with their count and first arrival.

    Expects decoded messages. Aggregating before the join reduces a high-volume pattern to one row.
    The known patterns are persisted under `path` on the first run and are not updated afterwards.
    """
    known_patterns = BucketedSet(f"{path}/known", known.select("pattern"))
    schema = (
        "pattern string, message_count bigint, first_arrival timestamp, first_record bigint, "
        "first_service string"
    )

    def extract_patterns(deliveries: DataFrame) -> DataFrame:
        return with_pattern(deliveries).select(
            "pattern",
            F.lit(1).alias("message_count"),
            F.col("appended_at").alias("first_arrival"),
            F.col("record_id").alias("first_record"),
            F.col("service_name").alias("first_service"),
        )

    def aggregate_patterns(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct("first_arrival", "first_record", "first_service")).alias(
            "first"
        )
        aggregated = rows.groupBy("pattern").agg(
            F.sum("message_count").alias("message_count"), first
        )
        return aggregated.select("pattern", "message_count", "first.*")

    return Monitor(
        LiveTable(spark, path, schema, aggregate_patterns),
        on_stream=extract_patterns,
        on_batch=lambda batch_df: known_patterns.lacking(aggregate_patterns(batch_df)),
    )


def _select_alerts(events: DataFrame, columns: list[str]) -> DataFrame:
    """Filter alerts and prune columns on the stream, since `foreachBatch` prevents pushdown."""
    return events.filter(is_alert()).select(columns)


# Monitors whose only input is an event stream, keyed by name.
EVENT_MONITORS = {
    "trend": minute_trend,
    "status": status_board,
    "error-rates": error_rates,
    "episodes": alert_episodes,
    "notifications": notifications,
}
