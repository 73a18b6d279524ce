"""Rate-limit notifications to one per service and event type in any throttle interval.

Each notification depends on the previous one, so throttling is sequential. However, a gap longer
than the interval resets that dependency, which splits the alerts into independent bursts. Small
bursts are processed in a single pass. Large bursts use pointer jumping: iterative self-joins that
double the time span covered, so no single task has to hold an entire burst.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logkiln.functions.events import is_alert, is_critical, all_not_null
from logkiln.functions.numbers import floor_div
from logkiln.functions.times import MINUTE, to_micros, micros_between, time_bucket_index
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import compute_running_aggregates
from logkiln.scaling.sessions import compute_slot_spans, with_session_start
from logkiln.scratch import materialize, materialize_and_measure

THROTTLE_INTERVAL = 10 * MINUTE
THROTTLE_KEYS = ("service_name", "event_type")
SMALL_BURST_MAX_TIMESTAMPS = 1_000_000

_BURST_KEYS = ("session_start", *THROTTLE_KEYS)
_COUNT_COLUMNS = ("alert_count", "critical_count")


def throttle(
    events: DataFrame,
    interval: timedelta = THROTTLE_INTERVAL,
    small_flood: int = SMALL_BURST_MAX_TIMESTAMPS,
) -> DataFrame:
    """Return one row per notification, with counts of the alerts it covers.

    Suppressed alerts do not extend the interval. `small_flood` is the maximum number of distinct
    alert timestamps in a burst processed by a single task. It only affects performance.
    """
    alert_counts = materialize(
        events.filter(is_alert() & all_not_null("timestamp"))
        .groupBy(*THROTTLE_KEYS, "timestamp")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if(is_critical()).alias("critical_count"),
        )
    )
    burst_window = Window.partitionBy(*_BURST_KEYS)
    spans = compute_slot_spans(
        alert_counts, THROTTLE_KEYS, interval, F.count("*").alias("instants")
    )
    slots = materialize_and_measure(
        with_session_start(spans, THROTTLE_KEYS, interval).select(
            *_BURST_KEYS,
            "slot",
            (F.sum("instants").over(burst_window) > small_flood).alias("is_large"),
            micros_between("session_start", "last_time").alias("reach"),
        )
    )

    # From here on, `at` is the offset in microseconds from the start of the burst.
    bursts = skew_safe_join(
        alert_counts.withColumn("slot", time_bucket_index("timestamp", interval)),
        slots,
        [*THROTTLE_KEYS, "slot"],
    ).withColumn("at", micros_between("session_start", "timestamp"))

    columns = [*_BURST_KEYS, "at", *_COUNT_COLUMNS]
    assigned = _throttle_sequentially(
        bursts.filter(~F.col("is_large")).select(columns), to_micros(interval)
    )
    max_duration_us = slots.rows.filter("is_large").agg(F.max("reach")).first()[0]
    if max_duration_us is not None:
        large_bursts = materialize(bursts.filter("is_large").select(columns))
        assigned = assigned.unionByName(
            _assign_send_times(
                large_bursts,
                _compute_send_times(large_bursts, to_micros(interval), max_duration_us),
            )
        )
    sent_at = F.timestamp_micros(F.unix_micros("session_start") + F.col("sent")).alias(
        "sent_at"
    )
    return assigned.groupBy(*THROTTLE_KEYS, sent_at).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _throttle_sequentially(bursts: DataFrame, interval_us: int) -> DataFrame:
    """Add `sent`, each row's notification time, in a single pass over the sorted bursts."""

    def compute_send_offsets(offsets: np.ndarray) -> np.ndarray:
        # Place all bursts on one timeline, a full interval apart, so that a single vectorized
        # search finds the next eligible row for every row.
        timeline = np.cumsum(
            np.where(offsets == 0, interval_us, np.diff(offsets, prepend=offsets[0]))
        )
        next_indices = np.searchsorted(timeline, timeline + interval_us)
        send_indices = []
        index = 0
        while index < len(offsets):
            send_indices.append(index)
            index = next_indices[index]
        return np.repeat(
            offsets[send_indices], np.diff(send_indices, append=len(offsets))
        )

    def add_sent_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_sent = 0
        for batch in filter(len, batches):
            # Prepend the last send offset to carry throttling state across batch boundaries.
            send_offsets = compute_send_offsets(
                np.append(last_sent, batch["at"].to_numpy())
            )[1:]
            last_sent = send_offsets[-1]
            yield batch.append_column("sent", pa.array(send_offsets))

    sorted_bursts = bursts.repartition(*_BURST_KEYS).sortWithinPartitions(
        *_BURST_KEYS, "at"
    )
    schema = StructType([*bursts.schema, StructField("sent", LongType())])
    return sorted_bursts.mapInArrow(add_sent_column, schema)


def _compute_send_times(
    bursts: DataFrame, interval_us: int, max_duration_us: int
) -> DataFrame:
    """Compute the notification times (`at`) of large bursts using pointer jumping.

    Time is split into buckets. Assuming a notification is sent at a row's `at`, `chain` holds the
    resulting send times in that bucket and `exit` is the first send time after the bucket.
    Adjacent buckets are merged until one covers the burst. No gap in a burst exceeds the interval,
    so a chain enters a bucket within two intervals of its start and later rows can be pruned.
    """
    chains = _find_next_eligible_times(bursts, interval_us).withColumn(
        "chain", F.array("at")
    )
    bucket_us = interval_us
    while bucket_us <= max_duration_us:
        bucket_us *= 2
        chains = materialize(chains)
        offset = F.col("at")
        exit_in_bucket = floor_div(F.col("exit"), bucket_us) == floor_div(
            offset, bucket_us
        )
        entry_points = chains.filter(
            (offset == 0)
            | ((offset >= bucket_us) & (offset % bucket_us < 2 * interval_us))
        )
        successors = chains.select(
            *_BURST_KEYS, offset.alias("via"), F.struct("chain", "exit").alias("rest")
        )
        keyed_entries = entry_points.withColumn(
            "via", F.when(exit_in_bucket, F.col("exit"))
        )
        chains = skew_safe_join(
            keyed_entries, successors, [*_BURST_KEYS, "via"], "left"
        ).select(
            *_BURST_KEYS,
            offset,
            F.when(exit_in_bucket, F.col("rest.exit"))
            .otherwise(F.col("exit"))
            .alias("exit"),
            F.coalesce(F.concat("chain", "rest.chain"), "chain").alias("chain"),
        )
    return chains.filter(F.col("at") == 0).select(
        *_BURST_KEYS, F.explode("chain").alias("at")
    )


def _find_next_eligible_times(bursts: DataFrame, interval_us: int) -> DataFrame:
    """Find each row's `exit`: the first alert time in its burst at least one interval later."""
    offset, time = F.col("at"), F.col("time")
    alerts = bursts.select(*_BURST_KEYS, offset.alias("time"), offset.alias("exit"))
    probes = bursts.select(*_BURST_KEYS, (offset + interval_us).alias("time"), offset)
    matched = compute_running_aggregates(
        alerts.unionByName(probes, allowMissingColumns=True),
        keys=_BURST_KEYS,
        order=[time.desc(), offset.asc_nulls_first()],
        block=floor_div(-time, to_micros(MINUTE)),
        folds={"exit": F.min},
    )
    return matched.filter(offset.isNotNull()).drop("time")


def _assign_send_times(bursts: DataFrame, send_times: DataFrame) -> DataFrame:
    """Add `sent`, the burst's latest send time at or before each row (an as-of join)."""
    send_markers = materialize(send_times).withColumn("sent", F.col("at"))
    return compute_running_aggregates(
        bursts.unionByName(send_markers, allowMissingColumns=True),
        keys=_BURST_KEYS,
        order=["at", F.asc_nulls_first("alert_count")],
        block=floor_div(F.col("at"), to_micros(MINUTE)),
        folds={"sent": F.max},
    ).filter(all_not_null("alert_count"))
