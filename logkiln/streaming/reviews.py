"""Track alert outcomes by combining streams of alerts and analyst verdicts."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logkiln.functions.evaluation import is_in
from logkiln.functions.times import DAY, days_around, time_bucket_index
from logkiln.operators.verdicts import (
    CASE_HISTORY_SCHEMA,
    compute_alert_outcomes,
    build_case_history,
)
from logkiln.scaling.joins import skew_safe_join
from logkiln.scratch import materialize
from logkiln.sources.live_table import LiveTable, upsert_by_key
from logkiln.sources.streams import stream_writer

_OUTCOME_SCHEMA = (
    "event_id string, raised_at timestamp, reviewed_at timestamp, outcome string"
)


class AlertReviewTracker:
    """Maintains each alert's outcome under `path`, regardless of which stream is ahead.

    A stream-stream outer join would require watermarks, delay the latest alerts, and produce a
    cross product of each id's alerts and labels. Instead, each micro-batch appends to a narrow
    history table and recomputes the outcomes of its ids, reading the days within `deadline` of it.
    """

    def __init__(
        self, spark: SparkSession, path: str, deadline: timedelta = DAY
    ) -> None:
        self._deadline = deadline
        day = time_bucket_index("at", DAY)
        self._history = LiveTable(
            spark, f"{path}/history", CASE_HISTORY_SCHEMA, section=day
        )
        self._outcomes = LiveTable(
            spark,
            f"{path}/outcomes",
            _OUTCOME_SCHEMA,
            upsert_by_key("event_id", "raised_at"),
        )

    def follow(
        self,
        events: DataFrame,
        labels: DataFrame,
        checkpoint: str,
        interval: float | None = None,
    ) -> StreamingQuery:
        """Start updating outcomes from a stream of stored events and a stream of labels."""
        updates = build_case_history(events, labels)
        return (
            stream_writer(updates, checkpoint, interval)
            .foreachBatch(self._decide)
            .start()
        )

    def read(self) -> DataFrame:
        """Return one row per alert so far. An 'unreviewed' alert may still receive a verdict."""
        return self._outcomes.read()

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        self._history.update(updates, batch_id)
        affected_days = days_around(updates, "at", self._deadline, timedelta(0))
        deadline_days = math.ceil(self._deadline / DAY)
        history = self._history.read(
            {
                day + offset
                for day in affected_days
                for offset in range(deadline_days + 1)
            }
        )
        cases = skew_safe_join(
            history, updates.select("event_id").distinct(), ["event_id"], "left_semi"
        )

        # Skip alerts from other days: they are unchanged, and not all of their labels were read.
        outcomes = compute_alert_outcomes(cases, self._deadline)
        outcomes_with_day = outcomes.withColumn(
            "day", time_bucket_index("raised_at", DAY)
        )
        self._outcomes.update(
            outcomes_with_day.filter(is_in("day", sorted(affected_days))), batch_id
        )
