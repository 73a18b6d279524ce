"""A dashboard that updates incrementally from a stream instead of polling the hot tier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logkiln.operators.dashboard import (
    PANELS_SCHEMA,
    SNAPSHOT_SIZE,
    Dashboard,
    take_latest_events,
    rank_oldest_first,
    panels,
)
from logkiln.operators.filters import DEFAULT_VIEW, EventFilter
from logkiln.schemas import EVENT_SCHEMA
from logkiln.sources.live_table import LiveTable
from logkiln.sources.streams import stream_writer
from logkiln.streaming.control import pin_checkpoint_setting

# Minimum, default and maximum refresh intervals, in seconds.
MIN_REFRESH = 5
DEFAULT_REFRESH = 10
MAX_REFRESH = 60


class LiveDashboard:
    """Publishes one view's snapshot and panels under `path` at every refresh.

    The latest events can be computed from the previous snapshot and the new micro-batch. The
    snapshot is therefore the only state, and refresh cost does not grow over the stream's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        view: EventFilter = DEFAULT_VIEW,
        size: int = SNAPSHOT_SIZE,
    ) -> None:
        self._view = view
        self._size = size
        self._snapshot = LiveTable(spark, f"{path}/snapshot", EVENT_SCHEMA)
        self._panels = LiveTable(spark, f"{path}/panels", PANELS_SCHEMA)

    def follow(
        self,
        events: DataFrame,
        checkpoint: str,
        interval: float | None = DEFAULT_REFRESH,
    ) -> StreamingQuery:
        """Refresh every `interval` seconds, or process the available data and stop if `None`.

        A snapshot is only valid for its original view and size, so restarting with different
        values raises an error.
        """
        if interval is not None and not MIN_REFRESH <= interval <= MAX_REFRESH:
            raise ValueError(
                f"the refresh interval must be {MIN_REFRESH} to {MAX_REFRESH} seconds"
            )
        pin_checkpoint_setting(
            events.sparkSession, checkpoint, "view", f"{self._size} of {self._view}"
        )
        filtered = self._view.apply(events).select(*EVENT_SCHEMA.names)
        return (
            stream_writer(filtered, checkpoint, interval)
            .foreachBatch(self._refresh)
            .start()
        )

    def read(self) -> Dashboard:
        """Return the dashboard as of the last refresh."""
        return Dashboard(rank_oldest_first(self._snapshot.read()), self._panels.read())

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.unionByName(self._snapshot.read())
        self._snapshot.replace(take_latest_events(candidates, self._size), batch_id)
        self._panels.replace(panels(self._snapshot.read()), batch_id)
