"""The main ingest stream, which enriches topic messages and writes them to both tiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from logkiln.operators.codec import encode
from logkiln.operators.enrichment import enrich
from logkiln.operators.log_parsing import to_envelopes
from logkiln.operators.scoring import DEFAULT_RULE, Classifier
from logkiln.operators.tiers import COLD, HOT
from logkiln.sources.tiers import EventStore, HotStore
from logkiln.sources.topics import StartingOffsets, Topic
from logkiln.streaming.control import await_all, consume, start_all


@dataclass(frozen=True)
class TwoTierIngest:
    """Writes each message as one event in the hot tier and one in the archive.

    Each tier has its own query and checkpoint. A slow or unavailable tier does not block the
    other, and catches up automatically on restart. `clock` is passed to `enrich`.
    """

    topic: Topic
    hot: HotStore
    cold: EventStore
    hot_checkpoint: str
    cold_checkpoint: str
    classifier: Classifier = DEFAULT_RULE
    start_at: StartingOffsets = "earliest"
    clock: Column | None = None

    def start(
        self,
        hot_interval: float | None = None,
        cold_interval: float | None = None,
        tiers: Sequence[str] = (HOT, COLD),
    ) -> list[StreamingQuery]:
        """Start writers for `tiers`. Without an interval, a writer drains the backlog and stops.

        A short interval keeps the hot tier fresh; a long one gives the archive fewer, larger files.
        """
        writer_args = {
            HOT: (self.hot, self.hot_checkpoint, hot_interval),
            COLD: (self.cold, self.cold_checkpoint, cold_interval),
        }
        to_events = partial(enrich, classifier=self.classifier, clock=self.clock)
        start_writer = partial(consume, self.topic, to_events, start=self.start_at)
        return start_all([partial(start_writer, *writer_args[tier]) for tier in tiers])

    def drain(self, tiers: Sequence[str] = (HOT, COLD)) -> None:
        """Ingest all available messages into `tiers` and return. Raise if a writer fails."""
        await_all(*self.start(tiers=tiers))


def publish_lines(
    lines: DataFrame,
    id_columns: list[str],
    topic: Topic,
    checkpoint: str,
    interval: float | None = None,
    source_timezone: str = "UTC",
) -> StreamingQuery:
    """Publish a stream of log lines, one message per line, with ids derived from `id_columns`."""
    messages = encode(to_envelopes(lines, id_columns, source_timezone))
    return topic.publish_stream(messages, checkpoint, interval)
