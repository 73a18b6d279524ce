"""Transform topic messages into events for the storage tiers. Stateless and shuffle-free."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.operators.codec import decode
from logkiln.operators.scoring import DEFAULT_RULE, Classifier
from logkiln.schemas import EVENT_COLUMNS


def enrich(
    messages: DataFrame,
    classifier: Classifier = DEFAULT_RULE,
    keep: Sequence[str] = (),
    clock: Column | None = None,
) -> DataFrame:
    """Decode, timestamp and classify every message, including late, duplicate and malformed ones.

    `details` and the source message columns are dropped unless listed in `keep`. `clock` overrides
    the processing time, which defaults to a single timestamp per query or micro-batch.
    """
    processing_time = F.current_timestamp() if clock is None else clock
    events = decode(messages).withColumn("processing_time", processing_time)
    return classifier(events).select(*keep, *EVENT_COLUMNS)
