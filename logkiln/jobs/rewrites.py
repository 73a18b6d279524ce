"""Jobs that may change any row of the archive, and therefore write a new one.

The old archive is left unchanged until its readers have switched to the new one.
"""

from pyspark.sql import DataFrame

from logkiln.operators.duplicates import deduplicate_events
from logkiln.operators.scoring import (
    DEFAULT_RULE,
    Classifier,
    count_category_transitions,
)
from logkiln.schemas import EVENT_COLUMNS
from logkiln.sources.filesystem import Location
from logkiln.sources.parquet_table import ParquetTable
from logkiln.sources.tiers import ARCHIVE_PARTITIONS


def deduplicate(events: DataFrame, path: str) -> ParquetTable:
    """Write an archive with one row per event id, recording its original row count in `copies`."""
    return _write_archive(deduplicate_events(events), path)


def rescore(
    events: DataFrame, path: str, classifier: Classifier = DEFAULT_RULE
) -> DataFrame:
    """Write an archive rescored by `classifier`, and return the category transition counts."""
    _write_archive(classifier(events).select(*EVENT_COLUMNS), path)
    return count_category_transitions(events, classifier)


def _write_archive(df: DataFrame, path: str) -> ParquetTable:
    if Location(df.sparkSession, path).names():
        raise FileExistsError(f"{path} is not empty")
    table = ParquetTable(
        df.sparkSession, path, df.schema, ARCHIVE_PARTITIONS, gather=True
    )
    table.load(df)
    return table
