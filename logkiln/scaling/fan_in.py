"""Limit fan-in when a single task merges partial results from all upstream tasks."""

from pyspark.sql import DataFrame

from logkiln.session import estimate_parallelism

_TASKS_PER_CORE = 4


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most a few partitions per core, without a shuffle.

    A sketch or top-N list is small, but a large scan can have a million tasks, and one task must
    merge all their results. Coalescing makes that merge scale with cluster size, not data size.
    """
    return df.coalesce(_TASKS_PER_CORE * estimate_parallelism(df.sparkSession))
