"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Whatever is stored here outlives the loss of any executor.
"""

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

BROADCAST_LIMIT_SETTING = "spark.logkiln.broadcastBytes"
TASK_LIMIT_SETTING = "spark.logkiln.singleTaskBytes"
_DEFAULT_LIMITS = {BROADCAST_LIMIT_SETTING: 64 * 2**20, TASK_LIMIT_SETTING: 8 * 2**20}

_UNKNOWN_SIZE = 2**63 - 1
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class MeasuredDataFrame:
    """Materialized `rows` with their exact `count` and in-memory `size` in bytes.

    Strategies that only suit small data are always selected based on these measurements.
    """

    rows: DataFrame
    count: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the data is small enough to broadcast, per `spark.logkiln.broadcastBytes`."""
        return self._is_within(BROADCAST_LIMIT_SETTING)

    @property
    def fits_task(self) -> bool:
        """Whether the data is faster to process in one task, per `spark.logkiln.singleTaskBytes`."""
        return self._is_within(TASK_LIMIT_SETTING)

    def _is_within(self, config_key: str) -> bool:
        return self.size <= _get_byte_limit(self.rows.sparkSession, config_key)


def max_broadcast_rows(spark: SparkSession, columns: int) -> int:
    """Return how many rows fit the broadcast limit, given the number of numeric columns."""
    return _get_byte_limit(spark, BROADCAST_LIMIT_SETTING) // (
        _ROW_OVERHEAD_BYTES + _FIELD_BYTES * columns
    )


def _get_byte_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logkiln-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return _reset_inflated_size_estimate(df.checkpoint())


def _reset_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Reset Spark's size estimate for `df` to unknown if it has reached `_UNKNOWN_SIZE`.

    A checkpoint inherits its plan's estimate, and a join's estimate is the product of its inputs'.
    In a loop, the number of digits would multiply on each iteration until planning takes hours.
    """
    spark = df.sparkSession
    query_execution = df._jdf.queryExecution()
    if query_execution.optimizedPlan().stats().sizeInBytes() < _UNKNOWN_SIZE:
        return df
    create_jdf = spark._jsparkSession.internalCreateDataFrame
    return DataFrame(
        create_jdf(query_execution.toRdd(), df._jdf.schema(), False), spark
    )


def materialize_and_measure(df: DataFrame | MeasuredDataFrame) -> MeasuredDataFrame:
    """Materialize `df` and measure its row count and size in bytes, unless already measured."""
    if isinstance(df, MeasuredDataFrame):
        return df
    materialized_df = materialize(df)
    size_exprs = (
        f"coalesce(sum(octet_length(string(`{field.name}`))), 0)"
        for field in materialized_df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    count, *variable_bytes = materialized_df.selectExpr("count(*)", *size_exprs).first()
    fixed_bytes = count * (
        _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(materialized_df.columns)
    )
    return MeasuredDataFrame(materialized_df, count, fixed_bytes + sum(variable_bytes))
