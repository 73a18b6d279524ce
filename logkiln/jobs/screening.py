"""Validation of topic messages, accepting valid events and quarantining the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logkiln.operators.topic_quality import OK, validate
from logkiln.schemas import CONTENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA
from logkiln.sources.parquet_table import MaintainedTable, ParquetTable

_QUARANTINED_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("status", StringType())])
_SCREENED_SCHEMA = StructType(
    [
        *_QUARANTINED_SCHEMA,
        *(EVENT_SCHEMA[c] for c in CONTENT_COLUMNS),
        StructField("outcome", StringType()),
    ]
)


def screen(messages: DataFrame) -> DataFrame:
    """Decode the messages and add their `status` and `outcome`. Supports streaming DataFrames.

    Only quarantined messages retain their raw payload, so they can be fixed and republished.
    """
    is_valid = F.col("status") == OK
    outcome = F.when(is_valid, "accepted").otherwise("quarantined")
    quarantined_payload = F.when(~is_valid, F.col("value"))
    return validate(messages).withColumns(
        {"outcome": outcome, "value": quarantined_payload}
    )


def screened_messages(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table partitioned by `outcome`, so one write stores accepted and quarantined rows."""
    return ParquetTable(spark, path, _SCREENED_SCHEMA, ["outcome"])


def quarantine(spark: SparkSession, path: str) -> MaintainedTable:
    """Return a standalone quarantine table of messages with payload, topic position and `status`."""
    return MaintainedTable(spark, path, _QUARANTINED_SCHEMA)
