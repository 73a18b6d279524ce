"""Test data builders. All events, users and log lines built here are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logkiln.functions.times import utc
from logkiln.schemas import EVENT_SCHEMA, LOG_LINE_SCHEMA, MESSAGE_SCHEMA
from logkiln.sources.datasets import TABLE_SCHEMAS

START = utc(2024, 3, 1, 8)


def at(minutes: float = 0, micros: int = 0) -> datetime:
    """Return a timestamp offset from `START`."""
    return START + timedelta(minutes=minutes, microseconds=micros)


def make_event(
    event_id: str | None = "e", timestamp: datetime | None = START, **columns
) -> dict:
    """Build a stored event from non-anomalous defaults and the given overrides."""
    defaults = {
        "event_type": "WINDOWS_LOG",
        "service_name": "CBS",
        "severity": "INFO",
        "message": "all is well",
        "processing_time": START,
        "ai_score": 0.1,
        "ai_category": "NORMAL",
    }
    overrides = {"event_id": event_id, "timestamp": timestamp, **columns}
    return dict.fromkeys(EVENT_SCHEMA.names) | defaults | overrides


def build_message_rows(
    payloads: Iterable[dict | str | bytes | None], first_id: int = 1
) -> list[dict]:
    """Build topic rows, one second apart, from dict, string or bytes payloads."""
    rows = []
    for record_id, payload in enumerate(payloads, start=first_id):
        serialized = json.dumps(payload) if isinstance(payload, dict) else payload
        rows.append(
            {
                "record_id": record_id,
                "topic_partition": 0,
                "topic_offset": record_id,
                "appended_at": START + timedelta(seconds=record_id),
                "value": (
                    serialized.encode() if isinstance(serialized, str) else serialized
                ),
            }
        )
    return rows


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_message_df(
    spark: SparkSession, payloads: Iterable[dict | str | bytes | None]
) -> DataFrame:
    return create_df(spark, build_message_rows(payloads), MESSAGE_SCHEMA)


def build_log_line_rows(lines: Iterable[str], first_id: int = 1) -> list[dict]:
    """Build rows for consecutive lines of a single log file."""
    return [
        {
            "line_id": n,
            "file_path": "a.log",
            "line_no": n,
            "read_at": START,
            "value": line,
        }
        for n, line in enumerate(lines, start=first_id)
    ]


def create_log_line_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_df(spark, build_log_line_rows(lines), LOG_LINE_SCHEMA)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class FileStreamSource:
    """A file-based streaming source that tests write to, read as one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType) -> None:
        folder.mkdir(parents=True)
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._files = 0

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            self._files += 1
            temp_path = self.folder / f"_{self._files}"
            pq.write_table(create_arrow_table(rows, self.schema), temp_path)
            # Spark processes files in order of modification time.
            os.utime(temp_path, (START.timestamp() + self._files,) * 2)
            temp_path.rename(self.folder / f"{self._files}.parquet")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash just after the sink wrote that micro-batch."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)
