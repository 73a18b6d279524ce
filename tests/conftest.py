"""Shared fixtures. `TEST_DATA_DIR` must point to the directory containing the sample datasets."""

import os

import pytest

from logkiln.scratch import BROADCAST_LIMIT_SETTING, TASK_LIMIT_SETTING
from logkiln.session import build_session
from tests import awkward_data
from tests.builders import session_settings, write_data_folder

# Without its native library, Hadoop starts a process for each checksum file and each rename.
LOCAL_FS_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark():
    settings = LOCAL_FS_CONFIG | {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn700m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use a half-hour offset with DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("logkiln-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a small dataset with ties, duplicates, nulls and malformed input."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return the path to a dataset in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths by disabling broadcasts and partition coalescing."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        TASK_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield
