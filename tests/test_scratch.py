"""Check that intermediate results use the shared checkpoint directory, never a local one on a cluster."""

from types import SimpleNamespace

import pytest

from logkiln.scratch import materialize, new_scratch_path, get_scratch_root


class UnconfiguredContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def create_unconfigured_session(master):
    return SimpleNamespace(conf={}, sparkContext=UnconfiguredContext(master))


def test_scratch_paths_use_configured_checkpoint_dir():
    session = create_unconfigured_session("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


def test_local_session_sets_and_reuses_default_checkpoint_dir():
    session = create_unconfigured_session("local[4]")
    assert (
        get_scratch_root(session)
        == get_scratch_root(session)
        == session.sparkContext.folder
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(create_unconfigured_session(master))


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = materialize(spark.range(10))
    for _ in range(5):
        df = materialize(df.join(df.hint("merge"), "id").join(df.hint("merge"), "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert df.count() == 10
