"""Tests for the storage and cleanup of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shoptrail import workspace
from shoptrail.sources.files import ManagedFolders
from tests.support import settings


@pytest.fixture
def bare_cluster():
    """Return a mock SparkSession on YARN with no shared checkpoint directory configured."""
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


def test_writes_checkpoints_under_configured_directory(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized_df, metrics = workspace.materialize_with_metrics(
                spark.range(5), total=F.sum("id")
            )
    assert metrics == {"total": 10} and materialized_df.count() == 5
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_shared_checkpoint_directory(bare_cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(bare_cluster)


def test_iteration_state_retains_only_latest_generations(spark):
    state = workspace.IterationState(spark, "trial", generations=2)
    for _ in range(4):
        latest_df = state.advance(spark.range(1))
    state_dir = Path(urlparse(latest_df.inputFiles()[0]).path).parents[1]
    assert sorted(entry.name for entry in state_dir.iterdir()) == ["3", "4"]


def test_run_cannot_delete_output_of_another_run(spark, tmp_path):
    ManagedFolders(spark).write(spark.range(1), str(tmp_path / "theirs"))
    assert not ManagedFolders(spark).discard(str(tmp_path / "theirs"))
    assert (tmp_path / "theirs" / "_SUCCESS").exists()
