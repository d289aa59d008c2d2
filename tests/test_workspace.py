"""Tests that intermediate results are written to the shared directory configured on the session."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pictrawl.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_output_path,
    get_shared_dir,
)


def test_checkpoints_and_output_paths_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and df.count() == 3
    )
    assert (
        checkpoint_dir
        in new_output_path(spark, "test")
        != new_output_path(spark, "test")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_without_shared_directory_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
