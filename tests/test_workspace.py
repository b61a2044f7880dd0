"""Tests for checkpoint and scratch table locations."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from barlake.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_shared_dir,
)


def mock_session_without_config(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_scratch_tables_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )
    assert Path(new_scratch_path(spark, "table")).parent == checkpoint_dir


def test_cluster_session_requires_configured_shared_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_session_without_config("yarn"))


def test_local_session_defaults_to_temp_dir():
    spark = mock_session_without_config("local[2]")
    get_shared_dir(spark)
    assert spark.sparkContext.setCheckpointDir.call_args.args[0].startswith("file:")
