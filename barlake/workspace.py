"""Storage for intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from barlake.sources.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_dataframes: ContextVar[list[DataFrame] | None] = ContextVar(
    "short_lived", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave the setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_session_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scoped_dfs := _scoped_dataframes.get()) is not None:
        scoped_dfs.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def short_lived_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints that `materialize` created inside the block on this thread."""
    scoped_dfs: list[DataFrame] = []
    token = _scoped_dataframes.set(scoped_dfs)
    try:
        yield
    finally:
        _scoped_dataframes.reset(token)
        for df in scoped_dfs:
            checkpoint_dir = (
                df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            )
            FileSystem(df.sparkSession, checkpoint_dir).remove_own(checkpoint_dir)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with aggregate metrics over all rows, computed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def _get_local_session_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="barlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()
