"""Intermediate results, stored in the cluster's shared directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from certkeep.sources.files import Folder

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="certkeep-")
    if current_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the active workspace or the checkpoint directory."""
    parent = _workspace.get() or get_checkpoint_dir(spark)
    return f"{parent.rstrip('/')}/certkeep-{uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Write tables materialized in this block to a temporary directory that is deleted on exit."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder() as path:
        token = _workspace.set(path)
        try:
            yield
        finally:
            _workspace.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics,
    so small tables are broadcast and large ones are not.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and the order within each partition."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job to run in a workspace, keeping only its result as a checkpoint Spark cleans up."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with workspace(spark):
            return checkpoint(job(spark, *args, **kwargs))

    return wrapper
