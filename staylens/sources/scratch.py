"""Intermediate tables stored in the shared folder configured by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staylens.session import is_local_mode
from staylens.sources.folders import Folder, TemporaryFolder

_scope_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession) -> str:
    """Return a unique output path for a job with no destination. The path is not cleaned up."""
    return f"{get_shared_folder(spark)}/staylens-output/{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder that is deleted when its `scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/staylens-scratch")
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Required for long-running jobs."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark).path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
