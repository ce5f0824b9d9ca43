"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss.

Everything created here is deleted when the application exits, or sooner with `released_afterwards`.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cagewatch.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out. It gets a new folder beside Spark's own
    working files, under ``spark.local.dir``.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
            sc.setCheckpointDir(configured_dir)
        elif is_single_process(spark):
            local_dirs = spark.conf.get("spark.local.dir", tempfile.gettempdir())
            sc.setCheckpointDir(local_dirs.split(",")[0])
            # Spark has just created a uniquely named subfolder; only that subfolder is deleted.
            file_system, checkpoint_path = resolve_hadoop_path(
                spark, sc.getCheckpointDir()
            )
            file_system.deleteOnExit(checkpoint_path)
        else:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder and return its path."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    _register_for_cleanup(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that a plan that reads it several times computes it only once."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_for_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a scratch folder and read it back.

    Unlike a checkpoint, Parquet files give the planner accurate size statistics and support column
    pruning. Iterative algorithms need this because size estimates multiply with every join.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block when it exits.

    Long-running applications wrap each unit of work in this. DataFrames that depend on those results
    cannot be used afterwards.
    """
    folders: list[str] = []
    token = _cleanup_folders.set(folders)
    try:
        yield
    finally:
        _cleanup_folders.reset(token)
        for folder in folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def _register_for_cleanup(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    _cleanup_folders.get([]).append(folder)
