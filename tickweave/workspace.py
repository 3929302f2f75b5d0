"""Scratch storage for intermediate results, kept in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickweave.settings import MissingSettingsError
from tickweave.sources.files import write_parquet
from tickweave.sources.filesystem import new_temporary_folder, remove_folder

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise MissingSettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(new_temporary_folder(spark, tempfile.gettempdir(), "tickweave"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the shared directory, deleted when the application or ``scratch_scope`` exits."""
    scratch_dir = new_temporary_folder(spark, get_shared_dir(spark), purpose)
    if (created_dirs := _scope.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories this thread creates within the block and delete them on exit."""
    created_dirs: list[str] = []
    token = _scope.set(created_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in created_dirs:
            remove_folder(spark, scratch_dir)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, computing it once and truncating its lineage."""
    return write_parquet(df, f"{create_scratch_dir(df.sparkSession, purpose)}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Like ``materialize``, but preserves partitioning and row order within partitions."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()
