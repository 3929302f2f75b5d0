"""Helpers for feeding test streams and injecting failures before a micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod, xxhash64

from tickweave.streaming.jobs import StreamJob, stream_parquet


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, template_df: DataFrame, folder: Path) -> None:
        folder.mkdir()
        self._path = str(folder)
        self.stream = stream_parquet(
            template_df.sparkSession, self._path, template_df.schema
        )

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path)


def crash_before_commit(job: StreamJob) -> None:
    """Process the next micro-batch, then fail before the checkpoint commit so it is replayed on restart."""

    def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.on_batch(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, on_batch=process_then_fail).drain()


def run_with_crash_recovery(
    source: FileStreamSource,
    parts: Sequence[DataFrame],
    job_factory: Callable[[], StreamJob],
) -> None:
    """Process each input batch with a new job instance, injecting a crash on the second batch."""
    for i, batch_df in enumerate(parts):
        source.deliver(batch_df)
        if i == 1:
            crash_before_commit(job_factory())
        job_factory().drain()


def split_out_of_order(df: DataFrame, parts: int = 3) -> list[DataFrame]:
    """Split rows by hash into batches that each span the full time range, so nearly every row arrives late."""
    return [df.filter(pmod(xxhash64(*df.columns), parts) == i) for i in range(parts)]


def split_in_order(df: DataFrame, order_col: str, parts: int = 3) -> list[DataFrame]:
    """Split rows into batches covering consecutive ranges of the numeric column `order_col`."""
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    batch_index = floor(
        (col(order_col) - min_value) * parts / (max_value - min_value + 1)
    )
    return [df.filter(batch_index == i) for i in range(parts)]
