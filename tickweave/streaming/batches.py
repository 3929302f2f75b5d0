"""Streaming output and state, stored per micro-batch so that retries are idempotent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickweave.sources.files import (
    SNAPSHOT_PARTITION,
    create_local_dataframe,
    read_partitions,
    replace_snapshot,
)
from tickweave.sources.filesystem import has_child, list_partition_values


@dataclass(frozen=True)
class BatchOutput:
    """An output table with one ``batch=<n>`` partition per micro-batch."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting the output of any previous attempt."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def batches(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        return sorted(map(int, list_partition_values(self.spark, self.path, "batch")))

    def read(self, only: int | None = None) -> DataFrame:
        """Read all batches, or the single batch whose ID is ``only``."""
        partitions = [
            f"batch={batch_id}"
            for batch_id in self.batches()
            if only in (None, batch_id)
        ]
        return read_partitions(self.spark, self.path, partitions, self.schema)


@dataclass(frozen=True)
class BatchState:
    """State passed from one micro-batch to the next.

    Writes alternate between two folders, so old versions do not accumulate and a retry can still read its input.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def into(self, batch_id: int) -> DataFrame:
        """Read the state saved by the batch before ``batch_id``."""
        if batch_id == 0:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def leave(self, df: DataFrame, batch_id: int) -> None:
        """Save the state for the batch after ``batch_id``."""
        df.write.mode("overwrite").parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"


class HighWaterMark:
    """A monotonically increasing integer persisted across restarts. ``value`` is None until it is first set."""

    _SCHEMA = "value bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self.value: int | None = None
        if has_child(spark, f"{path}/{SNAPSHOT_PARTITION}", "*.parquet"):
            self.value = (
                spark.read.schema(self._SCHEMA)
                .parquet(f"{path}/{SNAPSHOT_PARTITION}")
                .first()["value"]
            )

    def advance(self, value: int) -> None:
        """Save ``value`` if the current high-water mark is lower or unset."""
        if self.value is None or value > self.value:
            replace_snapshot(
                create_local_dataframe(self._spark, [(value,)], self._SCHEMA),
                self._path,
            )
            self.value = value
