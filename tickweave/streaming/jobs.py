"""Helpers for creating file streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickweave.sources.filesystem import is_file
from tickweave.workspace import scratch_scope

# Process a backlog in micro-batches of about this size to limit the work redone after a restart.
MAX_BATCH_BYTES = 64 << 30
# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` handler and checkpoint location.

    After a restart, Spark replays the unfinished batch with the same batch ID and rows. Every
    ``on_batch`` handler in this package is idempotent, so a restart neither loses nor duplicates data.
    """

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    progress: str
    output_mode: str = "append"

    def start(self, interval_seconds: float = 0) -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch at most every ``interval_seconds``."""
        return (
            self._writer().trigger(processingTime=f"{interval_seconds} seconds").start()
        )

    def start_draining(self) -> StreamingQuery:
        """Start processing all currently available data without blocking."""
        return self._writer().trigger(availableNow=True).start()

    def drain(self) -> StreamingQuery:
        """Process all currently available data and return the terminated query."""
        query = self.start_draining()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run the batch handler, then delete its scratch tables so they don't accumulate in a long-running stream."""
        with scratch_scope(batch_df.sparkSession):
            self.on_batch(batch_df, batch_id)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._run_batch
        )
        return writer.option("checkpointLocation", self.progress)


def drain_streams(
    streams: Iterable[DataFrame], job_factory: Callable[[DataFrame], StreamJob]
) -> None:
    """Drain the streams sequentially, building the job for each with ``job_factory``."""
    for stream in streams:
        job_factory(stream).drain()


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, one_batch: bool = False
) -> DataFrame:
    """Read existing and newly added Parquet files at ``path`` as a stream.

    A backlog is processed in batches of ``MAX_BATCH_BYTES``, ordered by file modification time. ``one_batch``
    reads all files in a single batch, for callers that handle batch sizing and ordering themselves.
    """
    options = (
        {"maxFileAge": _MAX_FILE_AGE}
        if one_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(schema).options(**options)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)
