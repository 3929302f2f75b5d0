"""Incrementally maintained aggregate tables that accept arbitrarily late data.

A streaming aggregation must either drop late rows or keep unbounded state. This module stores the state in
a table instead. Each batch is reduced to partial aggregates and merged with the stored partials of the
affected periods, and only those periods' results are rewritten. The cost of a batch is therefore independent
of the number of previous batches, and executors hold no state between batches.

Each period's partials are double-buffered in two directories. A merge reads one and overwrites the other,
so a retry sees the same input regardless of where it failed. The first batch for a month has no partials to
merge with and writes all its rows for that month together, which keeps the file count low for a backlog.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, max_by

from tickweave.functions.clock import DAY, shift_time
from tickweave.parallel import run_concurrently
from tickweave.sources.files import create_local_dataframe
from tickweave.sources.periods import PERIOD_COLUMN, LayeredTable, in_periods
from tickweave.streaming.jobs import StreamJob


@dataclass(frozen=True)
class Rollup:
    """Definition of an incremental aggregation.

    ``reduce`` turns a batch into partial aggregates, whose date or timestamp column is ``partial_time``. ``fold``
    merges partials, each tagged with its ``batch`` ID, into fewer rows of the same kind. ``combine`` turns merged
    partials into results, whose date or timestamp column is ``result_time``. A partial may affect results up to
    ``reach_seconds`` later, which must not exceed ``period_seconds``, the partition granularity (hour or day) of
    both tables. If ``opens_months`` is false, every period gets its own directories from the first write.
    """

    reduce: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]
    partial_time: str
    combine: Callable[[DataFrame], DataFrame]
    result_time: str
    period_seconds: int = DAY
    reach_seconds: int = 0
    opens_months: bool = True


class RollupTable:
    """A materialized rollup of a streaming or static ``source``, stored as Parquet under ``<path>/current``."""

    def __init__(self, source: DataFrame, rollup: Rollup, path: str) -> None:
        spark = source.sparkSession

        def create_table(
            name: str, template_df: DataFrame, time_col: str, *subfolders: str
        ) -> LayeredTable:
            table_args = (
                f"{path}/{name}",
                template_df.schema,
                time_col,
                rollup.period_seconds,
                subfolders,
            )
            return LayeredTable(spark, *table_args, opens_months=rollup.opens_months)

        self._source = source
        self._rollup = rollup
        self._path = path
        merged_template = rollup.fold(
            _with_batch_id(
                rollup.reduce(create_local_dataframe(spark, [], source.schema)), 0
            )
        )
        partials_template = _with_batch_id(merged_template, 0).withColumn(
            "turn", lit(0)
        )
        self._partials = create_table(
            "partials", partials_template, rollup.partial_time, "turn"
        )
        self._current = create_table(
            "current", rollup.combine(merged_template), rollup.result_time
        )

    def job(self) -> StreamJob:
        """Build the job that merges each micro-batch of the source stream into the table."""
        return StreamJob(self._source, self.merge, f"{self._path}/progress")

    def read(self) -> DataFrame:
        """Return the table as of the latest merge."""
        return self._current.read_latest()

    def merge(self, batch_df: DataFrame, batch_id: int) -> list[int]:
        """Merge one batch of source rows and return the affected periods."""
        new_partials = _with_batch_id(self._rollup.reduce(batch_df), batch_id).persist()
        try:
            batch_periods, *lookahead_periods = map(
                set, new_partials.agg(*map(collect_set, self._periods_fed())).first()
            )
            affected_periods = batch_periods.union(*lookahead_periods)
            if affected_periods:
                self._fold_in(new_partials, batch_id, batch_periods, affected_periods)
        finally:
            new_partials.unpersist()
        return sorted(affected_periods)

    def _fold_in(
        self,
        new_partials: DataFrame,
        batch_id: int,
        batch_periods: set[int],
        affected_periods: set[int],
    ) -> None:
        lookback_seconds = (
            self._rollup.period_seconds if self._rollup.reach_seconds else 0
        )
        required_periods = affected_periods | {
            period - lookback_seconds
            for period in affected_periods
            if period >= lookback_seconds
        }
        buffer_by_period = self._turns_before(batch_id, required_periods)
        existing_partials = self._partials.read_subfolders(buffer_by_period).union(
            self._partials.read_opening(
                required_periods - buffer_by_period.keys(), batch_id
            )
        )
        merged_df = self._rollup.fold(
            existing_partials.drop("turn").unionByName(new_partials)
        )

        next_buffer = in_periods(
            [period for period, buffer in buffer_by_period.items() if buffer == 0]
        ).cast("int")
        partials = (
            _with_batch_id(merged_df, batch_id)
            .withColumn(PERIOD_COLUMN, self._partials.period_of())
            .withColumn("turn", next_buffer)
        )
        writes = [
            lambda: self._partials.store(partials, batch_periods, batch_id),
            lambda: self._current.store(
                self._rollup.combine(merged_df), affected_periods, batch_id
            ),
        ]
        run_concurrently(merged_df.sparkSession, writes)

    def _turns_before(self, batch_id: int, periods: set[int]) -> dict[int, int]:
        """Map each period with partials from before ``batch_id`` to the buffer (``turn``) holding the latest ones."""
        existing_partials = self._partials.read_periods(periods).filter(
            col("batch") < batch_id
        )
        return dict(
            existing_partials.groupBy(self._partials.period_of())
            .agg(max_by("turn", "batch"))
            .collect()
        )

    def _periods_fed(self) -> list[Column]:
        partial_time = col(self._rollup.partial_time)
        lookahead_seconds = self._rollup.reach_seconds
        bounds = (
            [partial_time, shift_time(partial_time, lookahead_seconds)]
            if lookahead_seconds
            else [partial_time]
        )
        return [self._partials.period_of(bound) for bound in bounds]


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", lit(batch_id).cast("long"))
