"""Trailing-hour metrics as an append-only stream, for consumers that cannot handle updates."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, window, window_time

from tickweave import schemas
from tickweave.functions.clock import shift_time
from tickweave.operators.price_digests import (
    PRICE_METRICS,
    SYMBOL_KEYS,
    compute_digests,
    merge_digests,
    with_price_metrics,
)
from tickweave.operators.ticks import SUMMARISED_TYPES, filter_priced_ticks
from tickweave.parallel import run_concurrently
from tickweave.streaming.batches import BatchOutput
from tickweave.streaming.jobs import StreamJob

log = logging.getLogger(__name__)

WATERMARK_DELAY = timedelta(minutes=10)
MAX_CLOCK_SKEW = timedelta(minutes=1)

_METRIC_FIELDS = ", ".join(f"{metric} double" for metric in PRICE_METRICS)
_SUMMARY_SCHEMA = f"summary_time timestamp, type string, symbol string, tick_count bigint, {_METRIC_FIELDS}"


class ClosedHourSummary:
    """Emits each symbol's summary once per five-minute refresh, after the watermark closes its window.

    Ticks are read in ``received_at`` order. A tick is late if it arrives more than ``delay`` after its event time,
    and ahead if its event time is more than ``max_skew`` after its arrival. Both kinds are quarantined, so clock skew
    cannot advance the watermark. The watermark delay is the sum of both limits, so it never drops a tick.
    ``tick_tables.symbol_summary_table`` instead accepts arbitrarily late data and updates its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay: timedelta = WATERMARK_DELAY,
        max_skew: timedelta = MAX_CLOCK_SKEW,
    ) -> None:
        self._output = BatchOutput(spark, f"{folder}/summaries", _SUMMARY_SCHEMA)
        self._set_aside = BatchOutput(
            spark, f"{folder}/set_aside", f"{schemas.TICK_ARRIVALS}, reason string"
        )
        self._folder = folder
        self._delay = int(delay.total_seconds())
        self._lead = int(max_skew.total_seconds())

    def job(self, ticks: DataFrame) -> StreamJob:
        """Build the streaming job that writes each summary when its window closes.

        Each tick updates one five-minute tumbling window in the state store. Only finalized windows are merged
        into the twelve one-hour sliding windows that contain them.
        """
        on_time = filter_priced_ticks(ticks, SUMMARISED_TYPES).filter(
            self._reason().isNull()
        )
        watermarked = on_time.withWatermark(
            "window_start", f"{self._delay + self._lead} seconds"
        )
        digests = compute_digests(
            watermarked, [*SYMBOL_KEYS, window("window_start", "5 minutes")]
        )
        hourly_df = merge_digests(
            digests,
            [*SYMBOL_KEYS, window(window_time("window"), "1 hour", "5 minutes")],
        )
        summary_time = col("window.end").alias("summary_time")
        summaries = with_price_metrics(hourly_df).select(
            summary_time, *SYMBOL_KEYS, "tick_count", *PRICE_METRICS
        )
        return StreamJob(summaries, self._output.put, f"{self._folder}/progress")

    def drain(self, ticks: DataFrame) -> None:
        """Process all available ticks, aggregating the on-time ones and quarantining the rest."""
        rejected = (
            filter_priced_ticks(ticks, SUMMARISED_TYPES)
            .withColumn("reason", self._reason())
            .dropna(subset="reason")
        )
        quarantine_job = StreamJob(
            rejected, self._set_aside.put, f"{self._folder}/set_aside_progress"
        )
        run_concurrently(
            ticks.sparkSession, [self.job(ticks).drain, quarantine_job.drain]
        )

    def read(self) -> DataFrame:
        """Read the summaries finalized so far."""
        return self._output.read()

    def set_aside(self) -> DataFrame:
        """Read the quarantined ticks, each with a ``reason`` of ``late`` or ``ahead``."""
        return self._set_aside.read()

    def report(self) -> dict[str, int]:
        """Log and return the number of quarantined ticks per reason."""
        counts = dict(self.set_aside().groupBy("reason").count().collect())
        log.info("ticks left out of the closed hours: %s", counts or "none")
        return counts

    def _reason(self) -> Column:
        is_late = col("received_at") > shift_time("window_start", self._delay)
        return when(is_late, "late").when(
            col("window_start") > shift_time("received_at", self._lead), "ahead"
        )
