"""Live market service with continuous ingestion and point-in-time refreshes based on tick arrival time."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from tickweave.functions.clock import DAY
from tickweave.operators.feeds import QUOTE_FEED, parse_feed_ticks
from tickweave.parallel import run_concurrently
from tickweave.plans.live_market import REFRESH_SECONDS, RETRY_SECONDS
from tickweave.plans.refresh import MARKETS, compact_past_days, refresh_as_received
from tickweave.plans.stages import StageFailedError
from tickweave.sources.serving import ServingStore
from tickweave.sources.tick_table import TickTable
from tickweave.streaming.batches import HighWaterMark
from tickweave.streaming.jobs import StreamJob

log = logging.getLogger(__name__)

# A refresh backlog is processed in chunks that each cover this many seconds.
_CATCH_UP_SECONDS = 32 * DAY
# Once the feeds have ended, abort the run after this many failed refresh attempts.
_MAX_FINAL_ATTEMPTS = 3
_STOP_CHECK_SECONDS = 0.5


class MarketService:
    """Ingests all three feeds into the tick table in one stream, while a separate thread runs scheduled refreshes.

    Scheduling is driven by ``received_at``, and messages must arrive in that order. Refreshes fall on multiples of
    ``interval_seconds`` and become due once all active sources are ``settle_seconds`` past the refresh time. The
    table stores each tick's arrival time, so a refresh produces the same rows even when delayed by a failure, a
    restart or a backlog. All progress is checkpointed under ``folder``.
    """

    def __init__(
        self,
        assets: DataFrame,
        ticks: TickTable,
        store: ServingStore,
        folder: str,
        interval_seconds: int = REFRESH_SECONDS,
        retry_seconds: float = RETRY_SECONDS,
        settle_seconds: int = 0,
    ) -> None:
        self._assets = assets
        self._ticks = ticks
        self._store = store
        self._folder = folder
        self._interval = interval_seconds
        self._retry = retry_seconds
        self._settle = settle_seconds
        self._spark = assets.sparkSession
        # High-water marks in epoch seconds: latest message, time up to which all sources are ingested, last refresh.
        marks = (
            HighWaterMark(self._spark, f"{folder}/{name}")
            for name in ("newest", "complete", "refreshed")
        )
        self._newest, self._complete, self._refreshed = marks
        self._writing_ticks = threading.Lock()
        self._news, self._feeds_ended, self._stopping = (
            threading.Event() for _ in range(3)
        )

    def feeds(self, messages: DataFrame) -> StreamJob:
        """Return the job that inserts ticks from a ``feed_messages`` stream, skipping invalid messages."""
        return StreamJob(messages, self._take_in, f"{self._folder}/progress")

    def serve(self, messages: DataFrame, poll_seconds: float = 1) -> None:
        """Process an unbounded stream until ``stop``. Log ingestion failures and restart after the retry delay."""

        def ingest_with_retries() -> None:
            while not self._stopping.is_set():
                try:
                    self._follow(messages, poll_seconds)
                except Exception:
                    log.exception(
                        "the feeds failed; they restart in %s seconds", self._retry
                    )
                    self._stopping.wait(self._retry)

        run_concurrently(self._spark, [ingest_with_retries, self._keep_refreshing])

    def work_off(self, streams: Iterable[DataFrame]) -> None:
        """Process bounded streams through the first refresh after their last message, or until ``stop``.

        If ingestion fails, or a refresh exhausts its retries after the feeds end, stop the service and raise
        ``StageFailedError`` with the name of the failed stage.
        """

        def ingest_streams() -> None:
            try:
                for messages in streams:
                    if self._stopping.is_set():
                        return
                    self.feeds(messages).drain()
            except Exception as error:
                self.stop()
                raise StageFailedError("feeds", error) from error
            self._feeds_ended.set()
            self._news.set()

        run_concurrently(self._spark, [ingest_streams, self._keep_refreshing])

    def stop(self) -> None:
        """Request shutdown; an interrupted batch is replayed on restart. Safe to call from a signal handler."""
        self._stopping.set()
        self._news.set()

    def _follow(self, messages: DataFrame, poll_seconds: float) -> None:
        query = self.feeds(messages).start(poll_seconds)
        try:
            while query.isActive and not self._stopping.is_set():
                self._stopping.wait(_STOP_CHECK_SECONDS)
            if error := query.exception():
                raise error
        finally:
            query.stop()

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        received_seconds = unix_seconds("received_at")
        is_quote = col("feed").eqNullSafe(QUOTE_FEED)
        messages.persist()
        try:
            source_ranges = (
                messages.groupBy(is_quote)
                .agg(F.min(received_seconds), F.max(received_seconds))
                .collect()
            )
            if not source_ranges:
                return
            with self._writing_ticks:
                self._ticks.insert_absent(parse_feed_ticks(messages, self._assets))
        finally:
            messages.unpersist()
        _, min_times, max_times = zip(*source_ranges, strict=True)
        if self._refreshed.value is None:
            self._refreshed.advance(min(min_times))
        self._newest.advance(max(max_times))
        self._complete.advance(min(max_times))
        self._news.set()

    def _keep_refreshing(self) -> None:
        final_attempts = 0
        while True:
            self._news.clear()
            if self._stopping.is_set():
                return
            feeds_ended = self._feeds_ended.is_set()
            try:
                self._refresh_due(feeds_ended)
            except Exception as error:
                final_attempts += feeds_ended
                if final_attempts == _MAX_FINAL_ATTEMPTS:
                    raise StageFailedError("refresh", error) from error
                log.exception(
                    "a refresh failed; it is tried again in %s seconds", self._retry
                )
                self._stopping.wait(self._retry)
            else:
                if feeds_ended:
                    return
                self._news.wait()

    def _refresh_due(self, feeds_ended: bool) -> None:
        if None in (self._newest.value, self._complete.value, self._refreshed.value):
            return
        watermark = (
            self._newest.value + self._interval
            if feeds_ended
            else self._complete.value - self._settle
        )
        pending = range(
            (self._refreshed.value // self._interval + 1) * self._interval,
            watermark + 1,
            self._interval,
        )
        chunk_size = max(1, _CATCH_UP_SECONDS // self._interval)
        while pending and not self._stopping.is_set():
            refresh_times = pending[:chunk_size]
            pending = pending[chunk_size:]
            refresh_args = (self._ticks, self._assets, self._store, refresh_times)
            run_concurrently(
                self._spark,
                [
                    partial(refresh_as_received, market, *refresh_args)
                    for market in MARKETS
                ],
            )
            if refresh_times[-1] // DAY > self._refreshed.value // DAY:
                with self._writing_ticks:
                    compact_past_days(
                        self._ticks,
                        self._store,
                        datetime.fromtimestamp(refresh_times[-1], UTC),
                    )
            self._refreshed.advance(refresh_times[-1])
