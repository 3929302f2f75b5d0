"""Live pipeline: ingest three feeds into one tick table and refresh the crypto and US stock summaries from it."""

from __future__ import annotations

import itertools
import logging
import threading
import time
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tickweave.operators.feeds import MINI_TICKER_FEED, QUOTE_FEED, TRADE_FEED
from tickweave.parallel import run_concurrently
from tickweave.plans.refresh import MARKETS, compact_past_days, refresh_market
from tickweave.plans.stages import StageFailedError
from tickweave.sources.serving import ServingStore
from tickweave.sources.tick_table import TickTable
from tickweave.streaming.ingest import mini_ticker_feed, quote_feed, trade_feed
from tickweave.streaming.jobs import drain_streams

log = logging.getLogger(__name__)

REFRESH_SECONDS = 300
RETRY_SECONDS = 60


class LiveMarketJob:
    """Runs in cycles, ingesting the available data from each feed and then refreshing both markets.

    ``waiting`` maps a feed name to the streams to drain in a cycle: one for a live source, or one per replay batch.

    Feeds run sequentially: quotes, then mini-tickers, then trades. This meets the tick table's single-writer
    requirement and determines which feed takes precedence for duplicate keys. Progress is checkpointed under
    ``folder``, so a new job on the same directory resumes where the last one stopped. Use ``MarketService``
    instead to keep the feeds running between and during refreshes.
    """

    def __init__(
        self,
        waiting: Callable[[str], Iterable[DataFrame]],
        assets: DataFrame,
        ticks: TickTable,
        store: ServingStore,
        folder: str,
    ) -> None:
        self._spark = assets.sparkSession
        quotes = partial(quote_feed, table=ticks, folder=f"{folder}/quotes")
        mini_tickers = partial(
            mini_ticker_feed,
            assets=assets,
            table=ticks,
            folder=f"{folder}/mini_tickers",
        )
        trades = partial(trade_feed, table=ticks, folder=f"{folder}/trades")
        self._feeds = {
            "quote feed": lambda: drain_streams(waiting(QUOTE_FEED), quotes),
            "mini-ticker feed": lambda: drain_streams(
                waiting(MINI_TICKER_FEED), mini_tickers
            ),
            "trade feed": lambda: drain_streams(waiting(TRADE_FEED), trades),
        }
        self._refreshes = {
            f"{market.asset_type} refresh": partial(
                refresh_market, market, ticks, assets, store
            )
            for market in MARKETS
        }
        self._compact = partial(compact_past_days, ticks, store)
        self._compacted_on: date | None = None
        self._stopping = threading.Event()

    def run(
        self,
        cycles: int | None = None,
        first_refresh: datetime | None = None,
        interval_seconds: float = REFRESH_SECONDS,
        retry_seconds: float = RETRY_SECONDS,
    ) -> None:
        """Run one cycle every ``interval_seconds`` until ``cycles`` have completed or ``stop`` is called.

        Refresh timestamps advance from ``first_refresh`` by the interval, or use wall-clock time if it is omitted.
        A failed feed or refresh is logged and retried in the next cycle while the others continue; that
        cycle starts within ``retry_seconds``. If the final cycle has failures, the first is raised
        as ``StageFailedError``.
        """
        failures: list[StageFailedError] = []
        next_start = time.monotonic()
        for cycle in itertools.count() if cycles is None else range(cycles):
            if self._stopping.wait(max(0.0, next_start - time.monotonic())):
                break
            next_start = time.monotonic() + interval_seconds
            scheduled_time = (
                first_refresh + timedelta(seconds=cycle * interval_seconds)
                if first_refresh
                else None
            )
            failures = self._run_cycle(scheduled_time)
            if failures:
                next_start = min(next_start, time.monotonic() + retry_seconds)
        if failures:
            raise failures[0]

    def stop(self) -> None:
        """Stop ``run`` gracefully after the current step. Safe to call from another thread or a signal handler."""
        self._stopping.set()

    def _run_cycle(self, scheduled_time: datetime | None) -> list[StageFailedError]:
        """Run one cycle. Scheduled refreshes are final, so all feeds must succeed; wall-clock ones use available data."""
        errors = [self._attempt(name, feed) for name, feed in self._feeds.items()]
        if not (scheduled_time and any(errors)):
            as_of = scheduled_time or datetime.now(UTC)
            refreshes = [
                partial(self._attempt, name, refresh, as_of)
                for name, refresh in self._refreshes.items()
            ]
            errors += run_concurrently(self._spark, refreshes)
            if self._compacted_on != as_of.date():
                self._compacted_on = as_of.date()
                errors.append(self._attempt("compaction", self._compact, as_of))
        return [error for error in errors if error]

    def _attempt(
        self, name: str, step: Callable[..., object], *args: object
    ) -> StageFailedError | None:
        try:
            if not self._stopping.is_set():
                step(*args)
        except Exception as error:
            log.exception("the %s failed", name)
            return StageFailedError(name, error)
        return None
