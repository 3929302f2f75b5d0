"""Refresh a market's trailing-hour summaries.

The hour's ticks are read once and aggregated by symbol. Both summary tables and the report reuse that aggregate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickweave.operators.assets import with_asset_metadata
from tickweave.operators.columns import get_existing_columns
from tickweave.operators.price_digests import (
    PRICE_METRICS,
    SYMBOL_KEYS,
    compute_digests,
    compute_point_in_time_digests,
    with_price_metrics,
)
from tickweave.operators.tick_summaries import (
    aggregate_group_metrics,
    unpivot_metrics,
    quality_aggregates,
    rank_movers,
)
from tickweave.operators.ticks import CRYPTO, US_STOCK, filter_priced_ticks
from tickweave.parallel import run_concurrently
from tickweave.sources import serving
from tickweave.sources.serving import ServingStore, SummaryTable
from tickweave.sources.tick_table import TickTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarketConfig:
    """A market's symbol and group summary tables, and the metrics to publish for each grouping column."""

    asset_type: str
    symbol_table: SummaryTable
    group_table: SummaryTable
    metrics_by: Mapping[str, Sequence[str]]


CRYPTO_MARKET = MarketConfig(
    CRYPTO,
    serving.CRYPTO_SUMMARY,
    serving.CRYPTO_GROUP_SUMMARY,
    {"category": ("avg_price", "avg_momentum"), "quote": ("symbol_count",)},
)
US_STOCK_MARKET = MarketConfig(
    US_STOCK,
    serving.US_STOCK_SUMMARY,
    serving.US_SECTOR_SUMMARY,
    {"sector": ("avg_price", "avg_momentum", "symbol_count")},
)
MARKETS = (CRYPTO_MARKET, US_STOCK_MARKET)


@dataclass(frozen=True)
class RefreshReport:
    """Data quality counts for a refresh. ``leaders`` holds the top ten symbols and values by momentum and by price range."""

    rows_scanned: int
    null_price_rows: int
    priced_rows: int
    missing_meta_rows: int
    leaders: dict[str, list[tuple[str, float]]]


def refresh_market(
    market: MarketConfig,
    ticks: TickTable,
    assets: DataFrame,
    store: ServingStore,
    as_of: datetime,
) -> RefreshReport:
    """Append metrics for the hour before ``as_of`` to the market's tables; an hour without prices adds no rows."""
    digests = with_asset_metadata(
        compute_digests(
            ticks.read_recent(market.asset_type, as_of), SYMBOL_KEYS, exact=True
        ),
        assets,
    ).persist()
    try:
        quality_counts = digests.agg(*quality_aggregates()).first().asDict()
        symbol_metrics = with_price_metrics(
            digests.filter(col("symbol").isNotNull() & (col("priced_count") > 0))
        )
        movers, *_ = run_concurrently(
            assets.sparkSession,
            [
                rank_movers(symbol_metrics, keys=()).collect,
                lambda: store.append_refresh(
                    market.symbol_table,
                    _build_symbol_metric_rows(symbol_metrics),
                    as_of,
                ),
                lambda: store.append_refresh(
                    market.group_table,
                    _build_group_metric_rows(symbol_metrics, market),
                    as_of,
                ),
            ],
        )
    finally:
        digests.unpersist()
    leaders = {}
    for mover in sorted(movers, key=lambda row: row["place"]):
        leaders.setdefault(mover["metric_type"], []).append(
            (mover["symbol"], mover["metric_value"])
        )
    report = RefreshReport(**quality_counts, leaders=leaders)
    log.info("%s refresh at %s: %s", market.asset_type, as_of, report)
    return report


def refresh_as_received(
    market: MarketConfig,
    ticks: TickTable,
    assets: DataFrame,
    store: ServingStore,
    times: range,
) -> None:
    """Append refreshes for ``times`` (epoch seconds) in one pass, each using only the ticks received before it."""
    start_time = datetime.fromtimestamp(times[0], UTC)
    digests = compute_point_in_time_digests(
        filter_priced_ticks(ticks.read_received(market.asset_type, start_time)), times
    )
    symbol_metrics = with_price_metrics(with_asset_metadata(digests, assets)).persist()
    try:
        store.append_refreshes(
            market.symbol_table, _build_symbol_metric_rows(symbol_metrics), start_time
        )
        store.append_refreshes(
            market.group_table,
            _build_group_metric_rows(symbol_metrics, market),
            start_time,
        )
    finally:
        symbol_metrics.unpersist()
    log.info("%d %s refreshes from %s on", len(times), market.asset_type, start_time)


def compact_past_days(ticks: TickTable, store: ServingStore, now: datetime) -> None:
    """Compact small files in date partitions before yesterday, which refreshes no longer read."""
    cutoff = now - timedelta(days=1)
    ticks.compact(cutoff)
    for market in MARKETS:
        store.compact(market.symbol_table, cutoff)
        store.compact(market.group_table, cutoff)


def read_refreshed_rows(
    markets: Sequence[MarketConfig], store: ServingStore, as_of: datetime | None = None
) -> DataFrame:
    """Return the union of the markets' summary rows for the refresh at ``as_of``, or for all refreshes if omitted."""
    tables = [
        table
        for market in markets
        for table in (market.symbol_table, market.group_table)
    ]
    summary_dfs = [
        (
            store.read_refresh(table, as_of) if as_of else store.read_summary(table)
        ).select(
            lit(table.name).alias("table_name"),
            "summary_time",
            col(table.key).alias("summary_key"),
            "metric_type",
            "metric_value",
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def _build_symbol_metric_rows(symbol_metrics: DataFrame) -> DataFrame:
    return unpivot_metrics(
        symbol_metrics, "symbol", {metric: metric for metric in PRICE_METRICS}
    )


def _build_group_metric_rows(
    symbol_metrics: DataFrame, market: MarketConfig
) -> DataFrame:
    metric_dfs = []
    for column, metrics in market.metrics_by.items():
        group_metrics = aggregate_group_metrics(
            symbol_metrics,
            [
                *get_existing_columns(symbol_metrics, ["summary_time"]),
                col(column).alias("group_key"),
            ],
        )
        metric_dfs.append(
            unpivot_metrics(
                group_metrics,
                "group_key",
                {f"{metric}_by_{column}": metric for metric in metrics},
            )
        )
    return reduce(DataFrame.unionByName, metric_dfs)
