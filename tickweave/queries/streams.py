"""Streaming queries over ticks, transactions and bars. Each returns its table after all input has been processed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.operators.datasets import DEFAULT_CHAIN
from tickweave.operators.ticks import SUMMARISED_TYPES, filter_priced_ticks
from tickweave.queries.inputs import stream_table, build_replay_source
from tickweave.sources.files import read_table
from tickweave.streaming import tick_tables
from tickweave.streaming.chain_tables import ChainAlerts, chain_bar_table
from tickweave.streaming.closed_hours import WATERMARK_DELAY, ClosedHourSummary
from tickweave.streaming.ledger import forecast_ledger
from tickweave.streaming.replay import DEFAULT_BATCH_ROWS, replay
from tickweave.streaming.rollups import RollupTable
from tickweave.workspace import create_scratch_dir


def stream_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-hour price metrics per symbol at each five-minute refresh."""
    return _run_tick_stream(spark, data_dir, tick_tables.symbol_summary_table)


def stream_closed_hour_summary(
    spark: SparkSession,
    data_dir: str,
    delay: timedelta = WATERMARK_DELAY,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Compute price metrics for each closed trailing-hour window, using ticks that arrived at most ``delay`` late."""
    summary = ClosedHourSummary(spark, create_scratch_dir(spark, "closed-hours"), delay)
    source = build_replay_source(
        data_dir,
        "tick_arrivals",
        lambda ticks: filter_priced_ticks(ticks, SUMMARISED_TYPES),
    )
    for arrivals in replay(spark, [source], "received_at", batch_rows):
        summary.drain(arrivals)
    summary.report()
    return summary.read()


def stream_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-hour metrics per crypto category and stock sector at each five-minute refresh."""

    def build_table(ticks: DataFrame, path: str) -> RollupTable:
        return tick_tables.group_summary_table(
            ticks, read_table(spark, data_dir, "asset_meta"), path
        )

    return _run_tick_stream(spark, data_dir, build_table)


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into five-minute OHLC bars per symbol."""
    return _run_tick_stream(spark, data_dir, tick_tables.bar_table)


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into daily prices per symbol and asset type."""
    return _run_tick_stream(spark, data_dir, tick_tables.daily_price_table)


def stream_chain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with an anomalous transaction count, total fee or total input value for each chain."""
    transactions = stream_table(spark, data_dir, "chain_transactions")
    table = ChainAlerts(transactions, create_scratch_dir(spark, "chain-alerts"))
    table.job().drain()
    return table.alerts()


def stream_chain_bar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly bars with the default chain's activity for the same hour."""
    transactions = stream_table(spark, data_dir, "chain_transactions").filter(
        col("chain") == DEFAULT_CHAIN
    )
    bars = stream_table(spark, data_dir, "hourly_bars")
    table = chain_bar_table(transactions, bars, create_scratch_dir(spark, "chain-bars"))
    table.job().drain()
    return table.read()


def stream_forecast_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each direction forecast with its confidence and, once available, the actual price 24 hours later."""
    ledger = forecast_ledger(
        stream_table(spark, data_dir, "classifier_scores"),
        create_scratch_dir(spark, "ledger"),
    )
    ledger.job().drain()
    return ledger.read().drop("entry_id", "created_at")


def _run_tick_stream(
    spark: SparkSession, data_dir: str, define: Callable[[DataFrame, str], RollupTable]
) -> DataFrame:
    table = define(
        stream_table(spark, data_dir, "price_ticks"),
        create_scratch_dir(spark, "tick-rollup"),
    )
    table.job().drain()
    return table.read()
