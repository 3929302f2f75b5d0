"""Tables kept current from the tick stream. No tick is too late, and the order of arrival does not matter."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickweave.functions.clock import HOUR
from tickweave.operators.bars import slot_bars
from tickweave.operators.price_digests import (
    PRICE_METRICS,
    SYMBOL_KEYS,
    merge_digests,
    slot_digests,
    compute_trailing_hour_digests,
    with_price_metrics,
)
from tickweave.operators.tick_summaries import (
    aggregate_asset_group_metrics,
    daily_price_rows,
    day_digests,
)
from tickweave.operators.ticks import SUMMARISED_TYPES, filter_priced_ticks
from tickweave.streaming.rollups import Rollup, RollupTable


def symbol_summary_table(ticks: DataFrame, path: str) -> RollupTable:
    """Every crypto and US stock symbol's trailing-hour price metrics at each five-minute refresh."""

    def summarise(slots: DataFrame) -> DataFrame:
        hours = with_price_metrics(compute_trailing_hour_digests(slots))
        return hours.select("summary_time", *SYMBOL_KEYS, "tick_count", *PRICE_METRICS)

    return RollupTable(
        _select_price_columns(filter_priced_ticks(ticks, SUMMARISED_TYPES)),
        _build_digest_rollup(summarise, "summary_time", HOUR),
        path,
    )


def group_summary_table(ticks: DataFrame, assets: DataFrame, path: str) -> RollupTable:
    """Every crypto category's and stock sector's trailing-hour metrics at each five-minute refresh."""

    def summarise(slots: DataFrame) -> DataFrame:
        return aggregate_asset_group_metrics(
            compute_trailing_hour_digests(slots), assets, ["summary_time", "type"]
        )

    return RollupTable(
        _select_price_columns(filter_priced_ticks(ticks, SUMMARISED_TYPES)),
        _build_digest_rollup(summarise, "summary_time", HOUR),
        path,
    )


def bar_table(ticks: DataFrame, path: str) -> RollupTable:
    """Five-minute bars of every symbol; a late tick revises its bar."""
    return RollupTable(
        _select_price_columns(filter_priced_ticks(ticks)),
        _build_digest_rollup(slot_bars, "bar_start"),
        path,
    )


def daily_price_table(ticks: DataFrame, path: str) -> RollupTable:
    """Every symbol's daily mean, low and high, with the number and time span of its ticks."""
    fold = partial(merge_digests, keys=["price_date", *SYMBOL_KEYS])
    named_ticks = _select_price_columns(ticks.filter(col("symbol").isNotNull()))
    return RollupTable(
        named_ticks,
        Rollup(day_digests, fold, "price_date", daily_price_rows, "price_date"),
        path,
    )


def _build_digest_rollup(
    combine: Callable[[DataFrame], DataFrame], result_time: str, reach_seconds: int = 0
) -> Rollup:
    """A rollup of five-minute digests, filed by the hour."""
    fold = partial(merge_digests, keys=[*SYMBOL_KEYS, "slot"])
    return Rollup(slot_digests, fold, "slot", combine, result_time, HOUR, reach_seconds)


def _select_price_columns(ticks: DataFrame) -> DataFrame:
    """Columns are not pruned across a batch handler, so the stream itself keeps only those that are used."""
    return ticks.select(*SYMBOL_KEYS, "avg_price", "window_start")
