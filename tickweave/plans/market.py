"""Jobs that build bars, returns, ticks and the hourly dataset from bar archives and fetched price history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickweave.operators.bars import compute_daily_returns, parse_bars
from tickweave.operators.columns import profile_aggregates
from tickweave.operators.datasets import (
    DEFAULT_SYMBOL,
    profile_dataset,
    build_labelled_hours,
)
from tickweave.operators.feeds import convert_history_to_ticks
from tickweave.operators.market_features import SPIKE_QUANTILE
from tickweave.sources.archives import ALL_ARCHIVES, ArchiveSelection, read_archives
from tickweave.sources.files import export_csv, write_parquet
from tickweave.sources.tick_table import TickTable

log = logging.getLogger(__name__)


def load_hourly_bars(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    selection: ArchiveSelection = ALL_ARCHIVES,
) -> DataFrame:
    """Parse the selected hourly archives into typed bars, overwrite ``output_path`` and log a data profile."""
    bars = write_parquet(
        parse_bars(read_archives(spark, archive_path, "1h", selection)), output_path
    )
    log.info(
        "hourly bars: %s", bars.agg(*profile_aggregates("hour_bucket")).first().asDict()
    )
    return bars


def build_daily_returns(
    archive_rows: DataFrame, output_path: str, csv_path: str
) -> DataFrame:
    """Write daily closes and returns to Parquet, and export them as CSV sorted by symbol and date."""
    returns = write_parquet(
        compute_daily_returns(archive_rows.filter(col("bar_interval") == "1d")),
        output_path,
    )
    export_csv(returns, csv_path, ["symbol", "date"])
    return returns


def build_hourly_dataset(
    chain_features: DataFrame,
    bars: DataFrame,
    output_path: str,
    symbol: str = DEFAULT_SYMBOL,
    quantile: float = SPIKE_QUANTILE,
) -> DataFrame:
    """Overwrite ``output_path`` with one pair's labelled hourly dataset; log its coverage, label rates and threshold."""
    labelled = build_labelled_hours(
        chain_features, bars.filter(col("symbol") == symbol), quantile, slack=0.0
    )
    dataset = write_parquet(labelled, output_path)
    log.info("hourly dataset: %s", profile_dataset(dataset).first().asDict())
    return dataset


def build_all_pairs_dataset(
    chain_features: DataFrame,
    bars: DataFrame,
    output_path: str,
    quantile: float = SPIKE_QUANTILE,
) -> DataFrame:
    """Overwrite ``output_path`` with the labelled hourly dataset for all pairs, and return one profile row per pair."""
    return profile_dataset(
        write_parquet(
            build_labelled_hours(chain_features, bars, quantile), output_path
        ),
        ["symbol"],
    )


def backfill_stock_history(
    history: DataFrame, table: TickTable, report_path: str
) -> DataFrame:
    """Backfill missing ticks from fetched history, and write the usable row count per symbol to ``report_path``."""
    ticks = convert_history_to_ticks(history)
    table.insert_absent(ticks)
    usable_counts = write_parquet(
        ticks.groupBy("symbol").agg(count("*").alias("usable_rows")), report_path
    )
    symbol_count, row_count = usable_counts.agg(
        count("*"), F.sum("usable_rows")
    ).first()
    log.info(
        "stock history: %d usable rows of %d symbols, listed in %s",
        row_count or 0,
        symbol_count,
        report_path,
    )
    return usable_counts
