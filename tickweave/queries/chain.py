"""Chain activity queries: summaries, daily and hourly features, anomalies and joins with price data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.functions.clock import DayRange
from tickweave.operators import anomalies, chain_summaries
from tickweave.operators.daily_features import (
    select_fee_value_columns,
    with_extended_count_features,
)
from tickweave.operators.datasets import DEFAULT_CHAIN, join_activity_with_prices
from tickweave.plans import chain, publishing
from tickweave.queries.inputs import (
    read_default_chain_transactions,
    create_scratch_store,
    transaction_source_path,
    stage_transaction_tree,
)
from tickweave.sources.blocks import write_block_export
from tickweave.sources.files import read_table
from tickweave.sources.serving import ServingStore
from tickweave.sources.transactions import read_transactions, with_file_position
from tickweave.streaming.chain_tables import DailySummaryTable
from tickweave.workspace import create_scratch_dir

# Daily summary columns that are stored with the features but dropped from the feature query results.
_SUMMARY_ONLY_COLUMNS = (
    "avg_fee",
    "max_fee",
    "avg_tx_size",
    "max_tx_size",
    "total_input_value",
)

# Date partition ranges for the initial load and two incremental loads.
_INCREMENTAL_LOAD_RANGES = (
    DayRange.between(date.min, date(2026, 1, 8)),
    DayRange.between(date(2026, 1, 9), date(2026, 1, 12)),
    DayRange.between(date(2026, 1, 13), date.max),
)


def transactions_range_load(
    spark: SparkSession, data_dir: str, folders: DayRange = chain.DEFAULT_WEEK
) -> DataFrame:
    """Load a range of date partitions into a raw working copy."""
    return chain.load_raw_range(
        spark,
        stage_transaction_tree(spark, data_dir),
        create_scratch_dir(spark, "raw"),
        folders,
    )


def daily_summary_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, sizes, fees and transferred value by date partition."""
    output_dir = create_scratch_dir(spark, "folder-summary")
    return chain.summarise_folders(
        spark,
        stage_transaction_tree(spark, data_dir),
        f"{output_dir}/parquet",
        f"{output_dir}/csv",
    )


def daily_summary_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, fees, sizes and transferred value by event date; null dates form one group."""
    return chain.summarise_dates(
        spark,
        transaction_source_path(data_dir),
        create_scratch_dir(spark, "daily-summary"),
    )


def date_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, sizes, fees and transferred value by UTC date and hour of day."""
    return chain.summarise_hours(
        spark,
        stage_transaction_tree(spark, data_dir),
        create_scratch_dir(spark, "hour-summary"),
    )


def block_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise blocks by day from a CSV export with a header row; malformed fields become null."""
    scratch_dir = create_scratch_dir(spark, "blocks")
    write_block_export(
        read_table(spark, data_dir, "block_rows"), f"{scratch_dir}/export"
    )
    return chain.summarise_blocks(
        spark, f"{scratch_dir}/export", f"{scratch_dir}/summary", multi_line=True
    )


def daily_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transaction counts with their weekly mean, day-over-day change and a surge flag."""
    summary = chain_summaries.summarise_by_date(
        read_default_chain_transactions(spark, data_dir)
    )
    return chain.build_basic_features(
        summary, create_scratch_dir(spark, "daily-features")
    ).drop(*_SUMMARY_ONLY_COLUMNS)


def daily_rich_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transaction counts with lags, rolling statistics, a z-score, calendar columns and anomaly flags."""
    summary = chain_summaries.summarise_by_date(
        read_default_chain_transactions(spark, data_dir)
    )
    return chain.build_rich_features(
        summary, create_scratch_dir(spark, "daily-features")
    ).drop(*_SUMMARY_ONLY_COLUMNS)


def daily_fee_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means, standard deviations and z-scores of fees and transferred value by partition date."""
    output_dir = create_scratch_dir(spark, "analyst-features")
    features = chain.build_analyst_features(
        spark,
        transaction_source_path(data_dir),
        f"{output_dir}/parquet",
        f"{output_dir}/csv",
    )
    return select_fee_value_columns(features)


def hourly_chain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three years of hourly measures with 24-hour z-scores and an anomaly flag."""
    return chain.build_hourly_features(
        spark,
        transaction_source_path(data_dir),
        create_scratch_dir(spark, "hourly-features"),
    )


def transaction_fee_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's fee z-score over a trailing 24-transaction window that spans blocks and days."""
    transactions = with_file_position(
        read_table(spark, data_dir, "chain_transactions"), "position"
    )
    return anomalies.score_fees(
        transactions.filter(col("chain") == DEFAULT_CHAIN), copy_order=["position"]
    )


def hourly_grid_anomalies(
    spark: SparkSession, data_dir: str, days: DayRange = chain.DEFAULT_HISTORY
) -> DataFrame:
    """Detect traffic anomalies per chain on a gap-filled hourly series, where outages appear as empty hours."""
    measures = ["tx_count", "total_fee"]
    transactions = read_table(spark, data_dir, "chain_transactions").filter(
        days.covers(col("block_timestamp"))
    )
    gap_filled = anomalies.fill_hour_gaps(
        chain_summaries.hourly_traffic(transactions), measures, ["chain"]
    )
    scored = anomalies.score_hours(gap_filled, measures, ["chain"])
    return scored.select(
        *gap_filled.columns,
        *(f"{measure}_24h_zscore" for measure in measures),
        "is_anomaly",
    )


def daily_fee_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fee quantiles by chain and date."""
    return chain_summaries.compute_daily_fee_quantiles(
        read_table(spark, data_dir, "chain_transactions")
    )


def late_folder_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after merging three partition loads, including late-arriving data for earlier dates."""
    table = DailySummaryTable(spark, create_scratch_dir(spark, "daily-summary"))
    for partition_range in _INCREMENTAL_LOAD_RANGES:
        table.merge_folders(
            read_transactions(
                spark, transaction_source_path(data_dir), DEFAULT_CHAIN, partition_range
            )
        )
    return table.read()


def chain_metrics_publish(
    spark: SparkSession, data_dir: str, store: ServingStore | None = None
) -> DataFrame:
    """Publish daily chain metrics and return the serving table."""
    features = with_extended_count_features(
        chain_summaries.count_daily_transactions(
            read_default_chain_transactions(spark, data_dir)
        )
    )
    return publishing.publish_chain_metrics(
        features, store or create_scratch_store(spark)
    )


def daily_chain_price_fusion(
    spark: SparkSession, data_dir: str, store: ServingStore | None = None
) -> DataFrame:
    """Publish chain metrics joined with the default symbol's daily prices, and return the serving table."""
    store = store or create_scratch_store(spark)
    chain_metrics_publish(spark, data_dir, store)
    return publishing.publish_fusion(read_table(spark, data_dir, "price_ticks"), store)


def wide_daily_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily fee, size and value measures with prices. A day is flagged as high at 1.3 times its weekly mean."""
    ticks = read_table(spark, data_dir, "price_ticks")
    return publishing.publish_wide_fusion(
        read_default_chain_transactions(spark, data_dir),
        ticks,
        create_scratch_store(spark),
    )


def fusion_dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily chain activity with prices from the stored summaries, keeping days without a price."""
    daily_counts = chain_summaries.count_daily_transactions(
        read_default_chain_transactions(spark, data_dir)
    )
    return join_activity_with_prices(
        daily_counts, read_table(spark, data_dir, "metric_history")
    )
