"""Jobs that build summary and feature datasets from raw transactions and blocks.

Each job overwrites its ``output`` directory and returns the written data. Inputs that are unreadable or
missing a required column are rejected before anything is written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickweave.functions.clock import DayRange
from tickweave.operators import chain_summaries
from tickweave.operators.anomalies import score_hours
from tickweave.operators.daily_features import (
    with_amount_features,
    with_basic_count_features,
    with_extended_count_features,
)
from tickweave.operators.datasets import DEFAULT_CHAIN
from tickweave.sources.blocks import read_blocks
from tickweave.sources.files import export_csv, write_parquet
from tickweave.sources.transactions import read_transactions

# Default date ranges: one week for the daily job and three years for the hourly job.
DEFAULT_WEEK = DayRange(date(2026, 1, 1), 7)
DEFAULT_HISTORY = DayRange(date(2023, 4, 20), 1095)


def load_raw_range(
    spark: SparkSession,
    source: str,
    output: str,
    folders: DayRange = DEFAULT_WEEK,
    chain: str = DEFAULT_CHAIN,
) -> DataFrame:
    """Copy a range of date partitions unchanged, including late-arriving rows from earlier dates."""
    return write_parquet(read_transactions(spark, source, chain, folders), output)


def summarise_folders(
    spark: SparkSession,
    source: str,
    output: str,
    csv_output: str,
    chain: str = DEFAULT_CHAIN,
    exact: bool = False,
) -> DataFrame:
    """Summarise each date partition and export a single CSV file for analysts. Set ``exact`` for decimal totals."""
    summary = write_parquet(
        chain_summaries.summarise_by_folder_day(
            read_transactions(spark, source, chain), exact
        ),
        output,
    )
    export_csv(summary, csv_output, ["date"], single_file=True)
    return summary


def summarise_dates(
    spark: SparkSession, source: str, output: str, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Summarise transactions by event date, as input for the daily features."""
    return write_parquet(
        chain_summaries.summarise_by_date(read_transactions(spark, source, chain)),
        output,
    )


def summarise_hours(
    spark: SparkSession, source: str, output: str, chain: str = DEFAULT_CHAIN
) -> DataFrame:
    """Summarise transactions by UTC date and hour of day."""
    return write_parquet(
        chain_summaries.summarise_by_date_hour(read_transactions(spark, source, chain)),
        output,
    )


def summarise_blocks(
    spark: SparkSession, csv_path: str, output: str, multi_line: bool = False
) -> DataFrame:
    """Summarise blocks by day from a CSV export with a header row."""
    return write_parquet(
        chain_summaries.summarise_blocks_by_date(
            read_blocks(spark, csv_path, multi_line)
        ),
        output,
    )


def build_basic_features(summary: DataFrame, output: str) -> DataFrame:
    """Write a daily summary with its weekly mean, daily change and surge flag."""
    return write_parquet(with_basic_count_features(summary), output)


def build_rich_features(summary: DataFrame, output: str) -> DataFrame:
    """Write a daily summary with the full set of count features."""
    return write_parquet(with_extended_count_features(summary), output)


def build_analyst_features(
    spark: SparkSession,
    source: str,
    output: str,
    csv_output: str,
    chain: str = DEFAULT_CHAIN,
) -> DataFrame:
    """Write count, fee and value features per partition date, and export them as a single CSV file."""
    summary = chain_summaries.summarise_by_folder_day(
        read_transactions(spark, source, chain), exact=True
    )
    return store_analyst_features(summary, output, csv_output)


def store_analyst_features(
    summary: DataFrame, output: str, csv_output: str
) -> DataFrame:
    """Like ``build_analyst_features``, but from an existing summary of date partitions with exact totals."""
    features = write_parquet(
        with_amount_features(with_extended_count_features(summary)), output
    )
    export_csv(features, csv_output, ["date"], single_file=True)
    return features


def build_hourly_features(
    spark: SparkSession,
    source: str,
    output: str,
    folders: DayRange = DEFAULT_HISTORY,
    chain: str = DEFAULT_CHAIN,
) -> DataFrame:
    """Write hourly metrics with their 24-hour z-scores and anomaly flag."""
    hourly_summary = chain_summaries.summarise_by_hour(
        read_transactions(spark, source, chain, folders)
    )
    return write_parquet(score_hours(hourly_summary), output)
