"""Daily and hourly aggregations of raw transactions and blocks.

Each summary is a single hash aggregation with map-side partial aggregation, so a task shuffles at most one
row per bucket, even on high-volume days. Duplicate rows are counted, and every measure ignores nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, try_sum, when

from tickweave.functions.clock import utc_date, utc_hour, utc_hour_of_day
from tickweave.functions.exact import exact_total, rounded_mean
from tickweave.functions.numbers import approximate_quantile
from tickweave.operators.columns import named

# Coin amounts have eight decimal places.
COIN_DIGITS = 8


def _activity_aggregates(sum_fn: Callable[[Column], Column] = F.sum) -> list[Column]:
    return named(
        {
            "tx_count": count("*"),
            "avg_tx_size": F.round(avg("size"), COIN_DIGITS),
            "max_tx_size": F.max("size"),
            "avg_fee": F.round(avg("fee"), COIN_DIGITS),
            "max_fee": F.max("fee"),
            "total_fee": sum_fn(col("fee")),
            "total_input_value": sum_fn(col("input_value")),
        }
    )


def summarise_by_folder_day(transactions: DataFrame, exact: bool = False) -> DataFrame:
    """Aggregate activity by ingestion partition (``s3_date``), which is returned as ``date``.

    ``exact`` sums with decimal arithmetic, for downstream features that round the totals to two decimal places.
    """
    return transactions.groupBy(col("s3_date").alias("date")).agg(
        *_activity_aggregates(exact_total if exact else F.sum)
    )


def summarise_by_date_hour(transactions: DataFrame) -> DataFrame:
    """Aggregate activity by the block timestamp's UTC date and hour of day."""
    group_cols = named(
        {
            "date": utc_date("block_timestamp"),
            "hour": utc_hour_of_day("block_timestamp"),
        }
    )
    return transactions.groupBy(*group_cols).agg(*_activity_aggregates())


def summarise_by_date(transactions: DataFrame, scale: int = 0) -> DataFrame:
    """Aggregate activity by transaction date across ingestion partitions, rounding means to ``scale`` decimals."""
    return transactions.groupBy("date").agg(
        count("*").alias("tx_count"),
        rounded_mean(col("fee"), scale).alias("avg_fee"),
        F.max("fee").alias("max_fee"),
        F.round(avg("size"), scale).alias("avg_tx_size"),
        F.max("size").alias("max_tx_size"),
        F.sum("input_value").alias("total_input_value"),
    )


def count_daily_transactions(transactions: DataFrame) -> DataFrame:
    """Count transactions per non-null date, reading only the date column."""
    return (
        transactions.filter(col("date").isNotNull())
        .groupBy("date")
        .agg(count("*").alias("tx_count"))
    )


def compute_daily_measures(transactions: DataFrame) -> DataFrame:
    """Compute the unrounded mean, maximum and sum of fee, size and input value per non-null date."""
    amounts = {
        "fee": col("fee"),
        "tx_size": col("size").cast("double"),
        "input_value": col("input_value"),
    }
    measures = {
        f"{prefix}_{name}": agg_fn(amount)
        for name, amount in amounts.items()
        for prefix, agg_fn in (("avg", avg), ("max", F.max), ("total", F.sum))
    }
    valid_df = transactions.filter(col("date").isNotNull())
    return valid_df.groupBy("date").agg(count("*").alias("tx_count"), *named(measures))


def summarise_by_hour(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ten count, size, fee and value measures for each UTC hour that has transactions."""

    def rounded_avg(column: str) -> Column:
        return F.round(avg(column), COIN_DIGITS)

    def rounded_sum(column: str) -> Column:
        return F.round(F.sum(column), COIN_DIGITS)

    measures = {
        "tx_count": count("*"),
        "avg_tx_size": rounded_avg("size"),
        "max_tx_size": F.max("size").cast("double"),
        "avg_fee": rounded_avg("fee"),
        "max_fee": F.max("fee"),
        "total_fee": rounded_sum("fee"),
        "avg_input_value": rounded_avg("input_value"),
        "total_input_value": rounded_sum("input_value"),
        "avg_output_value": rounded_avg("output_value"),
        "total_output_value": rounded_sum("output_value"),
    }
    return (
        with_hour_bucket(transactions)
        .groupBy(*keys, "hour_bucket")
        .agg(*named(measures))
    )


def hourly_traffic(
    transactions: DataFrame, keys: Sequence[str] = ("chain",)
) -> DataFrame:
    """Aggregate transaction count, fees and input value per hour, unrounded so partial aggregates can be merged."""
    measures = {
        "tx_count": count("*"),
        "total_fee": F.sum("fee"),
        "total_input_value": F.sum("input_value"),
    }
    return (
        with_hour_bucket(transactions)
        .groupBy(*keys, "hour_bucket")
        .agg(*named(measures))
    )


def add_up_traffic(partials: DataFrame, keys: Sequence[str] = ("chain",)) -> DataFrame:
    """Merge partial aggregates from ``hourly_traffic``."""
    totals = {
        name: F.sum(name) for name in ("tx_count", "total_fee", "total_input_value")
    }
    return partials.groupBy(*keys, "hour_bucket").agg(*named(totals))


def with_hour_bucket(transactions: DataFrame) -> DataFrame:
    """Add the block timestamp's UTC hour as ``hour_bucket``, dropping rows where the timestamp is null."""
    valid_df = transactions.filter(col("block_timestamp").isNotNull())
    return valid_df.withColumn("hour_bucket", utc_hour("block_timestamp"))


def folder_contributions(transactions: DataFrame) -> DataFrame:
    """Compute partial aggregates per transaction date and ingestion partition."""
    valid_df = transactions.filter(col("date").isNotNull())
    return valid_df.groupBy("date", "s3_date").agg(
        count("*").alias("tx_count"),
        count("fee").alias("fee_count"),
        F.max("fee").alias("max_fee"),
        F.sum("fee").alias("total_fee"),
        F.sum("input_value").alias("total_input_value"),
    )


def add_up_folders(contributions: DataFrame) -> DataFrame:
    """Merge ``folder_contributions`` into one row per date, including a count of late-arriving rows."""
    late_count = when(col("s3_date") > col("date"), col("tx_count")).otherwise(0)
    return contributions.groupBy("date").agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum(late_count).alias("late_rows"),
        F.max("s3_date").alias("last_folder"),
        try_divide(F.sum("total_fee"), F.sum("fee_count")).alias("avg_fee"),
        F.max("max_fee").alias("max_fee"),
        F.sum("total_fee").alias("total_fee"),
        F.sum("total_input_value").alias("total_input_value"),
    )


def compute_daily_fee_quantiles(
    transactions: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the approximate 50th, 75th and 99th fee percentiles per chain and date.

    Each result is an observed fee whose rank error is at most ``relative_error`` times the day's fee count.
    Tasks shuffle mergeable sketches of bounded size instead of the raw fees.
    """
    probabilities = {"fee_p50": 0.5, "fee_p75": 0.75, "fee_p99": 0.99}
    quantile_array = approximate_quantile(
        "fee", list(probabilities.values()), relative_error
    )
    quantiles = {
        name: quantile_array[index] for index, name in enumerate(probabilities)
    }
    valid_df = transactions.filter(col("date").isNotNull() & col("fee").isNotNull())
    return valid_df.groupBy("chain", "date").agg(
        count("*").alias("fee_count"), *named(quantiles), F.max("fee").alias("max_fee")
    )


def summarise_blocks_by_date(blocks: DataFrame) -> DataFrame:
    """Aggregate block count, transaction counts, mean block size and height range per day."""
    return blocks.groupBy("day").agg(
        count("*").alias("daily_block_count"),
        try_sum("n_tx").alias("daily_total_n_tx"),
        avg("n_tx").alias("daily_avg_n_tx"),
        F.max("n_tx").alias("daily_max_n_tx"),
        avg("size").alias("daily_avg_block_size"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
    )
