"""Anomaly detection for hourly summaries, transactions and ticks using 24-row rolling z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    stddev_samp,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from tickweave.functions.clock import HOUR
from tickweave.functions.rolling import (
    SUM_RELATIVE_TOLERANCE,
    calendar_window,
    is_outlier,
    trailing_window,
    zscore,
)
from tickweave.operators.columns import with_pushdown_barrier, named
from tickweave.operators.series import Series, SplitSeries, apply_per_series
from tickweave.operators.ticks import filter_priced_ticks

WINDOW_ROWS = 24
TRAFFIC_MEASURES = ("tx_count", "total_fee", "total_input_value")


def score_hours(
    hourly_df: DataFrame,
    measures: Sequence[str] = TRAFFIC_MEASURES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's 24-row mean, standard deviation and z-score to an hourly summary, and flag outliers."""
    frame = trailing_window(calendar_window("hour_bucket", keys), WINDOW_ROWS)
    statistics, zscores, added_cols = {}, {}, []
    for measure in measures:
        mean_col, stddev_col, zscore_col = (
            f"{measure}_24h_{suffix}" for suffix in ("avg", "std", "zscore")
        )
        statistics |= {
            mean_col: avg(measure).over(frame),
            stddev_col: stddev_samp(measure).over(frame),
        }
        zscores[zscore_col] = zscore(
            col(measure), col(mean_col), col(stddev_col), SUM_RELATIVE_TOLERANCE
        )
        added_cols += [mean_col, stddev_col, zscore_col]
    scored_df = hourly_df.withColumns(statistics).withColumns(zscores)
    return scored_df.select(
        *hourly_df.columns, *added_cols, is_outlier(zscores).alias("is_anomaly")
    )


def fill_hour_gaps(
    hourly_df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill missing hours between each series' first and last hour, and flag them with ``is_gap``.

    Each existing row is exploded to cover the gap after it, which avoids a join with a calendar table.
    """
    start = unix_seconds("hour_bucket")
    gap_end = coalesce(
        lead(start).over(calendar_window("hour_bucket", keys)) - HOUR, start
    )
    exploded_df = hourly_df.withColumn("_end", gap_end).withColumn(
        "_hour", explode(sequence(start, "_end", lit(HOUR)))
    )
    is_gap = col("_hour") != start
    filled_cols = [
        coalesce(when(~is_gap, col(measure)), lit(0)).alias(measure)
        for measure in measures
    ]
    return exploded_df.select(
        *keys,
        timestamp_seconds("_hour").alias("hour_bucket"),
        *filled_cols,
        is_gap.alias("is_gap"),
    )


def with_rolling_stats(
    df: DataFrame,
    value_col: str,
    window: WindowSpec,
    window_size: int,
    mean: str,
    deviation: str,
) -> DataFrame:
    """Add the rolling mean and sample standard deviation of a column, which must not contain nulls.

    The frame covers the current row and up to ``window_size - 1`` preceding rows.

    Spark re-aggregates a sliding frame for every row. Fetching the preceding values as lags and combining
    them in generated code takes half the time, which matters on raw data. Centering them on the current
    value avoids catastrophic cancellation and gives constant values a standard deviation of exactly 0.
    """
    lags = {
        f"_lag_{offset}": expr(f"lag({value_col}, {offset}, {value_col})").over(window)
        for offset in range(1, window_size)
    }
    deltas = [f"({lag} - {value_col})" for lag in lags]
    sums = {
        "_sum": expr(" + ".join(deltas)),
        "_squares": expr(" + ".join(f"{term} * {term}" for term in deltas)),
    }
    count = least("_row", lit(window_size))
    delta_sum = col("_sum")
    variance = try_divide(col("_squares") - delta_sum * delta_sum / count, count - 1)
    lagged_df = df.withColumns(lags | {"_row": row_number().over(window)})
    sums_df = with_pushdown_barrier(lagged_df.select(*df.columns, "_row", *named(sums)))
    return sums_df.select(
        *df.columns,
        (col(value_col) + delta_sum / count).alias(mean),
        sqrt(variance).alias(deviation),
    )


def score_fees(transactions: DataFrame, copy_order: Sequence[str] = ()) -> DataFrame:
    """Compute each fee's 24-row rolling z-score, treating all transactions as a single series.

    ``copy_order`` lists tiebreaker columns for duplicate transactions. They do not change the result,
    but allow a heavily duplicated transaction to be distributed across tasks.
    """

    def with_fee_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_df = df.withColumn("fee_lag_1", F.lag("fee").over(window))
        return with_rolling_stats(
            lagged_df, "fee", window, WINDOW_ROWS, mean="fee_avg", deviation="fee_std"
        )

    series = SplitSeries()
    valid_df = transactions.filter(
        col("block_timestamp").isNotNull() & col("fee").isNotNull()
    )
    order_cols = ["block_timestamp", "tx_id", "fee", *copy_order]
    stats_df = series.slide_numbered(
        series.number(valid_df.select(*order_cols), order_cols),
        with_fee_stats,
        before=WINDOW_ROWS - 1,
    )
    return (
        stats_df.select(
            "row_num",
            "tx_id",
            "block_timestamp",
            "fee",
            "fee_lag_1",
            "fee_avg",
            "fee_std",
        )
        .withColumn("fee_zscore", zscore(col("fee"), col("fee_avg"), col("fee_std")))
        .withColumn("is_anomaly", is_outlier(["fee_zscore"]))
    )


def find_price_outliers(ticks: DataFrame) -> DataFrame:
    """Return ticks priced more than two standard deviations from the 24-row rolling mean of their symbol and type."""

    def with_price_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_rolling_stats(
            df,
            "avg_price",
            window,
            WINDOW_ROWS,
            mean="price_avg",
            deviation="price_std",
        )

    def apply_rolling_window(df: DataFrame, series: Series) -> DataFrame:
        return series.slide(
            df, ["window_start"], with_price_stats, before=WINDOW_ROWS - 1
        )

    prices = filter_priced_ticks(ticks).select(
        "symbol", "type", "window_start", "avg_price"
    )
    stats_df = apply_per_series(prices, ["symbol", "type"], apply_rolling_window)
    scored_df = stats_df.withColumn(
        "zscore", zscore(col("avg_price"), col("price_avg"), col("price_std"))
    )
    return scored_df.filter(is_outlier(["zscore"]))
