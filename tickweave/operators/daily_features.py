"""Lag, rolling and anomaly features over a daily summary.

Offsets count rows in date order; missing days are not filled. Published values are rounded, and scores and
flags are derived from the rounded values so that they can be verified by hand. When ``keys`` are given, such
as the chain, windows are partitioned by them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, stddev_samp, try_divide

from tickweave.functions.clock import calendar_columns
from tickweave.functions.exact import as_decimal, rounded_quotient
from tickweave.functions.numbers import holds, percent_change
from tickweave.functions.rolling import (
    ZSCORE_THRESHOLD,
    calendar_window,
    rounded_rolling_mean,
    trailing_window,
)
from tickweave.operators.columns import require_columns

WEEK_DAYS = 7
ROLLING_MEAN_WINDOWS = (3, 7, 14, 30)
# Upper and lower thresholds for flagging a surge or a slump, as multiples of the 7-day mean.
SURGE_FACTOR = 1.3
SLUMP_FACTOR = 0.7


def with_basic_count_features(
    summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the 7-day mean, day-over-day change and a surge flag to a summary, dropping rows with null dates."""
    daily_df = _drop_null_dates(summary, ["tx_count"])
    window = calendar_window("date", keys)
    count = col("tx_count")
    weekly_mean = F.round(avg(count).over(trailing_window(window, WEEK_DAYS)))
    count_lag_1 = lag(count).over(window)
    return daily_df.withColumns(
        {
            "tx_count_7d_avg": weekly_mean,
            "tx_count_lag_1": count_lag_1,
            "tx_count_daily_change_pct": F.round(percent_change(count, count_lag_1), 2),
            "is_anomaly": holds(count > weekly_mean * SURGE_FACTOR),
        }
    )


def with_extended_count_features(
    summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add lags, rolling statistics, changes, calendar columns and three flags, dropping rows with null dates."""
    daily_df = _drop_null_dates(summary, ["tx_count"])
    window = calendar_window("date", keys)
    count = col("tx_count")
    count_lag_1 = col("tx_count_lag_1")
    count_lag_7 = col("tx_count_lag_7")
    window_features = {
        "tx_count_lag_1": lag(count).over(window),
        "tx_count_lag_7": lag(count, WEEK_DAYS).over(window),
        **_rolling_statistics("tx_count", window),
    }
    derived_features = {
        "tx_count_change_1d": count - count_lag_1,
        "tx_count_change_7d": count - count_lag_7,
        "tx_count_daily_change_pct": F.round(percent_change(count, count_lag_1), 2),
        "tx_count_7d_change_pct": F.round(percent_change(count, count_lag_7), 2),
        "tx_count_vs_7d_avg_ratio": rounded_quotient(count, col("tx_count_7d_avg"), 4),
        "tx_count_7d_zscore": _weekly_zscore("tx_count"),
        **calendar_columns("date"),
    }
    ratio = col("tx_count_vs_7d_avg_ratio")
    flags = {
        "is_high_spike": holds(ratio > SURGE_FACTOR),
        "is_low_drop": holds(ratio < SLUMP_FACTOR),
        "is_anomaly": holds(F.abs("tx_count_7d_zscore") > ZSCORE_THRESHOLD),
    }
    return (
        daily_df.withColumns(window_features)
        .withColumns(derived_features)
        .withColumns(flags)
    )


def with_amount_features(
    summary: DataFrame,
    amount_cols: Sequence[str] = ("total_fee", "total_input_value"),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add rolling means and the 7-day standard deviation and z-score for each amount column."""
    daily_df = _drop_null_dates(summary, amount_cols)
    window = calendar_window("date", keys)
    statistics = {
        name: column
        for amount in amount_cols
        for name, column in _rolling_statistics(amount, window).items()
    }
    zscores = {f"{amount}_7d_zscore": _weekly_zscore(amount) for amount in amount_cols}
    added_cols = [
        name
        for amount in amount_cols
        for name in (*statistics, *zscores)
        if name.startswith(f"{amount}_")
    ]
    return (
        daily_df.withColumns(statistics)
        .withColumns(zscores)
        .select(*daily_df.columns, *added_cols)
    )


def select_fee_value_columns(features: DataFrame) -> DataFrame:
    """Select the date, transaction count, and totals with their rolling statistics from the analyst feature table."""
    return features.select(
        "date",
        "tx_count",
        *(name for name in features.columns if name.startswith("total_")),
    )


def with_wide_features(measures: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add unrounded lags, 7-day means, changes, per-transaction ratios and surge flags.

    ``measures`` is the output of ``compute_daily_measures``.
    """
    window = calendar_window("date", keys)
    weekly_window = trailing_window(window, WEEK_DAYS)
    flag_to_measure = {
        "is_high_tx_count": "tx_count",
        "is_high_fee": "avg_fee",
        "is_high_input_value": "total_input_value",
    }
    window_features = {
        f"{name}_lag_1": lag(name).over(window).cast("double")
        for name in flag_to_measure.values()
    }
    window_features |= {
        f"{name}_7d_avg": avg(name).over(weekly_window)
        for name in flag_to_measure.values()
    }
    derived_features = {
        "avg_fee_change_pct": percent_change(col("avg_fee"), col("avg_fee_lag_1")),
        "input_value_change_pct": percent_change(
            col("total_input_value"), col("total_input_value_lag_1")
        ),
        "fee_per_tx": try_divide("total_fee", "tx_count"),
        "input_value_per_tx": try_divide("total_input_value", "tx_count"),
        "size_per_tx": try_divide("total_tx_size", "tx_count"),
    }
    surge_flags = {
        flag: holds(col(name) > col(f"{name}_7d_avg") * SURGE_FACTOR).cast("int")
        for flag, name in flag_to_measure.items()
    }
    return measures.withColumns(window_features).withColumns(
        derived_features | surge_flags
    )


def _drop_null_dates(summary: DataFrame, measures: Sequence[str]) -> DataFrame:
    require_columns(summary, ["date", *measures], "daily summary")
    return summary.filter(col("date").isNotNull())


def _rolling_statistics(measure: str, window: WindowSpec) -> dict[str, Column]:
    value = col(measure)
    means = {
        f"{measure}_{days}d_avg": rounded_rolling_mean(
            value, trailing_window(window, days), 2
        )
        for days in ROLLING_MEAN_WINDOWS
    }
    return means | {
        f"{measure}_7d_std": F.round(
            stddev_samp(value).over(trailing_window(window, WEEK_DAYS)), 2
        )
    }


def _weekly_zscore(measure: str) -> Column:
    value, mean, stddev = (
        col(f"{measure}{suffix}") for suffix in ("", "_7d_avg", "_7d_std")
    )
    decimal_zscore = rounded_quotient(as_decimal(value) - as_decimal(mean), stddev, 2)
    return coalesce(decimal_zscore, F.round(try_divide(value - mean, stddev), 2))
