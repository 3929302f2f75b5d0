"""Correlations between daily on-chain features and each trading pair's returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, stddev_pop, try_divide, when

from tickweave.functions.numbers import is_finite


def correlate_features_with_returns(
    features: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute each feature's Pearson correlation with same-day and next-day returns, per symbol.

    Each correlation uses only the days where both values are finite, and is null if either is constant over them.
    """
    feature_cols = [
        col(name).cast("double").alias(name)
        for name in features.columns
        if name != "date"
    ]
    joined_df = returns.select(
        "symbol", "date", "daily_return", "next_daily_return"
    ).join(features, "date")
    unpivoted_df = joined_df.unpivot(
        ["symbol", "daily_return", "next_daily_return"],
        feature_cols,
        "feature",
        "value",
    )
    aggregates = (
        *_correlation("same_day", "daily_return"),
        *_correlation("next_day", "next_daily_return"),
    )
    return unpivoted_df.groupBy("symbol", "feature").agg(*aggregates)


def _correlation(prefix: str, return_col: str) -> tuple[Column, Column]:
    x, y = (
        when(is_finite("value") & is_finite(return_col), col(name))
        for name in ("value", return_col)
    )
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return count(x).alias(f"{prefix}_count"), when(has_variance, pearson).alias(
        f"{prefix}_corr"
    )
