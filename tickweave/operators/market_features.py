"""Historical features and forward-looking labels for hourly bars.

Each symbol is a separate time series. Offsets are row-based, and missing hours are not filled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lead

from tickweave.functions.numbers import indicator, log_return
from tickweave.functions.rolling import forward_realized_volatility, trailing_window
from tickweave.operators.columns import get_existing_columns
from tickweave.operators.series import Series, apply_per_series

HORIZON = 24
RETURN_LAGS = (1, 6, 24)
SPIKE_QUANTILE = 0.75
# Absolute returns within floating-point error of the threshold count as reaching it.
TIE_TOLERANCE = 1e-12

ABS_RETURN_LABEL = "next_24h_abs_return"
DIRECTION_LABEL = "next_24h_direction"
SPIKE_LABEL = "next_24h_volatility_spike"
VOLATILITY_LABEL = "next_24h_realized_volatility"

BAR_ACTIVITY_FEATURES = ("market_volume", "market_quote_volume", "market_trade_count")
BAR_HISTORY_FEATURES = (
    *(f"market_return_{lag}h" for lag in RETURN_LAGS),
    *(f"market_abs_return_{lag}h" for lag in RETURN_LAGS),
    "market_volume_24h_avg",
    "market_trade_count_24h_avg",
)
MARKET_FEATURES = BAR_ACTIVITY_FEATURES + BAR_HISTORY_FEATURES

_BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "trade_count",
)


def select_market_columns(bars: DataFrame) -> DataFrame:
    """Select bars with a non-null ``hour_bucket`` and prefix their value columns with ``market_``."""
    value_cols = [
        col(name).alias(f"market_{name}")
        for name in get_existing_columns(bars, _BAR_VALUE_COLUMNS)
    ]
    return bars.filter(col("hour_bucket").isNotNull()).select(
        "symbol", "hour_bucket", *value_cols
    )


def apply_per_pair(
    bars: DataFrame, transform: Callable[[DataFrame, Series], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the output of ``select_market_columns`` for each trading pair."""
    return apply_per_series(select_market_columns(bars), ["symbol"], transform)


def look_back(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add lagged closes and ``BAR_HISTORY_FEATURES``, which require the ``HORIZON`` rows preceding each bar."""
    rolling_window = trailing_window(window, HORIZON)
    close = col("market_close")
    window_cols = {
        f"close_lag_{lag}h": F.lag(close, lag).over(window) for lag in RETURN_LAGS
    }
    lag_names = list(window_cols)
    window_cols |= {
        f"{name}_24h_avg": avg(name).over(rolling_window)
        for name in ("market_volume", "market_trade_count")
    }
    returns = {}
    for lag in RETURN_LAGS:
        trailing_return = log_return(close, col(f"close_lag_{lag}h"))
        returns |= {
            f"market_return_{lag}h": trailing_return,
            f"market_abs_return_{lag}h": F.abs(trailing_return),
        }
    return (
        rows.withColumns(window_cols)
        .withColumns(returns)
        .select(*rows.columns, *lag_names, *BAR_HISTORY_FEATURES)
    )


def look_ahead(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the close ``HORIZON`` rows ahead, the forward log return, its direction (0 if unknown) and its magnitude."""
    close = col("market_close")
    fwd_close = col("next_24h_close")
    fwd_return = log_return(fwd_close, close)
    labels = {
        "next_24h_log_return": fwd_return,
        DIRECTION_LABEL: indicator(fwd_close > close),
        ABS_RETURN_LABEL: F.abs(fwd_return),
    }
    return rows.withColumn(
        "next_24h_close", lead(close, HORIZON).over(window)
    ).withColumns(labels)


def volatility_ahead(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the realized volatility of hourly returns over the next ``HORIZON`` rows."""
    return rows.withColumn(
        VOLATILITY_LABEL,
        forward_realized_volatility(col("market_return_1h"), window, HORIZON),
    )


def with_features(rows: DataFrame, series: Series) -> DataFrame:
    """Add the features that are known when a bar closes."""
    return series.slide(rows, ["hour_bucket"], look_back, before=HORIZON)


def with_forward_returns(rows: DataFrame, series: Series) -> DataFrame:
    """Add the next-day close, log return, direction and absolute return."""
    return series.slide(rows, ["hour_bucket"], look_ahead, before=0, after=HORIZON)


def with_features_and_forward_returns(rows: DataFrame, series: Series) -> DataFrame:
    """Add the columns of ``with_features`` and ``with_forward_returns`` in one pass."""

    def add_features_and_returns(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return look_ahead(look_back(bars, window), window)

    return series.slide(
        rows, ["hour_bucket"], add_features_and_returns, before=HORIZON, after=HORIZON
    )


def with_features_and_volatility(rows: DataFrame, series: Series) -> DataFrame:
    """Add the columns of ``with_features`` and next-day realized volatility in one pass."""

    def add_features_and_volatility(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return volatility_ahead(look_back(bars, window), window)

    return series.slide(
        rows,
        ["hour_bucket"],
        add_features_and_volatility,
        before=HORIZON,
        after=HORIZON,
    )


def with_spike_labels(
    returns: DataFrame,
    series: Series,
    quantile: float = SPIKE_QUANTILE,
    tolerance: float = TIE_TOLERANCE,
) -> DataFrame:
    """Add each pair's exact ``quantile`` of absolute returns, and label rows that reach it within ``tolerance``."""
    rows = series.attach_quantile(
        returns,
        ABS_RETURN_LABEL,
        quantile,
        "volatility_threshold",
        row_key=["hour_bucket"],
    )
    return rows.withColumn(SPIKE_LABEL, is_spike(tolerance))


def is_spike(tolerance: float = TIE_TOLERANCE) -> Column:
    """Return 1 where the next-day absolute return is at least ``volatility_threshold - tolerance``, else 0."""
    return indicator(col(ABS_RETURN_LABEL) >= col("volatility_threshold") - tolerance)
