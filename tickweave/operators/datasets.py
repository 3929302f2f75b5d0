"""On-chain activity joined with prices: hourly for the risk models, daily for the price model and dashboards.

One side of each join has one row per hour or day, and Spark broadcasts it based on its measured size. The
other side cannot be skewed on the join key, since each symbol has one bar per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when

from tickweave.functions.clock import utc_date, utc_midnight
from tickweave.operators.anomalies import TRAFFIC_MEASURES
from tickweave.operators.columns import named, profile_aggregates, require_columns
from tickweave.operators.daily_features import with_basic_count_features
from tickweave.operators.market_features import (
    BAR_HISTORY_FEATURES,
    DIRECTION_LABEL,
    ABS_RETURN_LABEL,
    SPIKE_LABEL,
    SPIKE_QUANTILE,
    TIE_TOLERANCE,
    is_spike,
    apply_per_pair,
    with_features_and_forward_returns,
    with_spike_labels,
)
from tickweave.operators.series import Series, apply_per_series
from tickweave.operators.splits import split_by_time
from tickweave.operators.tick_summaries import pivot_daily_maxima, compute_daily_prices
from tickweave.operators.ticks import CRYPTO

# The default chain for jobs, and the trading pair used to price its coin.
DEFAULT_CHAIN = "btc"
DEFAULT_SYMBOL = "BTCUSDT"

# Daily features published for dashboards.
DAILY_METRICS = (
    "tx_count",
    "tx_count_7d_avg",
    "tx_count_daily_change_pct",
    "is_anomaly",
)

# On-chain input features for the hourly models.
CHAIN_FEATURES = (
    "tx_count",
    "avg_tx_size",
    "max_tx_size",
    "avg_fee",
    "max_fee",
    "total_fee",
    "avg_input_value",
    "total_input_value",
    "avg_output_value",
    "total_output_value",
    *(
        f"{measure}_24h_{statistic}"
        for measure in TRAFFIC_MEASURES
        for statistic in ("avg", "zscore")
    ),
    "is_anomaly",
)


def build_labelled_hours(
    chain_features: DataFrame,
    bars: DataFrame,
    quantile: float = SPIKE_QUANTILE,
    slack: float = TIE_TOLERANCE,
) -> DataFrame:
    """Inner join hourly on-chain features with each pair's bars, adding market features and next-day labels.

    Window offsets count the joined rows. Hours with incomplete market history are dropped last, so their
    returns still count towards the spike threshold. The wide set of chain columns is joined after the
    window functions to keep it out of their shuffle.
    """
    require_columns(
        chain_features, ["hour_bucket", *CHAIN_FEATURES], "hourly chain features"
    )
    require_columns(
        bars,
        ["symbol", "hour_bucket", "close", "volume", "quote_volume", "trade_count"],
        "hourly bars",
    )

    def label_bars(df: DataFrame, series: Series) -> DataFrame:
        matched_df = df.join(
            chain_features.select("hour_bucket"), "hour_bucket", "left_semi"
        )
        return with_spike_labels(
            with_features_and_forward_returns(matched_df, series),
            series,
            quantile,
            slack,
        )

    return chain_features.join(
        apply_per_pair(bars, label_bars).dropna(subset=list(BAR_HISTORY_FEATURES)),
        "hour_bucket",
    )


def split_labelled_hours(
    dataset: DataFrame, quantile: float = SPIKE_QUANTILE
) -> DataFrame:
    """Split the output of ``build_labelled_hours`` chronologically (``is_test``) and recompute its spike labels.

    The input computes its threshold over all hours and labels unknown forward returns 0, both of which bias
    evaluation. Here, rows without a forward return are dropped, and each pair's threshold is computed from
    its training rows only, to avoid data leakage.
    """

    def split_and_relabel(df: DataFrame, series: Series) -> DataFrame:
        split_df = split_by_time(df, ["hour_bucket"], series).select(
            *df.columns, "is_test"
        )
        masked_df = split_df.withColumn(
            "_seen", when(~col("is_test"), col(ABS_RETURN_LABEL))
        )
        threshold_df = series.attach_quantile(
            masked_df,
            "_seen",
            quantile,
            "volatility_threshold",
            row_key=["hour_bucket"],
        )
        return threshold_df.drop("_seen").withColumn(SPIKE_LABEL, is_spike())

    valid_df = dataset.filter(col(ABS_RETURN_LABEL).isNotNull()).drop(
        "volatility_threshold", SPIKE_LABEL
    )
    return apply_per_series(valid_df, ["symbol"], split_and_relabel)


def profile_dataset(dataset: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Profile ``build_labelled_hours`` output: row count, time range, anomaly count, label rates and spike threshold."""
    rates = {
        "direction_positive_rate": avg(DIRECTION_LABEL),
        "volatility_spike_rate": avg(SPIKE_LABEL),
    }
    return dataset.groupBy(*keys).agg(
        *profile_aggregates("hour_bucket"),
        count_if("is_anomaly").alias("anomaly_hours"),
        *named(rates),
        F.max("volatility_threshold").alias("volatility_threshold"),
    )


def chain_metrics(features: DataFrame) -> DataFrame:
    """Select the published daily metrics, converting each date to a UTC midnight timestamp."""
    require_columns(features, ["date", *DAILY_METRICS], "daily features")
    return features.select(utc_midnight("date").alias("time_bucket"), *DAILY_METRICS)


def compute_daily_coin_prices(ticks: DataFrame, symbol: str) -> DataFrame:
    """Compute one crypto pair's daily mean, low and high prices, with the date string as the join key."""
    daily_df = compute_daily_prices(ticks.filter(col("symbol") == symbol), CRYPTO)
    price_cols = {
        f"btc_{statistic}_price": col(f"daily_{statistic}_price")
        for statistic in ("avg", "min", "max")
    }
    return daily_df.select(_join_date(col("price_date")), "symbol", *named(price_cols))


def join_metrics_with_prices(
    metrics: DataFrame, ticks: DataFrame, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Inner join the published chain metrics with the coin's daily prices."""
    require_columns(metrics, ["time_bucket", *DAILY_METRICS], "chain metrics")
    daily_df = metrics.select(
        _join_date(utc_date("time_bucket")), "time_bucket", *DAILY_METRICS
    )
    return daily_df.join(compute_daily_coin_prices(ticks, symbol), "join_date")


def join_features_with_prices(
    features: DataFrame, ticks: DataFrame, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Join all daily features with the coin's mean price, dropping days without a price."""
    other_cols = [name for name in features.columns if name not in ("date", "tx_count")]
    prices = compute_daily_coin_prices(ticks, symbol).filter(
        col("btc_avg_price").isNotNull()
    )
    daily_df = features.select(_join_date(col("date")), "*")
    return daily_df.join(prices, "join_date").select(
        "join_date", "tx_count", "btc_avg_price", *other_cols
    )


def join_activity_with_prices(
    daily_counts: DataFrame, price_history: DataFrame, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Left join daily transaction counts and trend features with each day's maximum hourly mean price."""
    prices = pivot_daily_maxima(
        price_history.filter(col("symbol") == symbol), ["avg_price"]
    )
    joined_df = with_basic_count_features(daily_counts).join(
        prices, col("date") == col("market_date"), "left"
    )
    return joined_df.select(
        utc_midnight("date").alias("time"),
        "tx_count",
        "tx_count_7d_avg",
        "tx_count_lag_1",
        col("tx_count_daily_change_pct").alias("daily_change_pct"),
        col("avg_price").alias("btc_avg_price"),
    )


def _join_date(date_col: Column) -> Column:
    return date_col.cast("string").alias("join_date")
