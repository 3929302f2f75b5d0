"""One row of statistics per trading pair: thresholds, class balance and the effect of on-chain anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tickweave.functions.numbers import approximate_quantile, holds, indicator
from tickweave.operators.evaluation import compute_class_balance
from tickweave.operators.market_features import (
    DIRECTION_LABEL,
    ABS_RETURN_LABEL,
    SPIKE_QUANTILE,
    VOLATILITY_LABEL,
    apply_per_pair,
    with_features_and_volatility,
    with_forward_returns,
)
from tickweave.operators.series import Series
from tickweave.operators.splits import split_by_time

RANK_ERROR = 0.001
RISK_QUANTILE = 0.75


def estimate_spike_thresholds(
    bars: DataFrame, quantile: float = SPIKE_QUANTILE, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate each pair's ``quantile`` of next-day absolute returns and count the rows at or above it."""

    def estimate(rows: DataFrame, series: Series) -> DataFrame:
        returns = (
            with_forward_returns(rows, series)
            .select("symbol", ABS_RETURN_LABEL)
            .filter(col(ABS_RETURN_LABEL).isNotNull())
        )
        with_threshold = series.attach(
            returns,
            {"threshold": approximate_quantile(ABS_RETURN_LABEL, quantile, rank_error)},
        )
        return with_threshold.groupBy("symbol").agg(
            count("*").alias("move_count"),
            F.max("threshold").alias("volatility_threshold"),
            count_if(col(ABS_RETURN_LABEL) >= col("threshold")).alias("spike_count"),
        )

    return apply_per_pair(bars.select("symbol", "hour_bucket", "close"), estimate)


def estimate_risk_thresholds(
    bars: DataFrame, quantile: float = RISK_QUANTILE, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate each pair's volatility ``quantile`` on the training set and the fraction of test rows at or above it."""
    is_test = col("is_test")
    target = col(VOLATILITY_LABEL)

    def estimate(rows: DataFrame, series: Series) -> DataFrame:
        split = split_by_time(
            _get_volatility_targets(rows, series), ["hour_bucket"], series
        )
        threshold = approximate_quantile(when(~is_test, target), quantile, rank_error)
        with_threshold = series.attach(split, {"threshold": threshold})
        return with_threshold.groupBy("symbol").agg(
            count_if(~is_test).alias("train_rows"),
            count_if(is_test).alias("test_rows"),
            F.max("threshold").alias("risk_threshold"),
            avg(when(is_test, indicator(target >= col("threshold")))).alias(
                "high_rate_test"
            ),
        )

    return apply_per_pair(bars, estimate).filter(col("train_rows") > 0)


def compute_direction_balance(bars: DataFrame) -> DataFrame:
    """Compute each pair's direction class balance and majority-class baseline accuracy on a time-based split."""

    def compute_balance(rows: DataFrame, series: Series) -> DataFrame:
        labeled = with_forward_returns(rows, series).filter(
            col("market_close").isNotNull() & col("next_24h_close").isNotNull()
        )
        split = split_by_time(
            labeled.select("symbol", "hour_bucket", DIRECTION_LABEL),
            ["hour_bucket"],
            series,
        )
        return compute_class_balance(split, DIRECTION_LABEL, ["symbol"])

    return apply_per_pair(
        bars.select("symbol", "hour_bucket", "close"), compute_balance
    ).filter(col("train_rows") > 0)


def compare_volatility_after_anomalies(
    bars: DataFrame, chain_hours: DataFrame
) -> DataFrame:
    """Compute each pair's mean next-day volatility after hours with and without on-chain anomalies, and the ratio."""
    anomaly_flags = chain_hours.select(
        "hour_bucket", holds(col("is_anomaly")).alias("anomalous")
    )
    is_anomaly = col("anomalous")
    volatility = col(VOLATILITY_LABEL)
    anomaly_mean = avg(when(is_anomaly, volatility))
    normal_mean = avg(when(~is_anomaly, volatility))
    joined = apply_per_pair(bars, _get_volatility_targets).join(
        anomaly_flags, "hour_bucket"
    )
    return joined.groupBy("symbol").agg(
        count_if(is_anomaly).alias("anomaly_hours"),
        count_if(~is_anomaly).alias("normal_hours"),
        anomaly_mean.alias("anomaly_volatility"),
        normal_mean.alias("normal_volatility"),
        try_divide(anomaly_mean, normal_mean).alias("lift"),
    )


def _get_volatility_targets(rows: DataFrame, series: Series) -> DataFrame:
    targets = with_features_and_volatility(rows, series).select(
        "symbol", "hour_bucket", VOLATILITY_LABEL
    )
    return targets.filter(col(VOLATILITY_LABEL).isNotNull())
