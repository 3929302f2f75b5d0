"""Build labeled examples from bars, each with eleven finite market features and a known ``label``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickweave.functions.numbers import is_finite
from tickweave.models.fitting import filter_complete_rows, with_feature_vector
from tickweave.operators.market_features import (
    DIRECTION_LABEL,
    MARKET_FEATURES,
    ABS_RETURN_LABEL,
    SPIKE_LABEL,
    VOLATILITY_LABEL,
    with_features_and_forward_returns,
    with_features_and_volatility,
    with_spike_labels,
)
from tickweave.operators.series import Series
from tickweave.operators.splits import split_by_time

TIME_ORDER = ("hour_bucket", "symbol")


def spike_examples(bars: DataFrame, series: Series) -> DataFrame:
    """Return bars with a known next-day absolute return, labeled 1 if it is in the pair's top quartile."""
    labeled_df = with_spike_labels(
        with_features_and_forward_returns(bars, series), series
    )
    return _build_examples(
        labeled_df, SPIKE_LABEL, known=col(ABS_RETURN_LABEL).isNotNull()
    )


def direction_examples(bars: DataFrame, series: Series) -> DataFrame:
    """Return bars with a known close one day ahead, labeled 1 if it is above the current close."""
    return _build_examples(
        with_features_and_forward_returns(bars, series),
        DIRECTION_LABEL,
        known=col("next_24h_close").isNotNull(),
    )


def volatility_examples(bars: DataFrame, series: Series) -> DataFrame:
    """Return bars labeled with next-day realized volatility."""
    return _build_examples(
        with_features_and_volatility(bars, series),
        VOLATILITY_LABEL,
        known=is_finite(VOLATILITY_LABEL),
    )


def split_pooled_examples(examples: DataFrame) -> DataFrame:
    """Apply a single chronological train/test split across all pairs and add feature vectors."""
    return with_feature_vector(split_by_time(examples, TIME_ORDER), MARKET_FEATURES)


def _build_examples(bars: DataFrame, label: str, known: Column) -> DataFrame:
    labeled_df = bars.filter(known).select(
        "symbol", "hour_bucket", *MARKET_FEATURES, col(label).alias("label")
    )
    return filter_complete_rows(labeled_df, MARKET_FEATURES)
