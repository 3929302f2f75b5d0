"""Idempotent jobs that overwrite serving tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, sqrt

from tickweave.models.price import DailyPriceDataset, predict_prices, tune_price_models
from tickweave.operators.chain_summaries import compute_daily_measures
from tickweave.operators.daily_features import with_wide_features
from tickweave.operators.datasets import (
    DEFAULT_SYMBOL,
    chain_metrics,
    join_features_with_prices,
    join_metrics_with_prices,
)
from tickweave.operators.predictions import (
    BOOSTED_TREES,
    format_price_predictions,
    format_spike_predictions,
    with_audit_columns,
)
from tickweave.sources import serving
from tickweave.sources.serving import ServingStore, SnapshotTable

log = logging.getLogger(__name__)


def publish_chain_metrics(features: DataFrame, store: ServingStore) -> DataFrame:
    """Publish the daily transaction count with its weekly mean, change and anomaly flag."""
    return store.replace(serving.CHAIN_METRICS, chain_metrics(features))


def publish_fusion(
    ticks: DataFrame, store: ServingStore, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Join the published chain metrics with the symbol's daily prices and publish the result."""
    joined = join_metrics_with_prices(store.read(serving.CHAIN_METRICS), ticks, symbol)
    return store.replace(serving.CHAIN_PRICE_FUSION, joined)


def publish_wide_fusion(
    transactions: DataFrame,
    ticks: DataFrame,
    store: ServingStore,
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Publish daily fee, size and value measures and their trends, joined with the symbol's mean price."""
    joined = join_features_with_prices(
        with_wide_features(compute_daily_measures(transactions)), ticks, symbol
    )
    return store.replace(
        SnapshotTable("wide_chain_price_fusion", joined.schema.toDDL()), joined
    )


def publish_price_predictions(store: ServingStore) -> DataFrame:
    """Train the price model on the fusion table, publish the test-set predictions and return the rows for all days.

    Raises ``InsufficientDataError`` before writing anything if the fusion table has too little data.
    """
    predictions = predict_prices(
        DailyPriceDataset.split(store.read(serving.CHAIN_PRICE_FUSION))
    )
    published = store.replace(
        serving.PRICE_PREDICTIONS, predictions.filter("is_test").drop("is_test")
    )
    log.info(
        "price model: test RMSE %.2f",
        published.agg(sqrt(avg(col("error_usd") ** 2))).first()[0],
    )
    return predictions


def publish_price_scores(scores: DataFrame, store: ServingStore) -> DataFrame:
    """Publish daily price predictions from the stored scores of previous runs."""
    return store.replace(serving.PRICE_PREDICTIONS, format_price_predictions(scores))


def publish_price_tuning(store: ServingStore, num_folds: int = 3) -> DataFrame:
    """Tune the price regressors on the fusion table and publish their error metrics and best hyperparameters."""
    dataset = DailyPriceDataset.split(store.read(serving.CHAIN_PRICE_FUSION))
    return store.replace(
        serving.PRICE_MODEL_METRICS, tune_price_models(dataset, num_folds)
    )


def publish_spike_predictions(
    scores: DataFrame, store: ServingStore, model_name: str = BOOSTED_TREES
) -> DataFrame:
    """Publish one classifier's spike scores with audit columns for the model name and load time."""
    return store.replace(
        serving.SPIKE_PREDICTIONS,
        with_audit_columns(format_spike_predictions(scores), model_name),
    )


def publish_volatility_predictions(
    predictions: DataFrame,
    store: ServingStore,
    model_name: str = BOOSTED_TREES,
    table: SnapshotTable = serving.VOLATILITY_PREDICTIONS,
) -> DataFrame:
    """Publish one regressor's ``format_volatility_predictions`` output with model name and load time audit columns."""
    return store.replace(table, with_audit_columns(predictions, model_name))
