"""Publishing, dashboard and evaluation queries over the stored scores of past model runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators import evaluation, predictions
from tickweave.operators.market_features import SPIKE_LABEL, VOLATILITY_LABEL
from tickweave.operators.predictions import BOOSTED_TREES, Panel
from tickweave.plans import publishing
from tickweave.queries.inputs import create_scratch_store
from tickweave.sources.files import read_table

_RANKING_KEYS = ("run_id", "label_name")


def spike_predictions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the boosted-tree classifier's scores and return the spike prediction table."""
    scores = _read_spike_scores(spark, data_dir)
    return publishing.publish_spike_predictions(
        scores, create_scratch_store(spark)
    ).drop("created_at")


def volatility_predictions_publish(
    spark: SparkSession, data_dir: str, model_name: str = BOOSTED_TREES
) -> DataFrame:
    """Publish one regressor's scores and return the volatility prediction table."""
    predictions_df = _build_volatility_predictions(spark, data_dir, model_name)
    return publishing.publish_volatility_predictions(
        predictions_df, create_scratch_store(spark), model_name
    ).drop("created_at")


def price_prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price predictions as one series per model, with absolute error and accuracy."""
    return predictions.select_price_series(
        predictions.format_price_predictions(
            read_table(spark, data_dir, "regressor_scores")
        )
    )


def spike_dashboard_panels(
    spark: SparkSession, data_dir: str, series: str | None = None
) -> DataFrame:
    """Return the spike dashboard's data points, or only those of ``series`` ordered by time."""
    return _build_panel_points(
        predictions.format_spike_predictions(_read_spike_scores(spark, data_dir)),
        predictions.SPIKE_PANELS,
        series,
    )


def volatility_dashboard_panels(
    spark: SparkSession, data_dir: str, series: str | None = None
) -> DataFrame:
    """Return the volatility dashboard's data points, or only those of ``series`` ordered by time."""
    return _build_panel_points(
        _build_volatility_predictions(spark, data_dir, BOOSTED_TREES),
        predictions.VOLATILITY_PANELS,
        series,
    )


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored classifier's confusion matrix, with precision, recall and F1 for the positive class."""
    return evaluation.compute_confusion_metrics(
        read_table(spark, data_dir, "classifier_scores"), [*_RANKING_KEYS, "model_name"]
    )


def classifier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classifiers by area under the ROC curve within each run and label."""
    return evaluation.rank_classifiers(
        read_table(spark, data_dir, "classifier_scores"), _RANKING_KEYS
    )


def regressor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regressors by RMSE within each run and label."""
    return evaluation.rank_regressors(
        read_table(spark, data_dir, "regressor_scores"), _RANKING_KEYS
    )


def _read_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.filter_model_scores(
        read_table(spark, data_dir, "classifier_scores"), SPIKE_LABEL, BOOSTED_TREES
    )


def _build_volatility_predictions(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    scores = predictions.filter_model_scores(
        read_table(spark, data_dir, "regressor_scores"), VOLATILITY_LABEL, model_name
    )
    return predictions.format_volatility_predictions(scores)


def _build_panel_points(
    table: DataFrame, panels: Sequence[Panel], series: str | None
) -> DataFrame:
    return (
        predictions.select_panel_series(table, panels, series)
        if series
        else predictions.build_panel_points(table, panels)
    )
