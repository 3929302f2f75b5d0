"""Price, direction, spike and volatility model queries. Results are empty when training data is insufficient."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickweave.models import comparison, examples, pooled
from tickweave.models.fitting import InsufficientDataError
from tickweave.models.per_pair import fit_pair_models
from tickweave.models.risk import RiskModel
from tickweave.operators.market_features import apply_per_pair
from tickweave.operators.predictions import BOOSTED_TREES, RANDOM_FOREST
from tickweave.plans import publishing
from tickweave.queries.bars import hourly_ml_dataset
from tickweave.queries.chain import daily_chain_price_fusion
from tickweave.queries.inputs import create_scratch_store, build_replay_source
from tickweave.sources.files import create_local_dataframe, read_table
from tickweave.sources.serving import PRICE_MODEL_METRICS
from tickweave.streaming.jobs import drain_streams
from tickweave.streaming.replay import replay
from tickweave.streaming.scoring import BAR_COLUMNS, RISK_SCORES_SCHEMA, RiskScorer
from tickweave.workspace import materialize, create_scratch_dir

log = logging.getLogger(__name__)

# Cutoff for the streaming risk model: earlier bars are used for training and the rest are scored.
SCORING_START = datetime(2026, 1, 12, tzinfo=UTC)

_BAR_SCHEMA = "symbol string, hour_bucket timestamp, is_test boolean"
_DAILY_PRICE_SCHEMA = (
    "event_time timestamp, is_test boolean, actual_price double, predicted_price double, model_name string, "
    "error_usd double, accuracy_pct double"
)
_FORECAST_SCHEMA = f"{_BAR_SCHEMA}, actual_volatility double, predicted_volatility double, risk_threshold double, predicted_high_risk double"
_FOLD_SCHEMA = (
    "fold int, train_rows bigint, test_rows bigint, first_test_hour timestamp, last_test_hour timestamp, "
    "baseline_rmse double, rmse double, mae double"
)


def daily_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on chain activity and return the daily prices, with predictions for the test days."""
    store = create_scratch_store(spark)
    daily_chain_price_fusion(spark, data_dir, store)
    return _run_if_trainable(
        spark, _DAILY_PRICE_SCHEMA, lambda: publishing.publish_price_predictions(store)
    )


def price_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics table with each price regressor's cross-validated hyperparameters and test errors."""
    store = create_scratch_store(spark)
    daily_chain_price_fusion(spark, data_dir, store)
    return _run_if_trainable(
        spark,
        PRICE_MODEL_METRICS.schema,
        lambda: publishing.publish_price_tuning(store),
    )


def hourly_classifier_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare three classifiers each for direction and spikes to a majority-class baseline on a time-based holdout."""
    output = output or create_scratch_dir(spark, "classifiers")
    return comparison.compare_classifiers(hourly_ml_dataset(spark, data_dir), output)


def volatility_regressor_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare two tree regressors for next-day realized volatility on a time-based holdout."""
    output = output or create_scratch_dir(spark, "regressors")
    return comparison.compare_regressors(hourly_ml_dataset(spark, data_dir), output)


def pooled_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic regression spike model on all pairs and return its coefficients."""
    examples_df = apply_per_pair(_read_bars(spark, data_dir), examples.spike_examples)
    return _run_if_trainable(
        spark,
        pooled.COEFFICIENTS_SCHEMA,
        lambda: pooled.fit_logistic_coefficients(examples_df),
    )


def pooled_spike_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled bar's spike probability using gradient-boosted trees fitted on all pairs."""
    return _score_classifier(
        apply_per_pair(_read_bars(spark, data_dir), examples.spike_examples),
        BOOSTED_TREES,
        "spike_probability",
    )


def pooled_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled bar's probability of a higher next-day close using a random forest fitted on all pairs."""
    return _score_classifier(
        apply_per_pair(_read_bars(spark, data_dir), examples.direction_examples),
        RANDOM_FOREST,
        "up_probability",
    )


def pooled_volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled bar's next-day volatility and high-risk flag using a random forest fitted on all pairs."""
    examples_df = apply_per_pair(
        _read_bars(spark, data_dir), examples.volatility_examples
    )
    return _run_if_trainable(
        spark, _FORECAST_SCHEMA, lambda: pooled.forecast_volatility(examples_df)
    )


def per_pair_spike_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each labelled bar's spike probability using one logistic regression model per pair."""
    return fit_pair_models(
        _read_bars(spark, data_dir),
        output or create_scratch_dir(spark, "skipped-pairs"),
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the volatility regressor's errors for four folds, refitting on all earlier bars for each fold."""
    examples_df = apply_per_pair(
        _read_bars(spark, data_dir), examples.volatility_examples
    )
    return _run_if_trainable(
        spark,
        _FOLD_SCHEMA,
        lambda: pooled.walk_forward(
            examples_df, output or create_scratch_dir(spark, "backtest")
        ),
    )


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, start: datetime = SCORING_START
) -> DataFrame:
    """Score streamed bars from ``start`` onwards using a saved risk model trained only on earlier bars."""
    work_dir = create_scratch_dir(spark, "risk-scoring")

    def fit_and_score() -> DataFrame:
        train_df = apply_per_pair(
            _read_bars(spark, data_dir).filter(col("hour_bucket") < start),
            examples.volatility_examples,
        )
        RiskModel.fit(materialize(train_df, "risk-examples"), BOOSTED_TREES).save(
            spark, f"{work_dir}/model"
        )
        scorer = RiskScorer(spark, f"{work_dir}/model", f"{work_dir}/stream", start)
        bar_source = build_replay_source(
            data_dir, "hourly_bars", lambda df: df.select(*BAR_COLUMNS)
        )
        drain_streams(replay(spark, [bar_source], "hour_bucket"), scorer.job)
        return scorer.read().drop("model_name", "created_at")

    return _run_if_trainable(spark, RISK_SCORES_SCHEMA, fit_and_score)


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_bars")


def _score_classifier(
    rows: DataFrame, model_name: str, probability_col: str
) -> DataFrame:
    schema = f"{_BAR_SCHEMA}, label double, {probability_col} double, prediction double"
    return _run_if_trainable(
        rows.sparkSession,
        schema,
        lambda: pooled.score_classes(rows, model_name, probability_col),
    )


def _run_if_trainable(
    spark: SparkSession, schema: str, job: Callable[[], DataFrame]
) -> DataFrame:
    try:
        return job()
    except InsufficientDataError as exc:
        log.warning("no model was fitted: %s", exc)
        return create_local_dataframe(spark, [], schema)
