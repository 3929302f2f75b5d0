"""Regression models that predict a coin's daily price from on-chain activity."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tickweave.functions.clock import utc_midnight
from tickweave.models.estimators import build_price_regressor
from tickweave.models.fitting import (
    InsufficientDataError,
    filter_complete_rows,
    fit,
    checkpoint_training_rows,
    get_training_rows,
    with_feature_vector,
)
from tickweave.operators.columns import get_existing_columns
from tickweave.operators.evaluation import regression_aggregates
from tickweave.operators.predictions import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    with_price_errors,
)
from tickweave.operators.series import SplitSeries
from tickweave.operators.splits import SEED, split_by_hash
from tickweave.parallel import run_concurrently

# Candidate time, target and feature columns of the joined table, in order of preference.
TIME_CANDIDATES = ("time_bucket", "date", "join_date")
TARGET_CANDIDATES = ("btc_avg_price", "close", "Close", "adj_close", "Adj Close")
FEATURE_CANDIDATES = (
    "tx_count",
    "tx_count_7d_avg",
    "tx_count_lag_1",
    "tx_count_daily_change_pct",
    "is_anomaly",
)

MIN_FEATURES = 2
MIN_DAYS = 10


@dataclass(frozen=True)
class DailyPriceDataset:
    """Complete daily rows of the joined table, with ``event_time``, ``features``, ``label`` and ``is_test``."""

    rows: DataFrame
    features: list[str]
    train_rows: int

    @classmethod
    def split(cls, joined_df: DataFrame, seed: int = SEED) -> DailyPriceDataset:
        """Select the available columns and randomly split the rows into training and test sets.

        Raises ``InsufficientDataError`` if there are too few usable columns or rows.
        """
        time_cols, target_cols, feature_cols = (
            get_existing_columns(joined_df, names)
            for names in (TIME_CANDIDATES, TARGET_CANDIDATES, FEATURE_CANDIDATES)
        )
        if not time_cols or not target_cols:
            raise InsufficientDataError(
                f"a day, one of {TIME_CANDIDATES}, and a price, one of {TARGET_CANDIDATES}, are needed"
            )
        if len(feature_cols) < MIN_FEATURES:
            raise InsufficientDataError(
                f"{MIN_FEATURES} features are needed, found {feature_cols}"
            )
        daily_df = joined_df.select(
            _event_time(joined_df, time_cols[0]),
            *feature_cols,
            col(target_cols[0]).alias("label"),
        )
        complete_df = filter_complete_rows(
            daily_df.dropna(subset="event_time"), [*feature_cols, "label"]
        )
        split_df = split_by_hash(complete_df, ["event_time"], seed=seed)
        total_rows, test_rows = split_df.agg(count("*"), count_if("is_test")).first()
        if total_rows < MIN_DAYS or test_rows in (0, total_rows):
            raise InsufficientDataError(
                f"{MIN_DAYS} complete days on both sides are needed; {test_rows} of {total_rows} would test"
            )
        return cls(
            with_feature_vector(split_df, feature_cols),
            feature_cols,
            total_rows - test_rows,
        )


def predict_prices(dataset: DailyPriceDataset) -> DataFrame:
    """Fit the random forest on the training set and return all rows, with predictions and errors for the test set."""
    model = fit(
        build_price_regressor(), get_training_rows(dataset.rows), ["event_time"]
    )
    predictions = model.transform(dataset.rows).select(
        "event_time",
        "is_test",
        col("label").alias("actual_price"),
        when(col("is_test"), col("prediction")).alias("predicted_price"),
        lit(RANDOM_FOREST).alias("model_name"),
    )
    return with_price_errors(predictions)


def build_search_spaces() -> dict[str, tuple[Estimator, dict[str, list]]]:
    """Return each regressor to tune and its hyperparameter search space, keyed by model name."""
    return {
        "linear_regression": (
            LinearRegression(solver="normal"),
            {"regParam": [1.0, 100.0, 10_000.0]},
        ),
        RANDOM_FOREST: (
            RandomForestRegressor(seed=SEED),
            {"numTrees": [20, 60], "maxDepth": [3, 5]},
        ),
        BOOSTED_TREES: (
            GBTRegressor(seed=SEED, maxIter=15),
            {"maxDepth": [2, 3], "stepSize": [0.05, 0.2]},
        ),
    }


def tune_price_models(dataset: DailyPriceDataset, num_folds: int = 3) -> DataFrame:
    """Tune each regressor by cross-validation on the training set and evaluate it on the test set.

    The test set is the same as in ``predict_prices``, so errors are comparable with the published model's.
    Training rows are assigned to folds round-robin, so no fold is empty.
    """
    if dataset.train_rows < 2 * num_folds:
        raise InsufficientDataError(
            f"{num_folds} folds need at least {2 * num_folds} training days"
        )

    numbered_df = SplitSeries().number(
        get_training_rows(dataset.rows).select("event_time", "features", "label"),
        ["event_time"],
    )
    folds_df = numbered_df.withColumn("fold", (col("row_num") % num_folds).cast("int"))

    def tune_model(
        name: str, estimator: Estimator, search_space: dict[str, list]
    ) -> DataFrame:
        builder = ParamGridBuilder()
        for param_name, values in search_space.items():
            builder.addGrid(estimator.getParam(param_name), values)
        param_grid = builder.build()
        cv_model = CrossValidator(
            estimator=estimator,
            estimatorParamMaps=param_grid,
            evaluator=RegressionEvaluator(metricName="rmse"),
            numFolds=num_folds,
            foldCol="fold",
            parallelism=len(param_grid),
        ).fit(checkpoint_training_rows(folds_df, ["row_num"], estimator))
        best_params = param_grid[cv_model.avgMetrics.index(min(cv_model.avgMetrics))]
        return cv_model.bestModel.transform(dataset.rows.filter("is_test")).agg(
            lit(name).alias("model_name"),
            *regression_aggregates(),
            lit(dataset.train_rows).alias("train_rows"),
            count("*").alias("test_rows"),
            lit(len(dataset.features)).alias("feature_count"),
            lit(f"{num_folds}-fold cross-validation by rmse").alias("cv_method"),
            lit(
                json.dumps({param.name: value for param, value in best_params.items()})
            ).alias("best_params"),
        )

    tuning_tasks = [
        partial(tune_model, name, *spec) for name, spec in build_search_spaces().items()
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(folds_df.sparkSession, tuning_tasks)
    )


def _event_time(df: DataFrame, time_col: str) -> Column:
    is_timestamp = dict(df.dtypes)[time_col] == "timestamp"
    return (
        col(time_col) if is_timestamp else utc_midnight(col(time_col).try_cast("date"))
    ).alias("event_time")
