"""Pooled models shared by all trading pairs, fitted on the earliest 80 percent of their bars."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, avg, col, count, lit, sqrt

from tickweave.functions.numbers import integer_divide
from tickweave.models.estimators import build_classifiers, build_volatility_regressors
from tickweave.models.examples import TIME_ORDER, split_pooled_examples
from tickweave.models.fitting import (
    InsufficientDataError,
    as_binary_label,
    classify,
    filter_complete_rows,
    fit,
    get_training_rows,
)
from tickweave.models.logistic import ScaledLogistic, build_scaler
from tickweave.models.risk import RiskModel
from tickweave.operators.evaluation import regression_aggregates
from tickweave.operators.market_features import MARKET_FEATURES
from tickweave.operators.predictions import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    positive_probability,
)
from tickweave.operators.splits import split_by_time
from tickweave.parallel import run_concurrently
from tickweave.sources.files import create_local_dataframe, write_parquet

COEFFICIENTS_SCHEMA = "term string, feature_std double, coefficient double, objective double, train_rows bigint"
_BAR_COLUMNS = ("symbol", "hour_bucket", "is_test")


def scale_features(features_df: DataFrame) -> DataFrame:
    """Return the market features of complete rows as arrays, both raw and scaled by the training standard deviation."""
    complete_df = filter_complete_rows(
        features_df.select("symbol", "hour_bucket", *MARKET_FEATURES), MARKET_FEATURES
    )
    split_df = split_pooled_examples(complete_df)
    if get_training_rows(split_df).isEmpty():
        scaled_features = array_repeat(lit(0.0), len(MARKET_FEATURES))
    else:
        split_df = build_scaler().fit(get_training_rows(split_df)).transform(split_df)
        scaled_features = vector_to_array(col("scaled_features"))
    return split_df.select(
        *_BAR_COLUMNS,
        array(*MARKET_FEATURES).alias("features"),
        scaled_features.alias("scaled_features"),
    )


def fit_logistic_coefficients(examples: DataFrame) -> DataFrame:
    """Fit the logistic model and return its coefficients, feature standard deviations and final objective value."""
    train_df = get_training_rows(split_pooled_examples(examples))
    train_rows, positive_rate = train_df.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0, 1):
        raise InsufficientDataError("the training rows do not hold both labels")
    model = fit(ScaledLogistic(), train_df)
    objective = model.objective(train_df)
    terms = list(
        zip(MARKET_FEATURES, model.deviations, model.coefficients, strict=True)
    )
    terms.append(("intercept", None, model.intercept))
    return create_local_dataframe(
        examples.sparkSession,
        [(*term, objective, train_rows) for term in terms],
        COEFFICIENTS_SCHEMA,
    )


def score_classes(
    examples: DataFrame, model_name: str, probability_col: str
) -> DataFrame:
    """Fit the named classifier and score every example, storing the class 1 probability in ``probability_col``."""
    split_df = split_pooled_examples(examples).select(
        *_BAR_COLUMNS, "row_num", "features", as_binary_label("label")
    )
    scored_df = classify(
        fit(build_classifiers()[model_name], get_training_rows(split_df)), split_df
    )
    return scored_df.select(
        *_BAR_COLUMNS,
        "label",
        positive_probability().alias(probability_col),
        "prediction",
    )


def forecast_volatility(
    examples: DataFrame, model_name: str = RANDOM_FOREST
) -> DataFrame:
    """Fit the named regressor and its risk threshold, and score every example."""
    split_df = split_by_time(examples, TIME_ORDER)
    scored_df = RiskModel.fit(get_training_rows(split_df), model_name).score(split_df)
    actual = col("label").alias("actual_volatility")
    return scored_df.select(
        *_BAR_COLUMNS,
        actual,
        "predicted_volatility",
        "risk_threshold",
        "predicted_high_risk",
    )


def walk_forward(
    examples: DataFrame,
    output_dir: str,
    num_folds: int = 4,
    model_name: str = BOOSTED_TREES,
) -> DataFrame:
    """Run walk-forward validation with an expanding training window over ``num_folds + 1`` periods.

    Each fold's predictions are written to ``<output_dir>/fold=<k>``. Return per-fold error metrics along with
    the RMSE of a baseline that always predicts the training mean.
    """
    numbered_df = split_pooled_examples(examples)
    if numbered_df.count() < 2 * (num_folds + 1):
        raise InsufficientDataError(
            f"{num_folds} folds need at least {2 * (num_folds + 1)} examples"
        )

    def get_period_end(period: int) -> Column:
        return integer_divide(col("row_count") * period, num_folds + 1)

    def run_fold(fold: int) -> DataFrame:
        train_df = numbered_df.filter(col("row_num") <= get_period_end(fold))
        test_df = numbered_df.filter(
            col("row_num").between(get_period_end(fold) + 1, get_period_end(fold + 1))
        )
        train_rows, train_mean = train_df.agg(count("*"), avg("label")).first()
        scored_df = fit(build_volatility_regressors()[model_name], train_df).transform(
            test_df
        )
        saved_df = write_parquet(
            scored_df.select("symbol", "hour_bucket", "label", "prediction"),
            f"{output_dir}/fold={fold}",
        )
        return saved_df.agg(
            lit(fold).alias("fold"),
            lit(train_rows).cast("long").alias("train_rows"),
            count("*").alias("test_rows"),
            F.min("hour_bucket").alias("first_test_hour"),
            F.max("hour_bucket").alias("last_test_hour"),
            sqrt(avg((col("label") - train_mean) ** 2)).alias("baseline_rmse"),
            *regression_aggregates(),
        )

    fold_metrics = run_concurrently(
        examples.sparkSession,
        [partial(run_fold, fold) for fold in range(1, num_folds + 1)],
    )
    return reduce(DataFrame.unionByName, fold_metrics).drop("r2")
