"""Compare candidate models on a chronological train/test split of the hourly dataset.

The dataset is split once, all candidates are fitted concurrently, and evaluation metrics are computed from the
saved predictions. If there are no training rows, empty predictions and an empty summary are written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from tickweave.models.estimators import build_classifiers, build_volatility_regressors
from tickweave.models.examples import TIME_ORDER
from tickweave.models.fitting import (
    InsufficientDataError,
    as_binary_label,
    classify,
    filter_complete_rows,
    fit,
    get_training_rows,
    with_feature_vector,
)
from tickweave.operators.columns import require_columns
from tickweave.operators.datasets import CHAIN_FEATURES
from tickweave.operators.evaluation import (
    compute_class_balance,
    evaluate_classifiers,
    evaluate_regressors,
)
from tickweave.operators.market_features import (
    DIRECTION_LABEL,
    HORIZON,
    MARKET_FEATURES,
    SPIKE_LABEL,
    VOLATILITY_LABEL,
    volatility_ahead,
)
from tickweave.operators.pair_statistics import RISK_QUANTILE
from tickweave.operators.predictions import format_volatility_predictions
from tickweave.operators.series import Series, exact_quantile, apply_per_series
from tickweave.operators.splits import split_by_time
from tickweave.parallel import run_concurrently
from tickweave.sources.files import (
    as_struct,
    export_csv,
    create_local_dataframe,
    write_parquet,
)

log = logging.getLogger(__name__)

FEATURES = CHAIN_FEATURES + MARKET_FEATURES
LABELS = (DIRECTION_LABEL, SPIKE_LABEL)

_SCORES_SCHEMA = (
    "hour_bucket timestamp, market_close double, label double, prediction double, probability array<double>, "
    "risk_threshold double"
)
CLASSIFIER_SUMMARY_SCHEMA = (
    "label string, model string, train_rows bigint, test_rows bigint, feature_count bigint, "
    "positive_rate_train double, positive_rate_test double, baseline_accuracy double, accuracy double, f1 double, "
    "auc double, tp bigint, fp bigint, tn bigint, fn bigint, precision_positive double, recall_positive double, "
    "f1_positive double"
)
REGRESSOR_SUMMARY_SCHEMA = (
    "model string, label string, train_rows bigint, test_rows bigint, feature_count bigint, risk_threshold double, "
    "rmse double, mae double, r2 double"
)


def get_prediction_path(output_dir: str, label: str, model_name: str) -> str:
    """Return the output path for a model's test predictions."""
    return f"{output_dir}/predictions/{label}/{model_name}"


def compare_classifiers(
    dataset: DataFrame, output_dir: str, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Fit every classifier for every label and return a summary sorted by label and descending ROC AUC."""
    try:
        summary = _fit_and_evaluate_classifiers(
            _prepare_train_test_split(dataset, labels), labels, output_dir
        )
    except InsufficientDataError as exc:
        log.warning("no classifier was fitted: %s", exc)
        empty_df = create_local_dataframe(dataset.sparkSession, [], _SCORES_SCHEMA)
        for label, name in product(labels, build_classifiers()):
            write_parquet(
                empty_df.drop("risk_threshold"),
                get_prediction_path(output_dir, label, name),
            )
        summary = create_local_dataframe(
            dataset.sparkSession, [], CLASSIFIER_SUMMARY_SCHEMA
        )
    return _report_summary(
        summary, CLASSIFIER_SUMMARY_SCHEMA, output_dir, ["label", desc("auc"), "model"]
    )


def compare_regressors(
    dataset: DataFrame, output_dir: str, risk_quantile: float = RISK_QUANTILE
) -> DataFrame:
    """Fit every regressor on next-day realized volatility and return a summary sorted by ascending RMSE.

    The risk threshold is the exact ``risk_quantile`` of the training targets.
    """
    require_columns(dataset, [*TIME_ORDER, "market_return_1h"], "hourly dataset")

    def add_target(df: DataFrame, series: Series) -> DataFrame:
        return series.slide(
            df, ["hour_bucket"], volatility_ahead, before=0, after=HORIZON
        )

    labeled_df = apply_per_series(dataset, ["symbol"], add_target).withColumnRenamed(
        VOLATILITY_LABEL, "label"
    )
    try:
        summary = _fit_and_evaluate_regressors(
            _prepare_train_test_split(labeled_df, ["label"]), risk_quantile, output_dir
        )
    except InsufficientDataError as exc:
        log.warning("no regressor was fitted: %s", exc)
        empty_df = create_local_dataframe(dataset.sparkSession, [], _SCORES_SCHEMA)
        for name in build_volatility_regressors():
            write_parquet(
                format_volatility_predictions(empty_df),
                get_prediction_path(output_dir, VOLATILITY_LABEL, name),
            )
        summary = create_local_dataframe(
            dataset.sparkSession, [], REGRESSOR_SUMMARY_SCHEMA
        )
    return _report_summary(
        summary, REGRESSOR_SUMMARY_SCHEMA, output_dir, ["rmse", "model"]
    )


def _fit_and_evaluate_classifiers(
    split_df: DataFrame, labels: Sequence[str], output_dir: str
) -> DataFrame:
    def fit_and_predict(label: str, name: str) -> DataFrame:
        labeled_df = split_df.select("*", as_binary_label(label))
        scored_df = classify(
            fit(build_classifiers()[name], get_training_rows(labeled_df)),
            labeled_df.filter("is_test"),
        )
        output_df = scored_df.select(
            "hour_bucket", "market_close", "label", "prediction", "probability"
        )
        saved_df = write_parquet(
            output_df, get_prediction_path(output_dir, label, name)
        )
        return saved_df.withColumns({"target": lit(label), "model": lit(name)})

    fit_jobs = [
        partial(fit_and_predict, label, name)
        for label, name in product(labels, build_classifiers())
    ]
    predictions = _union(run_concurrently(split_df.sparkSession, fit_jobs))
    class_balance = _union(
        [
            compute_class_balance(split_df, label).withColumn("target", lit(label))
            for label in labels
        ]
    )
    metrics = evaluate_classifiers(predictions, ["target", "model"]).drop("test_rows")
    return metrics.join(class_balance, "target").withColumnRenamed("target", "label")


def _fit_and_evaluate_regressors(
    split_df: DataFrame, risk_quantile: float, output_dir: str
) -> DataFrame:
    train_df = get_training_rows(split_df)
    fit_jobs = [
        partial(fit, estimator, train_df)
        for estimator in build_volatility_regressors().values()
    ]
    compute_threshold = partial(
        exact_quantile, train_df, "label", risk_quantile, ["row_num"]
    )
    train_rows, threshold, *models = run_concurrently(
        split_df.sparkSession, [train_df.count, compute_threshold, *fit_jobs]
    )

    def predict(name: str, model: Model) -> DataFrame:
        scored_df = model.transform(split_df.filter("is_test")).withColumn(
            "risk_threshold", lit(threshold)
        )
        return write_parquet(
            format_volatility_predictions(scored_df),
            get_prediction_path(output_dir, VOLATILITY_LABEL, name),
        ).select(
            lit(name).alias("model"),
            col("actual_realized_volatility").alias("label"),
            col("predicted_realized_volatility").alias("prediction"),
        )

    predictions = _union(list(map(predict, build_volatility_regressors(), models)))
    shared_columns = {
        "label": lit(VOLATILITY_LABEL),
        "train_rows": lit(train_rows),
        "risk_threshold": lit(threshold),
    }
    return evaluate_regressors(predictions, ["model"]).withColumns(shared_columns)


def _prepare_train_test_split(dataset: DataFrame, labels: Sequence[str]) -> DataFrame:
    columns = [*TIME_ORDER, "market_close", *FEATURES, *labels]
    require_columns(dataset, columns, "hourly dataset")
    complete_df = filter_complete_rows(dataset.select(*columns), [*FEATURES, *labels])
    return with_feature_vector(split_by_time(complete_df, TIME_ORDER), FEATURES)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _report_summary(
    summary: DataFrame, schema: str, output_dir: str, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Log the summary (one row per model), export it as a single CSV file and return it."""
    output_df = summary.withColumn("feature_count", lit(len(FEATURES))).select(
        *as_struct(schema).names
    )
    sorted_df = (
        create_local_dataframe(summary.sparkSession, output_df.collect(), schema)
        .coalesce(1)
        .sortWithinPartitions(*sort_keys)
    )
    for row in sorted_df.collect():
        log.info("%s", row.asDict())
    export_csv(sorted_df, f"{output_dir}/summary", sort_keys, single_file=True)
    return sorted_df
