"""Model evaluation metrics as grouped aggregations over ``label`` and ``prediction``, for multiple models at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    format_string,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tickweave.functions.numbers import indicator, ratio_or_zero
from tickweave.operators.columns import named
from tickweave.operators.predictions import positive_probability
from tickweave.operators.series import Series, apply_per_series

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def compute_confusion_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and positive-class precision, recall and F1. Undefined metrics are 0."""
    return (
        _filter_binary_scores(scores)
        .groupBy(*keys)
        .agg(*_confusion_counts())
        .withColumns(_positive_class_metrics())
    )


def evaluate_classifiers(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, support-weighted F1, exact ROC AUC and the ``compute_confusion_metrics`` columns.

    AUC is the fraction of concordant (positive, negative) pairs, with ties counting as half. To avoid
    materializing the pairs, rows are counted per distinct score, and a cumulative sum over the scores gives
    the number of negatives ranked below each positive.
    """
    tp, fp, tn, fn = (col(cell) for cell in CONFUSION_CELLS)
    positives, negatives = tp + fn, tn + fp

    def count_concordant_pairs(df: DataFrame, series: Series) -> DataFrame:
        score_counts = (
            df.groupBy(*keys, "score")
            .agg(*_confusion_counts())
            .withColumn("negatives", negatives)
        )
        ranked = series.running_total(
            score_counts, ["score"], "negatives", "negatives_so_far"
        )
        concordant = positives * (col("negatives_so_far") - negatives / 2)
        return ranked.groupBy(*keys).agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
            F.sum(concordant).alias("wins"),
        )

    scored = (
        _filter_binary_scores(scores)
        .withColumn("score", positive_probability())
        .filter(col("score").isNotNull())
    )
    total = positives + negatives
    metrics = {
        "test_rows": total,
        "accuracy": (tp + tn) / total,
        "f1": (positives * _f1(tp, fp + fn) + negatives * _f1(tn, fp + fn)) / total,
        "auc": try_divide("wins", positives.cast("double") * negatives),
    }
    model_counts = apply_per_series(scored, keys, count_concordant_pairs)
    return model_counts.select(
        *keys, *named(metrics), *CONFUSION_CELLS, *named(_positive_class_metrics())
    )


def regression_aggregates() -> list[Column]:
    """Return aggregate expressions for RMSE, MAE and R squared. R squared is null if all labels are equal."""
    error = col("prediction") - col("label")
    mse = avg(error * error)
    r2 = when(F.min("label") != F.max("label"), 1 - try_divide(mse, var_pop("label")))
    return named({"rmse": sqrt(mse), "mae": avg(F.abs(error)), "r2": r2})


def evaluate_regressors(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count and ``regression_aggregates`` over rows with both a label and a prediction."""
    valid_scores = scores.filter(
        col("label").isNotNull() & col("prediction").isNotNull()
    )
    return valid_scores.groupBy(*keys).agg(
        count("*").alias("test_rows"), *regression_aggregates()
    )


def rank_classifiers(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rank models by descending ROC AUC within each group, such as a run and label."""
    metrics = evaluate_classifiers(scores, [*group_keys, "model_name"])
    summary = metrics.select(
        *group_keys, "model_name", "test_rows", "accuracy", "f1", "auc"
    )
    return _with_model_rank(summary, group_keys, desc_nulls_last("auc"))


def rank_regressors(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rank models in each group by ascending RMSE, using 12 significant digits to ignore floating-point noise."""
    metrics = evaluate_regressors(scores, [*group_keys, "model_name"])
    return _with_model_rank(
        metrics, group_keys, format_string("%.11e", "rmse").try_cast("double")
    )


def compute_class_balance(
    split: DataFrame, label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute train and test row counts and positive rates, and the test accuracy of a majority-class baseline.

    The baseline predicts the majority class of the training set, or class 0 on a tie.
    """
    is_test = col("is_test")
    is_positive = col(label) == 1
    train_rows = count_if(~is_test)
    test_rows = count_if(is_test)
    train_positives = count_if(~is_test & is_positive)
    test_positives = count_if(is_test & is_positive)
    is_majority_positive = train_positives * 2 > train_rows
    baseline_correct = when(is_majority_positive, test_positives).otherwise(
        test_rows - test_positives
    )
    metrics = {
        "train_rows": train_rows,
        "test_rows": test_rows,
        "positive_rate_train": try_divide(train_positives, train_rows),
        "positive_rate_test": try_divide(test_positives, test_rows),
        "majority_label": indicator(is_majority_positive),
        "baseline_accuracy": try_divide(baseline_correct, test_rows),
    }
    return split.groupBy(*keys).agg(*named(metrics))


def _filter_binary_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(col("label").isin(0.0, 1.0) & col("prediction").isin(0.0, 1.0))


def _confusion_counts() -> list[Column]:
    label = col("label")
    prediction = col("prediction")
    return [
        count_if((label == actual) & (prediction == pred)).alias(cell)
        for cell, (actual, pred) in CONFUSION_CELLS.items()
    ]


def _f1(correct: Column, misclassified: Column) -> Column:
    return ratio_or_zero(correct * 2, correct * 2 + misclassified)


def _positive_class_metrics() -> dict[str, Column]:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision_positive": ratio_or_zero(tp, tp + fp),
        "recall_positive": ratio_or_zero(tp, tp + fn),
        "f1_positive": _f1(tp, fp + fn),
    }


def _with_model_rank(
    metrics: DataFrame, group_keys: Sequence[str], sort_order: Column
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy(sort_order, "model_name")
    return metrics.withColumn("model_rank", row_number().over(window))
