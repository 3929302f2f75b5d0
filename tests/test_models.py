"""Tests for verifiable model properties: examples, train/test splits, convergence and out-of-sample performance."""

from __future__ import annotations

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    hour,
    lit,
    monotonically_increasing_id,
    when,
)

from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.rows import parse_utc
from tests.streams import crash_before_commit
from tickweave.models import comparison, newton, pooled
from tickweave.models.estimators import build_classifiers, build_volatility_regressors
from tickweave.models.examples import spike_examples, volatility_examples
from tickweave.models.fitting import (
    InsufficientDataError,
    fit,
    checkpoint_training_rows,
    with_feature_vector,
)
from tickweave.models.per_pair import fit_pair_models
from tickweave.models.price import (
    DailyPriceDataset,
    build_search_spaces,
    tune_price_models,
)
from tickweave.models.risk import RiskModel
from tickweave.operators.market_features import apply_per_pair, with_features
from tickweave.operators.predictions import RANDOM_FOREST
from tickweave.queries import bars, bars_sql, models, models_sql
from tickweave.queries.inputs import build_replay_source
from tickweave.sources.files import create_local_dataframe, read_table
from tickweave.streaming.replay import replay
from tickweave.streaming.scoring import RiskScorer

FEATURES = list(bars_sql.FEATURES)


def query_expected(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(["hour_bucket", "symbol"], ignore_index=True)
    )


def assert_same_examples(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    for column in ("symbol", "hour_bucket", "is_test"):
        assert list(actual[column]) == list(expected[column])
    np.testing.assert_allclose(actual["label"], expected["label"], rtol=1e-9)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def build_design_matrix(examples: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    varying_cols = [name for name in FEATURES if train[name].nunique() > 1]
    return np.column_stack(
        [
            (examples[varying_cols] - train[varying_cols].mean())
            / train[varying_cols].std(),
            np.ones(len(examples)),
        ]
    )


def logistic_loss(margins: np.ndarray, labels: pd.Series) -> float:
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def fit_gradient_descent(train: pd.DataFrame) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression by gradient descent and return the weights and objective value."""
    design = build_design_matrix(train, train)
    labels = train["label"].to_numpy()
    weights = np.zeros(design.shape[1])
    penalty = np.append(np.full(design.shape[1] - 1, 0.01), 0)
    step_size = 1 / (np.linalg.norm(design, 2) ** 2 / (4 * len(labels)) + 0.01)
    for _ in range(3000):
        weights -= step_size * (
            design.T @ (1 / (1 + np.exp(-design @ weights)) - labels) / len(labels)
            + penalty * weights
        )
    return weights, logistic_loss(design @ weights, labels) + penalty @ weights**2 / 2


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_pooled_logistic_model_converges_to_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = query_expected(data_dir, models_sql.SPIKE_EXAMPLES).query("not is_test")
    terms = (
        models.pooled_logistic_fit(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    assert list(terms.index) == [*FEATURES, "intercept"]
    assert set(terms["train_rows"]) == {len(train)}
    feature_stds = terms["feature_std"][FEATURES]
    coefficients = terms["coefficient"][FEATURES]
    np.testing.assert_allclose(feature_stds, train[FEATURES].std(), rtol=1e-9)
    assert (coefficients[feature_stds == 0] == 0).all()
    margins = (
        train[FEATURES] @ (coefficients / feature_stds).fillna(0)
        + terms["coefficient"]["intercept"]
    )
    objective = logistic_loss(margins, train["label"]) + 0.005 * (coefficients**2).sum()
    np.testing.assert_allclose(terms["objective"], objective, rtol=1e-9)
    assert objective == pytest.approx(fit_gradient_descent(train)[1], rel=1e-4)


@pytest.mark.parametrize(
    "block_rows", [100_000, 150], ids=["one block per pair", "many blocks per pair"]
)
def test_per_pair_models_converge_to_optimum(
    spark, awkward_data, configure, tmp_path, block_rows
):
    configure("spark.tickweave.series.maxRows", block_rows)
    scores = to_sorted_pandas(
        models.per_pair_spike_models(spark, awkward_data, str(tmp_path))
    )
    skip_reasons = {"FLAT": "one label", "FEW": "too few examples"} | dict.fromkeys(
        ["TWO", "ONE", ""], "no examples"
    )
    assert dict(to_sorted_tuples(spark.read.parquet(str(tmp_path)))) == skip_reasons
    assert set(scores["symbol"]) == {"BTCUSDT", "雲BTC", "btcusdt"}
    examples = query_expected(awkward_data, models_sql.SPIKE_EXAMPLES_SPLIT_PER_PAIR)
    for symbol, actual in scores.groupby("symbol"):
        pair_examples = examples[examples["symbol"] == symbol]
        assert_same_examples(actual, pair_examples)
        weights, min_objective = fit_gradient_descent(
            pair_examples.query("not is_test")
        )
        np.testing.assert_allclose(actual["objective"], min_objective, rtol=1e-5)
        probabilities = 1 / (
            1
            + np.exp(
                -build_design_matrix(pair_examples, pair_examples.query("not is_test"))
                @ weights
            )
        )
        np.testing.assert_allclose(
            actual["spike_probability"], probabilities, atol=1e-3
        )
        assert list(actual["prediction"]) == list(actual["spike_probability"] > 0.5)


def test_non_converged_fit_is_reported_and_not_scored(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    assert (
        fit_pair_models(
            read_table(spark, awkward_data, "hourly_bars"), str(tmp_path)
        ).collect()
        == []
    )
    assert (
        dict(to_sorted_tuples(spark.read.parquet(str(tmp_path))))["BTCUSDT"]
        == "did not converge"
    )


def test_training_partitioning_is_independent_of_core_count(spark, monkeypatch):
    def get_partition_layout(num_cores: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        train_df = checkpoint_training_rows(
            spark.range(20_000, numPartitions=num_cores),
            ["id"],
            RandomForestRegressor(),
        )
        return to_sorted_tuples(train_df.select("id", monotonically_increasing_id()))

    assert get_partition_layout(2) == get_partition_layout(16)


def test_outlier_in_one_pair_does_not_affect_other_pairs(spark, awkward_data, tmp_path):
    bars_df = read_table(spark, awkward_data, "hourly_bars")
    is_outlier_pair = col("symbol") == "btcusdt"
    volume_with_outliers = when(
        is_outlier_pair & (hour("hour_bucket") == 3), 1e308
    ).otherwise(col("quote_volume"))
    before = fit_pair_models(bars_df, str(tmp_path))
    after = fit_pair_models(
        bars_df.withColumn("quote_volume", volume_with_outliers), str(tmp_path)
    )
    assert_same_rows(after.where(~is_outlier_pair), before.where(~is_outlier_pair))
    assert (
        after.where(is_outlier_pair & col("spike_probability").between(0, 1)).count()
        == before.where(is_outlier_pair).count()
    )


@pytest.mark.parametrize(
    "name", ["logistic_regression", "random_forest", "boosted_trees"]
)
def test_classifiers_handle_single_class_training_data(spark, tiny_data, name):
    examples_df = apply_per_pair(
        read_table(spark, tiny_data, "hourly_bars"), spike_examples
    ).withColumn("label", lit(0.0))
    scored_df = pooled.score_classes(examples_df, name, "chance")
    assert set(
        to_sorted_tuples(scored_df.select(col("chance").between(0, 0.5), "prediction"))
    ) == {(True, 0.0)}
    with pytest.raises(InsufficientDataError, match="both labels"):
        pooled.fit_logistic_coefficients(examples_df)


def test_random_forest_scores_in_session_with_observed_metrics(spark, tiny_data):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    assert models.pooled_direction_classifier(session, tiny_data).collect()


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "examples", "column", "train_floor", "test_floor"),
    [
        (
            models.pooled_spike_classifier,
            models_sql.SPIKE_EXAMPLES,
            "spike_probability",
            0.65,
            0.55,
        ),
        (
            models.pooled_direction_classifier,
            models_sql.DIRECTION_EXAMPLES,
            "up_probability",
            0.5,
            0.0,
        ),
    ],
    ids=["spikes", "direction"],
)
def test_pooled_classifiers(
    spark, medium_data, query, examples, column, train_floor, test_floor
):
    actual = to_sorted_pandas(query(spark, medium_data))
    assert_same_examples(actual, query_expected(medium_data, examples))
    assert actual[column].between(0, 1).all()
    assert list(actual["prediction"]) == list(actual[column] > 0.5)
    train = actual.query("not is_test")
    test = actual.query("is_test")
    assert auc(train["label"], train[column]) > train_floor
    assert auc(test["label"], test[column]) > test_floor


def test_volatility_forest_predictions_match_without_node_id_cache(spark):
    input_df = spark.range(60).selectExpr(
        "id AS row_num", "sin(id) AS a", "cos(id) AS b", "double(id % 7) AS label"
    )
    train_df = with_feature_vector(input_df, ["a", "b"])
    forest = build_volatility_regressors()[RANDOM_FOREST]
    uncached_model, cached_model = (
        fit(estimator, train_df)
        for estimator in (forest, forest.copy({forest.cacheNodeIds: True}))
    )
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert_same_rows(
        uncached_model.transform(train_df).drop("features"),
        cached_model.transform(train_df).drop("features"),
    )


@pytest.mark.slow
def test_pooled_forecast_outperforms_training_mean_baseline(spark, medium_data):
    forecasts_df = models.pooled_volatility_forecast(spark, medium_data)
    actual = to_sorted_pandas(
        forecasts_df.withColumnRenamed("actual_volatility", "label")
    )
    assert_same_examples(
        actual, query_expected(medium_data, models_sql.VOLATILITY_EXAMPLES)
    )
    train_labels = actual.query("not is_test")["label"]
    assert set(actual["risk_threshold"]) == {
        np.quantile(train_labels, 0.75, method="inverted_cdf")
    }
    assert list(actual["predicted_high_risk"]) == list(
        actual["predicted_volatility"] >= actual["risk_threshold"]
    )
    assert (
        actual["predicted_volatility"]
        .between(train_labels.min(), train_labels.max())
        .all()
    )
    for _, split in actual.groupby("is_test"):
        assert rmse(split["predicted_volatility"] - split["label"]) < rmse(
            train_labels.mean() - split["label"]
        )


@pytest.mark.slow
def test_backtest_trains_each_fold_on_preceding_periods(spark, medium_data, tmp_path):
    folds = (
        models.walk_forward_backtest(spark, medium_data, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    examples = query_expected(medium_data, models_sql.VOLATILITY_EXAMPLES)
    assert sorted(folds["fold"]) == [1, 2, 3, 4]
    for fold in folds.itertuples():
        start, end = (
            period * len(examples) // 5 for period in (fold.fold, fold.fold + 1)
        )
        test = examples[start:end]
        predictions = to_sorted_pandas(
            spark.read.parquet(f"{tmp_path}/fold={fold.fold}")
        )
        assert (fold.train_rows, fold.test_rows) == (start, end - start)
        assert (fold.first_test_hour, fold.last_test_hour) == (
            test["hour_bucket"].min(),
            test["hour_bucket"].max(),
        )
        assert fold.baseline_rmse == pytest.approx(
            rmse(test["label"] - examples[:start]["label"].mean())
        )
        np.testing.assert_allclose(predictions["label"], test["label"], rtol=1e-9)
        errors = predictions["prediction"] - predictions["label"]
        assert (fold.rmse, fold.mae) == pytest.approx(
            (rmse(errors), errors.abs().mean())
        )
    assert folds["rmse"].mean() < folds["baseline_rmse"].mean()


@pytest.mark.slow
def test_classifier_summary_matches_saved_predictions(spark, medium_data, tmp_path):
    dataset = bars.hourly_ml_dataset(spark, medium_data)
    summary = (
        models.hourly_classifier_comparison(spark, medium_data, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    examples = to_sorted_pandas(dataset).dropna(
        subset=[name for name in comparison.FEATURES if name != "is_anomaly"]
    )
    train = examples[: len(examples) * 4 // 5]
    test = examples[len(examples) * 4 // 5 :]
    assert len(summary) == 2 * len(build_classifiers())
    for row in summary.itertuples():
        predictions = pd.read_parquet(
            comparison.get_prediction_path(str(tmp_path), row.label, row.model)
        )
        assert list(predictions.sort_values("hour_bucket")["label"]) == list(
            test[row.label]
        )
        assert (row.train_rows, row.test_rows, row.feature_count) == (
            len(train),
            len(test),
            28,
        )
        assert row.positive_rate_train == pytest.approx(train[row.label].mean())
        assert row.baseline_accuracy == pytest.approx(
            (test[row.label] == (train[row.label].mean() > 0.5)).mean()
        )
        assert row.accuracy == pytest.approx(
            (predictions["label"] == predictions["prediction"]).mean()
        )
        assert row.auc == pytest.approx(
            auc(predictions["label"], predictions["probability"].str[1])
        )
        assert row.tp + row.fp + row.tn + row.fn == len(test)
    assert summary.query("label == 'next_24h_volatility_spike'")["auc"].max() > 0.55
    (report_path,) = tmp_path.glob("summary/*.csv")
    ranked_summary = summary.sort_values(["label", "auc"], ascending=[True, False])
    assert list(pd.read_csv(report_path)["model"]) == list(ranked_summary["model"])


@pytest.mark.slow
def test_regressor_summary_matches_saved_predictions(spark, medium_data, tmp_path):
    summary = models.volatility_regressor_comparison(
        spark, medium_data, str(tmp_path)
    ).collect()
    target = "next_24h_realized_volatility"
    examples = query_expected(medium_data, models_sql.DATASET_WITH_VOLATILITY)
    labels = examples.dropna(
        subset=[target, *set(comparison.FEATURES) - {"is_anomaly"}]
    )[target]
    train = labels[: len(labels) * 4 // 5]
    test = labels[len(labels) * 4 // 5 :]
    for row in summary:
        prediction_path = comparison.get_prediction_path(
            str(tmp_path), target, row.model
        )
        predictions = pd.read_parquet(prediction_path).sort_values("hour_bucket")
        actual = predictions["actual_realized_volatility"]
        predicted = predictions["predicted_realized_volatility"]
        np.testing.assert_allclose(actual, test, rtol=1e-9)
        assert (row.label, row.train_rows, row.test_rows, row.feature_count) == (
            target,
            len(train),
            len(test),
            28,
        )
        assert row.risk_threshold == pytest.approx(
            np.quantile(train, 0.75, method="inverted_cdf")
        )
        assert list(predictions["predicted_high_risk"]) == list(
            predicted >= row.risk_threshold
        )
        assert row.rmse == pytest.approx(rmse(predicted - actual))
        assert row.r2 == pytest.approx(1 - row.rmse**2 / actual.var(ddof=0))
    rmse_by_model = {row.model: row.rmse for row in summary}
    assert list(rmse_by_model.values()) == sorted(rmse_by_model.values())
    assert rmse_by_model["random_forest"] < rmse(test - train.mean())


@pytest.mark.slow
def test_streaming_scores_match_batch_scores(spark, awkward_data, tmp_path):
    start = parse_utc("2026-01-04 00:00")
    bars_df = read_table(spark, awkward_data, "hourly_bars")
    model = RiskModel.fit(
        apply_per_pair(bars_df.where(col("hour_bucket") < start), volatility_examples),
        "random_forest",
    )
    model.save(spark, str(tmp_path / "model"))
    scorer = RiskScorer(spark, str(tmp_path / "model"), str(tmp_path / "stream"), start)
    for stream in replay(
        spark,
        [build_replay_source(awkward_data, "hourly_bars")],
        "hour_bucket",
        batch_rows=400,
    ):
        crash_before_commit(scorer.job(stream))
        scorer.job(stream).drain()
    output_df = scorer.read().where(
        "model_name = 'random_forest' AND created_at IS NOT NULL"
    )
    streaming_scores = output_df.drop("model_name", "created_at")
    batch_scores = model.score(apply_per_pair(bars_df, with_features)).where(
        col("hour_bucket") >= start
    )
    assert_same_rows(streaming_scores, batch_scores.select(*streaming_scores.columns))


@pytest.mark.slow
def test_streaming_model_trains_only_on_bars_before_scoring_starts(spark, small_data):
    actual = models.stream_risk_scoring(spark, small_data)
    assert_same_rows(
        actual.select(actual.columns[:4]),
        run_sql(small_data, models_sql.BARS_SCORED_LIVE),
    )
    assert_same_rows(
        actual.select("risk_threshold").distinct(),
        run_sql(small_data, models_sql.LIVE_RISK_THRESHOLD),
    )


def test_price_model_predicts_only_test_days(spark, small_data):
    actual = models.daily_price_model(spark, small_data)
    assert_same_rows(
        actual.select("event_time", "actual_price"),
        run_sql(small_data, models_sql.COMPLETE_PRICE_DAYS),
    )
    daily_prices = actual.toArrow().to_pandas()
    train = daily_prices.query("not is_test")
    test = daily_prices.query("is_test")
    assert 0.05 < len(test) / len(daily_prices) < 0.35
    assert train[["predicted_price", "error_usd", "accuracy_pct"]].isna().all(axis=None)
    assert (
        test["predicted_price"]
        .between(train["actual_price"].min(), train["actual_price"].max())
        .all()
    )
    np.testing.assert_allclose(
        test["error_usd"], (test["actual_price"] - test["predicted_price"]).abs()
    )
    np.testing.assert_allclose(
        test["accuracy_pct"], 100 - 100 * test["error_usd"] / test["actual_price"]
    )


@pytest.fixture
def fused_days(spark):
    rows = [
        (
            f"{parse_utc('00:00') - timedelta(days=day):%Y-%m-%d}",
            day,
            day - 1,
            1.0,
            50.0 + 3 * day,
        )
        for day in range(60)
    ]
    schema = "join_date string, tx_count int, tx_count_lag_1 int, adj_close double, close double"
    return create_local_dataframe(spark, rows, schema)


def test_price_model_uses_available_columns(fused_days):
    dataset = DailyPriceDataset.split(fused_days)
    assert dataset.features == ["tx_count", "tx_count_lag_1"]
    assert to_sorted_tuples(
        dataset.rows.where("tx_count = 0").select("event_time", "label")
    ) == [(parse_utc("00:00"), 50.0)]


@pytest.mark.parametrize(
    ("thin_out", "complaint"),
    [
        (lambda df: df.drop("close", "adj_close"), "price"),
        (lambda df: df.drop("tx_count_lag_1"), "2 features"),
        (lambda df: df.where("tx_count < 9"), "10 complete days"),
    ],
)
def test_price_model_rejects_insufficient_data(fused_days, thin_out, complaint):
    with pytest.raises(InsufficientDataError, match=complaint):
        DailyPriceDataset.split(thin_out(fused_days))


@pytest.mark.slow
def test_tuning_reports_every_regressor_with_parameters_from_its_grid(
    spark, small_data
):
    metrics = {
        row.model_name: row
        for row in models.price_model_tuning(spark, small_data).collect()
    }
    split_counts = dict(
        to_sorted_tuples(
            models.daily_price_model(spark, small_data).groupBy("is_test").count()
        )
    )
    assert set(metrics) == set(build_search_spaces())
    for name, (_, grid) in build_search_spaces().items():
        row, best_params = metrics[name], json.loads(metrics[name].best_params)
        assert best_params.keys() == grid.keys() and all(
            best_params[param] in grid[param] for param in grid
        )
        assert (row.train_rows, row.test_rows, row.feature_count) == (
            split_counts[False],
            split_counts[True],
            4,
        )
        assert 0 < row.mae <= row.rmse


@pytest.mark.slow
def test_tuning_recovers_synthetic_linear_relationship(fused_days):
    metrics = {
        row.model_name: row
        for row in tune_price_models(DailyPriceDataset.split(fused_days)).collect()
    }
    assert all(row.r2 > 0.9 for row in metrics.values())
    assert json.loads(metrics["linear_regression"].best_params) == {"regParam": 1.0}
