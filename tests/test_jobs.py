"""Tests for job outputs, reporting, input validation, and stop/resume behaviour of the entry points."""

from __future__ import annotations

import logging
import threading
import time
from datetime import date

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import avg, coalesce, col

from tests.awkward import write_empty_tables, write_table
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.rows import parse_utc, make_quote, make_transaction
from tickweave import cli
from tickweave.functions.clock import DayRange
from tickweave.operators.columns import MissingColumnsError
from tickweave.plans import (
    chain,
    daily_chain,
    hourly_risk,
    market,
    publishing,
    research,
)
from tickweave.plans.dashboards import Dashboard, MissingTableError
from tickweave.plans.live_market import LiveMarketJob
from tickweave.plans.stages import StageFailedError
from tickweave.queries import bars_sql, chain_sql, feeds_sql, runs, runs_sql, scores
from tickweave.queries.inputs import (
    stage_archive_tree,
    create_scratch_tick_table,
    transaction_source_path,
)
from tickweave.schemas import TRANSACTIONS
from tickweave.sources import serving
from tickweave.sources.files import (
    create_local_dataframe,
    read_table,
    table_path,
    write_parquet,
)
from tickweave.sources.serving import FolderStore


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "serving"))


@pytest.fixture
def daily_job(spark, small_data, store, tmp_path):
    ticks = read_table(spark, small_data, "price_ticks")
    source = transaction_source_path(small_data)
    return daily_chain.DailyChainJob(
        spark, source, ticks, str(tmp_path / "job"), store, runs.ALL_DAYS
    )


def test_raw_range_load_is_idempotent(spark, tiny_data, tmp_path):
    for _ in range(2):
        raw_df = chain.load_raw_range(
            spark,
            transaction_source_path(tiny_data),
            str(tmp_path),
            DayRange(date(2026, 1, 3), 2),
        )
    expected_sql = f"FROM {chain_sql.BTC_TRANSACTIONS} WHERE s3_date IN ('2026-01-03', '2026-01-04')"
    assert_same_rows(raw_df, run_sql(tiny_data, expected_sql))


def test_invalid_inputs_raise_without_writing_output(spark, store, tmp_path):
    source = str(tmp_path / "source")
    output = str(tmp_path / "out")
    invalid_df = write_parquet(
        create_local_dataframe(spark, [make_transaction("10:00")], TRANSACTIONS).drop(
            "date"
        ),
        source,
    )
    for job in (chain.load_raw_range, chain.summarise_dates):
        with pytest.raises(MissingColumnsError, match="transactions: date$"):
            job(spark, source, output)
    for build_features in (chain.build_basic_features, chain.build_rich_features):
        with pytest.raises(MissingColumnsError, match="daily summary: date, tx_count$"):
            build_features(invalid_df, output)
    with pytest.raises(
        MissingColumnsError,
        match="date, tx_count, tx_count_7d_avg, tx_count_daily_change_pct, is_anomaly",
    ):
        publishing.publish_chain_metrics(invalid_df, store)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        chain.summarise_dates(spark, str(tmp_path / "nowhere"), output)
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


def test_analyst_table_has_all_features_and_exports_one_sorted_csv(
    spark, small_data, tmp_path
):
    source = transaction_source_path(small_data)
    features_df = chain.build_analyst_features(
        spark, source, f"{tmp_path}/parquet", f"{tmp_path}/csv"
    )
    (csv_path,) = tmp_path.glob("csv/*.csv")
    exported = pd.read_csv(csv_path)
    assert list(exported.columns) == features_df.columns
    assert {
        "avg_fee",
        "tx_count_7d_zscore",
        "is_weekend",
        "is_low_drop",
        "total_fee_7d_zscore",
    } <= set(features_df.columns)
    assert (
        len(exported) == features_df.count()
        and exported["date"].is_monotonic_increasing
    )


@pytest.mark.usefixtures("as_if_large")
def test_daily_returns_export_is_sorted_by_symbol_and_date(spark, small_data, tmp_path):
    klines_df = read_table(spark, small_data, "kline_rows")
    returns_df = market.build_daily_returns(
        klines_df, f"{tmp_path}/parquet", f"{tmp_path}/csv"
    )
    exported = pd.concat(map(pd.read_csv, sorted(tmp_path.glob("csv/*.csv"))))
    sorted_keys = sorted((row.symbol, str(row.date)) for row in returns_df.collect())
    assert list(zip(exported["symbol"], exported["date"])) == sorted_keys


def test_hourly_dataset_applies_quantile_and_logs_profile(
    spark, small_data, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tickweave")
    features_df = chain.build_hourly_features(
        spark, transaction_source_path(small_data), f"{tmp_path}/chain"
    )
    bars_df = read_table(spark, small_data, "hourly_bars")
    dataset = market.build_hourly_dataset(
        features_df, bars_df, f"{tmp_path}/dataset", quantile=0.9
    )
    assert dataset.agg(avg("next_24h_volatility_spike")).first()[0] == pytest.approx(
        0.1, abs=0.02
    )
    assert (
        f"'row_count': {dataset.count()}" in caplog.text
        and "volatility_threshold" in caplog.text
    )


def test_stock_history_backfill_is_idempotent(spark, awkward_data, tmp_path):
    table = create_scratch_tick_table(spark, awkward_data)
    history = read_table(spark, awkward_data, "stock_history")
    first, second = (
        to_sorted_tuples(market.backfill_stock_history(history, table, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second and [symbol for symbol, _ in first] == ["AAA", "BBB"]
    assert_same_rows(
        table.read(), run_sql(awkward_data, feeds_sql.STOCK_HISTORY_BACKFILL)
    )


def test_published_predictions_share_load_time_and_overwrite_previous_load(
    spark, tiny_data, store
):
    scores_df = read_table(spark, tiny_data, "classifier_scores").repartition(4)
    publishing.publish_spike_predictions(scores_df, store, "first")
    published_df = publishing.publish_spike_predictions(scores_df, store, "second")
    ((model_name, load_time, row_count),) = (
        published_df.groupBy("model_name", "created_at").count().collect()
    )
    assert (model_name, row_count) == (
        "second",
        scores_df.count(),
    ) and load_time is not None


def test_dashboard_panels_filter_by_series(spark, small_data):
    for query_panels, series in (
        (scores.spike_dashboard_panels, "predicted_high_risk"),
        (scores.volatility_dashboard_panels, "actual_realized_volatility_pct"),
    ):
        series_df = query_panels(spark, small_data, series)
        assert_same_rows(
            series_df, query_panels(spark, small_data).where(col("series") == series)
        )
        times = [row.time for row in series_df.collect() if row.time]
        assert times and times == sorted(times)
        with pytest.raises(ValueError, match="choose from market_close"):
            query_panels(spark, small_data, "no such series")


def test_research_job_logs_failed_stage_resumes_and_exports_three_tables(
    spark, tiny_data, tmp_path, caplog
):
    args = [
        "research",
        "--source",
        transaction_source_path(tiny_data),
        "--output",
        str(tmp_path),
        "--archives",
    ]
    assert (
        cli.main([*args, f"{tmp_path}/nowhere"]) == 1
        and "stage 'returns' failed" in caplog.text
    )
    skip_flags = [f"--skip-{stage}" for stage in research.STAGES[:3]]
    assert (
        cli.main([*args, stage_archive_tree(spark, tiny_data, "1d"), *skip_flags]) == 0
    )
    expected = run_sql(tiny_data, runs_sql.FEATURE_RETURN_CORRELATIONS)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/correlations"), expected)
    assert {file.parent.name for file in tmp_path.glob("csv/*/*.csv")} == {
        "summary",
        "features",
        "returns",
    }


def test_daily_run_returns_all_days_with_predictions_for_a_subset(spark, small_data):
    daily_df = runs.daily_chain_run(spark, small_data)
    expected = run_sql(small_data, runs_sql.PUBLISHED_DAYS)
    assert_same_rows(daily_df.drop("predicted_price", "error_usd"), expected)
    test_rows = daily_df.dropna(subset="predicted_price").collect()
    assert 0 < len(test_rows) < expected.num_rows / 2
    assert all(
        row.error_usd == abs(row.btc_avg_price - row.predicted_price)
        for row in test_rows
    )


def test_daily_job_can_resume_after_every_stage(
    spark, small_data, daily_job, configure
):
    expected = runs.daily_chain_run(spark, small_data).toArrow()
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    for stage in daily_chain.STAGES:
        daily_job.run(skip=set(daily_chain.STAGES) - {stage})
    assert_same_rows(daily_job.overview(), expected)


def test_daily_job_stops_at_failed_stage(spark, daily_job, tmp_path):
    spark.range(3).write.parquet(f"{daily_job.output}/summary")
    with pytest.raises(
        StageFailedError, match="'features' failed: missing in the daily summary"
    ) as exc_info:
        daily_job.run(skip=["raw", "summary"])
    assert exc_info.value.stage == "features"
    assert not (tmp_path / "serving").exists()
    with pytest.raises(ValueError, match="cannot skip everything"):
        daily_job.run(skip=["everything"])


@pytest.mark.slow
def test_hourly_job_resumes_and_publishes_test_hours_for_both_targets(
    spark, small_data, store, tmp_path
):
    source = transaction_source_path(small_data)
    archives = stage_archive_tree(spark, small_data)
    job = hourly_risk.HourlyRiskJob(
        spark, source, archives, str(tmp_path / "job"), store
    )
    with pytest.raises(StageFailedError, match="'dataset' failed"):
        job.run()
    expected = runs.hourly_volatility_run(spark, small_data, job.output)
    job.run(skip=hourly_risk.STAGES[:-2])

    published_df = job.overview()
    assert_same_rows(published_df, expected)
    for target, sql in (
        ("next_24h_volatility_spike", runs_sql.SPIKE_TEST_HOURS),
        ("next_24h_realized_volatility", runs_sql.VOLATILITY_TEST_HOURS),
    ):
        test_hours = run_sql(small_data, sql)
        assert_same_rows(
            published_df.where(col("target") == target).select(test_hours.column_names),
            test_hours,
        )
    expected_flag = coalesce(
        col("spike_probability") > 0.5,
        col("predicted_volatility") >= col("risk_threshold"),
    )
    flag_matches = expected_flag == (col("predicted_flag") == 1)
    assert set(to_sorted_tuples(published_df.select("model_name", flag_matches))) == {
        ("boosted_trees", True)
    }
    assert len(list(tmp_path.glob("job/*/predictions/*/*/_SUCCESS"))) == 8
    assert len(list(tmp_path.glob("job/*/summary/*.csv"))) == 2


@pytest.fixture
def broken_quote_feed(spark, tmp_path):
    write_empty_tables(str(tmp_path))
    trade = (
        1,
        "trade",
        parse_utc("2999-01-01 00:00"),
        '[{"T": "t", "S": "A", "p": 2.0}]',
    )
    write_table(str(tmp_path), "socket_frames", [trade])
    (tmp_path / "quote_messages.parquet").write_text("corrupted on purpose")
    return str(tmp_path)


def test_cli_runs_daily_job_with_skip_flags(spark, tiny_data, store, tmp_path, caplog):
    args = [
        "daily",
        "--source",
        transaction_source_path(tiny_data),
        "--output",
        str(tmp_path),
    ]
    args += ["--start", "2026-01-02", "--days", "3"]
    settings = [
        f"--set=serving.folder={tmp_path}/serving",
        f"--set=ticks.folder={tmp_path}/ticks",
    ]
    assert cli.main(args) == 1
    assert "missing settings" in caplog.text
    assert cli.main([*args, *settings, "--skip-raw"]) == 1
    assert "stage 'summary' failed" in caplog.text
    assert cli.main([*args, *settings, "--skip-fusion", "--skip-model"]) == 0
    assert store.read(serving.CHAIN_METRICS).count() >= 3
    assert [path.name for path in (tmp_path / "serving").iterdir()] == ["chain_metrics"]


def test_cli_backfills_and_refreshes_shared_tick_table(
    spark, tiny_data, store, tmp_path
):
    table_names = ("stock_history", "quote_messages", "socket_frames", "asset_meta")
    history, quotes, frames, assets = (
        table_path(tiny_data, name) for name in table_names
    )
    settings = [
        f"--set=serving.folder={tmp_path}/serving",
        f"--set=ticks.folder={tmp_path}/ticks",
    ]
    assert (
        cli.main(
            [
                "backfill",
                "--history",
                history,
                "--report",
                f"{tmp_path}/report",
                *settings,
            ]
        )
        == 0
    )
    feed_args = ["--quotes", quotes, "--frames", frames, "--assets", assets]
    single_cycle_args = ["--cycles", "1", "--refresh-time", "2026-01-15T20:00:00"]
    assert (
        cli.main(
            [
                "live",
                *feed_args,
                "--output",
                f"{tmp_path}/feeds",
                *single_cycle_args,
                *settings,
            ]
        )
        == 0
    )
    assert store.read_refresh(serving.US_STOCK_SUMMARY, parse_utc("20:00")).count() > 0


def test_cli_loads_selected_archives(spark, small_data, tmp_path):
    filter_args = [
        "--symbols",
        "BTCUSDT",
        "--first-month",
        "2025-12",
        "--last-month",
        "2026-06",
    ]
    archives = stage_archive_tree(spark, small_data)
    assert (
        cli.main(
            [
                "load-bars",
                "--archives",
                archives,
                "--output",
                str(tmp_path),
                *filter_args,
            ]
        )
        == 0
    )
    filter_cte = "WITH kline_rows AS (FROM main.kline_rows WHERE symbol = 'BTCUSDT' AND archive_month >= '2025-12')"
    expected = run_sql(small_data, filter_cte + bars_sql.KLINE_ARCHIVE_LOAD)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_cli_publishes_quotes(spark, tiny_data, tmp_path):
    polled_path = table_path(tiny_data, "price_ticks")
    assets_path = table_path(tiny_data, "asset_meta")
    args = ["publish-quotes", "--polled", polled_path, "--assets", assets_path]
    assert cli.main([*args, "--quote-topic", "quotes"]) == 1
    assert cli.main([*args, "--lines", str(tmp_path)]) == 0
    assert spark.read.json(str(tmp_path)).columns == [
        "price",
        "symbol",
        "timestamp",
        "type",
    ]
