"""Queries that run each entry point end to end."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickweave.functions.clock import DayRange, utc_midnight
from tickweave.operators.datasets import DEFAULT_SYMBOL
from tickweave.operators.feeds import QUOTE_FEED, feed_messages
from tickweave.operators.market_features import SPIKE_LABEL, VOLATILITY_LABEL
from tickweave.operators.predictions import (
    BOOSTED_TREES,
    filter_model_scores,
    format_volatility_predictions,
)
from tickweave.parallel import run_concurrently
from tickweave.plans import hourly_risk, publishing
from tickweave.plans.chain import DEFAULT_HISTORY
from tickweave.plans.daily_chain import DailyChainJob
from tickweave.plans.dashboards import Dashboard
from tickweave.plans.hourly_risk import HourlyRiskJob
from tickweave.plans.live_market import LiveMarketJob
from tickweave.plans.market_service import MarketService
from tickweave.plans.refresh import MARKETS, read_refreshed_rows
from tickweave.plans.research import ResearchJob
from tickweave.queries.chain import chain_metrics_publish
from tickweave.queries.inputs import (
    REFRESH_TIME,
    stage_archive_tree,
    read_default_chain_transactions,
    replay_frame_batches,
    replay_quote_batches,
    create_scratch_store,
    create_scratch_tick_table,
    build_replay_source,
    transaction_source_path,
    stage_transaction_tree,
)
from tickweave.schemas import TICKS
from tickweave.sources import serving
from tickweave.sources.archives import ArchiveSelection
from tickweave.sources.files import create_local_dataframe, read_table
from tickweave.sources.tick_table import FolderTickTable
from tickweave.sources.transactions import write_date_folders
from tickweave.streaming.replay import DEFAULT_BATCH_ROWS, replay
from tickweave.workspace import create_scratch_dir

ALL_DAYS = DayRange.between(date.min, date.max)


def daily_chain_run(
    spark: SparkSession, data_dir: str, folders: DayRange = ALL_DAYS
) -> DataFrame:
    """Run the daily job and return each day's published chain metrics, price and price prediction."""
    ticks = read_table(spark, data_dir, "price_ticks")
    output = create_scratch_dir(spark, "daily-job")
    job = DailyChainJob(
        spark,
        transaction_source_path(data_dir),
        ticks,
        output,
        create_scratch_store(spark),
        folders,
    )
    job.run()
    return job.overview()


def hourly_volatility_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full hourly risk job and return the published spike and volatility predictions."""
    archive_root = stage_archive_tree(
        spark, data_dir, selection=ArchiveSelection([DEFAULT_SYMBOL])
    )
    output = output or create_scratch_dir(spark, "hourly-job")
    job = HourlyRiskJob(
        spark,
        transaction_source_path(data_dir),
        archive_root,
        output,
        create_scratch_store(spark),
    )
    job.run(rebuild_chain=True)
    return job.overview()


def live_market_run(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Drain all three feeds with the live job and return the summary rows it appends."""

    def replay_feed_batches(feed: str) -> Iterator[DataFrame]:
        return (
            replay_quote_batches(spark, data_dir)
            if feed == QUOTE_FEED
            else replay_frame_batches(spark, data_dir, feed)
        )

    store = create_scratch_store(spark)
    assets = read_table(spark, data_dir, "asset_meta")
    job = LiveMarketJob(
        replay_feed_batches,
        assets,
        create_scratch_tick_table(spark, data_dir),
        store,
        create_scratch_dir(spark, "live-job"),
    )
    job.run(cycles=1, first_refresh=as_of)
    return read_refreshed_rows(MARKETS, store, as_of)


def continuous_market_run(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Replay all feeds through the live service, refreshing every five minutes, and return the four summary tables."""
    store = create_scratch_store(spark)
    tick_table = FolderTickTable(spark, create_scratch_dir(spark, "ticks"))
    service = MarketService(
        read_table(spark, data_dir, "asset_meta"),
        tick_table,
        store,
        create_scratch_dir(spark, "service"),
    )
    sources = [
        build_replay_source(data_dir, name, feed_messages)
        for name in ("quote_messages", "socket_frames")
    ]
    service.work_off(replay(spark, sources, "received_at", batch_rows))
    return read_refreshed_rows(MARKETS, store)


def date_folder_chain_run(
    spark: SparkSession, data_dir: str, folders: DayRange = DEFAULT_HISTORY
) -> DataFrame:
    """Run both chain jobs on native ``date=`` partitions and return the published daily and stored hourly metrics."""
    root = create_scratch_dir(spark, "date-folder-jobs")
    store = create_scratch_store(spark)
    write_date_folders(
        read_default_chain_transactions(spark, data_dir), f"{root}/source"
    )
    daily_job = DailyChainJob(
        spark,
        f"{root}/source",
        create_local_dataframe(spark, [], TICKS),
        f"{root}/daily",
        store,
        folders,
    )
    hourly_job = HourlyRiskJob(
        spark, f"{root}/source", f"{root}/archives", f"{root}/hourly", store, folders
    )
    daily_job.run(skip=["fusion", "model"])
    hourly_job.run(skip=hourly_risk.STAGES[1:], rebuild_chain=True)

    def select_metrics(grain: str, df: DataFrame, avg_col: str) -> DataFrame:
        metric_cols = (
            "tx_count",
            "max_fee",
            "total_input_value",
            col(avg_col).alias("tx_count_avg"),
            "is_anomaly",
        )
        return df.select(lit(grain).alias("grain"), "time_bucket", *metric_cols)

    amounts_df = daily_job.stored("summary").select(
        utc_midnight("date").alias("time_bucket"), "max_fee", "total_input_value"
    )
    daily_df = select_metrics(
        "day",
        store.read(serving.CHAIN_METRICS).join(amounts_df, "time_bucket"),
        "tx_count_7d_avg",
    )
    hourly_df = hourly_job.stored("chain").withColumnRenamed(
        "hour_bucket", "time_bucket"
    )
    return daily_df.union(select_metrics("hour", hourly_df, "tx_count_24h_avg"))


def chain_research_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the research job and return the correlation between each chain feature and each pair's returns."""
    transaction_root = stage_transaction_tree(spark, data_dir)
    archive_root = stage_archive_tree(spark, data_dir, "1d")
    job = ResearchJob(
        spark, transaction_root, archive_root, create_scratch_dir(spark, "research-job")
    )
    job.run()
    return job.stored("correlations")


def dashboard_serving_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source tables for the five dashboard views and return all of the views' data points."""
    store = create_scratch_store(spark)
    tick_table = FolderTickTable(spark, create_scratch_dir(spark, "ticks"))
    table_names = (
        "price_ticks",
        "metric_history",
        "classifier_scores",
        "regressor_scores",
    )
    ticks, summaries, classifier_scores, regressor_scores = (
        read_table(spark, data_dir, name) for name in table_names
    )
    volatility = format_volatility_predictions(
        filter_model_scores(regressor_scores, VOLATILITY_LABEL, BOOSTED_TREES)
    )
    publish_tasks = [
        lambda: tick_table.insert_absent(ticks.withColumn("arrival", lit(0))),
        lambda: store.append_refreshes(serving.CRYPTO_SUMMARY, summaries),
        lambda: chain_metrics_publish(spark, data_dir, store),
        lambda: publishing.publish_spike_predictions(
            filter_model_scores(classifier_scores, SPIKE_LABEL, BOOSTED_TREES), store
        ),
        lambda: publishing.publish_volatility_predictions(volatility, store),
        lambda: publishing.publish_price_scores(regressor_scores, store),
    ]
    run_concurrently(spark, publish_tasks)
    return Dashboard(store, tick_table).points()
