"""Feed queries for publishing quotes, ingesting ticks and consuming the quote topic."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators.feeds import (
    MINI_TICKER_FEED,
    TRADE_FEED,
    audit_quotes,
    encode_quotes,
    with_quote_fields,
)
from tickweave.plans.market import backfill_stock_history
from tickweave.queries.inputs import (
    replay_frame_batches,
    replay_quote_batches,
    create_scratch_tick_table,
    build_replay_source,
)
from tickweave.sources.files import read_table
from tickweave.sources.tick_table import TickTable
from tickweave.sources.topics import write_lines
from tickweave.streaming import ingest
from tickweave.streaming.jobs import StreamJob, drain_streams
from tickweave.streaming.quotes import (
    DEDUP_STATE_TTL,
    AsReceivedSummary,
    QuoteDeduplicator,
)
from tickweave.streaming.replay import DEFAULT_BATCH_ROWS, replay
from tickweave.workspace import create_scratch_dir

FeedJobFactory = Callable[[DataFrame, TickTable, str], StreamJob]


def quote_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Asian market quotes and return the JSON messages with their decoded fields."""
    messages = encode_quotes(
        read_table(spark, data_dir, "price_ticks"),
        read_table(spark, data_dir, "asset_meta"),
    )
    return with_quote_fields(
        write_lines(messages, create_scratch_dir(spark, "quote-topic"))
    )


def quote_topic_ingest(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Ingest the quote topic and return the updated tick table."""
    return _ingest(
        spark,
        data_dir,
        replay_quote_batches(spark, data_dir, batch_rows),
        ingest.quote_feed,
    )


def mini_ticker_ingest(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Ingest watchlist pairs from the crypto mini-ticker feed and return the updated tick table."""

    def build_feed_job(frames: DataFrame, table: TickTable, work_dir: str) -> StreamJob:
        return ingest.mini_ticker_feed(
            frames, read_table(spark, data_dir, "asset_meta"), table, work_dir
        )

    return _ingest(
        spark,
        data_dir,
        replay_frame_batches(spark, data_dir, MINI_TICKER_FEED, batch_rows),
        build_feed_job,
    )


def trade_feed_ingest(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Ingest trades from the US stock feed and return the updated tick table."""
    return _ingest(
        spark,
        data_dir,
        replay_frame_batches(spark, data_dir, TRADE_FEED, batch_rows),
        ingest.trade_feed,
    )


def stock_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing ticks from five-minute stock history and return the updated tick table."""
    table = create_scratch_tick_table(spark, data_dir)
    backfill_stock_history(
        read_table(spark, data_dir, "stock_history"),
        table,
        create_scratch_dir(spark, "backfill"),
    )
    return table.read()


def quote_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quote messages by arrival hour and ingestion outcome."""
    return audit_quotes(
        read_table(spark, data_dir, "quote_messages"),
        read_table(spark, data_dir, "price_ticks"),
    )


def stream_quote_dedupe(
    spark: SparkSession,
    data_dir: str,
    delay: timedelta = DEDUP_STATE_TTL,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Deduplicate the quote stream, retaining each key's state only for ``delay``."""
    deduplicator = QuoteDeduplicator(
        spark, create_scratch_dir(spark, "quote-dedupe"), delay
    )
    drain_streams(replay_quote_batches(spark, data_dir, batch_rows), deduplicator.job)
    deduplicator.report()
    return deduplicator.read()


def stream_summary_as_received(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Return the point-in-time quote summaries for every five-minute refresh."""
    summary = AsReceivedSummary(spark, create_scratch_dir(spark, "as-received"))
    drain_streams(
        replay(
            spark,
            [build_replay_source(data_dir, "quote_messages")],
            "received_at",
            batch_rows,
        ),
        summary.job,
    )
    summary.close()
    return summary.read()


def _ingest(
    spark: SparkSession,
    data_dir: str,
    batches: Iterable[DataFrame],
    feed: FeedJobFactory,
) -> DataFrame:
    table = create_scratch_tick_table(spark, data_dir)
    work_dir = create_scratch_dir(spark, "feed")
    drain_streams(batches, lambda stream: feed(stream, table, work_dir))
    return table.read()
