"""Input sources and scratch sinks shared across queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas
from tickweave.operators.datasets import DEFAULT_CHAIN
from tickweave.sources.archives import (
    ALL_ARCHIVES,
    ArchiveSelection,
    write_archive_tree,
)
from tickweave.sources.files import read_table, table_path
from tickweave.sources.serving import ServingStore, open_store
from tickweave.sources.tick_table import FolderTickTable
from tickweave.sources.transactions import read_transactions, write_transaction_tree
from tickweave.streaming.jobs import stream_parquet
from tickweave.streaming.replay import DEFAULT_BATCH_ROWS, ReplaySource, replay
from tickweave.workspace import create_scratch_dir

# Default refresh time for live summaries, fixed so that query results are reproducible.
REFRESH_TIME = datetime(2026, 1, 15, 20, tzinfo=UTC)


def transaction_source_path(data_dir: str) -> str:
    """Return the path of the raw transactions table."""
    return table_path(data_dir, "chain_transactions")


def read_default_chain_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transactions for the default chain."""
    return read_transactions(spark, transaction_source_path(data_dir), DEFAULT_CHAIN)


def stage_transaction_tree(spark: SparkSession, data_dir: str) -> str:
    """Stage the transactions partitioned by chain and day, and return the root directory."""
    root = create_scratch_dir(spark, "transactions")
    write_transaction_tree(read_table(spark, data_dir, "chain_transactions"), root)
    return root


def stage_archive_tree(
    spark: SparkSession,
    data_dir: str,
    interval: str = "1h",
    selection: ArchiveSelection = ALL_ARCHIVES,
) -> str:
    """Stage the selected archives as headerless CSV files and return the root directory."""
    root = create_scratch_dir(spark, "archives")
    write_archive_tree(
        read_table(spark, data_dir, "kline_rows").filter(selection.holds(interval)),
        root,
    )
    return root


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream directly from its source path."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), schemas.INPUT_TABLES[table_name]
    )


def build_replay_source(
    data_dir: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ReplaySource:
    """Build a replay source from an input table."""
    return ReplaySource(
        table_path(data_dir, table_name), schemas.INPUT_TABLES[table_name], transform
    )


def replay_quote_batches(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> Iterator[DataFrame]:
    """Replay the quote topic in batches ordered by message ID."""
    return replay(
        spark,
        [build_replay_source(data_dir, "quote_messages")],
        "message_id",
        batch_rows,
    )


def replay_frame_batches(
    spark: SparkSession, data_dir: str, feed: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> Iterator[DataFrame]:
    """Replay one socket feed in batches ordered by frame ID."""
    source = build_replay_source(
        data_dir, "socket_frames", lambda frames: frames.filter(frames["feed"] == feed)
    )
    return replay(spark, [source], "frame_id", batch_rows)


def create_scratch_store(spark: SparkSession) -> ServingStore:
    """Create an empty serving store in a scratch directory."""
    return open_store(spark, {"serving.folder": create_scratch_dir(spark, "serving")})


def create_scratch_tick_table(spark: SparkSession, data_dir: str) -> FolderTickTable:
    """Create a tick table seeded with the existing ticks, leaving the source files unchanged."""
    return FolderTickTable(
        spark, create_scratch_dir(spark, "ticks"), table_path(data_dir, "price_ticks")
    )
