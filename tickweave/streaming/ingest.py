"""Streaming jobs that ingest the quote, mini-ticker and trade feeds into the tick table.

Invalid messages are skipped without failing the stream. Late messages are never dropped, because keys are
deduplicated against the table itself rather than within a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickweave import schemas
from tickweave.operators.feeds import (
    filter_valid_quotes,
    decode_quotes,
    parse_mini_ticker_ticks,
    parse_trade_ticks,
)
from tickweave.sources.files import as_struct
from tickweave.sources.tick_table import TickTable
from tickweave.streaming.batches import BatchOutput
from tickweave.streaming.jobs import StreamJob


def rejected_quotes(spark: SparkSession, folder: str) -> BatchOutput:
    """Return the quote feed's dead-letter table under ``folder``, which holds rejected messages and their reasons."""
    return BatchOutput(
        spark, f"{folder}/rejected", f"{schemas.QUOTE_MESSAGES}, rejection string"
    )


def quote_feed(messages: DataFrame, table: TickTable, folder: str) -> StreamJob:
    """Build a job that inserts valid quotes and writes invalid ones to the dead-letter table."""
    rejected = rejected_quotes(messages.sparkSession, folder)

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        quotes.persist()
        try:
            table.insert_absent(filter_valid_quotes(quotes))
            rejected.put(
                quotes.filter(col("rejection").isNotNull()).select(
                    *as_struct(rejected.schema).names
                ),
                batch_id,
            )
        finally:
            quotes.unpersist()

    rejected_payload = when(col("rejection").isNotNull(), col("payload"))
    return StreamJob(
        decode_quotes(messages).withColumn("payload", rejected_payload),
        process_batch,
        f"{folder}/progress",
    )


def mini_ticker_feed(
    frames: DataFrame, assets: DataFrame, table: TickTable, folder: str
) -> StreamJob:
    """Build a job that inserts ticks for the tracked pairs from crypto mini-ticker frames."""
    return _build_insert_job(parse_mini_ticker_ticks(frames, assets), table, folder)


def trade_feed(frames: DataFrame, table: TickTable, folder: str) -> StreamJob:
    """Build a job that inserts trades from US stock feed frames."""
    return _build_insert_job(parse_trade_ticks(frames), table, folder)


def _build_insert_job(ticks: DataFrame, table: TickTable, folder: str) -> StreamJob:
    return StreamJob(
        ticks,
        lambda batch_df, batch_id: table.insert_absent(batch_df),
        f"{folder}/progress",
    )
