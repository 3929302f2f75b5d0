"""Helpers for building small test tables. All data is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas
from tickweave.sources.files import create_local_dataframe


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2026-01-15 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-01-15 {text}"
    ).replace(tzinfo=UTC)


def make_ticks_df(
    spark: SparkSession, *ticks: tuple[str | None, str, float | None, str]
) -> DataFrame:
    """Build a ticks DataFrame from (symbol, type, price, time) tuples."""
    rows = [
        (symbol, kind, price, parse_utc(event_time), None)
        for symbol, kind, price, event_time in ticks
    ]
    return create_local_dataframe(spark, rows, schemas.TICKS)


def make_quote(
    message_id: int,
    received_at: str,
    symbol: str,
    price: float,
    event_time: str,
    kind: str = "hk_stock",
) -> tuple:
    """Build a quote topic row with a JSON payload."""
    payload = {
        "symbol": symbol,
        "price": price,
        "timestamp": f"{parse_utc(event_time):%Y-%m-%d %H:%M:%S}",
        "type": kind,
    }
    return message_id, parse_utc(received_at), json.dumps(payload)


def make_transaction(
    event_time: str,
    fee: float | None = 1.0,
    folder: str | None = None,
    chain: str = "btc",
) -> tuple:
    """Build a raw transaction row. The partition date (`folder`) defaults to the transaction date."""
    return (
        1,
        chain,
        parse_utc(folder or event_time).date(),
        parse_utc(event_time).date(),
        parse_utc(event_time),
        100,
        fee,
        10.0,
        9.0,
    )
