"""OHLC price bars, parsed from archive lines or resampled from ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    sqrt,
    trim,
    when,
)

from tickweave.functions.clock import FIVE_MINUTES, shift_time, utc_date, utc_hour
from tickweave.functions.fields import epoch_in_either_unit, finite_number, whole_number
from tickweave.functions.numbers import is_positive, log_return, simple_return
from tickweave.functions.rolling import calendar_window
from tickweave.operators.columns import deduplicate_by_key, named
from tickweave.operators.series import Series, apply_per_series
from tickweave.operators.ticks import filter_priced_ticks

BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "trade_count",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
)


def parse_bars(lines: DataFrame) -> DataFrame:
    """Parse lines into typed bars and deduplicate by symbol and open time (to the second), keeping the first line.

    Lines without a parseable open time, such as headers, are dropped.
    """
    value_cols = {
        name: (whole_number if name == "trade_count" else finite_number)(trim(name))
        for name in BAR_VALUE_COLUMNS
    }
    time_cols = {
        "hour_bucket": _parse_archive_time("open_time"),
        "close_time_ts": _parse_archive_time("close_time"),
    }
    bars = lines.select("line_id", "symbol", *named(time_cols | value_cols)).filter(
        col("hour_bucket").isNotNull()
    )
    return deduplicate_by_key(bars, ["symbol", "hour_bucket"], "line_id").drop(
        "line_id"
    )


def compute_daily_returns(lines: DataFrame) -> DataFrame:
    """Parse each symbol's closing prices from daily archive lines and add same-day and next-day returns."""
    fields = {
        "date": utc_date(_parse_archive_time("open_time")),
        "close": finite_number(trim("close")),
    }
    closes = lines.select("line_id", "symbol", *named(fields)).filter(
        col("date").isNotNull()
    )
    daily_df = deduplicate_by_key(closes, ["symbol", "date"], "line_id").drop("line_id")
    window = calendar_window("date", ["symbol"])
    close = col("close")
    prev_close = lag(close).over(window)
    next_close = lead(close).over(window)
    return daily_df.withColumns(
        {
            "prev_price": prev_close,
            "daily_return": simple_return(close, prev_close),
            "next_daily_return": simple_return(next_close, close),
        }
    )


def profile_archives(lines: DataFrame) -> DataFrame:
    """Count unparseable lines, duplicates and distinct bars per archive, and report its time range."""
    archive_keys = ["symbol", "bar_interval", "archive_month"]
    counts_df = lines.groupBy(
        *archive_keys, _parse_archive_time("open_time").alias("time")
    ).agg(count("*").alias("lines"))
    has_valid_time = col("time").isNotNull()
    line_count = col("lines")
    return counts_df.groupBy(*archive_keys).agg(
        F.sum(line_count).alias("line_count"),
        F.sum(when(has_valid_time, 0).otherwise(line_count)).alias("unreadable_lines"),
        F.sum(when(has_valid_time, line_count - 1).otherwise(0)).alias(
            "repeated_lines"
        ),
        count("time").alias("row_count"),
        F.min("time").alias("min_hour"),
        F.max("time").alias("max_hour"),
    )


def slot_bars(slots: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Convert per-slot aggregates of priced ticks to OHLC bars with start and end times."""
    columns = {
        "bar_start": col("slot"),
        "bar_end": shift_time("slot", seconds),
        "open": col("first_price"),
        "high": col("max_price"),
        "low": col("min_price"),
        "close": col("latest_price"),
    }
    return slots.select("symbol", "type", *named(columns), "tick_count")


def resample_ticks_hourly(ticks: DataFrame) -> DataFrame:
    """Resample ticks with positive prices to hourly bars with close-to-close log returns and realized volatility.

    A single lag serves both metrics: within an hour it gives the tick's return, and for the
    hour's first tick it gives the previous bar's close.
    """
    price = col("avg_price")
    time = col("window_start")

    def with_previous_tick(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "price_before": lag(price).over(window),
                "time_before": lag(time).over(window),
            }
        )

    def aggregate_hourly(df: DataFrame, series: Series) -> DataFrame:
        lagged_df = series.slide(df, [time], with_previous_tick, before=1).withColumn(
            "hour_bucket", utc_hour(time)
        )
        tick_return = when(
            col("time_before") >= col("hour_bucket"),
            log_return(price, col("price_before")),
        )
        close = max_by(price, time)
        return lagged_df.groupBy("symbol", "type", "hour_bucket").agg(
            min_by(price, time).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            close.alias("close"),
            count("*").alias("tick_count"),
            log_return(close, min_by("price_before", time)).alias("log_return"),
            sqrt(F.sum(tick_return * tick_return)).alias("realized_volatility"),
        )

    valid_df = (
        filter_priced_ticks(ticks)
        .filter(is_positive(price))
        .select("symbol", "type", time, price)
    )
    return apply_per_series(valid_df, ["symbol", "type"], aggregate_hourly)


def _parse_archive_time(field: str) -> Column:
    return epoch_in_either_unit(trim(field))
