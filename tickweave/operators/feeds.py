"""Convert between feed messages and ticks.

The decoders are row-wise and support both streaming and batch DataFrames. Each returns the tick columns and
``arrival``, the ordering column used to keep the first tick per key during deduplication.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    forall,
    from_json,
    inline,
    lit,
    min_by,
    nanvl,
    posexplode,
    struct,
    to_json,
    when,
)

from tickweave.functions.clock import FIVE_MINUTES, HOUR, shift_time, utc_hour
from tickweave.functions.fields import (
    epoch_milliseconds,
    finite_number,
    offset_time,
    utc_time,
)
from tickweave.functions.messages import decode_json, extract_json_string
from tickweave.functions.numbers import holds, is_finite
from tickweave.operators.assets import filter_by_watchlist
from tickweave.operators.columns import (
    with_pushdown_barrier,
    named,
    get_existing_columns,
)
from tickweave.operators.ticks import (
    CRYPTO,
    HK_STOCK,
    INDEX,
    US_STOCK,
    TickTimeRanges,
    with_is_stored,
    filter_priced_ticks,
)
from tickweave.schemas import TICK_COLUMNS, TICK_KEY
from tickweave.workspace import materialize

# The fields read from each feed. Numbers are declared as strings because feeds may quote them.
QUOTE_SCHEMA = (
    "struct<symbol: variant, price: string, timestamp: string, type: variant>"
)
MINI_TICKER_SCHEMA = "struct<s: variant, c: string, E: string>"
TRADE_SCHEMA = "struct<T: string, S: variant, p: string>"

QUOTE_FEED = "quote"
MINI_TICKER_FEED = "mini_ticker"
TRADE_FEED = "trade"

_PUBLISHED_QUOTE_SCHEMA = "symbol string, price double, timestamp string, type string"
_QUOTE_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}
_QUOTE_DIGITS = 3


def encode_quotes(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Serialize Asian quotes with finite prices to JSON, typed as an index only if ``assets`` lists them as one."""
    quotes = (
        filter_priced_ticks(ticks, [HK_STOCK, INDEX])
        .filter(is_finite("avg_price"))
        .drop("type")
    )
    typed_quotes = quotes.join(
        assets.filter(col("type") == INDEX).select("symbol", "type"), "symbol", "left"
    )
    fields = {
        "symbol": col("symbol"),
        "price": F.round("avg_price", _QUOTE_DIGITS),
        "timestamp": col("window_start"),
        "type": coalesce("type", lit(HK_STOCK)),
    }
    return typed_quotes.select(
        "symbol", to_json(struct(*named(fields)), _QUOTE_TIME_OPTIONS).alias("payload")
    )


def with_quote_fields(messages: DataFrame) -> DataFrame:
    """Parse the output of ``encode_quotes`` into columns, keeping the original payload."""
    decoded = messages.select(
        "payload", from_json("payload", _PUBLISHED_QUOTE_SCHEMA).alias("quote")
    )
    return decoded.select("quote.*", "payload").withColumnRenamed(
        "timestamp", "quote_time"
    )


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Add the tick columns and ``rejection`` (the first validation error, or null) to each quote message."""
    quote = col("quote")
    price = finite_number(quote["price"])
    fields = _tick_columns(
        extract_json_string(quote["symbol"]),
        extract_json_string(quote["type"]),
        price,
        utc_time(quote["timestamp"]),
    )
    parsed = messages.withColumn("quote", decode_json("payload", QUOTE_SCHEMA))
    decoded = with_pushdown_barrier(
        parsed.select(*messages.columns, *fields, quote.isNull().alias("malformed"))
    )
    rejection = (
        when(col("malformed"), "not a JSON object")
        .when(col("symbol").isNull(), "no symbol")
        .when(col("type").isNull(), "no type")
        .when(~holds(col("avg_price") != 0), "no price")
        .when(col("window_start").isNull(), "no time")
    )
    arrival = col("arrival" if "arrival" in messages.columns else "message_id")
    return decoded.withColumns({"arrival": arrival, "rejection": rejection}).drop(
        "malformed"
    )


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the rows from ``decode_quotes`` that passed validation."""
    return quotes.filter(col("rejection").isNull()).drop("payload", "rejection")


def parse_mini_ticker_ticks(frames: DataFrame, assets: DataFrame) -> DataFrame:
    """Parse mini-ticker frames into ticks for crypto pairs on the watchlist, timestamped by event time."""
    item = col("item")
    tick_cols = _tick_columns(
        extract_json_string(item["s"]),
        lit(CRYPTO),
        finite_number(item["c"]),
        epoch_milliseconds(item["E"]),
    )
    return filter_by_watchlist(
        _complete(
            _explode_frames(frames, MINI_TICKER_FEED, MINI_TICKER_SCHEMA), tick_cols
        ),
        assets,
        CRYPTO,
    )


def parse_trade_ticks(frames: DataFrame) -> DataFrame:
    """Parse trades from the US stock feed into ticks, timestamped by frame arrival time."""
    item = col("item")
    tick_cols = _tick_columns(
        extract_json_string(item["S"]),
        lit(US_STOCK),
        finite_number(item["p"]),
        col("received_at"),
    )
    return _complete(
        _explode_frames(frames, TRADE_FEED, TRADE_SCHEMA).filter(item["T"] == "t"),
        tick_cols,
    )


def feed_messages(log: DataFrame) -> DataFrame:
    """Normalize quote messages or socket frames to a common schema so that one stream can carry all feeds.

    Frames from unknown feeds get a null feed and payload but keep their ``received_at`` timestamp.
    """
    if "frame_id" not in log.columns:
        return log.select(
            lit(QUOTE_FEED).alias("feed"), "message_id", "received_at", "payload"
        )
    is_known_feed = col("feed").isin(MINI_TICKER_FEED, TRADE_FEED)
    feed, payload = (
        when(is_known_feed, col(name)).alias(name) for name in ("feed", "payload")
    )
    return log.select(feed, col("frame_id").alias("message_id"), "received_at", payload)


def parse_feed_ticks(messages: DataFrame, assets: DataFrame) -> DataFrame:
    """Parse ``feed_messages`` into ticks. ``arrival`` orders by ``received_at``, then feed (quotes first, trades last)."""
    frames = messages.withColumnRenamed("message_id", "frame_id")
    quotes = filter_valid_quotes(
        decode_quotes(messages.filter(col("feed") == QUOTE_FEED))
    )
    quotes = quotes.withColumn(
        "arrival", struct(col("message_id").alias("frame_id"), lit(0).alias("position"))
    )
    ticks_by_feed = (
        ticks.select(
            *TICK_COLUMNS,
            "received_at",
            struct("received_at", lit(priority), "arrival").alias("arrival"),
        )
        for priority, ticks in enumerate(
            [quotes, parse_mini_ticker_ticks(frames, assets), parse_trade_ticks(frames)]
        )
    )
    return reduce(DataFrame.union, ticks_by_feed)


def convert_history_to_ticks(history: DataFrame) -> DataFrame:
    """Convert the valid rows of fetched US stock history to five-minute ticks."""
    start = offset_time(col("bar_time"))
    price = nanvl("close", lit(None))
    tick_cols = _tick_columns(
        col("symbol"), lit(US_STOCK), price, start, shift_time(start, FIVE_MINUTES)
    )
    return _complete(history.withColumn("arrival", col("row_id")), tick_cols)


def audit_quotes(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count messages by arrival hour and ingestion outcome: rejected, already stored, duplicate or inserted.

    Messages are pre-aggregated by key and arrival hour, so a hot key adds only one row per
    hour. The tick table scan is limited to the time ranges that the messages cover.
    """
    is_valid = col("rejection").isNull()
    late_flag = (
        is_valid & (col("received_at") > shift_time("window_start", HOUR))
    ).cast("long")
    key_cols = [when(is_valid, col(name)).alias(name) for name in TICK_KEY]
    hourly_counts = (
        decode_quotes(messages)
        .withColumn("late", late_flag)
        .groupBy(*key_cols, utc_hour("received_at").alias("hour_bucket"))
        .agg(
            count("*").alias("messages"),
            F.sum("late").alias("late"),
            F.min("message_id").alias("first_id"),
            min_by("late", "message_id").alias("first_late"),
        )
    )
    groups = materialize(hourly_counts, "quote-audit")
    return _count_outcomes(
        with_is_stored(groups, ticks.filter(TickTimeRanges.of(groups).cover()))
    )


def _count_outcomes(groups: DataFrame) -> DataFrame:
    """Split each group's count into inserted (at most one) and skipped messages, then sum by hour and outcome."""
    skip_reason = (
        when(col("symbol").isNull(), "rejected")
        .when(col("is_stored"), "stored")
        .otherwise("repeat")
    )
    is_first_for_key = col("first_id") == F.min("first_id").over(
        Window.partitionBy(*TICK_KEY)
    )
    inserted = col("inserted")
    inserted_late = col("inserted") * col("first_late")

    def build_outcome(
        outcome: Column, message_count: Column, late_count: Column
    ) -> Column:
        return struct(
            *named({"outcome": outcome, "messages": message_count, "late": late_count})
        )

    outcomes = array(
        build_outcome(lit("inserted"), inserted, inserted_late),
        build_outcome(
            skip_reason, col("messages") - inserted, col("late") - inserted_late
        ),
    )
    return (
        groups.withColumn(
            "inserted", ((skip_reason == "repeat") & is_first_for_key).cast("long")
        )
        .select("hour_bucket", inline(outcomes))
        .filter(col("messages") > 0)
        .groupBy("hour_bucket", "outcome")
        .agg(
            F.sum("messages").alias("message_count"), F.sum("late").alias("late_count")
        )
    )


def _tick_columns(
    symbol: Column,
    asset_type: Column,
    price: Column,
    start: Column,
    end: Column | None = None,
) -> list[Column]:
    values = (
        symbol,
        asset_type,
        price,
        start,
        lit(None).cast("timestamp") if end is None else end,
    )
    return named(dict(zip(TICK_COLUMNS, values, strict=True)))


def _complete(df: DataFrame, tick_cols: list[Column]) -> DataFrame:
    ticks = with_pushdown_barrier(
        df.select(*tick_cols, *get_existing_columns(df, ["arrival", "received_at"]))
    )
    return filter_priced_ticks(ticks).filter(col("window_start").isNotNull())


def _explode_frames(frames: DataFrame, feed: str, schema: str) -> DataFrame:
    """Explode the feed's frames into one row per ``item``, dropping frames that are not valid arrays of objects."""
    items = decode_json("payload", f"array<{schema}>").alias("items")
    decoded = frames.filter(col("feed") == feed).select(
        "frame_id", "received_at", items
    )
    valid_frames = decoded.filter(forall("items", lambda item: item.isNotNull()))
    exploded = valid_frames.select(
        "frame_id", "received_at", posexplode("items").alias("position", "item")
    )
    return exploded.withColumn("arrival", struct("frame_id", "position"))
