"""Declared schemas of the input tables."""

from __future__ import annotations

TICKS = "symbol string, type string, avg_price double, window_start timestamp, window_end timestamp"
TICK_KEY = ("symbol", "type", "window_start")
TICK_COLUMNS = ("symbol", "type", "avg_price", "window_start", "window_end")
TICK_ARRIVALS = f"arrival_id bigint, received_at timestamp, {TICKS}"

QUOTE_MESSAGES = "message_id bigint, received_at timestamp, payload string"
SOCKET_FRAMES = "frame_id bigint, feed string, received_at timestamp, payload string"
STOCK_HISTORY = "row_id bigint, symbol string, bar_time string, close double"
ASSETS = "symbol string, type string, base string, quote string, category string, sector string, watched boolean"
METRIC_HISTORY = "summary_time timestamp, symbol string, metric_type string, metric_value double, created_at timestamp"

TRANSACTIONS = (
    "tx_id bigint, chain string, s3_date date, date date, block_timestamp timestamp, "
    "size bigint, fee double, input_value double, output_value double"
)

BLOCK_FIELDS = ("event_time", "day", "height", "n_tx", "size")
BLOCK_TEXT = ", ".join(f"{field} string" for field in BLOCK_FIELDS)

# The twelve fields of a line in a bar archive, in file order.
KLINE_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "trade_count",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "ignore",
)
KLINE_TEXT = ", ".join(f"`{field}` string" for field in KLINE_FIELDS)
KLINE_LINES = f"line_id bigint, symbol string, bar_interval string, archive_month string, {KLINE_TEXT}"

BARS = (
    "symbol string, hour_bucket timestamp, close_time_ts timestamp, open double, high double, low double, "
    "close double, volume double, quote_volume double, trade_count bigint, taker_buy_base_volume double, "
    "taker_buy_quote_volume double"
)

_SCORES_SCHEMA = (
    "run_id bigint, label_name string, model_name string, hour_bucket timestamp, market_close double, "
    "label double, prediction double"
)

INPUT_TABLES = {
    "price_ticks": TICKS,
    "tick_arrivals": TICK_ARRIVALS,
    "quote_messages": QUOTE_MESSAGES,
    "socket_frames": SOCKET_FRAMES,
    "stock_history": STOCK_HISTORY,
    "asset_meta": ASSETS,
    "metric_history": METRIC_HISTORY,
    "chain_transactions": TRANSACTIONS,
    "block_rows": BLOCK_TEXT,
    "kline_rows": KLINE_LINES,
    "hourly_bars": BARS,
    "classifier_scores": f"{_SCORES_SCHEMA}, probability array<double>",
    "regressor_scores": f"{_SCORES_SCHEMA}, risk_threshold double",
}
