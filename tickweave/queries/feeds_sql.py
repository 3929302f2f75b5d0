"""Reference DuckDB SQL for the feed queries. Expects views of the input tables and a UTC session time zone."""

from __future__ import annotations

from tickweave.queries.bars_sql import parse_finite_number
from tickweave.queries.chain_sql import rounded_quotient, to_scaled_int
from tickweave.queries.ticks_sql import PRICE_METRICS, explode_refresh_times


def _extract_json_string(json_expr: str, field: str) -> str:
    return f"if(json_type({json_expr}, '$.{field}') = 'VARCHAR', nullif({json_expr} ->> '$.{field}', ''), NULL)"


def _parse_timestamp(expr: str, offset_pattern: str = "") -> str:
    pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        + offset_pattern
    )
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def _explode_frames(feed: str) -> str:
    return f"""(
    SELECT frame_id, received_at, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$[*]') AS items FROM socket_frames)
    WHERE feed = '{feed}' AND list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])
    )"""


def _merge_missing_ticks(existing_ticks: str, candidates: str) -> str:
    """Build SQL that unions the existing ticks with the earliest-arriving complete candidate for each missing key."""
    return f"""(
    WITH stored AS (FROM {existing_ticks})
    FROM stored
    UNION ALL
    SELECT symbol, type, avg_price, window_start, window_end
    FROM {candidates} ANTI JOIN stored USING (symbol, type, window_start)
    WHERE symbol IS NOT NULL AND avg_price IS NOT NULL AND window_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, type, window_start ORDER BY arrival) = 1
    )"""


_QUOTES = f"""(
    SELECT message_id, message_id AS arrival, received_at, {_extract_json_string("body", "symbol")} AS symbol,
           {_extract_json_string("body", "type")} AS type, {parse_finite_number("(body ->> '$.price')")} AS avg_price,
           {_parse_timestamp("(body ->> '$.timestamp')")} AS window_start, NULL::TIMESTAMPTZ AS window_end,
           coalesce(symbol IS NOT NULL AND type IS NOT NULL AND avg_price <> 0 AND window_start IS NOT NULL, false)
               AS is_valid
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS body FROM quote_messages)
)"""
VALID_QUOTES = f"(FROM {_QUOTES} WHERE is_valid)"

_MINI_TICKERS = f"""(
    SELECT [frame_id, position] AS arrival, received_at, {_extract_json_string("item", "s")} AS symbol, 'crypto' AS type,
           {parse_finite_number("(item ->> '$.c')")} AS avg_price,
           if(regexp_full_match(item ->> '$.E', '[0-9]+'), try_cast(item ->> '$.E' AS BIGINT), NULL) AS millis,
           epoch_ms(if(millis < 253402300800000, millis, NULL))::TIMESTAMPTZ AS window_start,
           NULL::TIMESTAMPTZ AS window_end
    FROM {_explode_frames("mini_ticker")}
    WHERE symbol IN (SELECT symbol FROM asset_meta WHERE watched AND type = 'crypto')
)"""

_TRADES = f"""(
    SELECT [frame_id, position] AS arrival, received_at, {_extract_json_string("item", "S")} AS symbol, 'us_stock' AS type,
           {parse_finite_number("(item ->> '$.p')")} AS avg_price, received_at AS window_start,
           NULL::TIMESTAMPTZ AS window_end
    FROM {_explode_frames("trade")} WHERE (item ->> '$.T') = 't'
)"""

_STOCK_HISTORY = f"""(
    SELECT row_id AS arrival, symbol, 'us_stock' AS type, close AS avg_price,
           {_parse_timestamp("bar_time", "([+-][0-9]{2}:[0-9]{2})?")} AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end
    FROM stock_history WHERE NOT isnan(close)
)"""

# Expected fields of the published messages; the exact payload serialization is unspecified.
PUBLISHED_QUOTE_FIELDS = f"""
SELECT symbol, {rounded_quotient(to_scaled_int("avg_price"), str(10**10), 3)} AS price,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') AS quote_time,
       if(symbol IN (SELECT symbol FROM asset_meta WHERE type = 'index'), 'index', 'hk_stock') AS type
FROM price_ticks t WHERE t.type IN ('hk_stock', 'index') AND symbol IS NOT NULL AND isfinite(avg_price)
"""

QUOTE_TOPIC_INGEST = (
    f"SELECT * FROM {_merge_missing_ticks('price_ticks', VALID_QUOTES)}"
)

MINI_TICKER_INGEST = (
    f"SELECT * FROM {_merge_missing_ticks('price_ticks', _MINI_TICKERS)}"
)

TRADE_FEED_INGEST = f"SELECT * FROM {_merge_missing_ticks('price_ticks', _TRADES)}"

STOCK_HISTORY_BACKFILL = (
    f"SELECT * FROM {_merge_missing_ticks('price_ticks', _STOCK_HISTORY)}"
)

TICKS_AFTER_ALL_FEEDS = _merge_missing_ticks(
    _merge_missing_ticks(f"({QUOTE_TOPIC_INGEST})", _MINI_TICKERS), _TRADES
)

EARLIEST_RECEIVED_TICKS = f"""(
    FROM (
        SELECT symbol, type, window_start, avg_price, received_at, [0, message_id, 0] AS arrival FROM {VALID_QUOTES}
        UNION ALL SELECT symbol, type, window_start, avg_price, received_at, [1] || arrival FROM {_MINI_TICKERS}
        UNION ALL SELECT symbol, type, window_start, avg_price, received_at, [2] || arrival FROM {_TRADES}
    )
    WHERE avg_price IS NOT NULL AND window_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, type, window_start ORDER BY received_at, arrival) = 1
)"""

# The first message per key, flagged if it arrived late enough that the deduplicator may drop it.
DEDUPLICATED_QUOTES = f"""
SELECT symbol, type, window_start, message_id, avg_price,
       window_start + INTERVAL 1 HOUR <= max(window_start) OVER earlier AS may_be_missing
FROM {VALID_QUOTES}
WINDOW earlier AS (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY message_id = min(message_id) OVER (PARTITION BY symbol, type, window_start)
"""

QUOTE_FEED_AUDIT = f"""
WITH outcomes AS (
    SELECT received_at, is_valid AND received_at > window_start + INTERVAL 1 HOUR AS is_late,
           CASE WHEN NOT is_valid THEN 'rejected'
                WHEN is_stored THEN 'stored'
                WHEN message_id > min(message_id) OVER (PARTITION BY is_valid, symbol, type, window_start) THEN 'repeat'
                ELSE 'inserted' END AS outcome
    FROM {_QUOTES}
    LEFT JOIN (SELECT symbol, type, window_start, true AS is_stored FROM price_ticks) USING (symbol, type, window_start)
)
SELECT date_trunc('hour', received_at) AS hour_bucket, outcome, count(*) AS message_count,
       count(*) FILTER (is_late) AS late_count
FROM outcomes GROUP BY 1, 2
"""

_EARLIEST_RECEIVED_QUOTES = f"""(
    FROM {VALID_QUOTES}
    QUALIFY row_number() OVER (PARTITION BY symbol, type, window_start ORDER BY received_at, message_id) = 1
)"""

SUMMARY_AS_RECEIVED = f"""
SELECT * EXCLUDE (price_range, momentum) FROM (
    SELECT summary_time, type, symbol, count(*) AS tick_count, {PRICE_METRICS}
    FROM {explode_refresh_times(_EARLIEST_RECEIVED_QUOTES)} t WHERE received_at < summary_time GROUP BY 1, 2, 3
)
"""
