"""DuckDB reference SQL for the tick queries, run in UTC against views of the input tables."""

from __future__ import annotations

from tickweave.queries.chain_sql import (
    rolling_stddev,
    trailing_window,
    rounded_quotient,
    rounded_mean,
    to_scaled_int,
    zscore,
)


def enrich_ticks(ticks: str, columns: str = "window_start, avg_price") -> str:
    """Build SQL that enriches a table's priced crypto and US stock ticks with asset metadata."""
    return f"""(
    SELECT symbol, t.type, {columns},
           if(crypto, coalesce(base, regexp_replace(symbol, '(USDT|BTC|ETH)$', '')), NULL) AS base,
           if(crypto, coalesce(quote, nullif(ending, ''), 'UNKNOWN'), NULL) AS quote,
           if(crypto, coalesce(category, if(ending = '', 'unknown', 'other')), NULL) AS category,
           if(crypto, NULL, coalesce(sector, 'unknown')) AS sector,
           if(crypto, m.category, m.sector) IS NOT NULL AS has_meta
    FROM (SELECT *, type = 'crypto' AS crypto, regexp_extract(symbol, '(USDT|BTC|ETH)$') AS ending FROM {ticks}) t
    LEFT JOIN asset_meta m USING (symbol)
    WHERE t.type IN ('crypto', 'us_stock') AND symbol IS NOT NULL AND avg_price IS NOT NULL
    )"""


def explode_refresh_times(ticks: str) -> str:
    """Build SQL that repeats each tick for every five-minute ``summary_time`` whose trailing hour contains it."""
    bucket = "time_bucket(INTERVAL 5 MINUTE, window_start)"
    refresh_times = f"generate_series({bucket} + INTERVAL 5 MINUTE, {bucket} + INTERVAL 1 HOUR, INTERVAL 5 MINUTE)"
    return f"(SELECT *, unnest({refresh_times}) AS summary_time FROM {ticks})"


def live_summaries(ticks: str) -> str:
    """Build SQL for the rows that one refresh over a tick table appends to the four summary tables."""
    summary_time = "TIMESTAMPTZ '2026-01-15 20:00:00+00' AS summary_time"
    return build_summary_rows(
        f"(SELECT *, {summary_time} FROM {enrich_ticks(ticks)} WHERE {_IN_LAST_HOUR})"
    )


def build_summary_rows(windowed_ticks: str) -> str:
    """Build SQL for the rows of the four summary tables from enriched ticks tagged with their ``summary_time``."""
    return f"""
    WITH hour AS (FROM {windowed_ticks}),
    symbols AS (SELECT summary_time, type, symbol, category, quote, sector, {PRICE_METRICS} FROM hour t GROUP BY ALL),
    metrics(table_name, summary_time, summary_key, metric_type, metric_value) AS (
        SELECT type || '_summary', summary_time, symbol, name, value
        FROM (UNPIVOT symbols ON avg_price, max_price, min_price, latest_price, price_range, momentum)
        UNION ALL {_aggregate_by_group("crypto_group_summary", "category", "avg_price", "avg(avg_price) FROM hour")}
        UNION ALL {_aggregate_by_group("crypto_group_summary", "category", "avg_momentum", "avg(momentum) FROM symbols")}
        UNION ALL {_aggregate_by_group("crypto_group_summary", "quote", "symbol_count", "count(*) FROM symbols")}
        UNION ALL {_aggregate_by_group("us_sector_summary", "sector", "avg_price", "avg(avg_price) FROM hour")}
        UNION ALL {_aggregate_by_group("us_sector_summary", "sector", "avg_momentum", "avg(momentum) FROM symbols")}
        UNION ALL {_aggregate_by_group("us_sector_summary", "sector", "symbol_count", "count(*) FROM symbols")}
    )
    FROM metrics WHERE summary_key IS NOT NULL
    """


def _aggregate_by_group(table: str, group: str, metric: str, aggregate: str) -> str:
    return f"SELECT '{table}', summary_time, {group}, '{metric}_by_{group}', {aggregate} GROUP BY 2, 3"


_IN_LAST_HOUR = "window_start >= TIMESTAMPTZ '2026-01-15 19:00:00+00'"
PRICED_TICKS = "(FROM price_ticks WHERE symbol IS NOT NULL AND avg_price IS NOT NULL)"
ENRICHED_TICKS = enrich_ticks("price_ticks")

# These aggregates expect the tick table to be aliased as t.
PRICE_METRICS = """
    avg(t.avg_price) AS avg_price, max(t.avg_price) AS max_price, min(t.avg_price) AS min_price,
    arg_max(t.avg_price, window_start) AS latest_price, max(t.avg_price) - min(t.avg_price) AS price_range,
    arg_max(t.avg_price, window_start) - avg(t.avg_price) AS momentum
"""
_SCALED_PRICE = to_scaled_int("t.avg_price")
_SCALED_MOMENTUM = rounded_quotient(
    f"arg_max({_SCALED_PRICE}, window_start) * count(*) - sum({_SCALED_PRICE})",
    "count(*)",
    0,
)

CRYPTO_LIVE_SUMMARY = f"SELECT * FROM ({live_summaries('price_ticks')}) WHERE starts_with(table_name, 'crypto')"

US_STOCK_LIVE_SUMMARY = f"SELECT * FROM ({live_summaries('price_ticks')}) WHERE starts_with(table_name, 'us')"

TOP_MOVERS = f"""
WITH symbols AS (
    SELECT type, symbol, {PRICE_METRICS}, {_SCALED_MOMENTUM} AS exact_momentum,
           max({_SCALED_PRICE}) - min({_SCALED_PRICE}) AS exact_range
    FROM {ENRICHED_TICKS} t WHERE {_IN_LAST_HOUR} GROUP BY type, symbol
),
metrics(type, symbol, metric_type, metric_value, exact) AS (
    SELECT type, symbol, 'momentum', momentum, exact_momentum FROM symbols
    UNION ALL SELECT type, symbol, 'price_range', price_range, exact_range FROM symbols
)
SELECT type, metric_type,
       (row_number() OVER (PARTITION BY type, metric_type ORDER BY exact DESC, symbol))::INT AS place,
       symbol, metric_value
FROM metrics QUALIFY place <= 10
"""

TOP_MOVERS_HISTORY = f"""
WITH symbols AS (
    SELECT summary_time, type, symbol, count(*) AS tick_count, {PRICE_METRICS}, {_SCALED_MOMENTUM} AS exact
    FROM {explode_refresh_times(ENRICHED_TICKS)} t GROUP BY summary_time, type, symbol
)
SELECT summary_time, type,
       (row_number() OVER (PARTITION BY summary_time, type ORDER BY exact DESC, symbol))::INT AS place,
       symbol, tick_count, momentum
FROM symbols QUALIFY place <= 10
"""

TICK_QUALITY_COUNTS = """
SELECT t.type, date_trunc('hour', window_start) AS hour_bucket, count(*) AS rows_scanned,
       count(*) FILTER (avg_price IS NULL) AS null_price_rows, count(avg_price) AS priced_rows,
       count(avg_price) FILTER (if(t.type = 'crypto', category, sector) IS NULL) AS missing_meta_rows
FROM price_ticks t LEFT JOIN asset_meta USING (symbol) WHERE t.type IN ('crypto', 'us_stock') GROUP BY 1, 2
"""

TICK_ENRICHMENT = f"SELECT * FROM {ENRICHED_TICKS}"

ACTIVE_SYMBOLS = f"""
SELECT window_start::DATE AS price_date, type, if(type = 'crypto', quote, sector) AS group_key,
       count(*) AS tick_count, count(DISTINCT symbol) AS symbol_count
FROM {ENRICHED_TICKS} GROUP BY 1, 2, 3
"""

CRYPTO_DAILY_PRICES = f"""
SELECT window_start::DATE AS price_date, symbol, type, {rounded_mean("avg_price", 2)} AS daily_avg_price,
       min(avg_price) AS daily_min_price, max(avg_price) AS daily_max_price, count(*) AS price_points,
       min(window_start) AS first_price_time, max(window_start) AS last_price_time
FROM price_ticks WHERE type = 'crypto' GROUP BY 1, 2, 3
"""

DAILY_METRIC_PIVOT = f"""
SELECT summary_time::DATE AS market_date, symbol, {", ".join(
    f"max(metric_value) FILTER (metric_type = '{metric}') AS {metric}"
    for metric in ("avg_price", "max_price", "min_price", "latest_price", "price_range", "momentum")
)}
FROM metric_history WHERE summary_time IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2
"""

_TRAILING_TICKS_WINDOW = trailing_window(24, "window_start", "symbol, type")

TICK_PRICE_ANOMALIES = f"""
SELECT symbol, type, window_start, avg_price, avg(avg_price) {_TRAILING_TICKS_WINDOW} AS price_avg,
       {rolling_stddev("avg_price", _TRAILING_TICKS_WINDOW)} AS price_std, {zscore("avg_price", _TRAILING_TICKS_WINDOW)} AS zscore
FROM {PRICED_TICKS} QUALIFY abs(zscore) > 2 + 1e-9
"""

TICK_HOURLY_BARS = f"""
WITH steps AS (
    SELECT *, date_trunc('hour', window_start) AS hour_bucket,
           ln(avg_price / lag(avg_price) OVER (PARTITION BY symbol, type, hour_bucket ORDER BY window_start)) AS step
    FROM {PRICED_TICKS} WHERE avg_price > 0
),
bars AS (
    SELECT symbol, type, hour_bucket, arg_min(avg_price, window_start) AS open, max(avg_price) AS high,
           min(avg_price) AS low, arg_max(avg_price, window_start) AS close, count(*) AS tick_count,
           sqrt(sum(step * step)) AS realized_volatility
    FROM steps GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (realized_volatility),
       ln(close / lag(close) OVER (PARTITION BY symbol, type ORDER BY hour_bucket)) AS log_return, realized_volatility
FROM bars
"""

CHRONOLOGICAL_SPLIT = """
SELECT row_number() OVER (ORDER BY window_start, type, symbol NULLS FIRST) AS row_num, symbol, type, window_start,
       row_num > count(*) OVER () * 4 // 5 AS is_test
FROM price_ticks
"""

TICK_DATABASE_EXTRACT = (
    f"SELECT * FROM price_ticks WHERE type = 'crypto' AND {_IN_LAST_HOUR}"
)
