"""DuckDB reference SQL for the final state of the streaming tables, run in UTC against views of the input tables."""

from __future__ import annotations

from tickweave.queries.chain_sql import exact_sum, trailing_window, zscore
from tickweave.queries.ticks_sql import (
    ENRICHED_TICKS,
    PRICE_METRICS,
    PRICED_TICKS,
    explode_refresh_times,
)

_HOURLY_CHAIN_TOTALS = f"""(
    SELECT chain, date_trunc('hour', block_timestamp) AS hour_bucket, count(*) AS tx_count,
           {exact_sum("fee")} AS total_fee, {exact_sum("input_value")} AS total_input_value
    FROM chain_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
)"""
_TRAILING_24H_WINDOW = trailing_window(24, "hour_bucket", "chain")

SYMBOL_SUMMARY = f"""
SELECT summary_time, type, symbol, count(*) AS tick_count, {PRICE_METRICS}
FROM {explode_refresh_times(ENRICHED_TICKS)} t GROUP BY 1, 2, 3
"""

_ON_TIME_TICKS = """(
    FROM tick_arrivals
    WHERE type IN ('crypto', 'us_stock') AND symbol IS NOT NULL AND avg_price IS NOT NULL
      AND window_start BETWEEN received_at - INTERVAL 10 MINUTE AND received_at + INTERVAL 1 MINUTE
)"""

CLOSED_HOUR_SUMMARY = f"""
SELECT summary_time, type, symbol, count(*) AS tick_count, {PRICE_METRICS}
FROM {explode_refresh_times(_ON_TIME_TICKS)} t
WHERE summary_time + INTERVAL 11 MINUTE <= (SELECT max(window_start) FROM {_ON_TIME_TICKS})
GROUP BY 1, 2, 3
"""

FORECAST_LEDGER = """
WITH forecasts AS (
    SELECT run_id, model_name, hour_bucket AS prediction_time, 'BTCUSDT' AS target_symbol,
           hour_bucket + INTERVAL 24 HOUR AS forecast_time, prediction = 1 AS is_up_predicted,
           probability[if(prediction = 1, 2, 1)] AS confidence_score
    FROM classifier_scores
    WHERE label_name = 'next_24h_direction' AND hour_bucket IS NOT NULL AND prediction IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, model_name, hour_bucket ORDER BY confidence_score DESC NULLS LAST, prediction DESC
    ) = 1
)
SELECT *, (
    SELECT max(market_close) FROM classifier_scores s WHERE s.run_id = f.run_id AND s.hour_bucket = f.forecast_time
) AS actual_price_at_forecast
FROM forecasts f
"""

GROUP_SUMMARY = f"""
WITH seen AS (SELECT *, if(type = 'crypto', category, sector) AS group_key FROM {explode_refresh_times(ENRICHED_TICKS)}),
symbols AS (SELECT summary_time, type, group_key, symbol, {PRICE_METRICS} FROM seen t GROUP BY 1, 2, 3, 4)
SELECT *
FROM (SELECT summary_time, type, group_key, avg(avg_price) AS avg_price FROM seen GROUP BY 1, 2, 3)
JOIN (
    SELECT summary_time, type, group_key, avg(momentum) AS avg_momentum, count(*) AS symbol_count
    FROM symbols GROUP BY 1, 2, 3
) USING (summary_time, type, group_key)
"""

FIVE_MINUTE_BARS = f"""
SELECT symbol, type, time_bucket(INTERVAL 5 MINUTE, window_start) AS bar_start,
       bar_start + INTERVAL 5 MINUTE AS bar_end,
       arg_min(avg_price, window_start) AS open, max(avg_price) AS high, min(avg_price) AS low,
       arg_max(avg_price, window_start) AS close, count(*) AS tick_count
FROM {PRICED_TICKS} GROUP BY 1, 2, 3
"""

DAILY_PRICES = """
SELECT window_start::DATE AS price_date, symbol, type, avg(avg_price) AS daily_avg_price,
       min(avg_price) AS daily_min_price, max(avg_price) AS daily_max_price, count(*) AS price_points,
       min(window_start) AS first_price_time, max(window_start) AS last_price_time
FROM price_ticks WHERE symbol IS NOT NULL GROUP BY 1, 2, 3
"""

CHAIN_ANOMALIES = f"""
SELECT *, {zscore("tx_count", _TRAILING_24H_WINDOW)} AS tx_count_24h_zscore,
       {zscore("total_fee", _TRAILING_24H_WINDOW)} AS total_fee_24h_zscore,
       {zscore("total_input_value", _TRAILING_24H_WINDOW)} AS total_input_value_24h_zscore
FROM {_HOURLY_CHAIN_TOTALS}
QUALIFY greatest(abs(tx_count_24h_zscore), abs(total_fee_24h_zscore), abs(total_input_value_24h_zscore)) > 2 + 1e-9
"""

CHAIN_BAR_JOIN = f"""
SELECT symbol, hour_bucket, tx_count, total_fee, total_input_value, close AS market_close, volume AS market_volume
FROM hourly_bars JOIN {_HOURLY_CHAIN_TOTALS} USING (hour_bucket) WHERE chain = 'btc'
"""
