"""Reference DuckDB SQL for the chain queries. Expects views of the input tables and a UTC session time zone."""

from __future__ import annotations


def trailing_window(num_rows: int, order_by: str, partition_by: str = "") -> str:
    """Build an OVER clause covering the current row and the ``num_rows - 1`` preceding rows."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return (
        f"OVER ({partition_clause} ORDER BY {order_by} ROWS {num_rows - 1} PRECEDING)"
    )


def to_scaled_int(value: str, scale: int = 10) -> str:
    """Build SQL that converts a double, via its decimal string, to an integer scaled by ``10**scale``."""
    return f"(({value})::VARCHAR::DECIMAL(27, {scale}) * {10**scale})::HUGEINT"


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL that divides two integers, rounding half away from zero. The divisor must be non-negative."""
    factor = 10**scale
    scaled_quotient = f"(2 * abs({dividend})::HUGEINT * {factor} + ({divisor})) // nullif(2 * ({divisor})::HUGEINT, 0)"
    return f"(sign({dividend}) * ({scaled_quotient}))::DOUBLE / {factor}"


def rounded_mean(value: str, scale: int, window: str = "") -> str:
    """Build SQL for the exact mean of a group or window, rounded half away from zero."""
    return rounded_quotient(
        f"sum({to_scaled_int(value)}) {window}",
        f"count({value}) {window} * {10**10}::HUGEINT",
        scale,
    )


def exact_sum(value: str) -> str:
    """Build SQL that sums a group using decimal arithmetic."""
    return f"sum({value}::VARCHAR::DECIMAL(38, 10))::VARCHAR::DOUBLE"


def rolling_stddev(value: str, window: str) -> str:
    """Build SQL for a rolling sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    is_constant = f"min({value}) {window} = max({value}) {window}"
    return f"CASE WHEN count({value}) {window} < 2 THEN NULL WHEN {is_constant} THEN 0 ELSE stddev_samp({value}) {window} END"


def zscore(value: str, window: str) -> str:
    """Build SQL for a rolling z-score, defaulting to 0 when the standard deviation is zero or null."""
    stddev = rolling_stddev(value, window)
    return f"CASE WHEN coalesce({stddev}, 0) = 0 THEN 0 ELSE ({value} - avg({value}) {window}) / ({stddev}) END"


def _rolling_statistics(metric: str) -> str:
    means = (
        f"{rounded_mean(metric, 2, trailing_window(days, 'date'))} AS {metric}_{days}d_avg"
        for days in (3, 7, 14, 30)
    )
    return f"{', '.join(means)}, round({rolling_stddev(metric, trailing_window(7, 'date'))}, 2) AS {metric}_7d_std"


def _weekly_zscore(metric: str) -> str:
    return rounded_quotient(
        f"{to_scaled_int(metric)} - {to_scaled_int(f'{metric}_7d_avg')}",
        to_scaled_int(f"{metric}_7d_std"),
        2,
    )


def _hourly_statistics(metric: str) -> str:
    window = trailing_window(24, "hour_bucket")
    return (
        f"avg({metric}) {window} AS {metric}_24h_avg, {rolling_stddev(metric, window)} AS {metric}_24h_std, "
        f"{zscore(metric, window)} AS {metric}_24h_zscore"
    )


BTC_TRANSACTIONS = "(SELECT * FROM chain_transactions WHERE chain = 'btc')"
_DAILY_TX_COUNTS = f"(SELECT date, count(*) AS tx_count FROM {BTC_TRANSACTIONS} WHERE date IS NOT NULL GROUP BY date)"
_ACTIVITY_AGGREGATES = """
    count(*) AS tx_count, round(avg(size), 8) AS avg_tx_size, max(size) AS max_tx_size, round(avg(fee), 8) AS avg_fee,
    max(fee) AS max_fee, sum(fee) AS total_fee, sum(input_value) AS total_input_value
"""
_BTC_DAILY_PRICES = f"""(
    SELECT window_start::DATE AS day, symbol, {rounded_mean("avg_price", 2)} AS btc_avg_price,
           min(avg_price) AS btc_min_price, max(avg_price) AS btc_max_price
    FROM price_ticks WHERE type = 'crypto' AND symbol = 'BTCUSDT' GROUP BY 1, 2
)"""

TRANSACTIONS_RANGE_LOAD = f"SELECT * FROM {BTC_TRANSACTIONS} WHERE s3_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-07'"

DAILY_SUMMARY_BY_FOLDER = f"SELECT s3_date AS date, {_ACTIVITY_AGGREGATES} FROM {BTC_TRANSACTIONS} GROUP BY s3_date"

DAILY_SUMMARY_BY_DATE = f"""
SELECT date, count(*) AS tx_count, {rounded_mean("fee", 0)} AS avg_fee, max(fee) AS max_fee,
       {rounded_mean("size", 0)} AS avg_tx_size, max(size) AS max_tx_size, sum(input_value) AS total_input_value
FROM {BTC_TRANSACTIONS} GROUP BY date
"""

DATE_HOUR_SUMMARY = f"""
SELECT block_timestamp::DATE AS date, hour(block_timestamp)::INT AS hour, {_ACTIVITY_AGGREGATES} FROM {BTC_TRANSACTIONS} GROUP BY 1, 2
"""

BLOCK_DAILY_SUMMARY = """
WITH trimmed AS (SELECT trim(COLUMNS(*), ' ') FROM block_rows),
typed AS (
    SELECT if(regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(day AS DATE), NULL) AS day,
           if(regexp_full_match(height, '[+-]?[0-9]+'), try_cast(height AS BIGINT), NULL) AS height,
           if(regexp_full_match(n_tx, '[+-]?[0-9]+'), try_cast(n_tx AS BIGINT), NULL) AS n_tx,
           if(regexp_full_match(size, '[+-]?[0-9]+'), try_cast(size AS BIGINT), NULL) AS size
    FROM trimmed
)
SELECT day, count(*) AS daily_block_count, sum(n_tx)::BIGINT AS daily_total_n_tx, avg(n_tx) AS daily_avg_n_tx,
       max(n_tx) AS daily_max_n_tx, avg(size) AS daily_avg_block_size, min(height) AS min_height,
       max(height) AS max_height
FROM typed GROUP BY day
"""

DAILY_BASIC_FEATURES = f"""
WITH days AS (
    SELECT *, {rounded_mean("tx_count", 0, trailing_window(7, "date"))} AS tx_count_7d_avg,
           lag(tx_count) OVER (ORDER BY date) AS tx_count_lag_1
    FROM {_DAILY_TX_COUNTS}
)
SELECT *, {rounded_quotient("100 * (tx_count - tx_count_lag_1)", "tx_count_lag_1", 2)} AS tx_count_daily_change_pct,
       10 * tx_count > 13 * tx_count_7d_avg AS is_anomaly
FROM days
"""

DAILY_RICH_FEATURES = f"""
WITH days AS (
    SELECT *, lag(tx_count) OVER (ORDER BY date) AS tx_count_lag_1,
           lag(tx_count, 7) OVER (ORDER BY date) AS tx_count_lag_7, {_rolling_statistics("tx_count")}
    FROM {_DAILY_TX_COUNTS}
),
compared AS (
    SELECT *, tx_count - tx_count_lag_1 AS tx_count_change_1d, tx_count - tx_count_lag_7 AS tx_count_change_7d,
           {rounded_quotient("100 * (tx_count - tx_count_lag_1)", "tx_count_lag_1", 2)} AS tx_count_daily_change_pct,
           {rounded_quotient("100 * (tx_count - tx_count_lag_7)", "tx_count_lag_7", 2)} AS tx_count_7d_change_pct,
           {rounded_quotient(to_scaled_int("tx_count"), to_scaled_int("tx_count_7d_avg"), 4)} AS tx_count_vs_7d_avg_ratio,
           {_weekly_zscore("tx_count")} AS tx_count_7d_zscore
    FROM days
)
SELECT *, (dayofweek(date) + 1)::INT AS day_of_week, day(date)::INT AS day_of_month, week(date)::INT AS week_of_year,
       month(date)::INT AS month, isodow(date) >= 6 AS is_weekend,
       coalesce(tx_count_vs_7d_avg_ratio > 1.3, false) AS is_high_spike,
       coalesce(tx_count_vs_7d_avg_ratio < 0.7, false) AS is_low_drop,
       coalesce(abs(tx_count_7d_zscore) > 2, false) AS is_anomaly
FROM compared
"""

DAILY_FEE_VALUE_FEATURES = f"""
WITH days AS (
    SELECT s3_date AS date, count(*) AS tx_count, {exact_sum("fee")} AS total_fee,
           {exact_sum("input_value")} AS total_input_value
    FROM {BTC_TRANSACTIONS} GROUP BY s3_date
),
fees AS (
    SELECT *, {_weekly_zscore("total_fee")} AS total_fee_7d_zscore FROM (SELECT *, {_rolling_statistics("total_fee")} FROM days)
)
SELECT *, {_weekly_zscore("total_input_value")} AS total_input_value_7d_zscore
FROM (SELECT *, {_rolling_statistics("total_input_value")} FROM fees)
"""

HOURLY_CHAIN_FEATURES = f"""
WITH hours AS (
    SELECT date_trunc('hour', block_timestamp) AS hour_bucket, count(*) AS tx_count,
           round(avg(size), 8) AS avg_tx_size, max(size)::DOUBLE AS max_tx_size, round(avg(fee), 8) AS avg_fee,
           max(fee) AS max_fee, round(sum(fee), 8) AS total_fee, round(avg(input_value), 8) AS avg_input_value,
           round(sum(input_value), 8) AS total_input_value, round(avg(output_value), 8) AS avg_output_value,
           round(sum(output_value), 8) AS total_output_value
    FROM {BTC_TRANSACTIONS} WHERE block_timestamp IS NOT NULL AND s3_date - DATE '2023-04-20' BETWEEN 0 AND 1094 GROUP BY 1
),
scored AS (
    SELECT *, {_hourly_statistics("tx_count")}, {_hourly_statistics("total_fee")},
           {_hourly_statistics("total_input_value")}
    FROM hours
)
SELECT *, abs(tx_count_24h_zscore) > 2 + 1e-9 OR abs(total_fee_24h_zscore) > 2 + 1e-9
          OR abs(total_input_value_24h_zscore) > 2 + 1e-9 AS is_anomaly
FROM scored
"""

TRANSACTION_FEE_ZSCORES = f"""
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY block_timestamp, tx_id, fee) AS row_num, tx_id, block_timestamp, fee
    FROM {BTC_TRANSACTIONS} WHERE block_timestamp IS NOT NULL AND fee IS NOT NULL
)
SELECT *, lag(fee) OVER (ORDER BY row_num) AS fee_lag_1, avg(fee) {trailing_window(24, "row_num")} AS fee_avg,
       {rolling_stddev("fee", trailing_window(24, "row_num"))} AS fee_std, {zscore("fee", trailing_window(24, "row_num"))} AS fee_zscore,
       abs(fee_zscore) > 2 + 1e-9 AS is_anomaly
FROM numbered
"""

HOURLY_GRID_ANOMALIES = f"""
WITH hours AS (
    SELECT chain, date_trunc('hour', block_timestamp) AS hour_bucket, count(*) AS transactions,
           {exact_sum("fee")} AS fees
    FROM chain_transactions WHERE block_timestamp::DATE - DATE '2023-04-20' BETWEEN 0 AND 1094 GROUP BY 1, 2
),
clock AS (
    SELECT chain, unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR)) AS hour_bucket
    FROM hours GROUP BY chain
),
grid AS (
    SELECT chain, hour_bucket, coalesce(transactions, 0) AS tx_count, coalesce(fees, 0) AS total_fee,
           transactions IS NULL AS is_gap
    FROM clock LEFT JOIN hours USING (chain, hour_bucket)
)
SELECT *, {zscore("tx_count", trailing_window(24, "hour_bucket", "chain"))} AS tx_count_24h_zscore,
       {zscore("total_fee", trailing_window(24, "hour_bucket", "chain"))} AS total_fee_24h_zscore,
       greatest(abs(tx_count_24h_zscore), abs(total_fee_24h_zscore)) > 2 + 1e-9 AS is_anomaly
FROM grid
"""

# Input values for the approximate daily fee quantiles.
DAILY_FEES = """
SELECT chain, date, list(fee) AS fees FROM chain_transactions WHERE date IS NOT NULL AND fee IS NOT NULL GROUP BY 1, 2
"""

LATE_FOLDER_REFRESH = f"""
SELECT date, count(*) AS tx_count, count(*) FILTER (s3_date > date) AS late_rows, max(s3_date) AS last_folder,
       avg(fee) AS avg_fee, max(fee) AS max_fee, sum(fee) AS total_fee, sum(input_value) AS total_input_value
FROM {BTC_TRANSACTIONS} WHERE date IS NOT NULL GROUP BY date
"""

CHAIN_METRICS_PUBLISH = f"""
SELECT date::TIMESTAMPTZ AS time_bucket, tx_count, tx_count_7d_avg, tx_count_daily_change_pct, is_anomaly
FROM ({DAILY_RICH_FEATURES})
"""

DAILY_CHAIN_PRICE_FUSION = f"""
SELECT day::VARCHAR AS join_date, * EXCLUDE (day)
FROM ({CHAIN_METRICS_PUBLISH}) JOIN {_BTC_DAILY_PRICES} ON time_bucket::DATE = day
"""

WIDE_DAILY_FUSION = f"""
WITH days AS (
    SELECT date AS day, count(*) AS tx_count, avg(fee) AS avg_fee, max(fee) AS max_fee, sum(fee) AS total_fee,
           avg(size) AS avg_tx_size, max(size)::DOUBLE AS max_tx_size, sum(size)::DOUBLE AS total_tx_size,
           avg(input_value) AS avg_input_value, max(input_value) AS max_input_value,
           sum(input_value) AS total_input_value
    FROM {BTC_TRANSACTIONS} WHERE date IS NOT NULL GROUP BY date
),
trends AS (
    SELECT *, (lag(tx_count) OVER by_day)::DOUBLE AS tx_count_lag_1, lag(avg_fee) OVER by_day AS avg_fee_lag_1,
           lag(total_input_value) OVER by_day AS total_input_value_lag_1, avg(tx_count) OVER week AS tx_count_7d_avg,
           avg(avg_fee) OVER week AS avg_fee_7d_avg, avg(total_input_value) OVER week AS total_input_value_7d_avg
    FROM days WINDOW by_day AS (ORDER BY day), week AS (ORDER BY day ROWS 6 PRECEDING)
)
SELECT day::VARCHAR AS join_date, tx_count, btc_avg_price, trends.* EXCLUDE (day, tx_count),
       100 * (avg_fee - avg_fee_lag_1) / nullif(avg_fee_lag_1, 0) AS avg_fee_change_pct,
       100 * (total_input_value - total_input_value_lag_1) / nullif(total_input_value_lag_1, 0)
           AS input_value_change_pct,
       total_fee / tx_count AS fee_per_tx, total_input_value / tx_count AS input_value_per_tx,
       total_tx_size / tx_count AS size_per_tx,
       coalesce(tx_count > 1.3 * tx_count_7d_avg, false)::INT AS is_high_tx_count,
       coalesce(avg_fee > 1.3 * avg_fee_7d_avg, false)::INT AS is_high_fee,
       coalesce(total_input_value > 1.3 * total_input_value_7d_avg, false)::INT AS is_high_input_value
FROM trends JOIN {_BTC_DAILY_PRICES} USING (day) WHERE btc_avg_price IS NOT NULL
"""

FUSION_DASHBOARD_VIEW = f"""
SELECT date::TIMESTAMPTZ AS time, tx_count, tx_count_7d_avg, tx_count_lag_1,
       tx_count_daily_change_pct AS daily_change_pct,
       (SELECT max(metric_value) FROM metric_history
        WHERE symbol = 'BTCUSDT' AND metric_type = 'avg_price' AND summary_time::DATE = date) AS btc_avg_price
FROM ({DAILY_BASIC_FEATURES})
"""
