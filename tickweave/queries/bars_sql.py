"""Reference DuckDB SQL for the bar queries. Expects views of the input tables and the time zone set to UTC."""

from __future__ import annotations

from tickweave.queries.chain_sql import HOURLY_CHAIN_FEATURES, trailing_window


def parse_finite_number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite DOUBLE, or NULL if invalid."""
    is_numeric = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


def _parse_archive_time(expr: str) -> str:
    epoch = f"if(regexp_full_match({expr}, '[0-9]+'), try_cast({expr} AS BIGINT), NULL)"
    seconds = f"{epoch} // if({epoch} > 10000000000000, 1000000, 1000)"
    return f"to_timestamp(if({seconds} < 253402300800, {seconds}, NULL))"


def _log_return(price: str, prev_price: str) -> str:
    return f"CASE WHEN {price} > 0 AND {prev_price} > 0 THEN ln({price} / {prev_price}) END"


def _with_features_and_labels(source: str, slack: float = 1e-12) -> str:
    """Return SQL adding trailing features and forward labels; needs ``symbol``, ``hour_bucket`` and ``market_*`` columns."""
    window_24h = trailing_window(24, "hour_bucket", "symbol")
    return f"""(
    WITH shifted AS (
        SELECT *, {", ".join(f"lag(market_close, {k}) OVER pair AS close_lag_{k}h" for k in _LAGS)},
               {", ".join(f"{_log_return('market_close', f'close_lag_{k}h')} AS market_return_{k}h" for k in _LAGS)},
               {", ".join(f"abs(market_return_{k}h) AS market_abs_return_{k}h" for k in _LAGS)},
               avg(market_volume) {window_24h} AS market_volume_24h_avg,
               avg(market_trade_count) {window_24h} AS market_trade_count_24h_avg,
               lead(market_close, 24) OVER pair AS next_24h_close,
               {_log_return("next_24h_close", "market_close")} AS next_24h_log_return,
               coalesce(next_24h_close > market_close, false)::DOUBLE AS next_24h_direction,
               abs(next_24h_log_return) AS next_24h_abs_return
        FROM {source} WINDOW pair AS (PARTITION BY symbol ORDER BY hour_bucket)
    ),
    thresholds AS (
        SELECT symbol, list_sort(list(next_24h_abs_return))[ceil(0.75 * count(*))::INT] AS volatility_threshold
        FROM shifted WHERE next_24h_abs_return IS NOT NULL GROUP BY symbol
    )
    SELECT shifted.*, volatility_threshold,
           coalesce(next_24h_abs_return >= volatility_threshold - {slack}, false)::DOUBLE AS next_24h_volatility_spike
    FROM shifted LEFT JOIN thresholds USING (symbol)
    )"""


def with_volatility(source: str) -> str:
    """Return SQL adding the realized volatility over each pair's next 24 rows; needs ``market_return_1h``."""
    return f"""(
    SELECT *, if(count(market_return_1h) OVER ahead = 24, sqrt(sum(market_return_1h ** 2) OVER ahead), NULL)
              AS next_24h_realized_volatility
    FROM {source}
    WINDOW ahead AS (PARTITION BY symbol ORDER BY hour_bucket ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING)
    )"""


def _select_market_columns(bars: str) -> str:
    value_columns = (
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_volume",
        "trade_count",
    )
    select_list = ", ".join(f'"{name}" AS market_{name}' for name in value_columns)
    return f"(SELECT symbol, hour_bucket, {select_list} FROM {bars} WHERE hour_bucket IS NOT NULL)"


def build_labelled_dataset(bars: str, slack: float) -> str:
    """Return SQL that builds the labelled hourly dataset for every pair in ``bars``."""
    joined = f"(WITH market AS {_select_market_columns(bars)} FROM ({HOURLY_CHAIN_FEATURES}) JOIN market USING (hour_bucket))"
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in _HISTORY_FEATURES)
    return f"(SELECT * FROM {_with_features_and_labels(joined, slack)} WHERE {not_null_filter})"


def time_split(source: str, partition_by: str = "") -> str:
    """Return SQL adding an ``is_test`` flag for a chronological 80/20 train/test split."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    is_test = f"row_number() OVER ({partition_clause} ORDER BY hour_bucket, symbol) > count(*) OVER ({partition_clause}) * 4 // 5"
    return f"(SELECT *, {is_test} AS is_test FROM {source})"


_LAGS = (1, 6, 24)
_HISTORY_FEATURES = (
    *(f"market_{kind}_{k}h" for kind in ("return", "abs_return") for k in _LAGS),
    "market_volume_24h_avg",
    "market_trade_count_24h_avg",
)
FEATURES = (
    "market_volume",
    "market_quote_volume",
    "market_trade_count",
    *_HISTORY_FEATURES,
)
FEATURES_FINITE = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)

# Every bar with all its features and labels.
PAIR_FEATURES_AND_LABELS = with_volatility(
    _with_features_and_labels(_select_market_columns("hourly_bars"))
)

_ARCHIVE_LINES = """(
    SELECT line_id, symbol, bar_interval, archive_month,
           trim(COLUMNS(* EXCLUDE (line_id, symbol, bar_interval, archive_month)), ' ')
    FROM kline_rows
)"""

KLINE_ARCHIVE_LOAD = f"""
SELECT symbol, {_parse_archive_time("open_time")} AS hour_bucket, {_parse_archive_time("close_time")} AS close_time_ts,
       {", ".join(f"{parse_finite_number(name)} AS {name}" for name in ("open", "high", "low", "close"))},
       {parse_finite_number("volume")} AS volume, {parse_finite_number("quote_volume")} AS quote_volume,
       if(regexp_full_match(trade_count, '[+-]?[0-9]+'), try_cast(trade_count AS BIGINT), NULL) AS trade_count,
       {parse_finite_number("taker_buy_base_volume")} AS taker_buy_base_volume,
       {parse_finite_number("taker_buy_quote_volume")} AS taker_buy_quote_volume
FROM {_ARCHIVE_LINES} WHERE bar_interval = '1h' AND hour_bucket IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY symbol, hour_bucket)
"""

KLINE_ARCHIVE_PROFILE = f"""
SELECT symbol, bar_interval, archive_month, count(*) AS line_count, count(*) - count(time) AS unreadable_lines,
       count(time) - count(DISTINCT time) AS repeated_lines, count(DISTINCT time) AS row_count,
       min(time) AS min_hour, max(time) AS max_hour
FROM (SELECT *, {_parse_archive_time("open_time")} AS time FROM {_ARCHIVE_LINES}) GROUP BY 1, 2, 3
"""

DAILY_CLOSE_RETURNS = f"""
WITH days AS (
    SELECT symbol, {_parse_archive_time("open_time")}::DATE AS date, {parse_finite_number("close")} AS close
    FROM {_ARCHIVE_LINES} WHERE bar_interval = '1d' AND date IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY symbol, date)
),
returns AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_price,
           (close - prev_price) / nullif(prev_price, 0) AS daily_return
    FROM days
)
SELECT *, lead(daily_return) OVER (PARTITION BY symbol ORDER BY date) AS next_daily_return FROM returns
"""

PAIR_RETURN_FEATURES = f"SELECT symbol, hour_bucket, market_close, {', '.join(FEATURES)} FROM {PAIR_FEATURES_AND_LABELS}"

PAIR_FORWARD_LABELS = f"""
SELECT symbol, hour_bucket, next_24h_close, next_24h_log_return, next_24h_abs_return, next_24h_direction,
       volatility_threshold, next_24h_volatility_spike
FROM {PAIR_FEATURES_AND_LABELS}
"""

PAIR_REALIZED_VOLATILITY = f"""
SELECT symbol, hour_bucket, market_return_1h, next_24h_realized_volatility FROM {PAIR_FEATURES_AND_LABELS}
"""

FEATURE_VECTOR_SCALING = f"""
WITH split AS (FROM {time_split(f"(FROM {PAIR_FEATURES_AND_LABELS} WHERE {FEATURES_FINITE})")})
SELECT symbol, hour_bucket, is_test, [{", ".join(FEATURES)}]::DOUBLE[] AS features,
       [{", ".join(
           f"coalesce({name} / (SELECT nullif(stddev_samp({name}), 0) FROM split WHERE NOT is_test), 0)"
           for name in FEATURES
       )}] AS scaled_features
FROM split
"""

DIRECTION_BASELINE = f"""
SELECT symbol, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       avg(next_24h_direction) FILTER (NOT is_test) AS positive_rate_train,
       avg(next_24h_direction) FILTER (is_test) AS positive_rate_test,
       (positive_rate_train > 0.5)::DOUBLE AS majority_label,
       if(majority_label = 1, positive_rate_test, 1 - positive_rate_test) AS baseline_accuracy
FROM {time_split(f"(FROM {PAIR_FEATURES_AND_LABELS} WHERE market_close + next_24h_close IS NOT NULL)", "symbol")}
GROUP BY symbol HAVING count(*) >= 2
"""

BARS_WITH_TIMESTAMP = (
    "SELECT symbol, hour_bucket FROM hourly_bars WHERE hour_bucket IS NOT NULL"
)

# Time-ordered input values for each pair's approximate thresholds.
PAIR_ABS_RETURNS = f"""
SELECT symbol, list(next_24h_abs_return ORDER BY hour_bucket) AS moves
FROM {PAIR_FEATURES_AND_LABELS} WHERE next_24h_abs_return IS NOT NULL GROUP BY symbol
"""

PAIR_VOLATILITIES = f"""
SELECT symbol, list(next_24h_realized_volatility ORDER BY hour_bucket) AS volatilities
FROM {PAIR_FEATURES_AND_LABELS} WHERE next_24h_realized_volatility IS NOT NULL GROUP BY symbol
"""

ANOMALY_VOLATILITY_LIFT = f"""
SELECT symbol, count(*) FILTER (is_anomaly) AS anomaly_hours, count(*) FILTER (is_anomaly IS NOT TRUE) AS normal_hours,
       avg(next_24h_realized_volatility) FILTER (is_anomaly) AS anomaly_volatility,
       avg(next_24h_realized_volatility) FILTER (is_anomaly IS NOT TRUE) AS normal_volatility,
       anomaly_volatility / nullif(normal_volatility, 0) AS lift
FROM ({PAIR_REALIZED_VOLATILITY}) JOIN ({HOURLY_CHAIN_FEATURES}) USING (hour_bucket)
WHERE next_24h_realized_volatility IS NOT NULL GROUP BY symbol
"""

HOURLY_ML_DATASET = f"SELECT * FROM {build_labelled_dataset('hourly_bars', slack=0)} WHERE symbol = 'BTCUSDT'"

HOURLY_HOLDOUT_DATASET = f"""
WITH known AS (
    SELECT * EXCLUDE (volatility_threshold, next_24h_volatility_spike)
    FROM ({HOURLY_ML_DATASET}) WHERE next_24h_abs_return IS NOT NULL
),
cut AS (
    SELECT *, quantile_disc(next_24h_abs_return, 0.75) FILTER (NOT is_test) OVER () AS volatility_threshold
    FROM {time_split("known")}
)
SELECT *, coalesce(next_24h_abs_return >= volatility_threshold - 1e-12, false)::DOUBLE AS next_24h_volatility_spike
FROM cut
"""

ALL_PAIRS_ML_DATASET = f"""
SELECT symbol, count(*) AS row_count, min(hour_bucket) AS min_hour, max(hour_bucket) AS max_hour,
       count(*) FILTER (is_anomaly) AS anomaly_hours, avg(next_24h_direction) AS direction_positive_rate,
       avg(next_24h_volatility_spike) AS volatility_spike_rate, max(volatility_threshold) AS volatility_threshold
FROM {build_labelled_dataset("hourly_bars", slack=1e-12)} GROUP BY symbol
"""
