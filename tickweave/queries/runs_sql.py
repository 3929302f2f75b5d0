"""Reference DuckDB SQL for entry point outputs, excluding predictions. Runs in UTC over views of the input tables."""

from __future__ import annotations

from tickweave.queries import chain_sql, scores_sql
from tickweave.queries.bars_sql import (
    DAILY_CLOSE_RETURNS,
    KLINE_ARCHIVE_LOAD,
    build_labelled_dataset,
    time_split,
    with_volatility,
)
from tickweave.queries.chain_sql import CHAIN_METRICS_PUBLISH, DAILY_CHAIN_PRICE_FUSION
from tickweave.queries.feeds_sql import EARLIEST_RECEIVED_TICKS, TICKS_AFTER_ALL_FEEDS
from tickweave.queries.scores_sql import PRICE_PREDICTION_SERIES
from tickweave.queries.ticks_sql import (
    CRYPTO_DAILY_PRICES,
    enrich_ticks,
    live_summaries,
    build_summary_rows,
)

_HOURLY_DATASET = f"(FROM {build_labelled_dataset(f'({KLINE_ARCHIVE_LOAD})', slack=0)} WHERE symbol = 'BTCUSDT')"
_FEATURES_NOT_NULL = (
    "COLUMNS('^(avg_|max_|total_|market_(volume|quote|trade))') IS NOT NULL"
)
_VOLATILITY_TARGETS = f"(FROM {with_volatility(_HOURLY_DATASET)} WHERE {_FEATURES_NOT_NULL} AND next_24h_realized_volatility IS NOT NULL)"

PUBLISHED_DAYS = f"""
SELECT * FROM ({CHAIN_METRICS_PUBLISH})
LEFT JOIN (SELECT time_bucket, btc_avg_price FROM ({DAILY_CHAIN_PRICE_FUSION})) USING (time_bucket)
"""

SPIKE_TEST_HOURS = f"""
SELECT hour_bucket, market_close, next_24h_volatility_spike AS actual_flag
FROM {time_split(f"(FROM {_HOURLY_DATASET} WHERE {_FEATURES_NOT_NULL})")} WHERE is_test
"""

VOLATILITY_TEST_HOURS = f"""
SELECT hour_bucket, market_close, next_24h_realized_volatility AS actual_volatility
FROM {time_split(_VOLATILITY_TARGETS)} WHERE is_test
"""

SUMMARIES_AFTER_ALL_FEEDS = live_summaries(TICKS_AFTER_ALL_FEEDS)

ALL_REFRESH_SUMMARIES = build_summary_rows(f"""(
    SELECT *, unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, received_at) + INTERVAL 5 MINUTE,
        least(window_start + INTERVAL 1 HOUR, last_received + INTERVAL 5 MINUTE),
        INTERVAL 5 MINUTE
    )) AS summary_time
    FROM {enrich_ticks(EARLIEST_RECEIVED_TICKS, "window_start, avg_price, received_at")}, (
        SELECT max(received_at) AS last_received
        FROM (SELECT received_at FROM quote_messages UNION ALL SELECT received_at FROM socket_frames)
    )
)""")

DAYS_AND_HOURS_OF_DATE_FOLDERS = f"""
WITH chain_transactions AS (
    FROM main.chain_transactions WHERE s3_date >= DATE '2023-04-20' AND s3_date < DATE '2023-04-20' + 1095
)
SELECT 'day' AS grain, time_bucket, m.tx_count, max_fee, total_input_value, tx_count_7d_avg AS tx_count_avg, is_anomaly
FROM ({CHAIN_METRICS_PUBLISH}) m JOIN ({chain_sql.DAILY_SUMMARY_BY_DATE}) ON date = time_bucket::DATE
UNION ALL
SELECT 'hour', hour_bucket, tx_count, max_fee, total_input_value, tx_count_24h_avg, is_anomaly
FROM ({chain_sql.HOURLY_CHAIN_FEATURES})
"""


def _correlation(prefix: str, return_col: str) -> str:
    finite_filter = f"FILTER (isfinite(value) AND isfinite({return_col}))"
    has_variance = f"count(DISTINCT value) {finite_filter} > 1 AND count(DISTINCT {return_col}) {finite_filter} > 1"
    return f"count(*) {finite_filter} AS {prefix}_count, if({has_variance}, corr(value, {return_col}) {finite_filter}, NULL) AS {prefix}_corr"


FEATURE_RETURN_CORRELATIONS = f"""
WITH features AS (
    FROM (SELECT date, COLUMNS(* EXCLUDE date)::DOUBLE FROM ({chain_sql.DAILY_FEE_VALUE_FEATURES}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE date)))
)
SELECT symbol, feature, {_correlation("same_day", "daily_return")}, {_correlation("next_day", "next_daily_return")}
FROM ({DAILY_CLOSE_RETURNS}) JOIN features USING (date) GROUP BY 1, 2
"""


def _unpivot_view_series(
    view_name: str,
    source_sql: str,
    run_id: str,
    series_key: str,
    time_expr: str,
    *columns: str,
) -> str:
    values = ", ".join(f"{column}::DOUBLE" for column in columns)
    return f"SELECT '{view_name}', {run_id}, {series_key}, unnest({list(columns)}), {time_expr}, unnest([{values}]) FROM ({source_sql})"


_PRICE_SERIES = ("actual_price", "predicted_price", "error_usd", "accuracy_pct")
_FUSION_SERIES = (
    "tx_count",
    "tx_count_7d_avg",
    "tx_count_lag_1",
    "daily_change_pct",
    "btc_avg_price",
)
_DAILY_SERIES = (
    "daily_avg_price",
    "daily_min_price",
    "daily_max_price",
    "price_points",
)

DASHBOARD_POINTS = f"""
SELECT 'spike_dashboard_panels' AS view_name, run_id, NULL::VARCHAR AS series_key, series, time, point_value
FROM ({scores_sql.SPIKE_PANELS})
UNION ALL
SELECT 'volatility_dashboard_panels', run_id, NULL, series, time, point_value FROM ({scores_sql.VOLATILITY_PANELS})
UNION ALL {_unpivot_view_series("price_prediction_series", PRICE_PREDICTION_SERIES, "run_id", "series_name", "time", *_PRICE_SERIES)}
UNION ALL {_unpivot_view_series("fusion_dashboard_view", chain_sql.FUSION_DASHBOARD_VIEW, "NULL", "NULL", "time", *_FUSION_SERIES)}
UNION ALL
{_unpivot_view_series("crypto_daily_prices", CRYPTO_DAILY_PRICES, "NULL", "symbol", "price_date::TIMESTAMPTZ", *_DAILY_SERIES)}
"""
