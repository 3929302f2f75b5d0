"""Reference DuckDB SQL for training and scoring data. Expects views of the input tables and a UTC session time zone."""

from __future__ import annotations

from tickweave.queries.bars_sql import (
    FEATURES_FINITE,
    HOURLY_ML_DATASET,
    PAIR_FEATURES_AND_LABELS,
    time_split,
    with_volatility,
)
from tickweave.queries.chain_sql import DAILY_CHAIN_PRICE_FUSION

_COMPLETE_BARS = f"(FROM {PAIR_FEATURES_AND_LABELS} WHERE {FEATURES_FINITE})"


def _labelled_examples(label_col: str, required_col: str, partition: str = "") -> str:
    labelled_sql = f"(SELECT *, {label_col} AS label FROM {_COMPLETE_BARS} WHERE {required_col} IS NOT NULL)"
    return f"SELECT * FROM {time_split(labelled_sql, partition)} ORDER BY hour_bucket, symbol"


SPIKE_EXAMPLES = _labelled_examples("next_24h_volatility_spike", "next_24h_abs_return")

SPIKE_EXAMPLES_SPLIT_PER_PAIR = _labelled_examples(
    "next_24h_volatility_spike", "next_24h_abs_return", partition="symbol"
)

DIRECTION_EXAMPLES = _labelled_examples("next_24h_direction", "next_24h_close")

VOLATILITY_EXAMPLES = _labelled_examples(
    "next_24h_realized_volatility", "next_24h_realized_volatility"
)

DATASET_WITH_VOLATILITY = (
    f"SELECT * FROM {with_volatility(f'({HOURLY_ML_DATASET})')} ORDER BY hour_bucket"
)

COMPLETE_PRICE_DAYS = f"""
SELECT time_bucket AS event_time, btc_avg_price AS actual_price FROM ({DAILY_CHAIN_PRICE_FUSION})
WHERE btc_avg_price IS NOT NULL AND tx_count_daily_change_pct IS NOT NULL
"""

BARS_SCORED_LIVE = f"""
SELECT symbol, hour_bucket, market_close, market_return_24h FROM {_COMPLETE_BARS} WHERE hour_bucket >= '2026-01-12'
"""

LIVE_RISK_THRESHOLD = f"""
WITH hourly_bars AS (FROM main.hourly_bars WHERE hour_bucket < '2026-01-12')
SELECT quantile_disc(next_24h_realized_volatility, 0.75) AS risk_threshold FROM {_COMPLETE_BARS}
"""
