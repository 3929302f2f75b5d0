"""DuckDB reference SQL for the score queries, run against views of the input tables."""

from __future__ import annotations

_BINARY_SCORES = (
    "(FROM classifier_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"
)
_CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 1 AND prediction = 0) AS fn
"""

SPIKE_PREDICTIONS = """
SELECT run_id, hour_bucket, market_close, label AS actual_volatility_spike, prediction AS predicted_volatility_spike,
       probability[2] AS spike_probability, model_name
FROM classifier_scores WHERE label_name = 'next_24h_volatility_spike' AND model_name = 'boosted_trees'
"""

VOLATILITY_PREDICTIONS = """
SELECT run_id, hour_bucket, market_close, label AS actual_realized_volatility,
       prediction AS predicted_realized_volatility, 100 * label AS actual_realized_volatility_pct,
       100 * prediction AS predicted_realized_volatility_pct, risk_threshold AS high_volatility_threshold,
       coalesce(label >= risk_threshold, false)::DOUBLE AS actual_high_volatility,
       coalesce(prediction >= risk_threshold, false)::DOUBLE AS predicted_high_risk, model_name
FROM regressor_scores WHERE label_name = 'next_24h_realized_volatility' AND model_name = 'boosted_trees'
"""

PRICE_PREDICTION_SERIES = """
SELECT run_id, hour_bucket AS time, model_name AS series_name, label AS actual_price, prediction AS predicted_price,
       abs(label - prediction) AS error_usd, 100 - 100 * error_usd / nullif(label, 0) AS accuracy_pct
FROM regressor_scores WHERE label_name = 'daily_price' AND hour_bucket IS NOT NULL AND prediction IS NOT NULL
"""

SPIKE_PANELS = f"""
WITH hours AS ({SPIKE_PREDICTIONS})
SELECT run_id, 'market_close' AS series, hour_bucket AS time, market_close AS point_value FROM hours
UNION ALL SELECT run_id, 'actual_volatility_spike', hour_bucket, actual_volatility_spike FROM hours
UNION ALL SELECT run_id, 'predicted_volatility_spike', hour_bucket, predicted_volatility_spike FROM hours
UNION ALL SELECT run_id, 'spike_probability', hour_bucket, spike_probability FROM hours
UNION ALL
SELECT run_id, 'predicted_high_risk', hour_bucket, market_close FROM hours WHERE predicted_volatility_spike = 1
"""

VOLATILITY_PANELS = f"""
WITH hours AS ({VOLATILITY_PREDICTIONS})
SELECT run_id, 'market_close' AS series, hour_bucket AS time, market_close AS point_value FROM hours
UNION ALL SELECT run_id, 'actual_realized_volatility_pct', hour_bucket, actual_realized_volatility_pct FROM hours
UNION ALL SELECT run_id, 'predicted_realized_volatility_pct', hour_bucket, predicted_realized_volatility_pct FROM hours
UNION ALL
SELECT run_id, 'predicted_volatility_risk_price', hour_bucket, market_close FROM hours WHERE predicted_high_risk = 1
"""

CLASSIFIER_CONFUSION = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_positive,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_positive,
       coalesce(2 * precision_positive * recall_positive / nullif(precision_positive + recall_positive, 0), 0)
           AS f1_positive
FROM (SELECT run_id, label_name, model_name, {_CONFUSION_COUNTS} FROM {_BINARY_SCORES} GROUP BY 1, 2, 3)
"""

CLASSIFIER_RANKING = f"""
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM {_BINARY_SCORES} WHERE probability[2] IS NOT NULL
    WINDOW by_score AS (PARTITION BY run_id, label_name, model_name ORDER BY probability[2])
),
counted AS (
    SELECT run_id, label_name, model_name, count(*) AS test_rows, {_CONFUSION_COUNTS}, sum(label) AS positives,
           sum(mean_rank * label) AS rank_sum
    FROM ranked GROUP BY 1, 2, 3
),
measured AS (
    SELECT run_id, label_name, model_name, test_rows, (tp + tn) / test_rows AS accuracy,
           (coalesce((tp + fn) * 2 * tp / nullif(2 * tp + fp + fn, 0), 0)
            + coalesce((tn + fp) * 2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / test_rows AS f1,
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (test_rows - positives), 0) AS auc
    FROM counted
)
SELECT *, (row_number() OVER (PARTITION BY run_id, label_name ORDER BY auc DESC NULLS LAST, model_name))::INT
          AS model_rank
FROM measured
"""

REGRESSOR_RANKING = """
SELECT *, (row_number() OVER (PARTITION BY run_id, label_name ORDER BY rmse, model_name))::INT AS model_rank
FROM (
    SELECT run_id, label_name, model_name, count(*) AS test_rows, sqrt(avg((prediction - label) ** 2)) AS rmse,
           avg(abs(prediction - label)) AS mae,
           if(count(DISTINCT label) > 1, 1 - sum((prediction - label) ** 2) / (var_pop(label) * count(*)), NULL) AS r2
    FROM regressor_scores WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY 1, 2, 3
)
"""
