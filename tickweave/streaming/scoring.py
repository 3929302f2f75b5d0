"""Streaming volatility risk scoring for incoming bars, before their outcome is known."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tickweave.functions.clock import as_utc
from tickweave.models.risk import RiskModel
from tickweave.operators.market_features import (
    HORIZON,
    select_market_columns,
    with_features,
)
from tickweave.operators.predictions import with_audit_columns
from tickweave.operators.series import apply_per_series
from tickweave.streaming.batches import BatchOutput, BatchState
from tickweave.streaming.jobs import StreamJob

# Bar columns required for scoring.
BAR_COLUMNS = (
    "symbol",
    "hour_bucket",
    "close",
    "volume",
    "quote_volume",
    "trade_count",
)

_BAR_SCHEMA = "symbol string, hour_bucket timestamp, market_close double"
_HISTORY_SCHEMA = f"{_BAR_SCHEMA}, market_volume double, market_quote_volume double, market_trade_count bigint"
_SCORE_COLUMNS = (
    "market_return_24h",
    "predicted_volatility",
    "risk_threshold",
    "predicted_high_risk",
)
RISK_SCORES_SCHEMA = ", ".join(
    [_BAR_SCHEMA, *(f"{name} double" for name in _SCORE_COLUMNS)]
)


class RiskScorer:
    """Scores a time-ordered stream of bars with a saved ``RiskModel``.

    The latest 24 bars per symbol are kept in state between batches, so the features match those of a single pass
    over the full history. Bars before ``score_from`` only warm up that state and are not scored.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        folder: str,
        score_from: datetime | None = None,
    ) -> None:
        self._model = RiskModel.load(spark, model_path)
        self._tails = BatchState(spark, f"{folder}/tails", _HISTORY_SCHEMA)
        self._scores = BatchOutput(
            spark,
            f"{folder}/scores",
            f"{RISK_SCORES_SCHEMA}, model_name string, created_at timestamp",
        )
        self._progress = f"{folder}/progress"
        self._is_due = (
            col("hour_bucket") >= as_utc(score_from) if score_from else lit(True)
        )

    def job(self, bars: DataFrame) -> StreamJob:
        """Build the job that scores each new bar with a complete set of features."""
        market_df = select_market_columns(bars.select(*BAR_COLUMNS))
        return StreamJob(market_df, self._score, self._progress)

    def read(self) -> DataFrame:
        """Return the scores written so far, each with its model name and load time."""
        return self._scores.read()

    def _score(self, batch_df: DataFrame, batch_id: int) -> None:
        history = _get_latest_bars_per_symbol(
            self._tails.into(batch_id).unionByName(batch_df.filter(~self._is_due))
        )
        bars_to_score = batch_df.filter(self._is_due).withColumn("is_due", lit(True))
        bars = (
            history.withColumn("is_due", lit(False))
            .unionByName(bars_to_score)
            .persist()
        )
        try:
            scored_df = self._model.score(
                apply_per_series(bars, ["symbol"], with_features).filter("is_due")
            )
            output_df = scored_df.select(
                "symbol", "hour_bucket", "market_close", *_SCORE_COLUMNS
            )
            self._scores.put(with_audit_columns(output_df, self._model.name), batch_id)
            self._tails.leave(
                _get_latest_bars_per_symbol(bars.drop("is_due")), batch_id
            )
        finally:
            bars.unpersist()


def _get_latest_bars_per_symbol(bars: DataFrame) -> DataFrame:
    """Keep the latest ``HORIZON`` bars per symbol for features. Each task applies the limit before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("hour_bucket"))
    )
    return (
        bars.withColumn("age", recency_rank).filter(col("age") <= HORIZON).drop("age")
    )
