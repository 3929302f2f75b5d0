"""The forecast ledger: records direction forecasts when made and settles them once the actual price is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    current_timestamp,
    explode,
    get,
    lit,
    sha2,
    struct,
    unix_micros,
    when,
)

from tickweave.functions.clock import HOUR, shift_time
from tickweave.operators.columns import named
from tickweave.operators.datasets import DEFAULT_SYMBOL
from tickweave.operators.market_features import DIRECTION_LABEL, HORIZON
from tickweave.streaming.rollups import Rollup, RollupTable

_LEDGER_KEY = ("run_id", "model_name", "prediction_time")


def forecast_ledger(
    scores: DataFrame, path: str, symbol: str = DEFAULT_SYMBOL
) -> RollupTable:
    """Build a table of the highest-confidence direction forecast for each run, model and hour.

    An entry is settled with the maximum close in its run for the same hour one day later, whether the forecast or the
    price arrives first. ``entry_id`` is a hash of the key and ``created_at`` is the load time of the entry's first
    forecast, so both are stable across updates.
    """

    def settle_forecasts(facts: DataFrame) -> DataFrame:
        entry_key = concat_ws(
            ":", "run_id", unix_micros("prediction_time"), "model_name"
        )
        columns = {
            "target_symbol": lit(symbol),
            "forecast_time": shift_time("prediction_time", HORIZON * HOUR),
            "is_up_predicted": col("forecast.is_up"),
            "confidence_score": col("forecast.confidence"),
            "actual_price_at_forecast": F.max("price").over(
                Window.partitionBy("run_id", "prediction_time")
            ),
            "entry_id": sha2(entry_key, 256),
        }
        return facts.select(*_LEDGER_KEY, *named(columns), "created_at").filter(
            col("is_up_predicted").isNotNull()
        )

    valid_scores = scores.filter(col("hour_bucket").isNotNull()).drop("label")
    return RollupTable(
        valid_scores,
        Rollup(
            _build_ledger_rows,
            _merge_ledger_rows,
            "prediction_time",
            settle_forecasts,
            "prediction_time",
        ),
        path,
    )


def _build_ledger_rows(scores: DataFrame) -> DataFrame:
    """Build forecast and price rows. Price rows have no model and use the hour of the forecasts they settle."""
    is_up = col("prediction") == 1
    forecast = struct(
        get("probability", is_up.cast("int")).alias("confidence"), is_up.alias("is_up")
    )
    is_forecast = (col("label_name") == DIRECTION_LABEL) & col("prediction").isin(0, 1)
    forecast_flags = array_compact(
        array(when(is_forecast, True), when(col("market_close").isNotNull(), False))
    )
    is_forecast_row = col("predicts")
    columns = {
        "model_name": when(is_forecast_row, col("model_name")),
        "prediction_time": shift_time(
            "hour_bucket", when(is_forecast_row, 0).otherwise(-HORIZON * HOUR)
        ),
        "forecast": when(is_forecast_row, forecast),
        "price": when(~is_forecast_row, col("market_close")),
        "created_at": current_timestamp(),
    }
    return _merge_ledger_rows(
        scores.withColumn("predicts", explode(forecast_flags)).select(
            "run_id", *named(columns)
        )
    )


def _merge_ledger_rows(facts: DataFrame) -> DataFrame:
    aggregations = {
        "forecast": F.max("forecast"),
        "price": F.max("price"),
        "created_at": F.min("created_at"),
    }
    return facts.groupBy(*_LEDGER_KEY).agg(*named(aggregations))
