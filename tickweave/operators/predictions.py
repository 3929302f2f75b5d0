"""Format stored model scores for serving tables and dashboard panels. Formatting requires no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    inline,
    lit,
    struct,
    try_divide,
)

from tickweave.functions.numbers import indicator
from tickweave.operators.columns import named, get_existing_columns, require_columns

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

DAILY_PRICE = "daily_price"


@dataclass(frozen=True)
class Panel:
    """A dashboard series backed by a prediction table column, optionally filtered to rows where a flag is 1."""

    series: str
    value: str
    only_where: str | None = None

    @property
    def shown(self) -> Column:
        """Whether a row is included in the series."""
        return col(self.only_where) == 1 if self.only_where else lit(True)


SPIKE_PANELS = (
    Panel("market_close", "market_close"),
    Panel("actual_volatility_spike", "actual_volatility_spike"),
    Panel("predicted_volatility_spike", "predicted_volatility_spike"),
    Panel("spike_probability", "spike_probability"),
    Panel(
        "predicted_high_risk", "market_close", only_where="predicted_volatility_spike"
    ),
)

VOLATILITY_PANELS = (
    Panel("market_close", "market_close"),
    Panel("actual_realized_volatility_pct", "actual_realized_volatility_pct"),
    Panel("predicted_realized_volatility_pct", "predicted_realized_volatility_pct"),
    Panel(
        "predicted_volatility_risk_price",
        "market_close",
        only_where="predicted_high_risk",
    ),
)


def filter_model_scores(
    scores: DataFrame, label_name: str, model_name: str
) -> DataFrame:
    """Return the stored scores for one model and target across all runs."""
    return scores.filter(
        (col("label_name") == label_name) & (col("model_name") == model_name)
    )


def positive_probability() -> Column:
    """Return the probability of class 1, or null if the ``probability`` array has no second element."""
    return get("probability", 1)


def format_spike_predictions(scores: DataFrame) -> DataFrame:
    """Map spike classifier scores to the serving table schema."""
    require_columns(
        scores,
        ["hour_bucket", "market_close", "label", "prediction", "probability"],
        "spike scores",
    )
    columns = {
        "actual_volatility_spike": col("label"),
        "predicted_volatility_spike": col("prediction"),
        "spike_probability": positive_probability(),
    }
    return scores.select(
        *_run_id_columns(scores), "hour_bucket", "market_close", *named(columns)
    )


def format_volatility_predictions(scores: DataFrame) -> DataFrame:
    """Format volatility regressor scores, adding percentages and flags for values at or above the risk threshold."""
    required_cols = [
        "hour_bucket",
        "market_close",
        "label",
        "prediction",
        "risk_threshold",
    ]
    require_columns(scores, required_cols, "volatility scores")
    actual = col("label")
    predicted = col("prediction")
    threshold = col("risk_threshold")
    columns = {
        "actual_realized_volatility": actual,
        "predicted_realized_volatility": predicted,
        "actual_realized_volatility_pct": actual * 100,
        "predicted_realized_volatility_pct": predicted * 100,
        "high_volatility_threshold": threshold,
        "actual_high_volatility": indicator(actual >= threshold),
        "predicted_high_risk": indicator(predicted >= threshold),
    }
    return scores.select(
        *_run_id_columns(scores), "hour_bucket", "market_close", *named(columns)
    )


def with_price_errors(predictions: DataFrame) -> DataFrame:
    """Add the absolute error of ``predicted_price`` and the accuracy as a percentage of ``actual_price``."""
    error = F.abs(col("actual_price") - col("predicted_price"))
    accuracy = 100 - try_divide(error * 100, "actual_price")
    return predictions.withColumns({"error_usd": error, "accuracy_pct": accuracy})


def format_price_predictions(scores: DataFrame) -> DataFrame:
    """Map the daily price scores of all runs and models to the serving table schema."""
    price_scores = scores.filter(
        (col("label_name") == DAILY_PRICE) & col("prediction").isNotNull()
    )
    renames = {
        "hour_bucket": "event_time",
        "label": "actual_price",
        "prediction": "predicted_price",
    }
    return with_price_errors(
        price_scores.select(
            *_run_id_columns(scores), *renames, "model_name"
        ).withColumnsRenamed(renames)
    )


def select_price_series(predictions: DataFrame) -> DataFrame:
    """Return price predictions with a non-null ``event_time`` as one time series per model."""
    timestamped = predictions.filter(col("event_time").isNotNull())
    series_cols = named({"time": col("event_time"), "series_name": col("model_name")})
    return timestamped.select(
        *_run_id_columns(timestamped),
        *series_cols,
        "actual_price",
        "predicted_price",
        "error_usd",
        "accuracy_pct",
    )


def build_panel_points(predictions: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Unpivot a prediction table into data points for all panels in one pass."""
    points = [
        struct(
            *named(
                {
                    "series": lit(panel.series),
                    "point_value": col(panel.value),
                    "shown": panel.shown,
                }
            )
        )
        for panel in panels
    ]
    run_id_cols = _run_id_columns(predictions)
    unpivoted = predictions.select(
        *run_id_cols, col("hour_bucket").alias("time"), inline(array(*points))
    )
    return unpivoted.filter("shown").select(
        *run_id_cols, "series", "time", "point_value"
    )


def select_panel_series(
    predictions: DataFrame, panels: Sequence[Panel], series: str
) -> DataFrame:
    """Return a single series sorted by time, reading only the columns it needs."""
    matching_panels = [panel for panel in panels if panel.series == series]
    if not matching_panels:
        raise ValueError(
            f"no series {series!r}; choose from {', '.join(panel.series for panel in panels)}"
        )
    return build_panel_points(
        predictions.filter(matching_panels[0].shown), matching_panels
    ).orderBy("time")


def with_audit_columns(df: DataFrame, model_name: str | None = None) -> DataFrame:
    """Add ``model_name``, if given, and ``created_at``, a load timestamp shared by all rows in a write."""
    model_cols = {"model_name": lit(model_name)} if model_name else {}
    return df.withColumns(model_cols | {"created_at": current_timestamp()})


def _run_id_columns(df: DataFrame) -> list[str]:
    return get_existing_columns(df, ["run_id"])
