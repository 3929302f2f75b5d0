"""A volatility regressor paired with a threshold for flagging high-risk forecasts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickweave.functions.numbers import indicator
from tickweave.models.estimators import build_volatility_regressors
from tickweave.models.examples import TIME_ORDER
from tickweave.models.fitting import filter_complete_rows, fit, with_feature_vector
from tickweave.operators.market_features import MARKET_FEATURES
from tickweave.operators.pair_statistics import RISK_QUANTILE
from tickweave.operators.series import exact_quantile
from tickweave.parallel import run_concurrently
from tickweave.sources.files import create_local_dataframe, write_parquet

_METADATA_SCHEMA = "name string, threshold double"


@dataclass(frozen=True)
class RiskModel:
    """Forecasts next-day realized volatility from a bar's market features."""

    name: str
    regressor: PipelineModel
    threshold: float

    @classmethod
    def fit(
        cls, examples: DataFrame, name: str, quantile: float = RISK_QUANTILE
    ) -> RiskModel:
        """Fit the named regressor on ``volatility_examples`` and set the threshold to the exact label quantile.

        The examples are scanned several times, so they should be a materialized table.
        """
        regressor, threshold = run_concurrently(
            examples.sparkSession,
            [
                lambda: fit(
                    build_volatility_regressors()[name],
                    with_feature_vector(examples, MARKET_FEATURES),
                    TIME_ORDER,
                ),
                lambda: exact_quantile(examples, "label", quantile, TIME_ORDER),
            ],
        )
        return cls(name, PipelineModel([regressor]), threshold)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a model written by ``save``."""
        name, threshold = (
            spark.read.schema(_METADATA_SCHEMA).parquet(f"{path}/description").first()
        )
        return cls(name, PipelineModel.load(f"{path}/regressor"), threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the regressor, its name and the threshold to ``path``, overwriting any existing model."""
        self.regressor.write().overwrite().save(f"{path}/regressor")
        write_parquet(
            create_local_dataframe(
                spark, [(self.name, self.threshold)], _METADATA_SCHEMA
            ),
            f"{path}/description",
        )

    def score(self, bars: DataFrame) -> DataFrame:
        """Return bars with complete features, adding the forecast, threshold and risk flag (forecast >= threshold)."""
        scored_df = self.regressor.transform(
            with_feature_vector(
                filter_complete_rows(bars, MARKET_FEATURES), MARKET_FEATURES
            )
        )
        forecast = col("prediction")
        return scored_df.select(
            *bars.columns,
            forecast.alias("predicted_volatility"),
            lit(self.threshold).alias("risk_threshold"),
            indicator(forecast >= self.threshold).alias("predicted_high_risk"),
        )
