"""Hourly risk pipeline: build a dataset from chain features and bars, compare models and publish two prediction tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickweave.functions.clock import DayRange
from tickweave.models.comparison import (
    compare_classifiers,
    compare_regressors,
    get_prediction_path,
)
from tickweave.operators.datasets import DEFAULT_CHAIN, DEFAULT_SYMBOL
from tickweave.operators.market_features import (
    SPIKE_LABEL,
    SPIKE_QUANTILE,
    VOLATILITY_LABEL,
)
from tickweave.operators.pair_statistics import RISK_QUANTILE
from tickweave.operators.predictions import BOOSTED_TREES
from tickweave.plans import chain, market, publishing
from tickweave.plans.stages import run_stages
from tickweave.sources import serving
from tickweave.sources.archives import ArchiveSelection
from tickweave.sources.serving import ServingStore

STAGES = (
    "chain",
    "bars",
    "dataset",
    "classifiers",
    "regressors",
    "publish-spikes",
    "publish-volatility",
)


@dataclass(frozen=True)
class HourlyRiskJob:
    """Reads transactions from ``source`` and bars from ``archives``, and writes intermediate datasets under ``output``.

    Each stage reads the persisted output of upstream stages, so completed stages can be skipped on a rerun.
    """

    spark: SparkSession
    source: str
    archives: str
    output: str
    store: ServingStore
    folders: DayRange = chain.DEFAULT_HISTORY
    chain_name: str = DEFAULT_CHAIN
    symbol: str = DEFAULT_SYMBOL
    spike_quantile: float = SPIKE_QUANTILE
    risk_quantile: float = RISK_QUANTILE
    published_model: str = BOOSTED_TREES

    def run(self, skip: Collection[str] = (), rebuild_chain: bool = False) -> None:
        """Run all ``STAGES`` not in ``skip``. On failure, raise ``StageFailedError`` with the stage name.

        The first stage scans years of raw transactions, so it runs only if ``rebuild_chain`` is set.
        """
        stage_fns: tuple[Callable[[], None], ...] = (
            self._rebuild_chain,
            self._load_bars,
            self._build_dataset,
            self._compare_classifiers,
            self._compare_regressors,
            self._publish_spikes,
            self._publish_volatility,
        )
        run_stages(
            dict(zip(STAGES, stage_fns, strict=True)),
            skip if rebuild_chain else {"chain", *skip},
        )

    def stored(self, folder: str) -> DataFrame:
        """Read a stage's Parquet output from ``folder`` under the job's output directory."""
        return self.spark.read.parquet(f"{self.output}/{folder}")

    def overview(self) -> DataFrame:
        """Union both published prediction tables, with a ``target`` column identifying the predicted label."""
        common_cols = ["hour_bucket", "model_name", "market_close"]
        spikes = self.store.read(serving.SPIKE_PREDICTIONS).select(
            lit(SPIKE_LABEL).alias("target"),
            *common_cols,
            col("actual_volatility_spike").alias("actual_flag"),
            col("predicted_volatility_spike").alias("predicted_flag"),
            "spike_probability",
        )
        volatility = self.store.read(serving.VOLATILITY_PREDICTIONS).select(
            lit(VOLATILITY_LABEL).alias("target"),
            *common_cols,
            col("actual_high_volatility").alias("actual_flag"),
            col("predicted_high_risk").alias("predicted_flag"),
            col("actual_realized_volatility").alias("actual_volatility"),
            col("predicted_realized_volatility").alias("predicted_volatility"),
            col("high_volatility_threshold").alias("risk_threshold"),
        )
        return spikes.unionByName(volatility, allowMissingColumns=True)

    def _rebuild_chain(self) -> None:
        chain.build_hourly_features(
            self.spark,
            self.source,
            f"{self.output}/chain",
            self.folders,
            self.chain_name,
        )

    def _load_bars(self) -> None:
        market.load_hourly_bars(
            self.spark,
            self.archives,
            f"{self.output}/bars",
            ArchiveSelection([self.symbol]),
        )

    def _build_dataset(self) -> None:
        output = f"{self.output}/dataset"
        chain_features = self.stored("chain")
        bars = self.stored("bars")
        market.build_hourly_dataset(
            chain_features, bars, output, self.symbol, self.spike_quantile
        )

    def _compare_classifiers(self) -> None:
        compare_classifiers(self.stored("dataset"), f"{self.output}/classifiers")

    def _compare_regressors(self) -> None:
        compare_regressors(
            self.stored("dataset"), f"{self.output}/regressors", self.risk_quantile
        )

    def _publish_spikes(self) -> None:
        scores = self.stored(
            get_prediction_path("classifiers", SPIKE_LABEL, self.published_model)
        )
        publishing.publish_spike_predictions(scores, self.store, self.published_model)

    def _publish_volatility(self) -> None:
        predictions = self.stored(
            get_prediction_path("regressors", VOLATILITY_LABEL, self.published_model)
        )
        publishing.publish_volatility_predictions(
            predictions, self.store, self.published_model
        )
