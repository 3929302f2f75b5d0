"""Daily pipeline: load transactions, summarise, build features, publish metrics, join prices and fit a price model."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickweave.functions.clock import DayRange
from tickweave.models.fitting import InsufficientDataError
from tickweave.operators.columns import require_columns
from tickweave.operators.datasets import DEFAULT_CHAIN, DEFAULT_SYMBOL
from tickweave.plans import chain, publishing
from tickweave.plans.stages import run_stages
from tickweave.schemas import TICK_KEY
from tickweave.sources import serving
from tickweave.sources.serving import ServingStore

log = logging.getLogger(__name__)

STAGES = ("raw", "summary", "features", "metrics", "fusion", "model")


@dataclass(frozen=True)
class DailyChainJob:
    """Reads transaction partitions from ``source`` and writes intermediate datasets under ``output``.

    Each stage reads the previous stage's persisted output, so completed stages can be skipped on a rerun.
    """

    spark: SparkSession
    source: str
    ticks: DataFrame
    output: str
    store: ServingStore
    folders: DayRange = chain.DEFAULT_WEEK
    chain_name: str = DEFAULT_CHAIN
    symbol: str = DEFAULT_SYMBOL

    def run(self, skip: Collection[str] = ()) -> None:
        """Run all ``STAGES`` not in ``skip``. On failure, raise ``StageFailedError`` with the stage name."""
        stage_fns = (
            self._load,
            self._summarise,
            self._build_features,
            self._publish,
            self._fuse,
            self._learn_price,
        )
        run_stages(dict(zip(STAGES, stage_fns, strict=True)), skip)

    def stored(self, folder: str) -> DataFrame:
        """Read a stage's Parquet output from ``folder`` under the job's output directory."""
        return self.spark.read.parquet(f"{self.output}/{folder}")

    def overview(self) -> DataFrame:
        """Return the published daily metrics, left-joined with prices and test-set predictions."""
        prices = self.store.read(serving.CHAIN_PRICE_FUSION).select(
            "time_bucket", "btc_avg_price"
        )
        predictions = self.store.read(serving.PRICE_PREDICTIONS).withColumnRenamed(
            "event_time", "time_bucket"
        )
        return (
            self.store.read(serving.CHAIN_METRICS)
            .join(prices, "time_bucket", "left")
            .join(
                predictions.select("time_bucket", "predicted_price", "error_usd"),
                "time_bucket",
                "left",
            )
        )

    def _load(self) -> None:
        chain.load_raw_range(
            self.spark, self.source, f"{self.output}/raw", self.folders, self.chain_name
        )

    def _summarise(self) -> None:
        chain.summarise_dates(
            self.spark, f"{self.output}/raw", f"{self.output}/summary", self.chain_name
        )

    def _build_features(self) -> None:
        chain.build_rich_features(self.stored("summary"), f"{self.output}/features")

    def _publish(self) -> None:
        publishing.publish_chain_metrics(self.stored("features"), self.store)

    def _fuse(self) -> None:
        require_columns(self.ticks, [*TICK_KEY, "avg_price"], "ticks")
        publishing.publish_fusion(self.ticks, self.store, self.symbol)

    def _learn_price(self) -> None:
        try:
            publishing.publish_price_predictions(self.store)
        except InsufficientDataError as error:
            log.warning("no price model was fitted: %s", error)
