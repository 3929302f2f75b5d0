"""Research job that builds chain summaries, features, daily returns and feature-return correlations."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators.correlations import correlate_features_with_returns
from tickweave.operators.daily_features import select_fee_value_columns
from tickweave.operators.datasets import DEFAULT_CHAIN
from tickweave.plans import chain, market
from tickweave.plans.stages import run_stages
from tickweave.sources.archives import read_archives
from tickweave.sources.files import write_parquet

STAGES = ("summary", "hours", "features", "returns", "correlations")


@dataclass(frozen=True)
class ResearchJob:
    """Processes the transaction partitions at ``source`` and the daily bar ``archives``.

    Each stage writes Parquet to ``<output>/<stage>``, and CSV exports go to ``<output>/csv``. Stages read upstream
    results from storage, so any completed stage can be skipped in a later run.
    """

    spark: SparkSession
    source: str
    archives: str
    output: str
    chain_name: str = DEFAULT_CHAIN

    def run(self, skip: Collection[str] = ()) -> None:
        """Run all ``STAGES`` not in ``skip``. On failure, raise ``StageFailedError`` with the stage name."""
        stage_fns = (
            self._sum_up_days,
            self._sum_up_hours,
            self._build_features,
            self._build_returns,
            self._correlate,
        )
        run_stages(dict(zip(STAGES, stage_fns, strict=True)), skip)

    def stored(self, stage: str) -> DataFrame:
        """Read a stage's Parquet output."""
        return self.spark.read.parquet(f"{self.output}/{stage}")

    def _sum_up_days(self) -> None:
        chain.summarise_folders(
            self.spark,
            self.source,
            *self._folders("summary"),
            self.chain_name,
            exact=True,
        )

    def _sum_up_hours(self) -> None:
        chain.summarise_hours(
            self.spark, self.source, f"{self.output}/hours", self.chain_name
        )

    def _build_features(self) -> None:
        chain.store_analyst_features(self.stored("summary"), *self._folders("features"))

    def _build_returns(self) -> None:
        market.build_daily_returns(
            read_archives(self.spark, self.archives, "1d"), *self._folders("returns")
        )

    def _correlate(self) -> None:
        correlations = correlate_features_with_returns(
            select_fee_value_columns(self.stored("features")), self.stored("returns")
        )
        write_parquet(correlations, f"{self.output}/correlations")

    def _folders(self, stage: str) -> tuple[str, str]:
        return f"{self.output}/{stage}", f"{self.output}/csv/{stage}"
