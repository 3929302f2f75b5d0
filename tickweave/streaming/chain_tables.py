"""Incrementally maintained transaction tables that update earlier hours and days when late data arrives."""

from __future__ import annotations

import time
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from tickweave.functions.clock import DAY
from tickweave.operators.anomalies import TRAFFIC_MEASURES, score_hours
from tickweave.operators.chain_summaries import (
    add_up_folders,
    add_up_traffic,
    folder_contributions,
    hourly_traffic,
    with_hour_bucket,
)
from tickweave.operators.columns import deduplicate_by_key, named
from tickweave.operators.market_features import select_market_columns
from tickweave.schemas import TRANSACTIONS
from tickweave.sources.files import create_local_dataframe
from tickweave.sources.periods import TimePartitionedTable
from tickweave.streaming.rollups import Rollup, RollupTable

_LOOKBACK_HOURS = 23
_BAR_VALUE_COLUMNS = ("market_close", "market_volume")


class ChainAlerts(RollupTable):
    """Hourly totals per chain, with alerts for hours that are anomalous relative to the previous 23.

    Scores for every hour are stored in ``<path>/scores``; alerts are the rows flagged as anomalies. A late
    row affects its own hour and the rolling windows of later hours, so each batch recomputes scores from the
    earliest affected period. This can add, update or retract alerts.
    """

    def __init__(self, transactions: DataFrame, path: str) -> None:
        source = transactions.select("chain", "block_timestamp", "fee", "input_value")
        time_column = "hour_bucket"
        rollup = Rollup(
            hourly_traffic,
            add_up_traffic,
            time_column,
            lambda df: df,
            time_column,
            opens_months=False,
        )
        super().__init__(source, rollup, path)
        schema = _score_anomalies(self._current.read_periods([])).schema
        self._scores = TimePartitionedTable(
            source.sparkSession, f"{path}/scores", schema, "hour_bucket"
        )

    def merge(self, df: DataFrame, batch_id: int) -> list[int]:
        affected_periods = super().merge(df, batch_id)
        if affected_periods:
            scores = _score_anomalies(self._hours_for(affected_periods[0]))
            self._scores.replace_folders(
                scores.filter(self._scores.period_of() >= affected_periods[0])
            )
        return affected_periods

    def alerts(self) -> DataFrame:
        """Return the hours flagged as anomalous as of the last merge."""
        return self._scores.read().filter("is_anomaly").drop("is_anomaly")

    def _hours_for(self, first: int) -> DataFrame:
        """Read hourly totals from period ``first`` onward, plus enough history to fill each chain's rolling window."""
        periods, lookback_seconds, is_earlier = (
            self._current.periods(),
            2 * DAY,
            self._current.period_of() < first,
        )
        while first - lookback_seconds > periods[0]:
            hourly_df = self._current.read_periods(
                period for period in periods if period >= first - lookback_seconds
            )
            lacks_history = (count_if(is_earlier) < _LOOKBACK_HOURS) & bool_or(
                ~is_earlier
            )
            if (
                hourly_df.groupBy("chain")
                .agg(lacks_history.alias("lacks"))
                .filter("lacks")
                .isEmpty()
            ):
                return hourly_df
            lookback_seconds *= 8
        return self.read()


def _score_anomalies(hourly_df: DataFrame) -> DataFrame:
    zscore_columns = [f"{measure}_24h_zscore" for measure in TRAFFIC_MEASURES]
    return score_hours(hourly_df, keys=["chain"]).select(
        "chain", "hour_bucket", *TRAFFIC_MEASURES, *zscore_columns, "is_anomaly"
    )


def chain_bar_table(transactions: DataFrame, bars: DataFrame, path: str) -> RollupTable:
    """Build a table that joins market bars to one chain's hourly totals, regardless of which stream arrives first.

    The streams are unioned so that a single job writes the table. Chain rows have a null symbol.
    """
    measures = {
        "tx_count": lit(1),
        "total_fee": col("fee"),
        "total_input_value": col("input_value"),
    }
    traffic = with_hour_bucket(transactions).select("hour_bucket", *named(measures))
    prices = select_market_columns(bars).select(
        "symbol", "hour_bucket", *_BAR_VALUE_COLUMNS
    )

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = {name: F.sum(name) for name in measures} | {
            name: F.max(name) for name in _BAR_VALUE_COLUMNS
        }
        return df.groupBy("symbol", "hour_bucket").agg(*named(agg_exprs))

    def join_bars_to_totals(partials: DataFrame) -> DataFrame:
        is_bar = col("symbol").isNotNull()
        totals = partials.filter(~is_bar).select("hour_bucket", *measures)
        joined = (
            partials.filter(is_bar).select(*prices.columns).join(totals, "hour_bucket")
        )
        return joined.select("symbol", "hour_bucket", *measures, *_BAR_VALUE_COLUMNS)

    combined = traffic.unionByName(prices, allowMissingColumns=True)
    return RollupTable(
        combined,
        Rollup(aggregate, aggregate, "hour_bucket", join_bars_to_totals, "hour_bucket"),
        path,
    )


class DailySummaryTable(RollupTable):
    """A summary by transaction date, updated incrementally as daily source partitions arrive.

    Only the latest merge of each source partition is kept, so merges can be repeated, overlap or run out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        def keep_latest(partials: DataFrame) -> DataFrame:
            return deduplicate_by_key(
                partials, ["date", "s3_date"], -col("batch")
            ).drop("batch")

        rollup = Rollup(
            folder_contributions,
            keep_latest,
            "date",
            add_up_folders,
            "date",
            opens_months=False,
        )
        super().__init__(create_local_dataframe(spark, [], TRANSACTIONS), rollup, path)

    def merge_folders(self, transactions: DataFrame) -> list[date]:
        """Merge complete daily source partitions and return the affected transaction dates."""
        return [
            datetime.fromtimestamp(period, UTC).date()
            for period in self.merge(transactions, time.time_ns())
        ]
