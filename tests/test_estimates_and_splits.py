"""Test queries with more than one valid result: approximate quantiles, random splits and message payloads."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_date, date_trunc, lit

from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tickweave.operators.chain_summaries import compute_daily_fee_quantiles
from tickweave.operators.pair_statistics import estimate_spike_thresholds
from tickweave.operators.splits import split_by_hash
from tickweave.queries import bars, bars_sql, chain, chain_sql, feeds, feeds_sql
from tickweave.sources.files import read_table

FEE_QUANTILES = {"fee_p50": 0.5, "fee_p75": 0.75, "fee_p99": 0.99}


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values: Iterable[float], quantile: float, error: float = 0.001
) -> None:
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate - 1e-12) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-12)
    rank_tolerance = error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_fee_quantiles(spark, data):
    daily_fees = {
        (name, day): fees
        for name, day, fees in to_sorted_tuples(run_sql(data, chain_sql.DAILY_FEES))
    }
    for row in to_records(chain.daily_fee_quantiles_approx(spark, data)):
        fees = daily_fees.pop((row["chain"], row["date"]))
        assert (row["fee_count"], row["max_fee"]) == (len(fees), max(fees))
        for name, quantile in FEE_QUANTILES.items():
            assert_near_quantile(row[name], fees, quantile)
    assert not daily_fees


def test_fee_quantiles_merge_across_partitions_for_high_volume_day(spark):
    count = 400_009
    fees_df = spark.range(count, numPartitions=40).select(
        (col("id") * 7919 % count).cast("double").alias("fee")
    )
    row = compute_daily_fee_quantiles(
        fees_df.withColumns({"chain": lit("btc"), "date": current_date()})
    ).first()
    for name, quantile in FEE_QUANTILES.items():
        assert_near_quantile(row[name], range(count), quantile)


def test_spike_thresholds(spark, data):
    returns_by_symbol = dict(to_sorted_tuples(run_sql(data, bars_sql.PAIR_ABS_RETURNS)))
    for symbol, count, threshold, spike_count in to_sorted_tuples(
        bars.spike_threshold_approx(spark, data)
    ):
        abs_returns = returns_by_symbol.pop(symbol)
        assert count == len(abs_returns)
        assert_near_quantile(threshold, abs_returns, 0.75)
        count_above, count_at_or_above = (
            sum(value > threshold + epsilon for value in abs_returns)
            for epsilon in (1e-12, -1e-12)
        )
        assert count_above < spike_count <= count_at_or_above
    assert not returns_by_symbol


def test_spike_thresholds_respect_quantile_and_rank_error(spark, small_data):
    returns_by_symbol = dict(
        to_sorted_tuples(run_sql(small_data, bars_sql.PAIR_ABS_RETURNS))
    )
    for row in estimate_spike_thresholds(
        read_table(spark, small_data, "hourly_bars"), quantile=0.3, rank_error=0.02
    ).collect():
        assert_near_quantile(
            row.volatility_threshold, returns_by_symbol[row.symbol], 0.3, error=0.02
        )


def test_risk_thresholds_use_only_training_rows(spark, data):
    volatilities = dict(to_sorted_tuples(run_sql(data, bars_sql.PAIR_VOLATILITIES)))
    targets_by_symbol = {
        symbol: targets for symbol, targets in volatilities.items() if len(targets) >= 2
    }
    for symbol, train_rows, test_rows, threshold, rate in to_sorted_tuples(
        bars.risk_threshold_approx(spark, data)
    ):
        targets = targets_by_symbol.pop(symbol)
        assert (train_rows, train_rows + test_rows) == (
            len(targets) * 4 // 5,
            len(targets),
        )
        assert_near_quantile(threshold, targets[:train_rows], 0.75)
        assert rate == pytest.approx(
            sum(target >= threshold for target in targets[train_rows:]) / test_rows
        )
    assert not targets_by_symbol


def test_seeded_split_matches_test_fraction_overall_per_symbol_and_per_month(
    spark, data
):
    split_df = bars.seeded_split(spark, data)
    assert_same_rows(
        split_df.drop("is_test"), run_sql(data, bars_sql.BARS_WITH_TIMESTAMP)
    )
    for group_key in (lit("all"), col("symbol"), date_trunc("month", "hour_bucket")):
        for _, row_count, test_count in (
            split_df.groupBy(group_key)
            .agg(F.count("is_test"), count_if("is_test"))
            .collect()
        ):
            assert abs(test_count - 0.2 * row_count) <= 2 * math.sqrt(row_count) + 1


def test_seeded_split_depends_on_seed_and_fraction_but_not_partitioning(
    spark, small_data
):
    split_df = bars.seeded_split(spark, small_data)
    assert_same_rows(
        split_by_hash(
            split_df.drop("is_test").repartition(7), ["symbol", "hour_bucket"]
        ),
        split_df,
    )
    assert to_sorted_tuples(
        bars.seeded_split(spark, small_data, seed=43)
    ) != to_sorted_tuples(split_df)
    even_split_df = bars.seeded_split(spark, small_data, share=0.5)
    assert even_split_df.filter(
        "is_test"
    ).count() / even_split_df.count() == pytest.approx(0.5, abs=0.04)


def test_published_quote_payloads_match_columns(spark, data):
    published_df = feeds.quote_topic_publish(spark, data)
    assert_same_rows(
        published_df.drop("payload"), run_sql(data, feeds_sql.PUBLISHED_QUOTE_FIELDS)
    )
    for symbol, price, timestamp, kind, payload in published_df.collect():
        assert json.loads(payload) == {
            "symbol": symbol,
            "price": price,
            "timestamp": timestamp,
            "type": kind,
        }
