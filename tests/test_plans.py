"""Tests for physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from tests.compare import get_physical_plan
from tickweave.operators.chain_summaries import summarise_by_hour
from tickweave.operators.feeds import (
    filter_valid_quotes,
    decode_quotes,
    parse_mini_ticker_ticks,
    parse_trade_ticks,
)
from tickweave.plans.chain import DEFAULT_HISTORY
from tickweave.queries import bars, chain
from tickweave.queries.inputs import transaction_source_path
from tickweave.sources.files import read_table
from tickweave.sources.transactions import read_transactions


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [chain.transaction_fee_zscores, bars.feature_vector_scaling]
)
def test_table_wide_series_avoids_single_partition_exchange(spark, small_data, query):
    assert "SinglePartition" not in get_physical_plan(query(spark, small_data))


def test_hourly_summary_pushes_down_filters_and_prunes_columns(spark, small_data):
    transactions = read_transactions(
        spark, transaction_source_path(small_data), "btc", DEFAULT_HISTORY
    )
    plan = get_physical_plan(summarise_by_hour(transactions))
    assert (
        "EqualTo(chain,btc)" in plan
        and "GreaterThanOrEqual(s3_date,2023-04-20)" in plan
    )
    assert "tx_id" not in plan and "partial_sum" in plan


def test_each_message_is_parsed_once(spark, small_data):
    table_names = ("quote_messages", "socket_frames", "asset_meta")
    messages, frames, assets = (
        read_table(spark, small_data, name) for name in table_names
    )
    for decoded_df in (
        filter_valid_quotes(decode_quotes(messages)),
        parse_trade_ticks(frames),
        parse_mini_ticker_ticks(frames, assets),
    ):
        assert get_physical_plan(decoded_df).count("from_json") == 1
