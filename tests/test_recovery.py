"""Tests that results are unchanged when shuffle output is lost mid-run, as happens on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_same_rows
from tickweave.queries import bars, chain, runs, streams


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output three times, matching Spark's stage retry limit."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    timers = [
        threading.Timer(delay, tracker.removeOutputsOnHost, [host])
        for delay in (0.4, 0.8, 1.4)
    ]
    for timer in timers:
        timer.start()
    try:
        yield
    finally:
        for timer in timers:
            timer.cancel()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        chain.transaction_fee_zscores,
        bars.pair_forward_labels,
        streams.stream_daily_prices,
        runs.daily_chain_run,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_data, query):
    expected = query(spark, awkward_data).toArrow()
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, awkward_data), expected)
