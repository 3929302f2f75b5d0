"""Tests that split series match plain window functions regardless of slice and block boundaries."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    lit,
    rand,
    spark_partition_id,
    when,
)

from tests.compare import assert_same_rows, to_sorted_tuples
from tickweave.functions.rolling import trailing_window
from tickweave.operators.series import (
    SplitSeries,
    UnsplitSeries,
    exact_quantile,
    apply_per_series,
)
from tickweave.sources.files import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

SERIES_LENGTHS = {"hot": 900, None: 400, "short": 30, "pair": 2, "single": 1}
WHOLE_SERIES = UnsplitSeries(["key"])


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    records = [
        (key, time, rng.choice([None, *range(12)]), rng.randrange(4))
        for key, length in SERIES_LENGTHS.items()
        for time in rng.sample(range(5000), length)
    ]
    rng.shuffle(records)
    return create_local_dataframe(
        spark, records, "key string, time int, value double, weight bigint"
    )


def frames(rows, window):
    windowed_df = rows.withColumns(
        {
            "before": lag("value", 9).over(window),
            "after": lead("value", 5).over(window),
            "mean": avg("value").over(trailing_window(window, 10)),
        }
    )
    return windowed_df.withColumn(
        "stacked", F.sum("mean").over(window.rowsBetween(1, 5))
    )


def test_split_row_numbers_match_unsplit(rows):
    assert_same_rows(
        SplitSeries(["key"]).number(rows, ["time"]), WHOLE_SERIES.number(rows, ["time"])
    )


def test_row_numbers_are_global_without_partition_keys(rows):
    numbered_rows = (
        SplitSeries().number(rows, ["time", "key"]).orderBy("time", "key").collect()
    )
    total = sum(SERIES_LENGTHS.values())
    assert [(row.row_num, row.row_count) for row in numbered_rows] == [
        (index + 1, total) for index in range(total)
    ]


def test_split_running_totals_match_unsplit(rows):
    assert_same_rows(
        SplitSeries(["key"]).running_total(rows, ["time"], "weight", "so_far"),
        WHOLE_SERIES.running_total(rows, ["time"], "weight", "so_far"),
    )


@pytest.mark.parametrize("block_rows", [1, 4, 100, 5000])
def test_split_window_frames_match_unsplit_across_block_sizes(rows, block_rows):
    assert_same_rows(
        SplitSeries(["key"], block_rows).slide(
            rows, ["time"], frames, before=9, after=5
        ),
        WHOLE_SERIES.slide(rows, ["time"], frames, before=9, after=5),
    )


def test_split_aggregates_match_unsplit(rows):
    aggregates = {"top": F.max("value"), "known": count("value")}
    assert_same_rows(
        SplitSeries(["key"]).attach(rows, aggregates),
        WHOLE_SERIES.attach(rows, aggregates),
    )


@pytest.mark.parametrize(
    "series", [WHOLE_SERIES, SplitSeries(["key"])], ids=["whole", "split"]
)
def test_exact_quantile_of_each_series(rows, series):
    input_df = rows.withColumn("value", col("value") * col("time"))
    expected = {}
    for key in SERIES_LENGTHS:
        values = sorted(
            value
            for series_key, _, value, _ in to_sorted_tuples(input_df)
            if series_key == key and value is not None
        )
        expected[key] = values[math.ceil(0.75 * len(values)) - 1] if values else None
    actual = series.attach_quantile(input_df, "value", 0.75, "cut", row_key=["time"])
    assert actual.columns == [*rows.columns, "cut"]
    assert actual.count() == sum(SERIES_LENGTHS.values())
    assert set(to_sorted_tuples(actual.select("key", "cut"))) == set(expected.items())


def test_exact_quantile_of_a_table(spark):
    df = spark.range(1, 102).select(
        "id", when(col("id") <= 100, col("id") * 1.0).alias("value")
    )
    assert [
        exact_quantile(df, "value", quantile, ["id"]) for quantile in (0.001, 0.07, 1.0)
    ] == [1.0, 7.0, 100.0]
    assert exact_quantile(df.filter("value IS NULL"), "value", 0.5, ["id"]) is None
    with pytest.raises(ValueError, match="quantile"):
        exact_quantile(df, "value", 0.0, ["id"])


def test_only_long_series_are_split(rows):
    strategies_df = apply_per_series(
        rows,
        ["key"],
        lambda df, series: df.select("key", lit(type(series).__name__).alias("by")),
    )
    assert {
        key
        for key, strategy in to_sorted_tuples(strategies_df)
        if strategy == "SplitSeries"
    } == {"hot", None}
    assert strategies_df.count() == sum(SERIES_LENGTHS.values())


def test_long_series_scan_source_three_times(spark, rows):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    apply_per_series(
        rows.mapInArrow(count_rows, rows.schema),
        ["key"],
        lambda df, series: series.number(df, ["time"]),
    ).collect()
    assert rows_scanned.value == 3 * sum(SERIES_LENGTHS.values())


def test_skewed_series_is_distributed_across_partitions(spark):
    skewed_df = spark.range(120_000).select(
        lit("hot").alias("key"), col("id").alias("time"), rand(1).alias("value")
    )
    windowed_df = apply_per_series(
        skewed_df,
        ["key"],
        lambda df, series: series.slide(df, ["time"], frames, before=9, after=5),
    )
    partition_sizes = [
        row_count
        for _, row_count in windowed_df.groupBy(spark_partition_id())
        .agg(count("mean"))
        .collect()
    ]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 40_000
