"""Ordered computations over series of any length.

A window function processes each series in a single task. That is the cheapest plan for most series, but it fails
under heavy skew, such as one symbol holding a third of a table. This module has two implementations of one API:

* ``UnsplitSeries`` uses plain window functions, which share a single shuffle;
* ``SplitSeries`` distributes each series across partitions and returns exactly the same rows.

``apply_per_series`` counts the rows in each series and routes it to the appropriate implementation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tickweave.functions.numbers import ceil_fraction, holds, integer_divide
from tickweave.operators.columns import named
from tickweave.settings import int_setting
from tickweave.sources.files import create_local_dataframe
from tickweave.workspace import materialize

SortOrder = Sequence[Column | str]
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

MAX_UNSPLIT_ROWS = 100_000
# Including its overlap, a block stays below the 4,096 rows that Spark's window operator buffers without a sorter.
BLOCK_ROWS = 4_000


@dataclass(frozen=True)
class UnsplitSeries:
    """Window operations on series, partitioned by ``keys``, that each fit in a single task."""

    keys: Sequence[str]

    def number(self, rows: DataFrame, order_by: SortOrder) -> DataFrame:
        """Add the 1-based ``row_num`` within each series and the series' ``row_count``."""
        window = Window.partitionBy(*self.keys)
        row_num = row_number().over(window.orderBy(*order_by)).cast("long")
        return rows.withColumns(
            {"row_num": row_num, "row_count": F.count("*").over(window)}
        )

    def running_total(
        self, rows: DataFrame, order_by: SortOrder, count_col: str, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of the integer column ``count_col``, including the current row."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumn(output_col, F.sum(count_col).over(window))

    def slide(
        self,
        rows: DataFrame,
        order_by: SortOrder,
        window_fn: WindowStep,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``window_fn``, whose frames span at most ``before`` preceding and ``after`` following rows."""
        return window_fn(rows, Window.partitionBy(*self.keys).orderBy(*order_by))

    def attach(self, rows: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add series-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def attach_quantile(
        self,
        rows: DataFrame,
        column: str,
        quantile: float,
        output_col: str,
        row_key: Sequence[str],
    ) -> DataFrame:
        """Add the ``ceil(quantile * n)``-th smallest of the series' n non-null values, or null if there are none."""
        window = Window.partitionBy(*self.keys)
        rank = row_number().over(window.orderBy(asc_nulls_last(column)))
        quantile_value = when(
            rank == _quantile_rank(quantile, F.count(column).over(window)), col(column)
        )
        return self.attach(
            rows.withColumn(output_col, quantile_value), {output_col: F.max(output_col)}
        )


@dataclass(frozen=True)
class SplitSeries:
    """Window operations on a few skewed series, each split across tasks. Without ``keys``, all rows form one series.

    Rows are range-partitioned, sorted and materialized so that their positions remain stable after executor
    loss. Only one row per partition and series is collected or broadcast, and ``apply_per_series`` passes at most
    as many series as there are shuffle partitions. Rows with equal sort keys land in the same partition, so the
    sort order should end with a tie-breaker column.
    """

    keys: Sequence[str] = ()
    block_rows: int = BLOCK_ROWS

    def number(self, rows: DataFrame, order_by: SortOrder) -> DataFrame:
        """Add the 1-based ``row_num`` within each series and the series' ``row_count``."""
        partitioned_df = self._slices(rows, order_by, weight=lit(1))
        row_num = col("_earlier") + col("_position") - col("_first") + 1
        return partitioned_df.select(
            *rows.columns, row_num.alias("row_num"), col("_total").alias("row_count")
        )

    def running_total(
        self, rows: DataFrame, order_by: SortOrder, count_col: str, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of the integer column ``count_col``, including the current row."""
        partitioned_df = self._slices(rows, order_by, weight=col(count_col))
        window = (
            Window.partitionBy("_first")
            .orderBy("_position")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return partitioned_df.select(
            *rows.columns,
            (col("_earlier") + F.sum(count_col).over(window)).alias(output_col),
        )

    def slide(
        self,
        rows: DataFrame,
        order_by: SortOrder,
        window_fn: WindowStep,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``window_fn``, whose frames span at most ``before`` preceding and ``after`` following rows."""
        return self.slide_numbered(
            self.number(rows, order_by), window_fn, before, after
        ).drop("row_num", "row_count")

    def slide_numbered(
        self, numbered_df: DataFrame, window_fn: WindowStep, before: int, after: int = 0
    ) -> DataFrame:
        """Like ``slide``, but for rows already numbered by ``number``.

        Each series is split into fixed-size blocks. Rows near a boundary are replicated to the adjacent
        block to complete its window frames, and the replicas are dropped afterwards.
        """
        row_num = col("row_num")
        first_block = self._block(greatest(row_num - after, lit(1)))
        last_block = self._block(least(row_num + before, col("row_count")))
        blocks_df = numbered_df.withColumn(
            "_block", explode(sequence(first_block, last_block))
        )
        windowed_df = window_fn(
            blocks_df, Window.partitionBy(*self.keys, "_block").orderBy("row_num")
        )
        return windowed_df.filter(col("_block") == self._block(row_num)).drop("_block")

    def attach(self, rows: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add series-level aggregates to each row."""
        staged_df = materialize(rows, "series")
        return self._beside(
            staged_df, staged_df.groupBy(*self.keys).agg(*named(aggregates))
        )

    def attach_quantile(
        self,
        rows: DataFrame,
        column: str,
        quantile: float,
        output_col: str,
        row_key: Sequence[str],
    ) -> DataFrame:
        """Add the ``ceil(quantile * n)``-th smallest of the series' n non-null values, or null if there are none."""
        staged_df = materialize(rows, "series")
        return self._beside(
            staged_df,
            self.quantiles(staged_df, column, quantile, row_key).withColumnRenamed(
                column, output_col
            ),
        )

    def quantiles(
        self, rows: DataFrame, column: str, quantile: float, row_key: Sequence[str]
    ) -> DataFrame:
        """Compute each series' exact quantile. Only values are sorted; ``row_key`` salts ties across partitions."""
        values_df = rows.filter(col(column).isNotNull()).select(
            *self.keys, column, xxhash64(*row_key).alias("_tie")
        )
        ranked_df = self.number(values_df, [column, "_tie"])
        return ranked_df.filter(
            col("row_num") == _quantile_rank(quantile, col("row_count"))
        ).select(*self.keys, column)

    def _beside(self, rows: DataFrame, stats_df: DataFrame) -> DataFrame:
        """Left-join ``stats_df``, which has at most one row per series, using a null-safe broadcast join."""
        join_key = struct(lit(0).alias("_all"), *self.keys)
        lookup_df = broadcast(stats_df.withColumn("_series", join_key).drop(*self.keys))
        return (
            rows.withColumn("_series", join_key)
            .join(lookup_df, "_series", "left")
            .drop("_series")
        )

    def _block(self, row_num: Column) -> Column:
        return integer_divide(row_num - 1, self.block_rows)

    def _slices(
        self, rows: DataFrame, order_by: SortOrder, weight: Column
    ) -> DataFrame:
        """Sort the rows and add ``_position`` and offsets for each segment (one series within one partition).

        ``_first`` is the segment's first position, ``_earlier`` is the total weight of the series' preceding
        segments and ``_total`` is the total weight of the series.
        """
        sorted_df = rows.repartitionByRange(*self.keys, *order_by).sortWithinPartitions(
            *self.keys, *order_by
        )
        indexed_df = sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
        staged_df = materialize(indexed_df, "series")
        segments_df = staged_df.groupBy("_slice", *self.keys).agg(
            F.min("_position").alias("_first"),
            F.max("_position").alias("_last"),
            F.sum(weight).alias("_weight"),
        )
        offsets = []
        sorted_segments = sorted(
            segments_df.collect(), key=lambda segment: segment["_first"]
        )
        for _, group in groupby(
            sorted_segments, key=lambda segment: [segment[key] for key in self.keys]
        ):
            series_segments = list(group)
            offset = 0
            total = sum(segment["_weight"] for segment in series_segments)
            for segment in series_segments:
                offsets.append(
                    (
                        segment["_slice"],
                        segment["_first"],
                        segment["_last"],
                        offset,
                        total,
                    )
                )
                offset += segment["_weight"]
        schema = (
            "_slice int, _first bigint, _last bigint, _earlier bigint, _total bigint"
        )
        lookup_df = broadcast(
            create_local_dataframe(rows.sparkSession, offsets, schema)
        )
        return staged_df.join(lookup_df, "_slice").filter(
            col("_position").between(col("_first"), col("_last"))
        )


Series = UnsplitSeries | SplitSeries


def get_max_unsplit_rows(spark: SparkSession) -> int:
    """Return the row count up to which a series is never split, configurable with ``series.maxRows``."""
    return int_setting(spark, "series.maxRows", MAX_UNSPLIT_ROWS)


def apply_per_series(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Series], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to every series, splitting those that are too large for a single task.

    ``rows`` is scanned once to count the rows per series, once for the non-skewed series, and once, filtered by key,
    to materialize the skewed series.
    """
    skewed_series = _find_skewed_series(rows, keys)
    if not skewed_series:
        return transform(rows, UnsplitSeries(keys))
    # The hash identifies the composite key. The filters on the individual key columns enable data skipping.
    is_skewed = xxhash64(*keys).isin([series["_hash"] for series in skewed_series])
    for key in keys:
        values = {series[key] for series in skewed_series}
        is_skewed &= col(key).isin(list(values - {None})) | (
            col(key).isNull() & lit(None in values)
        )
    skewed_df = materialize(rows.filter(is_skewed), "long-series")
    return transform(rows.filter(~holds(is_skewed)), UnsplitSeries(keys)).unionByName(
        transform(skewed_df, SplitSeries(keys))
    )


def _find_skewed_series(rows: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Find series larger than both the row limit and the mean partition size (always fewer than the partition count)."""
    spark = rows.sparkSession
    row_count = col("_length")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_length"))
    # Every series also contributes to a null-key row, which holds the grand total and sorts first.
    group_keys = array(lit(None), struct(*keys, xxhash64(*keys).alias("_hash")))
    group_key = explode(
        F.slice(
            group_keys, 1, when(row_count > get_max_unsplit_rows(spark), 2).otherwise(1)
        )
    )
    totals_df = (
        counts_df.select(group_key.alias("series"), row_count)
        .groupBy("series")
        .agg(F.sum(row_count).alias("_length"))
    )
    largest = totals_df.orderBy(row_count.desc(), asc_nulls_first("series")).take(
        num_partitions + 1
    )
    return [
        series
        for series, size in largest[1:]
        if size > largest[0]["_length"] // num_partitions
    ]


def exact_quantile(
    rows: DataFrame, column: str, quantile: float, row_key: Sequence[str]
) -> float | None:
    """Return the ``ceil(quantile * n)``-th smallest of a column's n non-null values, using a distributed sort."""
    result = SplitSeries().quantiles(rows, column, quantile, row_key).collect()
    return result[0][column] if result else None


def _quantile_rank(quantile: float, count: Column) -> Column:
    if not 0 < quantile <= 1:
        raise ValueError(f"the quantile must be above 0 and at most 1, not {quantile}")
    return ceil_fraction(count, quantile)
