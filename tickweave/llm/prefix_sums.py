"""Distributed prefix sums in two passes: per-partition totals, then running totals within each partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tickweave.workspace import materialize


def with_global_offset(df: DataFrame, length_col: str) -> DataFrame:
    """Replace the partition id ``part`` and local offset ``part_start`` with the global offset ``start``.

    ``df`` must be materialized because it is read twice. The broadcast offset table has one row per partition.
    """
    totals = df.groupBy("part").agg(F.sum(length_col).alias("total"))
    offsets = totals.select(
        "part", _exclusive_prefix_sum(col("total"), [], ["part"]).alias("part_offset")
    )
    joined_df = df.join(broadcast(offsets), "part").withColumn(
        "start", col("part_offset") + col("part_start")
    )
    return joined_df.drop("part", "part_offset", "part_start")


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``amounts``, grouped by ``keys`` and sorted by ``order_by``.

    Rows are range-partitioned by key and sort order, so a hot key is spread across tasks. Only a partition's first key
    can continue from earlier partitions, so the broadcast offset table has at most one row per partition.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    totals = partitioned_df.groupBy("_range", *keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.select(
        struct("_range", *keys).alias("_run"),
        row_number().over(Window.partitionBy(*keys).orderBy("_range")).alias("_nth"),
        struct(
            *(
                _exclusive_prefix_sum(col(name), keys, ["_range"]).alias(name)
                for name in amounts
            )
        ).alias("_carry"),
    ).filter(col("_nth") > 1)
    joined_df = partitioned_df.join(
        broadcast(offsets), struct("_range", *keys) == col("_run"), "left"
    )
    prefix_sums = (
        (
            _exclusive_prefix_sum(amount, ["_range", *keys], order_by)
            + coalesce(col("_carry")[name], lit(0))
        ).alias(name)
        for name, amount in amounts.items()
    )
    return joined_df.select(*df.columns, *prefix_sums)


def _exclusive_prefix_sum(
    amount: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(window), lit(0))
