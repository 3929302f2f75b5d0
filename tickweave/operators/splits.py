"""Deterministic train/test splits that do not depend on row order, file layout or task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickweave.functions.numbers import floor_fraction
from tickweave.operators.series import SortOrder, Series, SplitSeries

TRAIN_FRACTION = 0.8
SEED = 42
_HASH_BUCKETS = 2**53


def split_by_time(
    df: DataFrame,
    order_by: SortOrder,
    series: Series | None = None,
    share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Number the rows and flag those after the first ``floor(share * n)`` as ``is_test``.

    If ``series`` is omitted, the whole table is treated as one series and numbered in parallel.
    """
    _validate_train_fraction(share)
    numbered_df = (series or SplitSeries()).number(df, order_by)
    return numbered_df.withColumn(
        "is_test", col("row_num") > floor_fraction(col("row_count"), share)
    )


def split_by_hash(
    df: DataFrame, keys: Sequence[str], share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag each row as ``is_test`` with probability ``1 - share``, regardless of which other rows are present."""
    _validate_train_fraction(share)
    return df.withColumn("is_test", hash_to_uniform(keys, seed) >= share)


def hash_to_uniform(keys: Sequence[str], seed: int) -> Column:
    """Hash the seed and key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit(seed).cast("long"), *keys), _HASH_BUCKETS) / _HASH_BUCKETS


def _validate_train_fraction(share: float) -> None:
    if not 0 <= share <= 1:
        raise ValueError(f"the training share must lie from 0 to 1, not {share}")
