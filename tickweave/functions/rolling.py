"""Rolling statistics over row-based window frames. Partial frames are used at the start of a series."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, when

from tickweave.functions.exact import as_decimal

ZSCORE_THRESHOLD = 2.0
# Prevents floating-point error from flagging a z-score that is exactly at the threshold.
_ZSCORE_TOLERANCE = 1e-9
# Relative tolerance within which floating-point sums are considered equal.
SUM_RELATIVE_TOLERANCE = 1e-13


def calendar_window(bucket_col: str, keys: Sequence[str] = ()) -> WindowSpec:
    """Return a time-ordered window for aggregated data with one row per key and day or hour.

    Partition size is bounded by the time range, not the data volume: a century has under a million hours.
    Raw rows have no such bound, so use ``tickweave.operators.series`` for them.
    """
    return Window.partitionBy(*keys).orderBy(bucket_col)


def trailing_window(window: WindowSpec, size: int) -> WindowSpec:
    """Return a frame covering the current row and up to ``size - 1`` preceding rows."""
    return window.rowsBetween(1 - size, Window.currentRow)


def rounded_rolling_mean(value: Column, frame: WindowSpec, scale: int) -> Column:
    """Return the decimal mean of the frame's non-null values, rounded half away from zero.

    Falls back to a floating-point mean if any value in the frame is non-finite or overflows the decimal type.
    """
    decimal_value = as_decimal(value)
    count = F.count(value).over(frame)
    decimal_mean = F.round(
        try_divide(F.sum(decimal_value).over(frame), count), scale
    ).cast("double")
    return when(F.count(decimal_value).over(frame) == count, decimal_mean).otherwise(
        F.round(avg(value).over(frame), scale)
    )


def zscore(
    value: Column, mean: Column, stddev: Column, relative_tolerance: float = 0.0
) -> Column:
    """Return the z-score, or 0 if ``stddev`` is null, zero or below ``abs(mean) * relative_tolerance``."""
    is_constant = (
        stddev.isNull() | (stddev == 0) | (stddev < F.abs(mean) * relative_tolerance)
    )
    return when(is_constant, 0.0).otherwise(try_divide(value - mean, stddev))


def is_outlier(scores: Iterable[Column | str]) -> Column:
    """Return true if any absolute z-score exceeds the threshold, else null if any is null, else false."""
    return reduce(
        operator.or_,
        (F.abs(score) > ZSCORE_THRESHOLD + _ZSCORE_TOLERANCE for score in scores),
    )


def forward_realized_volatility(
    returns: Column, window: WindowSpec, horizon: int
) -> Column:
    """Compute the root sum of squared returns over the next ``horizon`` rows, or null if any return is missing."""
    forward_frame = window.rowsBetween(1, horizon)
    return when(
        F.count(returns).over(forward_frame) == horizon,
        sqrt(F.sum(returns * returns).over(forward_frame)),
    )
