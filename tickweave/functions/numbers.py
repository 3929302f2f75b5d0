"""Arithmetic helpers that return null for undefined results, regardless of ANSI mode."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    lit,
    ln,
    percentile_approx,
    try_divide,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite, propagating nulls. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check whether the value is greater than zero and not NaN."""
    return (value > 0) & ~isnan(value)


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def indicator(condition: Column) -> Column:
    """Return 1.0 if the condition is true, or 0.0 if it is false or null."""
    return holds(condition).cast("double")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without precision loss over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def floor_fraction(count: Column, share: float) -> Column:
    """Compute ``floor(share * count)`` with integer arithmetic to avoid floating-point off-by-one errors."""
    fraction = Fraction(share).limit_denominator()
    return integer_divide(count * fraction.numerator, fraction.denominator)


def ceil_fraction(count: Column, share: float) -> Column:
    """Compute ``ceil(share * count)`` with integer arithmetic."""
    return count - floor_fraction(count, 1 - share)


def approximate_quantile(
    value: Column | str, quantile: float | list[float], relative_error: float
) -> Column:
    """Aggregate to an approximate quantile: an input value with a relative rank error of at most ``relative_error``."""
    if not 0 < relative_error < 1:
        raise ValueError(
            f"the rank error must lie between 0 and 1, not {relative_error}"
        )
    return percentile_approx(value, quantile, math.ceil(2 / relative_error))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if it is undefined."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def percent_change(value: Column, previous_value: Column) -> Column:
    """Return the percent change from ``previous_value``, or null if ``previous_value`` is 0."""
    return try_divide((value - previous_value) * 100, previous_value)


def simple_return(price: Column, previous_price: Column) -> Column:
    """Return the relative change from ``previous_price``, or null if ``previous_price`` is 0."""
    return try_divide(price - previous_price, previous_price)


def log_return(price: Column, previous_price: Column) -> Column:
    """Return ``ln(price / previous_price)`` if both prices are positive, otherwise null."""
    return when(
        is_positive(price) & is_positive(previous_price),
        ln(try_divide(price, previous_price)),
    )
