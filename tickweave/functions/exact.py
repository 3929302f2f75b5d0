"""Exact decimal sums and means of prices and amounts.

Floating-point sums depend on summation order, which matters once the result is rounded or ranked:
a mean of exactly 10.005 may round to 10.00 in one run and 10.01 in the next. These aggregates are
deterministic regardless of partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    nvl2,
    rint,
    try_divide,
    try_sum,
    when,
)

from tickweave.functions.numbers import integer_divide

SUM_COMPONENTS = ("sum_wholes", "sum_units", "sum_others", "sum_magnitude")

_DECIMAL_TYPE = "decimal(36, 18)"
_DECIMAL_LIMIT = 1e18

# Values below the limit with at most eight decimal places scale to integers that a double represents exactly.
_FIXED_POINT_SCALE = 10**8
_FIXED_POINT_LIMIT = 1e7


def as_decimal(value: Column) -> Column:
    """Cast to decimal, returning null if the value is not finite or has more than 18 integer digits."""
    return value.try_cast(_DECIMAL_TYPE)


def sum_components(value: Column) -> dict[str, Column]:
    """Return the partial aggregates of a decimal sum, keyed by ``SUM_COMPONENTS``. Each is additive across groups.

    Casting a double to decimal goes through a string and costs several times as much as a full scan. Values
    that fit the fixed-point format are therefore summed as two integers, and only the rest are cast.
    """
    scaled = rint(value * _FIXED_POINT_SCALE)
    fits_fixed_point = (F.abs(value) < _FIXED_POINT_LIMIT) & (
        scaled / _FIXED_POINT_SCALE == value
    )
    units = when(fits_fixed_point, scaled).otherwise(0.0).cast("long")
    terms = (
        integer_divide(units, _FIXED_POINT_SCALE),
        units % _FIXED_POINT_SCALE,
        when(~fits_fixed_point, as_decimal(value)),
        F.abs(value),
    )
    return dict(zip(SUM_COMPONENTS, map(try_sum, terms), strict=True))


def combine_sum_components(
    integer_sum: Column, fraction_sum: Column, fallback_sum: Column, abs_sum: Column
) -> Column:
    """Combine partial aggregates into a decimal sum, or null if any value cannot be represented as a decimal."""
    fixed_point_sum = as_decimal(
        integer_sum + fraction_sum * lit(1 / Decimal(_FIXED_POINT_SCALE))
    )
    return when(
        abs_sum < _DECIMAL_LIMIT,
        nvl2(
            fallback_sum,
            as_decimal(fixed_point_sum + as_decimal(fallback_sum)),
            fixed_point_sum,
        ),
    )


def exact_sum(value: Column) -> Column:
    """Aggregate values into a decimal sum, or null if any value cannot be represented as a decimal."""
    return combine_sum_components(*sum_components(value).values())


def exact_total(value: Column) -> Column:
    """Aggregate values into the double nearest their decimal sum, falling back to a floating-point sum."""
    return coalesce(exact_sum(value).cast("double"), F.sum(value))


def rounded_mean(value: Column, scale: int) -> Column:
    """Aggregate values into a decimal mean, rounded half away from zero."""
    decimal_mean = F.round(try_divide(exact_sum(value), count(value)), scale)
    return coalesce(decimal_mean.cast("double"), F.round(avg(value), scale))


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide in decimal and round half away from zero, returning null on division by zero.

    The divisor is cast to two decimal places. Values that cannot be cast fall back to floating-point division.
    """
    decimal_quotient = try_divide(
        dividend.try_cast("decimal(28, 10)"), divisor.try_cast("decimal(20, 2)")
    )
    float_quotient = try_divide(dividend.cast("double"), divisor.cast("double"))
    return coalesce(
        F.round(decimal_quotient, scale).cast("double"), F.round(float_quotient, scale)
    )
