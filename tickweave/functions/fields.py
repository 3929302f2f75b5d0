"""Parse string fields into typed values. Malformed fields become null instead of failing the job.

Spark's casts are more lenient than the feed formats (they accept ``1.5d``, ``NaN`` or ``2026-1``),
so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from tickweave.functions.numbers import is_finite, integer_divide

_DIGITS_PATTERN = "[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_OFFSET_PATTERN = "[+-][0-9]{2}:[0-9]{2}"

# Epoch values above this threshold are treated as microseconds, and the rest as milliseconds.
_EPOCH_MICROS_THRESHOLD = 10**13
_YEAR_10000_SECONDS = 253_402_300_800


def _match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return _match_or_null(text, "[+-]?" + _DIGITS_PATTERN).try_cast("long")


def finite_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = text.try_cast("double")
    return when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z") & is_finite(number), number)


def calendar_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _match_or_null(text, _DATE_PATTERN).try_cast("date")


def utc_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return concat(_match_or_null(text, _TIMESTAMP_PATTERN), lit("Z")).try_cast(
        "timestamp"
    )


def offset_time(text: Column) -> Column:
    """Parse a timestamp like ``utc_time``, with an optional UTC offset such as ``-05:00``."""
    return coalesce(
        _match_or_null(text, _TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN).try_cast(
            "timestamp"
        ),
        utc_time(text),
    )


def epoch_milliseconds(text: Column) -> Column:
    """Parse epoch milliseconds into a timestamp in the years 1970 to 9999."""
    millis = _match_or_null(text, _DIGITS_PATTERN).try_cast("long")
    return when(millis < _YEAR_10000_SECONDS * 1_000, timestamp_millis(millis))


def epoch_in_either_unit(text: Column) -> Column:
    """Parse epoch milliseconds or microseconds into a timestamp before the year 10000, truncated to seconds."""
    epoch = _match_or_null(text, _DIGITS_PATTERN).try_cast("long")
    seconds = integer_divide(
        epoch, when(epoch > _EPOCH_MICROS_THRESHOLD, 1_000_000).otherwise(1_000)
    )
    return when(seconds < _YEAR_10000_SECONDS, timestamp_seconds(seconds))
