"""UTC time bucketing using integer epoch arithmetic, independent of the session and system time zones."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekofyear,
)

# Durations in seconds.
FIVE_MINUTES = 300
HOUR = 3_600
DAY = 86_400


@dataclass(frozen=True)
class DayRange:
    """A range of ``days`` consecutive dates beginning at ``start``."""

    start: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a day range needs at least one day, not {self.days}")

    @classmethod
    def between(cls, first: date, last: date) -> DayRange:
        """Create a range from ``first`` to ``last``, inclusive."""
        return cls(first, (last - first).days + 1)

    @property
    def last(self) -> date:
        """The inclusive end date of the range."""
        return self.start + timedelta(days=self.days - 1)

    def holds(self, day: Column) -> Column:
        """Check whether a date is within the range."""
        return day.between(date_literal(self.start), date_literal(self.last))

    def covers(self, time: Column) -> Column:
        """Check whether a timestamp's UTC date is within the range, in a form that supports predicate pushdown."""
        start_time = utc_midnight(date_literal(self.start))
        return (time >= start_time) & (time < shift_time(start_time, self.days * DAY))


def date_literal(day: date) -> Column:
    """Build a date literal via its ISO string to avoid local calendar and time zone conversions."""
    return lit(day.isoformat()).cast("date")


def floor_time(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to the start of its bucket, given the bucket size in ``seconds``."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds))


def shift_time(time: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``time``."""
    return timestamp_micros(unix_micros(time) + lit(seconds).cast("long") * 1_000_000)


def utc_hour(time: Column | str) -> Column:
    """Truncate ``time`` to the start of its UTC hour."""
    return floor_time(time, HOUR)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return floor(pmod(unix_seconds(time), DAY) / HOUR).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on ``day``."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC, treating a naive datetime as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Return calendar features for a date. ``day_of_week`` is 1 for Sunday, and ``week_of_year`` uses ISO weeks."""
    weekday = dayofweek(day)
    return {
        "day_of_week": weekday,
        "day_of_month": dayofmonth(day),
        "week_of_year": weekofyear(day),
        "month": month(day),
        "is_weekend": weekday.isin(1, 7),
    }
