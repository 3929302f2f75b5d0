"""Tick filters and duplicate detection against an existing tick table."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    xxhash64,
)

from tickweave.functions.clock import as_utc, utc_date
from tickweave.schemas import TICK_KEY

CRYPTO = "crypto"
US_STOCK = "us_stock"
HK_STOCK = "hk_stock"
INDEX = "index"
# Asset types that have live summaries.
SUMMARISED_TYPES = (CRYPTO, US_STOCK)

LOOKBACK = timedelta(hours=1)

# Maximum number of time ranges in a filter. Above this limit, the ranges with the smallest gaps are merged.
_MAX_SPANS = 16


def filter_priced_ticks(ticks: DataFrame, asset_types: Sequence[str] = ()) -> DataFrame:
    """Keep ticks with a non-null symbol and price, optionally limited to ``asset_types``. Zero is a valid price."""
    valid_df = ticks.filter(col("symbol").isNotNull() & col("avg_price").isNotNull())
    return valid_df.filter(col("type").isin(*asset_types)) if asset_types else valid_df


def lookback_start(as_of: datetime, lookback: timedelta = LOOKBACK) -> datetime:
    """Return the earliest tick timestamp included in a refresh at ``as_of``."""
    return as_utc(as_of) - lookback


def filter_recent_ticks(
    ticks: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep ticks at or after ``as_of - lookback``. There is no upper bound because feed clocks may run ahead."""
    return ticks.filter(col("window_start") >= lookback_start(as_of, lookback))


@dataclass(frozen=True)
class TickTimeRanges:
    """The min and max tick timestamps per UTC day, in epoch microseconds, and the range of asset types.

    Tracking each day separately prevents one outlier timestamp in a batch from making a lookup scan years of ticks.
    """

    by_day: Mapping[int, tuple[int, int]]
    types: tuple[str, str]

    @classmethod
    def of(cls, ticks: DataFrame) -> TickTimeRanges:
        """Compute the time range per epoch day and the overall min and max type, ignoring ticks with null timestamps."""
        micros = unix_micros("window_start")
        valid_df = ticks.filter(col("window_start").isNotNull())
        aggregates = (F.min(micros), F.max(micros), F.min("type"), F.max("type"))
        daily_stats = (
            valid_df.groupBy(unix_date(utc_date("window_start")))
            .agg(*aggregates)
            .collect()
        )
        asset_types = [asset_type for row in daily_stats for asset_type in row[3:]] or [
            ""
        ]
        return cls(
            {day: (start, end) for day, start, end, *_ in daily_stats},
            (min(asset_types), max(asset_types)),
        )

    @property
    def overall(self) -> tuple[int, int]:
        """The min and max timestamps across all days."""
        timestamps = [
            timestamp for time_range in self.by_day.values() for timestamp in time_range
        ]
        return min(timestamps, default=0), max(timestamps, default=0)

    def cover(
        self,
        to_storage_format: Callable[[Column], Column] = lambda timestamp: timestamp,
    ) -> Column:
        """Build a pushdown predicate on ``type`` and ``window_start`` that matches a superset of these ticks."""
        ranges = sorted(self.by_day.values())
        gaps = sorted(
            ((prev[1], curr[0]) for prev, curr in pairwise(ranges)),
            key=lambda gap: gap[0] - gap[1],
        )
        endpoints = (
            sorted([*self.overall, *chain.from_iterable(gaps[: _MAX_SPANS - 1])])
            if ranges
            else []
        )
        bounds = batched(
            (
                to_storage_format(timestamp_micros(lit(endpoint)))
                for endpoint in endpoints
            ),
            2,
        )
        time_filter = reduce(
            operator.or_,
            (col("window_start").between(*span) for span in bounds),
            lit(False),
        )
        return col("type").between(*self.types) & time_filter


def with_is_stored(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add ``is_stored``, which is true if ``existing_df`` has a tick with the same symbol, type and timestamp.

    The existing table is first semi-joined on the incoming key hashes. If they fit within Spark's broadcast
    threshold, the table is scanned without a shuffle; otherwise both sides are shuffled on the hash.
    """
    key_hash = xxhash64(*TICK_KEY).alias("_hash")
    join_key = struct(*TICK_KEY).alias("_key")
    hash_matches = existing_df.select(*TICK_KEY, key_hash).join(
        incoming_df.select(key_hash), "_hash", "left_semi"
    )
    joined_df = incoming_df.select("*", join_key).join(
        hash_matches.select(join_key, lit(True).alias("is_stored")), "_key", "left"
    )
    return joined_df.select(
        *incoming_df.columns, col("is_stored").isNotNull().alias("is_stored")
    )
