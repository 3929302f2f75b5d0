"""Mergeable partial aggregates (digests) of ticks, and the metrics derived from them.

Bars, daily prices and trailing-hour summaries all use the same nine aggregates. Because digests are
mergeable, ticks are shuffled once as five-minute digests rather than twelve times for overlapping one-hour
windows, and a streaming query can merge each micro-batch into its stored state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_seconds,
    try_divide,
    try_sum,
    unix_seconds,
    when,
)

from tickweave.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    floor_time,
    shift_time,
    utc_date,
)
from tickweave.functions.exact import (
    SUM_COMPONENTS,
    combine_sum_components,
    sum_components,
)
from tickweave.operators.columns import named, get_existing_columns

SYMBOL_KEYS = ("type", "symbol")
# The metrics published for each symbol.
PRICE_METRICS = (
    "avg_price",
    "max_price",
    "min_price",
    "latest_price",
    "price_range",
    "momentum",
)


def compute_digests(
    ticks: DataFrame, keys: Sequence[Column | str], exact: bool = False
) -> DataFrame:
    """Compute one digest per group. ``exact`` adds the decimal price sum required for rankings and rounded means."""
    price = col("avg_price")
    event_time = col("window_start")
    priced_time = when(price.isNotNull(), event_time)
    aggregates = {
        "tick_count": count("*"),
        "priced_count": count(price),
        "price_sum": F.sum(price),
        "min_price": F.min(price),
        "max_price": F.max(price),
        "first_time": F.min(event_time),
        "last_time": F.max(event_time),
        "first_price": min_by(price, priced_time),
        "latest_price": max_by(price, priced_time),
    }
    if exact:
        aggregates |= sum_components(price)
    return ticks.groupBy(*keys).agg(*named(aggregates))


def merge_digests(digests: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge digests of disjoint sets of ticks. First and latest prices assume that no tick has a null price."""
    aggregates = {
        "tick_count": F.sum("tick_count"),
        "priced_count": F.sum("priced_count"),
        "price_sum": F.sum("price_sum"),
        "min_price": F.min("min_price"),
        "max_price": F.max("max_price"),
        "first_time": F.min("first_time"),
        "last_time": F.max("last_time"),
        "first_price": min_by("first_price", "first_time"),
        "latest_price": max_by("latest_price", "last_time"),
    }
    aggregates |= {
        name: try_sum(name) for name in get_existing_columns(digests, SUM_COMPONENTS)
    }
    return digests.groupBy(*keys).agg(*named(aggregates))


def slot_digests(
    ticks: DataFrame, exact: bool = False, seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute one digest per symbol and tumbling window of length ``seconds``. ``slot`` is the window start."""
    return compute_digests(
        ticks, [*SYMBOL_KEYS, floor_time("window_start", seconds).alias("slot")], exact
    )


def explode_by_refresh(digests: DataFrame) -> DataFrame:
    """Replicate each five-minute digest for the twelve refreshes (``summary_time``) whose trailing hour includes it.

    Digests are first repartitioned by symbol and ``refresh_day``, so the exploded rows are merged within their
    partition without a shuffle. Skew is bounded: even a hot symbol has at most 300 slots per refresh day.
    """
    refresh_days = array_distinct(
        array(*(utc_date(shift_time("slot", delay)) for delay in (FIVE_MINUTES, HOUR)))
    )
    repartitioned = digests.withColumn(
        "refresh_day", explode(refresh_days)
    ).repartition(*SYMBOL_KEYS, "refresh_day")
    delays = sequence(lit(FIVE_MINUTES), lit(HOUR), lit(FIVE_MINUTES))
    exploded = repartitioned.sortWithinPartitions(*SYMBOL_KEYS, "slot").withColumn(
        "_delay", explode(delays)
    )
    refreshes = exploded.withColumn(
        "summary_time", shift_time("slot", col("_delay"))
    ).drop("_delay")
    return refreshes.filter(utc_date("summary_time") == col("refresh_day"))


def merge_by_refresh(exploded: DataFrame) -> DataFrame:
    """Merge the output of ``explode_by_refresh`` into one digest per refresh and symbol without another shuffle."""
    return merge_digests(exploded, ["summary_time", *SYMBOL_KEYS, "refresh_day"]).drop(
        "refresh_day"
    )


def compute_trailing_hour_digests(digests: DataFrame) -> DataFrame:
    """Compute one digest per symbol and five-minute refresh, covering the hour that ends at the refresh."""
    return merge_by_refresh(explode_by_refresh(digests))


def compute_point_in_time_digests(ticks: DataFrame, times: range) -> DataFrame:
    """Compute one digest per symbol and ``summary_time`` in ``times`` (epoch seconds, multiples of ``times.step``).

    A refresh includes ticks received before it whose event time is at most one hour earlier. Ticks belonging to
    the same range of refreshes are pre-aggregated, then exploded to one row per refresh.
    """
    start = greatest(
        unix_seconds(floor_time("received_at", times.step)) + times.step, lit(times[0])
    )
    end = least(
        unix_seconds(floor_time(shift_time("window_start", HOUR), times.step)),
        lit(times[-1]),
    )
    digests = compute_digests(
        ticks.filter(start <= end),
        [*SYMBOL_KEYS, start.alias("_first"), end.alias("_last")],
    )
    exploded = digests.withColumn(
        "_time", explode(sequence("_first", "_last", lit(times.step).cast("long")))
    )
    return merge_digests(
        exploded, [timestamp_seconds("_time").alias("summary_time"), *SYMBOL_KEYS]
    )


def mean_price() -> Column:
    """Return a digest's mean price, or null if it has no priced ticks."""
    return try_divide("price_sum", "priced_count")


def exact_mean_price() -> Column:
    """Return the decimal mean price of a digest computed with ``exact=True``."""
    return try_divide(combine_sum_components(*map(col, SUM_COMPONENTS)), "priced_count")


def with_price_metrics(digests: DataFrame) -> DataFrame:
    """Add the remaining ``PRICE_METRICS``: mean price, price range and momentum (latest price minus the mean)."""
    mean = mean_price()
    price_range = col("max_price") - col("min_price")
    momentum = col("latest_price") - mean
    return digests.withColumns(
        {"avg_price": mean, "price_range": price_range, "momentum": momentum}
    )
