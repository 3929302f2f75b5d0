"""Tick aggregations by symbol, asset group, hour and day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tickweave.functions.clock import utc_date, utc_hour
from tickweave.functions.exact import as_decimal
from tickweave.operators.assets import with_asset_metadata
from tickweave.operators.columns import named, get_existing_columns
from tickweave.operators.price_digests import (
    SYMBOL_KEYS,
    compute_digests,
    exact_mean_price,
    mean_price,
    with_price_metrics,
)
from tickweave.operators.ticks import SUMMARISED_TYPES, filter_priced_ticks

TOP_N = 10
# Metrics that are equal to this many decimal places count as ties, which are broken by symbol.
_RANKING_DIGITS = 10


def aggregate_group_metrics(
    symbol_metrics: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate symbol metrics by ``keys``. Mean price is tick-weighted; mean momentum weights symbols equally."""
    return symbol_metrics.groupBy(*keys).agg(
        try_divide(F.sum("price_sum"), F.sum("priced_count")).alias("avg_price"),
        avg("momentum").alias("avg_momentum"),
        F.count("*").alias("symbol_count"),
    )


def aggregate_asset_group_metrics(
    digests: DataFrame, assets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``aggregate_group_metrics`` per crypto category or stock sector, returned as ``group_key``."""
    symbol_metrics = with_asset_metadata(with_price_metrics(digests), assets)
    return aggregate_group_metrics(
        symbol_metrics, [*keys, coalesce("category", "sector").alias("group_key")]
    )


def unpivot_metrics(
    summary: DataFrame, key: str, metrics: Mapping[str, str]
) -> DataFrame:
    """Unpivot a wide summary to long format. ``metrics`` maps each ``metric_type`` to its source column."""
    value_cols = [
        col(column).cast("double").alias(metric) for metric, column in metrics.items()
    ]
    return summary.unpivot(
        get_existing_columns(summary, ["summary_time", key]),
        value_cols,
        "metric_type",
        "metric_value",
    )


def pivot_daily_maxima(history: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot long-format summaries to one row per UTC day and symbol, with each metric's daily maximum."""
    maxima = {
        metric: F.max(when(col("metric_type") == metric, col("metric_value")))
        for metric in metrics
    }
    valid_df = history.filter(
        col("summary_time").isNotNull() & col("symbol").isNotNull()
    )
    return valid_df.groupBy(
        utc_date("summary_time").alias("market_date"), "symbol"
    ).agg(*named(maxima))


def rank_movers(
    digests: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = ("momentum", "price_range"),
    top_n: int = TOP_N,
) -> DataFrame:
    """Return the ``top_n`` symbols per key and metric from exact digests, with their rank in ``place``.

    Ranking uses decimal values so that floating-point error cannot reorder tied symbols. Spark applies
    the top-N limit within each task before the shuffle.
    """
    decimal_metrics = {
        "momentum": as_decimal(col("latest_price")) - exact_mean_price(),
        "price_range": as_decimal(col("max_price")) - as_decimal(col("min_price")),
    }
    metric_structs = [
        struct(
            lit(metric).alias("metric_type"),
            col(metric).alias("metric_value"),
            as_decimal(F.round(decimal_metrics[metric], _RANKING_DIGITS)).alias(
                "exact_value"
            ),
        )
        for metric in metrics
    ]
    candidates = with_price_metrics(digests).select(
        *keys, "symbol", "tick_count", inline(array(*metric_structs))
    )
    sort_value = coalesce(col("exact_value").cast("double"), "metric_value")
    window = Window.partitionBy(*keys, "metric_type").orderBy(
        sort_value.desc(), desc("exact_value"), "symbol"
    )
    top_movers = candidates.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )
    return top_movers.select(
        *keys, "metric_type", "place", "symbol", "tick_count", "metric_value"
    )


def quality_aggregates() -> list[Column]:
    """Build tick counts over metadata-enriched digests: scanned, null-price, priced, and priced without metadata."""
    missing_metadata_count = when(col("has_meta"), 0).otherwise(col("priced_count"))
    counts = {
        "rows_scanned": col("tick_count"),
        "null_price_rows": col("tick_count") - col("priced_count"),
        "priced_rows": col("priced_count"),
        "missing_meta_rows": missing_metadata_count,
    }
    return named(
        {name: coalesce(F.sum(count), lit(0)) for name, count in counts.items()}
    )


def compute_hourly_quality(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute ``quality_aggregates`` per hour for each asset type in ``SUMMARISED_TYPES``."""
    filtered_ticks = ticks.filter(col("type").isin(*SUMMARISED_TYPES))
    digests = compute_digests(
        filtered_ticks, [*SYMBOL_KEYS, utc_hour("window_start").alias("hour_bucket")]
    )
    return (
        with_asset_metadata(digests, assets)
        .groupBy("type", "hour_bucket")
        .agg(*quality_aggregates())
    )


def day_digests(ticks: DataFrame, exact: bool = False) -> DataFrame:
    """Compute one digest per UTC day (``price_date``), symbol and type."""
    return compute_digests(
        ticks, [utc_date("window_start").alias("price_date"), "symbol", "type"], exact
    )


def daily_price_rows(days: DataFrame, mean: Column | None = None) -> DataFrame:
    """Project daily digests to the daily price schema. ``mean`` defaults to the unrounded mean price."""
    columns = {
        "daily_avg_price": mean_price() if mean is None else mean,
        "daily_min_price": col("min_price"),
        "daily_max_price": col("max_price"),
        "price_points": col("tick_count"),
        "first_price_time": col("first_time"),
        "last_price_time": col("last_time"),
    }
    return days.select("price_date", "symbol", "type", *named(columns))


def compute_daily_prices(ticks: DataFrame, asset_type: str) -> DataFrame:
    """Compute each symbol's daily mean (rounded to cents), min and max price, and the count and time range of all ticks."""
    digests = day_digests(ticks.filter(col("type") == asset_type), exact=True)
    return daily_price_rows(
        digests,
        coalesce(
            F.round(exact_mean_price(), 2).cast("double"), F.round(mean_price(), 2)
        ),
    )


def count_active_symbols(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Count ticks and distinct symbols per day and quote currency or stock sector.

    Ticks are pre-aggregated to one row per day and symbol before the asset lookup. Counting those rows is
    exact, and cheaper than updating an approximate distinct-count sketch for every tick.
    """
    digests = with_asset_metadata(
        day_digests(filter_priced_ticks(ticks, SUMMARISED_TYPES)), assets
    )
    return digests.groupBy(
        "price_date", "type", coalesce("quote", "sector").alias("group_key")
    ).agg(F.sum("tick_count").alias("tick_count"), F.count("*").alias("symbol_count"))
