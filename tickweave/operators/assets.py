"""Asset metadata enrichment and watchlist filtering, using a lookup table with one row per symbol.

These joins use no broadcast hints: Spark broadcasts the asset table if it is below the session's threshold
and shuffles otherwise. Summaries look up assets after aggregating, so their joins see one row per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, left, length, lit, when

from tickweave.operators.columns import named
from tickweave.operators.ticks import CRYPTO, SUMMARISED_TYPES, filter_priced_ticks

# Quote currencies recognised from a pair symbol's suffix, and the defaults used when metadata is missing.
KNOWN_QUOTES = ("USDT", "BTC", "ETH")
UNKNOWN_QUOTE = "UNKNOWN"
OTHER_CATEGORY = "other"
UNKNOWN_GROUP = "unknown"


def parse_pair_symbol(symbol: Column) -> dict[str, Column]:
    """Infer the base, quote and category from a trading pair's symbol where possible."""
    quote = coalesce(
        *(when(symbol.endswith(currency), currency) for currency in KNOWN_QUOTES)
    )
    return {
        "base": coalesce(left(symbol, length(symbol) - length(quote)), symbol),
        "quote": coalesce(quote, lit(UNKNOWN_QUOTE)),
        "category": when(quote.isNull(), UNKNOWN_GROUP).otherwise(OTHER_CATEGORY),
    }


def with_asset_metadata(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add base, quote and category to crypto rows and sector to stock rows, with fallbacks for missing values.

    ``has_meta`` indicates whether the category or sector came from the asset table.
    """
    is_crypto = col("type") == CRYPTO
    fallbacks = parse_pair_symbol(col("symbol"))
    metadata_cols = {
        name: when(is_crypto, coalesce(name, fallback))
        for name, fallback in fallbacks.items()
    }
    metadata_cols["sector"] = when(~is_crypto, coalesce("sector", lit(UNKNOWN_GROUP)))
    metadata_cols["has_meta"] = (
        when(is_crypto, col("category")).otherwise(col("sector")).isNotNull()
    )
    lookup_df = assets.select("symbol", *fallbacks, "sector")
    return df.join(lookup_df, "symbol", "left").select(
        *df.columns, *named(metadata_cols)
    )


def enrich_ticks(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Return priced crypto and US stock ticks enriched with asset metadata."""
    return with_asset_metadata(
        filter_priced_ticks(ticks, SUMMARISED_TYPES).select(
            "symbol", "type", "window_start", "avg_price"
        ),
        assets,
    )


def filter_by_watchlist(
    ticks: DataFrame, assets: DataFrame, asset_type: str
) -> DataFrame:
    """Filter ticks to the symbols that the asset table marks as watched for ``asset_type``."""
    watchlist = assets.filter(col("watched") & (col("type") == asset_type)).select(
        "symbol"
    )
    return ticks.join(watchlist, "symbol")
