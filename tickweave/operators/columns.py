"""Column validation and small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, min_by, struct
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required_cols: Iterable[str], table: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks a required column; ``table`` names it in the error message."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(f"missing in the {table}: {', '.join(missing_cols)}")


def get_existing_columns(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Return the candidate columns that exist in ``df``, in the order given."""
    return [name for name in candidates if name in df.columns]


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown with a no-op generator, so filtering on an expensive column does not recompute it.

    Spark pushes filters below projections by inlining the projected expressions into them.
    """
    return df.select(inline(array(struct(*df.columns))))


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Reorder and cast the columns of ``df`` to match ``schema``, filling missing columns with nulls."""
    extra_cols = [name for name in df.columns if name not in schema.names]
    if extra_cols:
        raise MissingColumnsError(
            f"missing in the table {table}: {', '.join(extra_cols)}"
        )
    columns = {
        name: col(name) if name in df.columns else lit(None) for name in schema.names
    }
    return df.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_col: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key. ``order_col`` must be unique within each key.

    Uses an aggregation rather than a window, so duplicates are reduced map-side before the shuffle.
    """
    aggregates = [
        min_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)


def profile_aggregates(time_col: str) -> list[Column]:
    """Return aggregate expressions for an hourly table's row count and first and last hour."""
    return named(
        {
            "row_count": count("*"),
            "min_hour": F.min(time_col),
            "max_hour": F.max(time_col),
        }
    )
