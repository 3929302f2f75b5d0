"""Dashboard views built exclusively from published tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickweave.functions.clock import utc_date, utc_midnight
from tickweave.operators import predictions
from tickweave.operators.columns import conform_to_schema, get_existing_columns
from tickweave.operators.datasets import DEFAULT_SYMBOL, join_activity_with_prices
from tickweave.operators.tick_summaries import compute_daily_prices
from tickweave.operators.ticks import CRYPTO
from tickweave.sources import serving
from tickweave.sources.files import as_struct
from tickweave.sources.serving import ServingStore, SnapshotTable, SummaryTable
from tickweave.sources.tick_table import TickTable

POINTS_SCHEMA = "view_name string, run_id bigint, series_key string, series string, time timestamp, point_value double"

_PANEL_VIEWS = {
    "spike_dashboard_panels": (serving.SPIKE_PREDICTIONS, predictions.SPIKE_PANELS),
    "volatility_dashboard_panels": (
        serving.VOLATILITY_PREDICTIONS,
        predictions.VOLATILITY_PANELS,
    ),
}
# The remaining views are wide tables. Each column listed here is plotted as a series.
_VIEW_VALUE_COLUMNS = {
    "price_prediction_series": (
        "actual_price",
        "predicted_price",
        "error_usd",
        "accuracy_pct",
    ),
    "fusion_dashboard_view": (
        "tx_count",
        "tx_count_7d_avg",
        "tx_count_lag_1",
        "daily_change_pct",
        "btc_avg_price",
    ),
    "crypto_daily_prices": (
        "daily_avg_price",
        "daily_min_price",
        "daily_max_price",
        "price_points",
    ),
}
VIEWS = (*_PANEL_VIEWS, *_VIEW_VALUE_COLUMNS)


class MissingTableError(LookupError):
    """Raised when a view requires a table that has not been written yet."""


@dataclass(frozen=True)
class Dashboard:
    """Builds the ``VIEWS`` from a serving store and a tick table. Each view reads only the tables it needs."""

    store: ServingStore
    ticks: TickTable | None = None
    symbol: str = DEFAULT_SYMBOL

    def view(self, name: str, series: str | None = None) -> DataFrame:
        """Return the full view in its own schema, or the data points of one ``series``, ordered by time."""
        if series is None:
            return self._rows(name).orderBy("time")
        if name in _PANEL_VIEWS:
            table, panels = _PANEL_VIEWS[name]
            return predictions.select_panel_series(self._stored(table), panels, series)
        if series not in _VIEW_VALUE_COLUMNS.get(name, ()):
            raise ValueError(f"the view {name!r} has no series {series!r}")
        return self._unpivoted(name, [series]).orderBy("time")

    def points(self, view_names: Sequence[str] = VIEWS) -> DataFrame:
        """Union the data points of the given views, conformed to ``POINTS_SCHEMA``."""

        def build_view_points(name: str) -> DataFrame:
            points = (
                self._unpivoted(name, _VIEW_VALUE_COLUMNS[name])
                if name in _VIEW_VALUE_COLUMNS
                else self._rows(name)
            )
            return conform_to_schema(
                points.withColumn("view_name", lit(name)),
                as_struct(POINTS_SCHEMA),
                "of points",
            )

        return reduce(DataFrame.union, map(build_view_points, view_names))

    def _unpivoted(self, name: str, columns: Sequence[str]) -> DataFrame:
        view_df = self._rows(name).withColumnsRenamed(
            {"series_name": "series_key", "symbol": "series_key"}
        )
        value_cols = [col(column).cast("double").alias(column) for column in columns]
        return view_df.unpivot(
            get_existing_columns(view_df, ["run_id", "series_key", "time"]),
            value_cols,
            "series",
            "point_value",
        )

    def _rows(self, name: str) -> DataFrame:
        if name in _PANEL_VIEWS:
            table, panels = _PANEL_VIEWS[name]
            return predictions.build_panel_points(self._stored(table), panels)
        if name == "price_prediction_series":
            return predictions.select_price_series(
                self._stored(serving.PRICE_PREDICTIONS)
            )
        if name == "fusion_dashboard_view":
            tx_counts = self._stored(serving.CHAIN_METRICS).select(
                utc_date("time_bucket").alias("date"), "tx_count"
            )
            return join_activity_with_prices(
                tx_counts, self._stored(serving.CRYPTO_SUMMARY), self.symbol
            )
        if name == "crypto_daily_prices":
            if self.ticks is None or not self.ticks.exists():
                raise MissingTableError("the table price_ticks has not been written")
            return compute_daily_prices(self.ticks.read(), CRYPTO).withColumn(
                "time", utc_midnight("price_date")
            )
        raise ValueError(f"no view {name!r}; choose from {', '.join(VIEWS)}")

    def _stored(self, table: SnapshotTable | SummaryTable) -> DataFrame:
        if not self.store.exists(table):
            raise MissingTableError(f"the table {table.name} has not been written")
        return (
            self.store.read_summary(table)
            if isinstance(table, SummaryTable)
            else self.store.read(table)
        )
