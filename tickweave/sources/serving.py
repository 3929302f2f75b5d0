"""Serving tables for dashboards, stored as Parquet or in a relational database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, struct

from tickweave.functions.clock import as_utc
from tickweave.operators.columns import conform_to_schema
from tickweave.settings import PREFIX, MissingSettingsError, get_section
from tickweave.sources.database import Database
from tickweave.sources.files import (
    SNAPSHOT_PARTITION,
    as_struct,
    create_local_dataframe,
    replace_snapshot,
)
from tickweave.sources.filesystem import exists, has_child, make_folder
from tickweave.sources.periods import TimePartitionedTable


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully overwritten on each run."""

    name: str
    schema: str


@dataclass(frozen=True)
class SummaryTable:
    """A long-format metrics table that each refresh appends to."""

    name: str
    key: str

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return f"summary_time timestamp, {self.key} string, metric_type string, metric_value double, {_LOAD_TIME_FIELD}"


_LOAD_TIME_FIELD = "created_at timestamp"
_DAILY_METRICS_SCHEMA = (
    "time_bucket timestamp, tx_count bigint, tx_count_7d_avg double, tx_count_daily_change_pct double, "
    "is_anomaly boolean"
)
_HOURLY_PREDICTION_FIELDS = "run_id bigint, hour_bucket timestamp, market_close double"

CHAIN_METRICS = SnapshotTable("chain_metrics", _DAILY_METRICS_SCHEMA)
CHAIN_PRICE_FUSION = SnapshotTable(
    "chain_price_fusion",
    f"join_date string, {_DAILY_METRICS_SCHEMA}, symbol string, btc_avg_price double, btc_min_price double, "
    "btc_max_price double",
)
PRICE_PREDICTIONS = SnapshotTable(
    "price_predictions",
    "run_id bigint, event_time timestamp, actual_price double, predicted_price double, model_name string, "
    "error_usd double, accuracy_pct double",
)
PRICE_MODEL_METRICS = SnapshotTable(
    "price_model_metrics",
    "model_name string, rmse double, mae double, r2 double, train_rows bigint, test_rows bigint, "
    "feature_count bigint, cv_method string, best_params string",
)
SPIKE_PREDICTIONS = SnapshotTable(
    "spike_predictions",
    f"{_HOURLY_PREDICTION_FIELDS}, actual_volatility_spike double, predicted_volatility_spike double, "
    f"spike_probability double, model_name string, {_LOAD_TIME_FIELD}",
)
VOLATILITY_PREDICTIONS = SnapshotTable(
    "volatility_predictions",
    f"{_HOURLY_PREDICTION_FIELDS}, actual_realized_volatility double, predicted_realized_volatility double, "
    "actual_realized_volatility_pct double, predicted_realized_volatility_pct double, "
    "high_volatility_threshold double, actual_high_volatility double, predicted_high_risk double, "
    f"model_name string, {_LOAD_TIME_FIELD}",
)

CRYPTO_SUMMARY = SummaryTable("crypto_summary", "symbol")
CRYPTO_GROUP_SUMMARY = SummaryTable("crypto_group_summary", "group_key")
US_STOCK_SUMMARY = SummaryTable("us_stock_summary", "symbol")
US_SECTOR_SUMMARY = SummaryTable("us_sector_summary", "group_key")


class ServingStore(ABC):
    """Storage backend for serving tables. ``names`` maps logical table names to physical names."""

    def __init__(self, names: Mapping[str, str] | None = None) -> None:
        self._names = dict(names or {})

    @abstractmethod
    def exists(self, table: SnapshotTable | SummaryTable) -> bool:
        """Return whether the table has been written, even if it is empty."""

    @abstractmethod
    def read(self, table: SnapshotTable) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""

    @abstractmethod
    def replace(self, table: SnapshotTable, df: DataFrame) -> DataFrame:
        """Overwrite the table, preserving its schema, and return its new contents. On failure, the old rows remain."""

    @abstractmethod
    def read_summary(
        self, table: SummaryTable, since: datetime | None = None
    ) -> DataFrame:
        """Read all refreshes, or only those at or after ``since``."""

    @abstractmethod
    def _append(self, table: SummaryTable, df: DataFrame) -> None:
        """Append rows to a summary table."""

    def compact(self, table: SummaryTable, before: datetime) -> None:
        """Compact small files for days that ended by ``before``. A no-op unless the store is file-based."""

    def read_refresh(self, table: SummaryTable, summary_time: datetime) -> DataFrame:
        """Read the rows of the refresh at ``summary_time``."""
        return self.read_summary(table, summary_time).filter(
            col("summary_time") == as_utc(summary_time)
        )

    def append_refresh(
        self, table: SummaryTable, metrics: DataFrame, summary_time: datetime
    ) -> None:
        """Append one refresh's metrics with a load timestamp. Idempotent: a rerun inserts only missing rows."""
        self.append_refreshes(
            table,
            metrics.withColumn("summary_time", lit(as_utc(summary_time))),
            summary_time,
        )

    def append_refreshes(
        self, table: SummaryTable, metrics: DataFrame, since: datetime | None = None
    ) -> None:
        """Like ``append_refresh``, but each row must already have a ``summary_time`` no earlier than ``since``."""
        row_key = struct("summary_time", table.key, "metric_type").alias("_key")
        new_df = metrics.select("*", row_key).join(
            self.read_summary(table, since).select(row_key), "_key", "left_anti"
        )
        self._append(
            table, new_df.drop("_key").withColumn("created_at", current_timestamp())
        )

    def _name(self, table: SnapshotTable | SummaryTable) -> str:
        return self._names.get(table.name) or table.name


class FolderStore(ServingStore):
    """Stores each table as a Parquet folder under ``root``. Summary tables are partitioned by day."""

    def __init__(
        self, spark: SparkSession, root: str, names: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(names)
        self._spark, self._root = spark, root

    def exists(self, table: SnapshotTable | SummaryTable) -> bool:
        if isinstance(table, SummaryTable):
            return exists(self._spark, self._path(table))
        return has_child(
            self._spark, f"{self._path(table)}/{SNAPSHOT_PARTITION}", "*.parquet"
        )

    def read(self, table: SnapshotTable) -> DataFrame:
        if self.exists(table):
            return self._spark.read.parquet(f"{self._path(table)}/{SNAPSHOT_PARTITION}")
        return create_local_dataframe(self._spark, [], table.schema)

    def replace(self, table: SnapshotTable, df: DataFrame) -> DataFrame:
        target_schema = (
            self.read(table).schema if self.exists(table) else as_struct(table.schema)
        )
        return replace_snapshot(
            conform_to_schema(df, target_schema, table.name), self._path(table)
        )

    def read_summary(
        self, table: SummaryTable, since: datetime | None = None
    ) -> DataFrame:
        if since is None:
            return self._days(table).read()
        return (
            self._days(table)
            .read_from(since)
            .filter(col("summary_time") >= as_utc(since))
        )

    def compact(self, table: SummaryTable, before: datetime) -> None:
        self._days(table).compact(before, sort_by=["summary_time"])

    def _append(self, table: SummaryTable, df: DataFrame) -> None:
        make_folder(self._spark, self._path(table))
        self._days(table).append(df)

    def _path(self, table: SnapshotTable | SummaryTable) -> str:
        return f"{self._root}/{self._name(table)}"

    def _days(self, table: SummaryTable) -> TimePartitionedTable:
        return TimePartitionedTable(
            self._spark, self._path(table), table.schema, "summary_time"
        )


class DatabaseStore(ServingStore):
    """Stores each table in a database, creating it on first write if it does not exist."""

    def __init__(
        self, database: Database, names: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(names)
        self._database = database

    def exists(self, table: SnapshotTable | SummaryTable) -> bool:
        return self._database.exists(self._name(table))

    def read(self, table: SnapshotTable | SummaryTable) -> DataFrame:
        if self.exists(table):
            return self._database.read(self._name(table))
        return create_local_dataframe(self._database.spark, [], table.schema)

    def replace(self, table: SnapshotTable, df: DataFrame) -> DataFrame:
        table_name = self._defined(table)
        self._database.replace(df, table_name)
        return self._database.read(table_name)

    def read_summary(
        self, table: SummaryTable, since: datetime | None = None
    ) -> DataFrame:
        df = self.read(table)
        return df if since is None else df.filter(col("summary_time") >= as_utc(since))

    def _append(self, table: SummaryTable, df: DataFrame) -> None:
        self._database.append(df, self._defined(table))

    def _defined(self, table: SnapshotTable | SummaryTable) -> str:
        self._database.define(self._name(table), table.schema)
        return self._name(table)


def open_store(spark: SparkSession, settings: Mapping[str, str]) -> ServingStore:
    """Create a Parquet store if ``serving.folder`` is set, otherwise a database store from the ``jdbc.*`` settings.

    ``table.<name>`` overrides a table's physical name.
    """
    names = get_section(settings, "table.")
    if settings.get("serving.folder"):
        return FolderStore(spark, settings["serving.folder"], names)
    if get_section(settings, "jdbc."):
        return DatabaseStore(Database.from_settings(spark, settings), names)
    raise MissingSettingsError(
        f"missing settings: {PREFIX}serving.folder or {PREFIX}jdbc.url"
    )
