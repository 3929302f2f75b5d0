"""Time-partitioned Parquet tables that let jobs read and overwrite only the affected partitions."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    greatest,
    least,
    lit,
    lpad,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)
from pyspark.sql.types import DateType, StructType

from tickweave.functions.clock import DAY, HOUR, as_utc
from tickweave.functions.numbers import integer_divide
from tickweave.sources.files import as_struct, partitioned_writer, read_partitions
from tickweave.sources.filesystem import (
    list_child_names,
    glob_paths,
    list_partition_values,
    remove_folder,
)

# Temporary column that holds a row's period.
PERIOD_COLUMN = "_period"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAX_EPOCH_SECOND = int(datetime(9000, 1, 1, tzinfo=UTC).timestamp())
# Partition column name and value format for each period length.
_PARTITION_FORMATS = {
    DAY: ("period_1d", "%Y-%m-%d"),
    HOUR: ("period_1h", "%Y-%m-%d_%H"),
}

# Load IDs include the run ID of the writing process. A compacted load, marked by _WHOLE_MONTH_SUFFIX,
# supersedes all earlier loads of its period.
_RUN = uuid.uuid4().hex[:12]
_WHOLE_MONTH_SUFFIX = "-whole"


class TimePartitionedTable:
    """A table partitioned by the UTC day or hour of ``time_column``, a date or timestamp column.

    A period is identified by its start in epoch seconds. ``subfolders`` lists the columns that subpartition it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str,
        period_seconds: int = DAY,
        subfolders: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema)
        self.time_column = time_column
        self.period_seconds = period_seconds
        self._column, self._format = _PARTITION_FORMATS[period_seconds]
        self._subfolders = subfolders

    def period_of(self, value: Column | None = None) -> Column:
        """Return the period containing ``value`` (``time_column`` by default), clamped to the supported range."""
        value = col(self.time_column) if value is None else value
        is_date = isinstance(self.schema[self.time_column].dataType, DateType)
        epoch_seconds = (
            unix_date(value).cast("long") * DAY if is_date else unix_seconds(value)
        )
        epoch_seconds = least(greatest(epoch_seconds, lit(0)), lit(_MAX_EPOCH_SECOND))
        return epoch_seconds - epoch_seconds % self.period_seconds

    def periods(self) -> list[int]:
        """Return the periods that have a partition, in ascending order."""
        values = list_partition_values(self.spark, self.path, self._column)
        return [
            int(as_utc(datetime.strptime(value, self._format)).timestamp())
            for value in values
        ]

    def read(self, predicate: Callable[[int], bool] = lambda period: True) -> DataFrame:
        """Read the periods that match ``predicate`` without listing files in other partitions."""
        return self._read(
            [self._folder(period) for period in self.periods() if predicate(period)]
        )

    def read_periods(self, seconds: Iterable[int]) -> DataFrame:
        """Read the periods containing the given epoch seconds without iterating over all partitions."""
        requested = {
            self._folder(min(max(second, 0), _MAX_EPOCH_SECOND)) for second in seconds
        }
        candidates = (
            list_child_names(self.spark, self.path, f"{commonprefix(list(requested))}*")
            if requested
            else []
        )
        return self._read([folder for folder in candidates if folder in requested])

    def read_subfolders(self, value_by_period: Mapping[int, object]) -> DataFrame:
        """Read one subpartition per given period, selected by the value of the first ``subfolders`` column."""
        folders = [
            f"{self._folder(period)}/{self._subfolders[0]}={value}"
            for period, value in value_by_period.items()
        ]
        return read_partitions(self.spark, self.path, folders, self.schema)

    def read_from(self, start: datetime) -> DataFrame:
        """Read the period containing ``start`` and all later periods."""
        return self.read(
            lambda period: period + self.period_seconds
            > min(as_utc(start).timestamp(), _MAX_EPOCH_SECOND)
        )

    def append(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Append rows to a new ``load=<id>`` subpartition of each period, leaving existing files unchanged.

        Spark's append mode reuses the same staging directory, so it would commit files left by a killed
        application along with the retried rows, creating duplicates.
        """
        self._load(rows, sort_by)

    def compact(self, before: datetime, sort_by: Sequence[str] = ()) -> None:
        """Compact each period that ended by ``before`` into one load, if this process wrote all of its loads.

        The compacted load supersedes the old ones as soon as it appears, so a crash before cleanup adds no duplicates.
        """
        ended = (
            period
            for period in self.periods()
            if period + self.period_seconds <= as_utc(before).timestamp()
        )
        loads = ((folder, self._loads(folder)) for folder in map(self._folder, ended))
        eligible = {
            folder: names
            for folder, names in loads
            if len(names) > 1 and all(_RUN in name for name in names)
        }
        if eligible:
            self._load(self._read(list(eligible)), sort_by, _WHOLE_MONTH_SUFFIX)
        for folder, names in eligible.items():
            for name in names:
                remove_folder(self.spark, f"{self.path}/{folder}/{name}")

    def replace_folders(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. Do not use on tables written with ``append``."""
        self._overwrite(rows.select(*self.schema.names), self._subfolders)

    def _folder(self, second: int) -> str:
        return f"{self._column}={(_EPOCH + timedelta(seconds=second)).strftime(self._format)}"

    def _loads(self, folder: str) -> list[str]:
        return list_child_names(self.spark, f"{self.path}/{folder}", "load=*")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        """Read existing period partitions, skipping loads superseded by compaction."""
        may_be_compacted = folders and not self._subfolders
        pattern = f"{self.path}/{commonprefix(folders)}*/load=*{_WHOLE_MONTH_SUFFIX}"
        compacted = (
            dict(path.split("/")[-2:] for path in glob_paths(self.spark, pattern))
            if may_be_compacted
            else {}
        )
        active_folders = [folder for folder in folders if folder not in compacted]
        for folder in compacted.keys() & set(folders):
            active_folders += [
                f"{folder}/{name}"
                for name in self._loads(folder)
                if name >= compacted[folder]
            ]
        return read_partitions(self.spark, self.path, active_folders, self.schema)

    def _load(self, rows: DataFrame, sort_by: Sequence[str], suffix: str = "") -> None:
        load_id = lit(f"{time.time_ns()}-{_RUN}{suffix}").alias("load")
        self._overwrite(rows.select(*self.schema.names, load_id), ["load"], sort_by)

    def _overwrite(
        self, rows: DataFrame, subfolders: Sequence[str], sort_by: Sequence[str] = ()
    ) -> None:
        period = self.period_of()
        label = _epoch_to_date(period).cast("string")
        if self.period_seconds == HOUR:
            label = concat_ws(
                "_",
                label,
                lpad(integer_divide(period % DAY, HOUR).cast("string"), 2, "0"),
            )
        self._swap_in(
            rows.withColumn(self._column, label), [self._column, *subfolders], sort_by
        )

    def _swap_in(
        self, rows: DataFrame, partition_columns: Sequence[str], sort_by: Sequence[str]
    ) -> None:
        writer = partitioned_writer(rows, partition_columns, sort_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


class LayeredTable(TimePartitionedTable):
    """A table updated by numbered batches, where a backfill writes one partition per month instead of per period.

    The first batch to write to a month creates its base partition, ``month=<month>/opened_by=<batch>``, which is
    sorted by time and never overwritten by another batch. Later batches write the affected periods to per-period
    partitions that override the base data. Inherited methods see only the per-period partitions. If ``opens_months``
    is false, no base partitions are written.
    """

    def __init__(self, *args: object, opens_months: bool = True) -> None:
        super().__init__(*args)
        self._opens_months = opens_months

    def read_latest(self) -> DataFrame:
        """Read the latest version of every period."""
        updated = self.periods()
        base_df = self._read_months(self._openers()).withColumn(
            PERIOD_COLUMN, self.period_of()
        )
        return self._read(list(map(self._folder, updated))).union(
            base_df.filter(~in_periods(updated)).drop(PERIOD_COLUMN)
        )

    def read_opening(self, periods: Collection[int], batch_id: int) -> DataFrame:
        """Read ``periods`` from the monthly base partitions, excluding those written by ``batch_id``."""
        months = set(map(_epoch_to_month, periods))
        base_batches = {
            month: owner
            for month, owner in self._openers().items()
            if month in months and owner != batch_id
        }
        return self._within(
            self._read_months(base_batches).filter(self._around(periods)), periods
        )

    def store(self, rows: DataFrame, periods: Collection[int], batch_id: int) -> None:
        """Write the rows that fall in ``periods`` as the latest version of those periods. Safe to retry."""
        existing_months = {
            month for month, owner in self._openers().items() if owner != batch_id
        }
        base_periods = {
            period
            for period in periods
            if self._opens_months and _epoch_to_month(period) not in existing_months
        }
        # Exclude periods that already have their own partition, since it would override the new base data.
        if base_periods and (base_periods := base_periods - set(self.periods())):
            partitions = {
                "month": _epoch_to_date(self.period_of()).cast("string").substr(1, 7),
                "opened_by": lit(batch_id),
            }
            self._swap_in(
                self._within(rows, base_periods).withColumns(partitions),
                list(partitions),
                [self.time_column],
            )
        if updated_periods := set(periods) - base_periods:
            self.replace_folders(self._within(rows, updated_periods))

    def _openers(self) -> dict[str, int]:
        """Map each month that has a base partition to the ID of the batch that wrote it."""
        folders = (
            path.split("/")[-2:]
            for path in glob_paths(self.spark, f"{self.path}/month=*/opened_by=*")
        )
        return {
            month.partition("=")[2]: int(owner.partition("=")[2])
            for month, owner in folders
        }

    def _read_months(self, base_batches: Mapping[str, int]) -> DataFrame:
        folders = [
            f"month={month}/opened_by={batch_id}"
            for month, batch_id in base_batches.items()
        ]
        return read_partitions(self.spark, self.path, folders, self.schema)

    def _within(self, rows: DataFrame, periods: Collection[int]) -> DataFrame:
        return (
            rows.withColumn(PERIOD_COLUMN, self.period_of())
            .filter(in_periods(periods))
            .select(*self.schema.names)
        )

    def _around(self, periods: Collection[int]) -> Column:
        """Build a time range filter covering ``periods``, so Parquet predicate pushdown can skip the other rows."""
        first = min(periods, default=0)
        last = max(periods, default=0)
        if first == 0 or last == _MAX_EPOCH_SECOND:
            return lit(True)
        is_date = isinstance(self.schema[self.time_column].dataType, DateType)
        from_epoch = _epoch_to_date if is_date else timestamp_seconds
        time_col = col(self.time_column)
        return (time_col >= from_epoch(lit(first))) & (
            time_col < from_epoch(lit(last + self.period_seconds))
        )


def in_periods(periods: Collection[int]) -> Column:
    """Build an IN predicate on ``PERIOD_COLUMN``, using SQL text to pass thousands of periods in one JVM call."""
    return (
        expr(
            f"{PERIOD_COLUMN} IN ({', '.join(f'{period}L' for period in sorted(periods))})"
        )
        if periods
        else lit(False)
    )


def _epoch_to_date(second: Column) -> Column:
    return date_from_unix_date(integer_divide(second, DAY).cast("int"))


def _epoch_to_month(second: int) -> str:
    return (_EPOCH + timedelta(seconds=second)).strftime("%Y-%m")
