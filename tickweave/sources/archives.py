"""Monthly price bar archives, stored as headerless CSV and read as strings.

Two layouts are supported:

* downloads: twelve-field files named ``<symbol>-<interval>-<yyyy-MM>.csv``, at any depth under the root directory;
* partitioned: ``bar_interval=<interval>/archive_month=<yyyy-MM>`` directories, where each line has two extra trailing
  fields, the symbol and the arrival order. ``write_archive_tree`` writes this layout, storing many symbols in few files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from tickweave import schemas
from tickweave.sources.files import CSV_DIALECT, partitioned_writer
from tickweave.sources.filesystem import list_partition_values

_TREE_FIELDS = ("symbol", "line_id", "bar_interval", "archive_month")
_DOWNLOAD_NAME_PATTERN = r"^(.+)-([0-9]+[a-z]+)-([0-9]{4}-[0-9]{2})\.csv"


@dataclass(frozen=True)
class ArchiveSelection:
    """Filter criteria for the archives to read. Months use ``yyyy-MM`` format; an unset field matches everything."""

    symbols: Sequence[str] = ()
    first_month: str | None = None
    last_month: str | None = None

    def holds(self, interval: str) -> Column:
        """Build a predicate matching lines with the given interval and the selected symbols and months."""
        predicate = col("bar_interval") == interval
        if self.symbols:
            predicate &= col("symbol").isin(*self.symbols)
        if self.first_month:
            predicate &= col("archive_month") >= self.first_month
        if self.last_month:
            predicate &= col("archive_month") <= self.last_month
        return predicate


ALL_ARCHIVES = ArchiveSelection()


def write_archive_tree(lines: DataFrame, root: str) -> None:
    """Write archive lines as headerless CSV, partitioned by interval and month."""
    writer = partitioned_writer(
        lines.select(*schemas.KLINE_FIELDS, *_TREE_FIELDS),
        ["bar_interval", "archive_month"],
    )
    writer.mode("overwrite").options(**CSV_DIALECT).csv(root)


def read_archives(
    spark: SparkSession,
    root: str,
    interval: str,
    selection: ArchiveSelection = ALL_ARCHIVES,
) -> DataFrame:
    """Read the lines of the selected archives, each with its symbol and ``line_id``. Missing months are skipped.

    Downloads outside the selection are never opened. For downloads, arrival order is defined by month, then file name,
    then position in the file.
    """
    if list_partition_values(spark, root, "bar_interval"):
        return _read_tree(spark, root).filter(selection.holds(interval))
    order_columns = (
        "archive_month",
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    lines = _read_downloads(spark, root).filter(selection.holds(interval))
    return lines.withColumn(
        "line_id", struct(*order_columns, monotonically_increasing_id().alias("line"))
    )


def _read_tree(spark: SparkSession, root: str) -> DataFrame:
    schema = ", ".join(
        [schemas.KLINE_TEXT, *(f"{name} string" for name in _TREE_FIELDS)]
    )
    lines = (
        spark.read.schema(schema)
        .options(multiLine=True, lineSep="\n", **CSV_DIALECT)
        .csv(root)
    )
    return lines.fillna("", "symbol").withColumn(
        "line_id", col("line_id").try_cast("long")
    )


def _read_downloads(spark: SparkSession, root: str) -> DataFrame:
    reader = spark.read.schema(schemas.KLINE_TEXT).options(
        recursiveFileLookup=True, **CSV_DIALECT
    )
    file_name_columns = {
        column: regexp_extract("_metadata.file_name", _DOWNLOAD_NAME_PATTERN, group)
        for group, column in enumerate(
            ("symbol", "bar_interval", "archive_month"), start=1
        )
    }
    return reader.csv(root).withColumns(file_name_columns)
