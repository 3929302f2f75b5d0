"""Helpers for Parquet and CSV I/O and for creating small local DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweave import schemas
from tickweave.sources.filesystem import list_child_names

# RFC 4180 quoting, with whitespace in fields preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Partition directory that holds the data files of a table that is always overwritten in full.
SNAPSHOT_PARTITION = "snapshot=current"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        table_path(data_dir, name)
    )


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with known size statistics from local rows, without starting a Python worker."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_partitions(
    spark: SparkSession, root: str, partitions: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given partition directories of a Parquet dataset. ``schema`` may include partition columns."""
    struct = as_struct(schema)
    if not partitions:
        return create_local_dataframe(spark, [], struct)
    reader = spark.read.schema(struct).option("basePath", root)
    return reader.parquet(*(f"{root}/{partition}" for partition in partitions)).select(
        *struct.names
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and read the written data back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``<path>/snapshot=current`` and return the new rows. A failed write leaves the old rows intact.

    A static overwrite clears the directory before computing anything. With dynamic partition overwrite, Spark stages
    the new files and swaps them in once all are written. Dynamic overwrite is a no-op for empty input, so that case
    falls back to a static overwrite with an empty table.
    """
    spark = df.sparkSession
    snapshot_dir = f"{path}/{SNAPSHOT_PARTITION}"
    column, value = SNAPSHOT_PARTITION.split("=")
    previous_files = list_child_names(spark, snapshot_dir, "*.parquet")
    writer = (
        df.withColumn(column, lit(value))
        .write.partitionBy(column)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("overwrite").parquet(path)
    if list_child_names(spark, snapshot_dir, "*.parquet") == previous_files:
        return write_parquet(create_local_dataframe(spark, [], df.schema), snapshot_dir)
    return spark.read.schema(df.schema).parquet(snapshot_dir)


def partitioned_writer(
    df: DataFrame, columns: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by ``columns``. Small partitions get one file; skewed ones are split across tasks."""
    return (
        df.hint("rebalance", *columns)
        .sortWithinPartitions(*columns, *sort_by)
        .write.partitionBy(*columns)
    )


def export_csv(
    df: DataFrame, path: str, sort_by: Sequence[Column | str], single_file: bool = False
) -> None:
    """Overwrite ``path`` with CSV files with headers. Rows are sorted by ``sort_by`` when files are read in name order.

    Use ``single_file`` for reports whose size does not grow with data volume, such as one row per day or per model.
    """
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*sort_by)
        if single_file
        else df.orderBy(*sort_by)
    )
    sorted_df.write.mode("overwrite").options(header=True, **CSV_DIALECT).csv(path)
