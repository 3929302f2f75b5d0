"""Read and write raw transactions as date-partitioned Parquet.

Two partition layouts are supported in addition to an unpartitioned table:

* ``chain=<chain>/s3_date=<day>``;
* ``date=<day>`` for a single chain, where the files lack ``chain`` and ``s3_date``. The partition value becomes
  ``s3_date`` and never overrides a row's own ``date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, substring_index, xxhash64

from tickweave import schemas
from tickweave.functions.clock import DayRange
from tickweave.operators.columns import (
    conform_to_schema,
    get_existing_columns,
    require_columns,
)
from tickweave.sources.files import (
    as_struct,
    create_local_dataframe,
    partitioned_writer,
)
from tickweave.sources.filesystem import has_child, move, list_partition_values


def write_transaction_tree(transactions: DataFrame, root: str) -> None:
    """Overwrite ``root`` with transactions partitioned by ``chain`` and ``s3_date``."""
    partitioned_writer(transactions, ["chain", "s3_date"]).mode("overwrite").parquet(
        root
    )


def write_date_folders(transactions: DataFrame, root: str) -> None:
    """Write one chain's transactions to ``date=<day>`` partitions under ``root``, which must not exist yet."""
    spark = transactions.sparkSession
    # Spark omits partition columns from data files. To keep `date` in them, partition by `s3_date` and then rename.
    partitioned_writer(transactions.drop("chain"), ["s3_date"]).parquet(root)
    for day in list_partition_values(spark, root, "s3_date"):
        move(spark, f"{root}/s3_date={day}", f"{root}/date={day}")


def read_transactions(
    spark: SparkSession, source: str, chain: str, date_range: DayRange | None = None
) -> DataFrame:
    """Read one chain's transactions, optionally only from partitions in ``date_range``. Missing days are skipped.

    Partitions for other chains and days are pruned before file listing. A missing required column raises an
    error, whereas reading with an explicit schema would silently return nulls. Extra columns are ignored.
    """
    schema = as_struct(schemas.TRANSACTIONS)
    date_partitions = list_partition_values(spark, source, "date")
    if date_partitions:
        raw_df = _read_date_folders(
            spark, source, chain, _filter_days_in_range(date_partitions, date_range)
        )
    else:
        raw_df = _open(spark, source, chain, date_range)
    if raw_df is None:
        return create_local_dataframe(spark, [], schema)
    require_columns(
        raw_df, [name for name in schema.names if name != "tx_id"], "transactions"
    )
    df = conform_to_schema(
        raw_df.select(*get_existing_columns(raw_df, schema.names)),
        schema,
        "transactions",
    )
    in_range = (
        date_range.holds(col("s3_date"))
        if date_range and not date_partitions
        else lit(True)
    )
    return df.filter((col("chain") == chain) & in_range)


def with_file_position(transactions: DataFrame, column_name: str) -> DataFrame:
    """Add a hash of the file path and row index that distinguishes duplicate rows and is stable across retries."""
    return transactions.withColumn(
        column_name, xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def _open(
    spark: SparkSession, source: str, chain: str, date_range: DayRange | None
) -> DataFrame | None:
    """Read the files that may contain rows for the chain and date range, or return None if there are none."""
    chain_path = f"{source}/chain={chain}"
    days = list_partition_values(spark, chain_path, "s3_date")
    if not days:
        was_written_empty = has_child(spark, source, "_SUCCESS") and not has_child(
            spark, source, "[!_.]*"
        )
        return None if was_written_empty else spark.read.parquet(source)
    selected_days = _filter_days_in_range(days, date_range)
    paths = (
        [chain_path]
        if selected_days == days
        else [f"{chain_path}/s3_date={day}" for day in selected_days]
    )
    return spark.read.option("basePath", source).parquet(*paths) if paths else None


def _read_date_folders(
    spark: SparkSession, source: str, chain: str, days: list[str]
) -> DataFrame | None:
    if not days:
        return None
    # recursiveFileLookup disables partition discovery.
    df = spark.read.option("recursiveFileLookup", True).parquet(
        *(f"{source}/date={day}" for day in days)
    )
    partition_date = left(
        substring_index("_metadata.file_path", "/date=", -1), lit(10)
    ).try_cast("date")
    defaults = {"chain": lit(chain), "s3_date": partition_date, "date": partition_date}
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def _filter_days_in_range(days: list[str], date_range: DayRange | None) -> list[str]:
    return [
        day
        for day in days
        if not date_range
        or date_range.start.isoformat() <= day <= date_range.last.isoformat()
    ]
