"""Block exports, stored as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from tickweave import schemas
from tickweave.functions.fields import calendar_date, utc_time, whole_number
from tickweave.sources.files import CSV_DIALECT


def write_block_export(raw_df: DataFrame, path: str) -> None:
    """Write the raw block fields unchanged as CSV with a header row, overwriting ``path``."""
    raw_df.select(*schemas.BLOCK_FIELDS).write.mode("overwrite").options(
        header=True, **CSV_DIALECT
    ).csv(path)


def read_blocks(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a block export into typed columns. Every record produces a row, and unparseable fields become null.

    ``multi_line`` allows line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    raw_df = (
        spark.read.schema(schemas.BLOCK_TEXT)
        .options(header=True, multiLine=multi_line, **CSV_DIALECT)
        .csv(path)
    )
    return raw_df.select(
        utc_time(trim("event_time")).alias("event_time"),
        calendar_date(trim("day")).alias("day"),
        *(whole_number(trim(name)).alias(name) for name in ("height", "n_tx", "size")),
    )
