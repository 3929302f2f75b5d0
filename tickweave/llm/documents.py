"""Readers for the text tables, and column expressions shared by all operators that use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from tickweave.sources.files import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table from ``data_dir``, one row per chat message."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        table_path(data_dir, "conversations")
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_key(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(coalesce(text, lit("")))


def wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Wrap each row in a single ``document`` struct to avoid column name collisions in joins."""
    return documents.select(struct("*").alias("document"))
