"""Shared corpus and vocabulary fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns
from tickweave.llm.documents import CONVERSATIONS_SCHEMA, read_documents
from tickweave.llm.queries import VOCABULARY_FILE
from tickweave.llm.tokenizing import Vocabulary
from tickweave.sources.files import create_local_dataframe, table_path


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def corpus_folder(
    spark: SparkSession, tiny_data: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the union of the sample and edge-case documents and return the data directory."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    sample_df = read_documents(spark, tiny_data)
    combined_df = sample_df.withColumn("doc_id", sample_df["doc_id"] + 100).union(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    combined_df.repartition(3).write.parquet(table_path(data_dir, "documents"))
    return data_dir


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, corpus_folder: str) -> list[dict]:
    return read_documents(spark, corpus_folder).toArrow().to_pylist()


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = str(tmp_path_factory.mktemp("no-texts"))
    make_documents_df(spark, []).write.parquet(table_path(data_dir, "documents"))
    create_local_dataframe(spark, [], CONVERSATIONS_SCHEMA).write.parquet(
        table_path(data_dir, "conversations")
    )
    return data_dir


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.named(VOCABULARY_FILE, end_id=1)


@pytest.fixture(scope="session")
def tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary.path)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small tables are shuffled like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 5)
