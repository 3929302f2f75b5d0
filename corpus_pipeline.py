"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage is a function of ``(spark, docs, sf_dir)``. All stages except the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickweave.llm.documents import read_documents
from tickweave.llm.mixing import mix_documents
from tickweave.llm.pii import redact_pii
from tickweave.llm.pii_model import built_in_model
from tickweave.llm.quality import drop_low_quality, fit_references
from tickweave.llm.queries import TRAINING_MIX, build_training_pieces
from tickweave.llm.simhash import SimHashConfig, drop_near_duplicates
from tickweave.sources.files import write_parquet
from tickweave.workspace import create_scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs, fit_references(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_pii(docs, built_in_model(spark)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix. Copies keep the original id."""
    return mix_documents(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row, copies included, into its own sequence pieces with token ``ids``. Null texts count as empty."""
    return build_training_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = f"{create_scratch_dir(spark, name)}/rows"
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), output_path)
    return docs
