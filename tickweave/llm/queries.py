"""Corpus queries that take ``(spark, data_dir)`` and run an operator on its full table with production settings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from tickweave.llm import pii_candidates, secret_scan
from tickweave.llm.chat_rotation import rotate_perspectives
from tickweave.llm.context_mixing import fit_bit_model, score_documents
from tickweave.llm.documents import read_conversations, read_documents
from tickweave.llm.mixing import MixConfig, plan_mix, round_robin_weights
from tickweave.llm.packing import pack_documents
from tickweave.llm.piecewise_hashing import fingerprint
from tickweave.llm.pii import detect_pii
from tickweave.llm.pii_model import built_in_model
from tickweave.llm.quality import assess_documents, fit_references
from tickweave.llm.simhash import group_near_duplicates
from tickweave.llm.spans import SpanMatcher, describe_spans
from tickweave.llm.token_files import decode_documents, read_blocks, write_token_files
from tickweave.llm.tokenizing import Vocabulary
from tickweave.llm.unigram import compute_unigram_scores
from tickweave.workspace import create_scratch_dir

VOCABULARY_FILE = "word_bpe_49k.json"
TRAINING_MIX = MixConfig(round_robin_weights((5, 2, 1)), budget=1.5, max_copies=2)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant as the assistant, with its loss mask."""
    return rotate_perspectives(read_conversations(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its distances to the nearest corpus language, and whether it is kept."""
    documents = read_documents(spark, data_dir)
    return assess_documents(documents, fit_references(documents))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a piecewise hash fingerprint for each document."""
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "chance"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return build_training_pieces(read_documents(spark, data_dir)).drop("ids")


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Build the ``packed_pieces`` output for the given documents, including the token ``ids``."""
    pieces = pack_documents(documents, Vocabulary.named(VOCABULARY_FILE, end_id=1))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with unigram and context-mixing models, holding out one seventh from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_df = documents.filter(~is_held_out)
    unigram_scores = compute_unigram_scores(documents, train_df).withColumnRenamed(
        "score", "base_score"
    )
    context_mixing_scores = score_documents(documents, fit_bit_model(train_df))
    join_key = struct("doc_id", "text_key")
    joined_df = context_mixing_scores.withColumn("row", join_key).join(
        unigram_scores.withColumn("row", join_key).drop("doc_id"), "row"
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return joined_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "bits",
        "bits_per_byte",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files and read back each document's position, length and checksum."""
    output_dir = f"{create_scratch_dir(spark, 'token-files')}/blocks"
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        Vocabulary.named(VOCABULARY_FILE, end_id=2),
    )
    return decode_documents(read_blocks(spark, output_dir), with_ids=False)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the strict matches."""
    detections = detect_pii(read_documents(spark, data_dir), built_in_model(spark))
    return detections.select(
        "doc_id", *_span_report_columns(col("spans"), pii_candidates.STRICT_DETECTORS)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and counts by verdict. Each source is treated as one repository."""
    scanned_df = secret_scan.scan_secrets(read_documents(spark, data_dir))
    reported_findings = F.filter("findings", lambda finding: finding["reported"])
    verdict_counts = (
        _count_spans(col("findings"), "verdict", name)
        for name in ("live", "shared", "example", "placeholder")
    )
    verdicts_csv = array_join(reported_findings["verdict"], ",").alias("verdicts")
    return scanned_df.select(
        "doc_id",
        *_span_report_columns(reported_findings, secret_scan.STRICT_MATCHERS),
        *verdict_counts,
        verdicts_csv,
    )


QUERIES = (
    chat_perspectives,
    quality_verdicts,
    text_fingerprints,
    source_mix,
    packed_pieces,
    language_model_scores,
    token_file_index,
    personal_data_report,
    near_duplicates,
    secret_report,
)


def _span_report_columns(
    spans: Column, strict_matchers: Iterable[SpanMatcher]
) -> list[Column]:
    strict_spans = F.filter(spans, lambda span: span["strict"])
    counts = [
        _count_spans(strict_spans, "kind", matcher.kind) for matcher in strict_matchers
    ]
    return [
        *counts,
        sha2(describe_spans(strict_spans), 256).alias("base_sha256"),
        describe_spans(spans).alias("spans"),
    ]


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )
