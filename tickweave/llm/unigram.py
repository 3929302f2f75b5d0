"""A word-level unigram model with add-one smoothing, used as a baseline for other language models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, log10, octet_length

from tickweave.llm.documents import text_key, sanitize_text
from tickweave.llm.tasks import (
    Batches,
    limit_batch_bytes,
    map_batches,
    list_parent_indices,
    split_words,
)
from tickweave.workspace import materialize

BROADCAST_BYTES = 8 << 20

_BATCH_BYTES = 8 << 20
_LOOKUP_SCHEMA = "doc_id bigint, text_key bigint, n_words bigint, n_known bigint, log_counts double, rare array<string>"


def compute_unigram_scores(
    documents: DataFrame, train_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``text_key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``score`` (log10 probability) per document.

    Tokens are the ASCII-lowercased words plus one end-of-document token. If ``train_df`` has N tokens, V of them
    distinct, a token seen c times has probability (c + 1) / (N + V + 1).

    The most frequent words are broadcast, up to ``broadcast_bytes``, so the shuffle join on the rest has no hot keys.
    A null or empty text contains only the end token. Rows are deduplicated on id and text. If the training set is
    empty, every token has probability 1.
    """
    partial_counts = map_batches(
        train_df.select(sanitize_text().alias("text")),
        _count_words,
        "word string, count bigint",
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    total_words, distinct_words, min_broadcast_count = _summarize_counts(
        counts, broadcast_bytes
    )
    num_end_tokens = train_df.count()
    frequent = documents.sparkSession.sparkContext.broadcast(
        counts.filter(col("count") >= min_broadcast_count).toArrow()
    )

    texts_df = documents.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        sanitize_text().alias("text"),
    )
    lookup_df = map_batches(
        texts_df, partial(_look_up_frequent_words, frequent=frequent), _LOOKUP_SCHEMA
    ).dropDuplicates(["doc_id", "text_key"])
    lookup_df = materialize(lookup_df, "rare-words")
    rare_df = lookup_df.select(
        "doc_id", "text_key", explode("rare").alias("word")
    ).join(counts.hint("shuffle_hash"), "word")
    rare_df = rare_df.select(
        "doc_id",
        "text_key",
        lit(1).alias("n_known"),
        log10(col("count") + 1).alias("log_counts"),
    )
    n_tokens = F.sum("n_words") + 1
    log_denominator = math.log10(
        total_words + num_end_tokens + distinct_words + (num_end_tokens > 0) + 1
    )
    partial_scores = lookup_df.drop("rare").unionByName(
        rare_df, allowMissingColumns=True
    )
    return partial_scores.groupBy("doc_id", "text_key").agg(
        n_tokens.alias("n_tokens"),
        (F.sum("n_known") + int(num_end_tokens > 0)).alias("n_known"),
        lit(total_words + num_end_tokens).cast("long").alias("train_tokens"),
        (
            F.sum("log_counts")
            + math.log10(num_end_tokens + 1)
            - n_tokens * log_denominator
        ).alias("score"),
    )


def _summarize_counts(counts: DataFrame, broadcast_bytes: int) -> tuple[int, int, int]:
    """Return the total and distinct word counts, and the lowest power-of-two count cutoff that fits the broadcast."""
    log2_buckets = counts.groupBy(length(F.bin("count")).alias("bits")).agg(
        F.sum("count").alias("words"),
        count("*").alias("distinct"),
        F.sum(octet_length("word") + 12).alias("bytes"),
    )
    total_words = distinct_words = total_bytes = 0
    min_broadcast_count = 1
    for bucket in sorted(log2_buckets.collect(), reverse=True):
        total_words = total_words + bucket["words"]
        distinct_words = distinct_words + bucket["distinct"]
        total_bytes = total_bytes + bucket["bytes"]
        if total_bytes > broadcast_bytes:
            min_broadcast_count = max(min_broadcast_count, 1 << bucket["bits"])
    return total_words, distinct_words, min_broadcast_count


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        word_counts = split_words(pc.ascii_lower(batch["text"])).values.value_counts()
        yield pa.record_batch(word_counts.flatten(), names=["word", "count"])


def _look_up_frequent_words(
    batches: Batches, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    log_counts = np.append(np.log10(frequent.value["count"].to_numpy() + 1), 0)
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        doc_indices = list_parent_indices(words)
        n_words = np.diff(words.offsets.to_numpy()).astype(np.int64)
        vocab_indices = (
            pc.index_in(words.values, frequent.value["word"]).fill_null(-1).to_numpy()
        )
        rare_indices = np.flatnonzero(vocab_indices < 0)
        rare_offsets = np.searchsorted(rare_indices, words.offsets.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_words": n_words,
                "n_known": n_words - np.diff(rare_offsets),
                "log_counts": np.bincount(
                    doc_indices, log_counts[vocab_indices], len(batch)
                ).astype(np.float64),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, words.values.take(rare_indices)
                ),
            }
        )
