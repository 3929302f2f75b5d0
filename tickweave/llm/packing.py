"""Sequence packing: concatenate the token ids of all documents and split the stream into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from tickweave.llm.prefix_sums import with_global_offset
from tickweave.llm.tasks import Batches, slice_by_bytes, map_batches
from tickweave.llm.tokenizing import Vocabulary, sort_by_doc_id, tokenize_batches
from tickweave.workspace import materialize

SEQUENCE_LENGTH = 2048

_TOKENIZED_SCHEMA = (
    "part int, part_start bigint, doc_id bigint, doc_tokens bigint, ids binary"
)
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_SPLIT_BATCH_BYTES = 2 << 20


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment. Only the final sequence can be short.

    ``start`` is the segment's token offset within its document, and ``offset`` is its offset within the sequence.
    ``ids`` holds the segment's token ids as little-endian unsigned 32-bit integers.

    The first pass tokenizes each ``doc_id`` range and materializes it in the shared directory. Prefix sums of the token
    counts per range give each document its global offset, so the second pass splits the stream without a shuffle.

    Null or empty text yields only the end-of-document token, long documents span multiple sequences, duplicate rows are
    each packed, and null ``doc_id`` values sort first. Empty input produces no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one id")
    tokenized = map_batches(
        sort_by_doc_id(documents),
        partial(_tokenize, vocabulary=vocabulary),
        _TOKENIZED_SCHEMA,
    )
    with_offsets = with_global_offset(materialize(tokenized, "tokens"), "doc_tokens")
    return map_batches(
        with_offsets,
        partial(_split_at_sequence_boundaries, window=sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Combine segments into one row per sequence, with ``n_tokens``, padded ``ids`` and ordered document ``boundaries``.

    A short sequence is padded to ``sequence_length`` unless its own length is a power of two.
    """
    boundary = struct("offset", "length", "doc_id", "start").alias("boundary")
    sorted_segments = array_sort(collect_list(struct(boundary, "ids"))).alias("pieces")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = rpad(
        token_ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    boundaries = col("pieces.boundary").alias("boundaries")
    return sequences.select(
        "sequence_id", "n_tokens", padded_ids.alias("ids"), boundaries
    )


def _tokenize(batches: Batches, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in tokenize_batches(batches, vocabulary):
        starts = np.cumsum(batch.lengths) - batch.lengths
        token_ids = _to_binary_array(
            batch.ids.astype("<u2" if batch.alphabet <= 1 << 16 else "<u4", copy=False),
            starts,
        )
        position_columns = {
            "part": np.full(len(starts), partition_id, np.int32),
            "part_start": batch_offset + starts,
        }
        yield pa.record_batch(
            position_columns
            | {"doc_id": batch.doc_ids, "doc_tokens": batch.lengths, "ids": token_ids}
        )
        batch_offset += len(batch.ids)


def _split_at_sequence_boundaries(
    batches: Batches, window: int
) -> Iterator[pa.RecordBatch]:
    for documents in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["ids"], _SPLIT_BATCH_BYTES)
    ):
        doc_starts = documents["start"].to_numpy()
        lengths = documents["doc_tokens"].to_numpy()
        segment_counts = (doc_starts + lengths - 1) // window - doc_starts // window + 1
        doc_indices = np.repeat(np.arange(len(doc_starts)), segment_counts)
        sequence_ids = (
            doc_starts // window - (np.cumsum(segment_counts) - segment_counts)
        )[doc_indices] + np.arange(len(doc_indices))
        global_offsets = np.maximum(doc_starts[doc_indices], sequence_ids * window)
        offsets_in_doc = global_offsets - doc_starts[doc_indices]
        token_bytes = b"".join(documents["ids"].to_pylist())
        token_ids = np.frombuffer(
            token_bytes, f"<u{len(token_bytes) // lengths.sum()}"
        ).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_indices),
                "start": offsets_in_doc,
                "length": np.minimum(
                    (doc_starts + lengths)[doc_indices], (sequence_ids + 1) * window
                )
                - global_offsets,
                "doc_tokens": lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": global_offsets % window,
                "ids": _to_binary_array(
                    token_ids,
                    (np.cumsum(lengths) - lengths)[doc_indices] + offsets_in_doc,
                ),
            }
        )


def _to_binary_array(token_ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``token_ids`` at ``starts`` into a zero-copy Arrow binary array with one value per slice."""
    byte_offsets = pa.array(
        np.append(starts, len(token_ids)) * token_ids.itemsize
    ).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, byte_offsets.buffers()[1], pa.py_buffer(token_ids)],
    )
