"""Read and write folders of range-coded token ids.

The files are Parquet, so Spark commits complete files on any file system and can split them on read. Each row holds one
block of consecutive, complete documents: ``part`` (the partition index), ``part_start`` (the token offset within that
partition), a checksummed document index (``doc_ids`` and ``lengths``) and the encoded ``block``. Blocks share no state,
so each can be decoded independently and a corrupt block does not affect the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickweave.llm.prefix_sums import with_global_offset
from tickweave.llm.range_coder import (
    CorruptBlock,
    decode_block,
    encode_block,
    ids_crc32,
)
from tickweave.llm.tasks import Batches, map_batches
from tickweave.llm.tokenizing import Vocabulary, sort_by_doc_id, tokenize_batches

TOKENS_PER_BLOCK = 1 << 22
BLOCK_SCHEMA = (
    "part int, part_start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "index_crc32 bigint, block binary"
)

# Blocks are large and incompressible, so check the row group size limit starting from the first row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize the documents and write their token ids to ``folder`` in ``doc_id`` order. The folder must not exist.

    Each block holds the documents that start within a window of ``block_ids`` tokens, so a very long document produces
    a larger block. Null or empty texts are encoded as just the end-of-document token, duplicate rows are preserved,
    and null document ids sort first. Empty input produces a folder with no blocks.
    """
    encode = partial(_encode_blocks, vocabulary=vocabulary, block_ids=block_ids)
    map_batches(sort_by_doc_id(documents), encode, BLOCK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(folder)


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the encoded blocks from ``folder`` and add ``start``, each block's global token offset."""
    return with_global_offset(spark.read.schema(BLOCK_SCHEMA).parquet(folder), "n_ids")


def decode_documents(blocks: DataFrame, with_ids: bool = True) -> DataFrame:
    """Decode blocks to one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    Every block is decoded and verified regardless of ``with_ids``; a corrupt block fails the job with ``CorruptBlock``.
    """
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_batches(blocks, partial(_decode_blocks, with_ids=with_ids), schema)


def _encode_blocks(
    batches: Batches, vocabulary: Vocabulary, block_ids: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for token_batch in tokenize_batches(batches, vocabulary):
        offsets = np.append(0, np.cumsum(token_batch.lengths))
        block_starts = np.flatnonzero(np.diff(offsets[:-1] // block_ids, prepend=-1))
        for start, stop in zip(
            block_starts, [*block_starts[1:], len(token_batch.lengths)], strict=True
        ):
            doc_ids = token_batch.doc_ids[start:stop]
            lengths = token_batch.lengths[start:stop]
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "part_start": [batch_offset + offsets[start]],
                    "n_ids": [lengths.sum()],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "index_crc32": [_index_crc32(doc_ids, lengths)],
                    "block": [
                        encode_block(
                            token_batch.ids[offsets[start] : offsets[stop]],
                            token_batch.alphabet,
                        )
                    ],
                }
            )
        batch_offset += len(token_batch.ids)


def _decode_blocks(batches: Batches, with_ids: bool) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        doc_ids = row["doc_ids"].values
        lengths = row["lengths"].values.to_numpy()
        ids = decode_block(row["block"].as_py())
        counts_match = len(ids) == lengths.sum() == row["n_ids"].as_py()
        if (
            not counts_match
            or _index_crc32(doc_ids, lengths) != row["index_crc32"].as_py()
        ):
            raise CorruptBlock("the block's index of documents is damaged")
        offsets = np.append(0, np.cumsum(lengths))
        columns = {
            "doc_id": doc_ids,
            "start": row["start"].as_py() + offsets[:-1],
            "n_tokens": lengths,
            "ids_crc32": [
                ids_crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        yield pa.record_batch(
            columns | {"ids": pa.ListArray.from_arrays(offsets, ids)}
            if with_ids
            else columns
        )


def _index_crc32(doc_ids: pa.Array, lengths: np.ndarray) -> int:
    return zlib.crc32(
        np.append(doc_ids.fill_null(-1).to_numpy(), lengths).astype("<i8")
    )
