"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Charikar, 2002; Manku et al., 2007).

When fingerprints are split into blocks of bits, two within Hamming distance k differ in at most k blocks. Joining on
every combination of all but k blocks therefore finds every such pair, and a distance filter removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)

from tickweave.llm.components import find_connected_components
from tickweave.llm.documents import wrap_in_struct, text_key, sanitize_text
from tickweave.llm.tasks import Batches, map_batches
from tickweave.sources.files import create_local_dataframe
from tickweave.workspace import materialize

_BITS = 64
_SEED = 42
_VOTE_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts are near-duplicates if their fingerprints differ in at most ``max_distance`` bits.

    ``key_blocks`` and ``bucket_size`` affect performance only, never the result. More blocks per key mean longer keys
    and more hash tables. The defaults give ten tables with keys of at least 38 bits, which keeps random collisions
    rare for up to 10^11 texts. Buckets with more than ``bucket_size`` fingerprints are split recursively the same way.
    """

    shingle_words: int = 3
    max_distance: int = 2
    key_blocks: int = 3
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.key_blocks, self.bucket_size) < 1
            or not 0 <= self.max_distance <= 6
        ):
            raise ValueError("sizes must be positive and max_distance must lie in 0..6")


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, after ASCII lowercasing. A
    text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    df = documents.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        sanitize_text().alias("text"),
    )
    schema = "doc_id bigint, text_key bigint, fingerprint bigint"
    return map_batches(
        df, partial(_fingerprint_batches, shingle_words=shingle_words), schema
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return all fingerprint pairs ``high`` > ``low`` within the configured Hamming distance.

    The input must be materialized and have distinct ``fingerprint`` values.
    """
    spark = fingerprints.sparkSession
    bucket_cols = ["mask", "key"]
    initial_masks = lit(_refine_masks(0, config.max_distance, config.key_blocks)).cast(
        "array<bigint>"
    )
    masked = fingerprints.select("fingerprint", explode(initial_masks).alias("mask"))
    pair_dfs = []
    while True:
        entries = masked.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        candidate_buckets = materialize(
            entries.groupBy(*bucket_cols).count().filter(col("count") > 1), "buckets"
        )
        entries = materialize(
            entries.join(candidate_buckets, bucket_cols), "bucket-entries"
        )

        needs_split = (col("count") > config.bucket_size) & (
            bit_count("mask") < _BITS - config.max_distance
        )
        leaf_entries = entries.filter(~needs_split)
        high, low = (
            leaf_entries.select(*bucket_cols, col("fingerprint").alias(side))
            for side in ("high", "low")
        )
        is_match = bit_count(col("high").bitwiseXOR(col("low"))) <= config.max_distance
        pair_dfs.append(
            high.join(low, bucket_cols)
            .filter((col("high") > col("low")) & is_match)
            .select("high", "low")
        )

        # Safe to collect: the number of masks is bounded by the config, regardless of data size.
        masks = [
            row["mask"]
            for row in candidate_buckets.filter(needs_split)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks:
            return reduce(DataFrame.union, pair_dfs).distinct()
        refinements = [
            (mask, refined)
            for mask in masks
            for refined in _refine_masks(mask, config.max_distance, 1)
        ]
        mask_lookup = broadcast(
            create_local_dataframe(spark, refinements, "mask bigint, finer bigint")
        )
        masked = (
            entries.filter(needs_split)
            .join(mask_lookup, "mask")
            .select("fingerprint", col("finer").alias("mask"))
        )


def group_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated before pairs are generated. Null and empty texts are grouped together. Duplicate rows
    are preserved. Rows with a null id are matched normally; a group containing only such rows has a null component id.
    """
    fingerprints, representatives = _find_group_representatives(documents, config)
    component_id = col("leader.doc_id").alias("component_id")
    return fingerprints.join(representatives, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id and preserving all columns.

    Duplicate rows are dropped within each task before the shuffle, so a heavily duplicated row does not cause skew.
    """
    representatives = (
        _find_group_representatives(documents, config)[1]
        .filter("is_root")
        .select("leader")
    )
    row_key = _row_sort_key(
        col("document.doc_id").cast("long"), text_key("document.text")
    )
    # Cast up front: an implicit cast in the join would prevent reuse of the window's partitioning and shuffle the
    # texts twice.
    keyed = wrap_in_struct(documents).withColumn(
        "leader", row_key.cast(representatives.schema["leader"].dataType)
    )
    row_number = F.row_number().over(
        Window.partitionBy("leader").orderBy(xxhash64(col("document").cast("string")))
    )
    deduplicated = keyed.withColumn("repeat", row_number).filter(col("repeat") == 1)
    return deduplicated.join(representatives, "leader").select("document.*")


def _find_group_representatives(
    documents: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and a mapping from each distinct fingerprint to its group's first row."""
    fingerprints = materialize(
        compute_fingerprints(documents, config.shingle_words), "fingerprints"
    )
    min_row_key = F.min(_row_sort_key(col("doc_id"), col("text_key"))).alias("first")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(min_row_key), "distinct-fingerprints"
    )
    roots = find_connected_components(
        find_near_duplicate_pairs(nodes, config)
    ).withColumnRenamed("node", "fingerprint")
    labeled_nodes = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = materialize(
        labeled_nodes.groupBy("root").agg(F.min("first").alias("leader")), "groups"
    )
    is_root = (col("root") == col("fingerprint")).alias("is_root")
    return fingerprints, labeled_nodes.join(groups, "root").select(
        "fingerprint", "leader", is_root
    )


def _row_sort_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties by text hash."""
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_key"),
    )


def _refine_masks(mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Extend ``mask`` into more selective masks, returned as signed 64-bit integers.

    Two fingerprints within ``max_distance`` that match under ``mask`` also match under at least one returned mask.
    """
    free_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    num_blocks = min(max_distance + key_blocks, len(free_bits))
    blocks = [
        sum(1 << bit for bit in free_bits[offset::num_blocks])
        for offset in range(num_blocks)
    ]
    refined_masks = (
        mask | sum(selected)
        for selected in combinations(blocks, num_blocks - max_distance)
    )
    return [
        (bits + 2 ** (_BITS - 1)) % 2**_BITS - 2 ** (_BITS - 1)
        for bits in refined_masks
    ]


def _fingerprint_batches(
    batches: Batches, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            _fingerprint(text.as_py(), shingle_words)
            for text in batch["text"].cast(pa.binary())
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles), ">u8"
    )
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_CHUNK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )
