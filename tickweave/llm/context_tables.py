"""Bit predictor counts, stored as a Spark table of sparse shards that is sized to the corpus and queried by shard."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    row_number,
    spark_partition_id,
    when,
)

from tickweave.llm.bit_mixer import (
    CELLS_PER_SLOT,
    ContextConfig,
    FrequentCellCache,
    WindowCounts,
    path_logits,
    sum_by_cell,
)
from tickweave.llm.numbering import GOLDEN_RATIO_64, is_run_start
from tickweave.llm.tasks import (
    Batches,
    limit_batch_bytes,
    slice_by_bytes,
    map_batches,
    split_words,
)
from tickweave.workspace import materialize

BATCH_BYTES = 8 << 20
# Each row holds either cell counts for a shard, or a lookup request: the cells a bundle of texts needs from that shard.
SHARD_SCHEMA = "shard bigint, bundle bigint, cells binary, counts binary"

_SHARD_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bundle": pa.int64(),
        "cells": pa.binary(),
        "counts": pa.binary(),
    }
)
_WINDOW_SCHEMA = "part bigint, history binary, following binary, counts binary"
_WINDOWS_AT_ONCE = 3 << 19
_SPLIT_BYTES = 256 << 10
_CELLS_PER_SHARD = 1 << 21
# Pre-aggregate counts in groups of this many tasks, so that no task has to fetch a shard from every other task.
_FAN_IN = 64
_SKETCH_SIZE = 512
# Add hashes to a sketch in this many chunks: the first sets a threshold that filters out most of the rest before sorting.
_SKETCH_PARTS = 16
# Spark's default shuffle codec only compresses repeated sequences. Small integers also need entropy coding.
_CODEC = pa.Codec("zstd", 1)
_HEADER = struct.Struct("<BI")


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase A-Z in each text, join its words with single spaces and append a newline terminator."""
    chunks = (
        pc.binary_join(split_words(pc.ascii_lower(texts[row_slice])), " ")
        for row_slice in slice_by_bytes(texts, _SPLIT_BYTES)
    )
    normalized = [
        text + b"\n" for chunk in chunks for text in chunk.cast(pa.binary()).to_pylist()
    ]
    # Release memory cached by Arrow's pool, since the NumPy allocations that follow cannot reuse it.
    pa.default_memory_pool().release_unused()
    return normalized


def count_windows(texts: DataFrame, contexts: ContextConfig) -> DataFrame:
    """Count the windows of all texts and materialize them in rows of bounded size. A window may appear in several rows.

    Window counts are independent of table size, so one pass over the texts is enough to both size and populate the tables.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_counts = map_batches(
        texts,
        partial(_partition_windows, contexts=contexts, parts=num_partitions),
        _WINDOW_SCHEMA,
    )
    shuffled = partial_counts.repartition("part").sortWithinPartitions("part")
    return materialize(
        map_batches(
            shuffled, partial(_merge_window_counts, contexts=contexts), _WINDOW_SCHEMA
        ),
        "window-counts",
    )


def size_context_tables(
    windows: DataFrame, min_config: ContextConfig = ContextConfig()
) -> ContextConfig:
    """Size the tables to fit all distinct contexts, estimating their number with a k-minimum values (KMV) sketch."""
    hashes = map_batches(
        windows,
        partial(_build_kmv_sketches, contexts=min_config),
        "predictor bigint, hash double",
    ).distinct()
    rank = row_number().over(Window.partitionBy("predictor").orderBy("hash"))
    min_hashes = hashes.withColumn("rank", rank).filter(col("rank") <= _SKETCH_SIZE)
    cardinality = when(count("*") < _SKETCH_SIZE, count("*")).otherwise(
        ceil(_SKETCH_SIZE / F.max("hash"))
    )
    slot_counts = dict(min_hashes.groupBy("predictor").agg(cardinality).collect())
    return min_config.grown_for(
        [slot_counts.get(predictor, 0) for predictor in range(len(min_config.orders))]
    )


def count_contexts(windows: DataFrame, contexts: ContextConfig) -> DataFrame:
    """Aggregate cell counts over all windows and materialize one row per non-empty shard."""
    counts = map_batches(windows, partial(_count, contexts=contexts), SHARD_SCHEMA)
    tiered = counts.withColumn("tier", floor(spark_partition_id() / _FAN_IN))
    subtotals = map_batches(
        tiered.repartition("shard", "tier").sortWithinPartitions("shard"),
        _aggregate_shard_counts,
        SHARD_SCHEMA,
    )
    totals = map_batches(
        subtotals.repartition("shard").sortWithinPartitions("shard"),
        _aggregate_shard_counts,
        SHARD_SCHEMA,
    )
    return materialize(totals, "context-counts")


def collect_leading_logits(counts: DataFrame, num_cells: int) -> np.ndarray:
    """Collect the logits of the first ``num_cells`` cells to the driver."""
    logits = np.zeros(num_cells, np.uint32)
    for row in counts.filter(
        col("shard") < -(-num_cells // _CELLS_PER_SHARD)
    ).collect():
        shard_logits = logits[row["shard"] * _CELLS_PER_SHARD :][:_CELLS_PER_SHARD]
        shard_logits[:] = _gather_logits(
            np.arange(len(shard_logits)), *_build_slot_index([row])
        )
    return logits


def collect_frequent_cells(
    counts: DataFrame, contexts: ContextConfig, first: int, capacity: int
) -> FrequentCellCache:
    """Cache up to ``capacity`` cells from index ``first`` on, giving each shard an equal quota for its most frequent cells."""
    shard_quota = capacity // (
        -(-contexts.cell_count // _CELLS_PER_SHARD) - first // _CELLS_PER_SHARD
    )
    if not shard_quota:
        return FrequentCellCache.of(0)
    shards = counts.filter(col("shard") >= first // _CELLS_PER_SHARD)
    select_top = partial(_select_top_cells, first=first, share=shard_quota)
    rows = map_batches(
        shards, select_top, "cells binary, counts binary, logits binary"
    ).collect()
    candidates = (
        (
            _unpack_integers(cells).cumsum(),
            _unpack_integers(cell_counts),
            _unpack_logits(logits),
        )
        for cells, cell_counts, logits in rows
    )
    return FrequentCellCache.of(capacity, candidates)


def build_lookup_requests(bundle: int, cells: np.ndarray) -> pa.Table:
    """Build a bundle's lookup requests, one row per shard. ``cells`` must be sorted in ascending order."""
    return pa.Table.from_pylist(
        [row | {"bundle": bundle} for row in _split_by_shard(cells)],
        _SHARD_ARROW_SCHEMA,
    )


def lookup_logits(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``bundle``, ``shard`` and ``logits`` for each request. Each task holds one shard in memory at a time."""
    rows = (
        counts.unionByName(requests)
        .repartition("shard")
        .sortWithinPartitions("shard", "bundle")
    )
    return map_batches(
        rows, _serve_lookup_requests, "bundle bigint, shard bigint, logits binary"
    )


def merge_lookup_results(results: pa.Table) -> bytes:
    """Concatenate the logits returned for one bundle, in shard order."""
    return b"".join(map(_unpack_logits, results.sort_by("shard")["logits"].to_pylist()))


def compute_held_out_logits(
    cells: np.ndarray,
    held_out_texts: Sequence[bytes],
    counts: DataFrame,
    contexts: ContextConfig,
) -> bytes:
    """Compute the logits of ``cells`` (sorted ascending) after subtracting the counts from ``held_out_texts``."""
    held_out_counts = contexts.cell_counts(contexts.window_counts(held_out_texts))
    negated_rows = [
        row
        for cell_ids, cell_counts in held_out_counts
        for row in _split_by_shard(cell_ids, -cell_counts)
    ]
    rows = pa.concat_tables(
        [
            pa.Table.from_pylist(negated_rows, _SHARD_ARROW_SCHEMA),
            build_lookup_requests(0, cells),
        ]
    )
    return merge_lookup_results(
        lookup_logits(counts, counts.sparkSession.createDataFrame(rows)).toArrow()
    )


def _partition_windows(
    batches: Batches, contexts: ContextConfig, parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, BATCH_BYTES):
        window_counts = contexts.window_counts(normalize_texts(batch["text"]))
        # Co-locate windows that differ only in their last bytes to keep the encoded deltas small.
        hashes = (window_counts[0] >> np.uint64(16)) * np.uint64(
            GOLDEN_RATIO_64
        ) >> np.uint64(32)
        partition_ids = (hashes * np.uint64(parts) >> np.uint64(32)).astype(
            np.min_scalar_type(parts)
        )
        sort_order = np.argsort(partition_ids, kind="stable")
        groups = np.split(
            sort_order, np.flatnonzero(is_run_start(partition_ids[sort_order]))[1:]
        )
        rows = [
            _serialize_windows(
                int(partition_ids[indices[0]]),
                *(column[indices] for column in window_counts),
            )
            for indices in groups
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _merge_window_counts(
    batches: Batches, contexts: ContextConfig
) -> Iterator[pa.RecordBatch]:
    for part, rows in groupby(_rows(batches), itemgetter("part")):
        for window_counts in _partial_aggregate(
            map(_deserialize_windows, rows), contexts
        ):
            yield pa.RecordBatch.from_pylist([_serialize_windows(part, *window_counts)])


def _partial_aggregate(
    parts: Iterable[WindowCounts], contexts: ContextConfig
) -> Iterator[WindowCounts]:
    """Sum window counts in a bounded buffer, flushing it when it holds too many distinct windows."""
    buffer, buffer_size, max_chunk_size = [], 0, _WINDOWS_AT_ONCE // 3
    for window_counts in chain(parts, [None]):
        if buffer and (window_counts is None or buffer_size > _WINDOWS_AT_ONCE):
            buffer = [merged := contexts.added_up(buffer)]
            buffer_size = len(merged[0])
            if window_counts is None or buffer_size > max_chunk_size:
                yield from (
                    tuple(column[start : start + max_chunk_size] for column in merged)
                    for start in range(0, buffer_size, max_chunk_size)
                )
                buffer, buffer_size = [], 0
        if window_counts is not None:
            buffer.append(window_counts)
            buffer_size += len(window_counts[0])


def _serialize_windows(
    part: int, history: np.ndarray, following: np.ndarray, counts: np.ndarray
) -> dict:
    deltas = np.diff(history.view(np.int64), prepend=0)
    return {
        "part": part,
        "history": _pack_integers(deltas),
        "following": _pack_integers(following - 128),
        "counts": _pack_integers(counts),
    }


def _deserialize_windows(row: dict) -> WindowCounts:
    history = _unpack_integers(row["history"]).cumsum().view(np.uint64)
    return (
        history,
        _unpack_integers(row["following"]) + 128,
        _unpack_integers(row["counts"]),
    )


def _build_kmv_sketches(
    batches: Batches, contexts: ContextConfig
) -> Iterator[pa.RecordBatch]:
    sketches = [np.empty(0, np.uint64) for _ in contexts.orders]
    for row in _rows(batches):
        for predictor, hashes in enumerate(
            contexts.slot_hashes(_deserialize_windows(row))
        ):
            for chunk in np.array_split(hashes, _SKETCH_PARTS):
                min_hashes = sketches[predictor]
                min_hashes = np.sort(
                    np.append(
                        min_hashes,
                        (
                            chunk
                            if len(min_hashes) < _SKETCH_SIZE
                            else chunk[chunk < min_hashes[-1]]
                        ),
                    )
                )
                sketches[predictor] = min_hashes[is_run_start(min_hashes)][
                    :_SKETCH_SIZE
                ]
    for predictor, min_hashes in enumerate(sketches):
        yield pa.record_batch(
            {
                "predictor": np.full(len(min_hashes), predictor),
                "hash": min_hashes / 2.0**64,
            }
        )


def _count(batches: Batches, contexts: ContextConfig) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        for cell_counts in contexts.cell_counts(_deserialize_windows(row)):
            yield pa.RecordBatch.from_pylist(
                list(_split_by_shard(*cell_counts)), _SHARD_ARROW_SCHEMA
            )


def _aggregate_shard_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(_rows(batches), itemgetter("shard")):
        totals = np.zeros(_CELLS_PER_SHARD, np.int64)
        for row in rows:
            np.add.at(
                totals,
                _unpack_integers(row["cells"]).cumsum(),
                _unpack_integers(row["counts"]),
            )
        cells = np.flatnonzero(totals > 0)
        yield pa.RecordBatch.from_pylist(
            list(_split_by_shard(cells + shard * _CELLS_PER_SHARD, totals[cells])),
            _SHARD_ARROW_SCHEMA,
        )


def _select_top_cells(
    batches: Batches, first: int, share: int
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        cells = _unpack_integers(row["cells"]).cumsum()
        counts = _unpack_integers(row["counts"])
        shard_offset = row["shard"] * _CELLS_PER_SHARD
        selected = np.flatnonzero(cells + shard_offset >= first)
        if len(selected) > share:
            selected = np.sort(
                selected[np.argpartition(-counts[selected], share)[:share]]
            )
        logits = _gather_logits(cells[selected], *_build_slot_index([row]))
        top_cells = {
            "cells": _pack_integers(np.diff(cells[selected] + shard_offset, prepend=0)),
            "counts": _pack_integers(counts[selected]),
        }
        yield pa.RecordBatch.from_pylist([top_cells | {"logits": _pack_logits(logits)}])


def _serve_lookup_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Look up the logits for each request. Input must be grouped by shard, with count rows before request rows."""
    shard, count_rows, slot_index = None, [], None
    for batch in batches:
        results = []
        for row in _rows([batch]):
            if row["shard"] != shard:
                shard = row["shard"]
                count_rows = []
                slot_index = None
            if row["bundle"] is None:
                count_rows.append(row)
            else:
                slot_index = slot_index or _build_slot_index(count_rows)
                logits = _gather_logits(
                    _unpack_integers(row["cells"]).cumsum(), *slot_index
                )
                results.append(
                    {
                        "bundle": row["bundle"],
                        "shard": shard,
                        "logits": _pack_logits(logits),
                    }
                )
        if results:
            yield pa.RecordBatch.from_pylist(results)


def _rows(batches: Batches) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _split_by_shard(
    cells: np.ndarray, counts: np.ndarray | None = None
) -> Iterator[dict]:
    """Yield one row per shard with its cells delta-encoded. ``cells`` must be sorted in ascending order."""
    starts = np.flatnonzero(is_run_start(cells // _CELLS_PER_SHARD))
    for start, stop in pairwise([*starts.tolist(), len(cells)]):
        shard = int(cells[start]) // _CELLS_PER_SHARD
        deltas = np.diff(cells[start:stop], prepend=shard * _CELLS_PER_SHARD)
        shard_counts = None if counts is None else _pack_integers(counts[start:stop])
        yield {"shard": shard, "cells": _pack_integers(deltas), "counts": shard_counts}


def _merge_cell_counts(rows: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    cells = [np.empty(0, np.int64)]
    counts = [np.empty(0, np.int64)]
    for row in rows:
        cells.append(_unpack_integers(row["cells"]).cumsum())
        counts.append(_unpack_integers(row["counts"]))
    return sum_by_cell(np.concatenate(cells), np.concatenate(counts))


def _build_slot_index(rows: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's slot offsets and the logits array they index into. Empty slots all map to offset 0."""
    cells, counts = _merge_cell_counts(rows)
    slots = cells // CELLS_PER_SLOT
    occupied_slots = slots[is_run_start(slots)]
    slot_offsets = np.zeros(_CELLS_PER_SHARD // CELLS_PER_SLOT, np.int32)
    slot_offsets[occupied_slots] = (
        np.arange(1, len(occupied_slots) + 1) * CELLS_PER_SLOT
    )
    dense_counts = np.zeros((len(occupied_slots) + 1) * CELLS_PER_SLOT, np.float32)
    dense_counts[slot_offsets[slots] + cells % CELLS_PER_SLOT] = counts
    return slot_offsets, path_logits(dense_counts)


def _gather_logits(
    cells: np.ndarray, slot_offsets: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    return logits[slot_offsets[cells // CELLS_PER_SLOT] + (cells & CELLS_PER_SLOT - 1)]


def _pack_integers(values: np.ndarray) -> bytes:
    """Downcast integers to the smallest width that fits and compress them as byte planes, least significant first."""
    width = np.min_scalar_type(
        min(values.min(initial=0), ~values.max(initial=0))
    ).itemsize
    planes = values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T
    return _compress(np.ascontiguousarray(planes).ravel(), width)


def _unpack_integers(packed: bytes) -> np.ndarray:
    payload, width = _decompress(packed)
    *low_planes, high_plane = payload.reshape(width, -1)
    values = high_plane.view(np.int8).astype(np.int64)
    for plane in reversed(low_planes):
        values <<= 8
        values |= plane
    return values


def _pack_logits(logits: np.ndarray) -> bytes:
    return _compress(logits.view(np.uint8), logits.itemsize)


def _unpack_logits(packed: bytes) -> np.ndarray:
    return _decompress(packed)[0].view(np.uint32)


def _compress(payload: np.ndarray, width: int) -> bytes:
    return _HEADER.pack(width, len(payload)) + _CODEC.compress(payload, asbytes=True)


def _decompress(packed: bytes) -> tuple[np.ndarray, int]:
    width, size = _HEADER.unpack_from(packed)
    return (
        np.frombuffer(
            _CODEC.decompress(packed[_HEADER.size :], size, asbytes=True), np.uint8
        ),
        width,
    )
