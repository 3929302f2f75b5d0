"""Language model scoring with online logistic context mixing, based on each text's compressed size in bits.

The hashed-context bit predictors are built from counts over all training texts. The gated mixer and the refiner then
adapt online within each scored text, using only bits that have already been scored. Their state is reset for each
text, so a score does not depend on which texts the task processed earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tickweave.llm import context_tables
from tickweave.llm.bit_mixer import BitModel, ContextConfig
from tickweave.llm.context_tables import BATCH_BYTES, SHARD_SCHEMA, normalize_texts
from tickweave.llm.documents import text_key, sanitize_text
from tickweave.llm.tasks import Batches, limit_batch_bytes, map_batches

WARM_UP_DOCUMENTS = 256
WARM_UP_DOCUMENT_BYTES = 32 << 10
BROADCAST_BYTES = 32 << 20

_CELL_BYTES = 4
_FREQUENT_CELL_BYTES = 8
_ROW_BYTES = 32
_COSTS_SCHEMA = "doc_id bigint, text_key bigint, n_bytes bigint, bits double"


@dataclass(frozen=True, eq=False)
class ShardedModel:
    """A model too large to broadcast. ``mixer`` holds the leading and most frequent cells; ``counts`` has all cells."""

    mixer: BitModel
    counts: DataFrame


def fit_bit_model(
    training_docs: DataFrame,
    contexts: ContextConfig | None = None,
    warm_up_documents: int = WARM_UP_DOCUMENTS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> BitModel | ShardedModel:
    """Count the contexts in all training texts and fit the mixer's initial weights.

    Unless ``contexts`` is given, each order's table is sized from its distinct training contexts. Counts are aggregated
    per shard on the executors. Cells beyond ``broadcast_bytes`` stay in a distributed table, with no effect on scores.
    Another ``broadcast_bytes`` go to that table's most frequent cells, which every task would otherwise look up.

    Only the initial weights are fitted on a sample: up to an eighth of the training texts, at most
    ``warm_up_documents`` and none above 32 KB. The sample is held out from the counts during warm-up, so the mixer
    weights long contexts by how well they generalize to unseen text. With no training data, each byte costs eight bits.
    """
    windows = context_tables.count_windows(
        training_docs.select(sanitize_text().alias("text")), contexts or ContextConfig()
    )
    contexts = contexts or context_tables.size_context_tables(windows)
    counts = context_tables.count_contexts(windows, contexts)
    logits = context_tables.collect_leading_logits(
        counts, min(contexts.cell_count, broadcast_bytes // _CELL_BYTES)
    )
    mixer = BitModel.averaging(contexts, logits[:0])
    if sample := _sample_warm_up_texts(training_docs, warm_up_documents):
        text = b"".join(sample)
        held_out_logits = context_tables.compute_held_out_logits(
            mixer.missing_cells([text]), sample, counts, contexts
        )
        mixer = mixer.warmed_up(text, held_out_logits)
    mixer = replace(mixer, logits=logits)
    if len(logits) == contexts.cell_count:
        return mixer
    cell_cache = context_tables.collect_frequent_cells(
        counts, contexts, len(logits), broadcast_bytes // _FREQUENT_CELL_BYTES
    )
    return ShardedModel(replace(mixer, frequent=cell_cache), counts)


def score_documents(documents: DataFrame, model: BitModel | ShardedModel) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_bytes``, ``bits``, ``bits_per_byte`` and ``score`` for every row.

    ``score`` is a log10 probability. Texts are normalized by lowercasing A-Z, joining words with single spaces and
    appending an end-of-text byte. A null or empty text becomes just that byte. Long texts are not truncated, and
    identical texts get identical scores.
    """
    keyed_docs = documents.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        sanitize_text().alias("text"),
    )
    if isinstance(model, ShardedModel):
        scored = _score_in_bundles(keyed_docs, model)
    else:
        scored = map_batches(
            keyed_docs,
            partial(
                _score, model=keyed_docs.sparkSession.sparkContext.broadcast(model)
            ),
            _COSTS_SCHEMA,
        )
    bits = col("bits")
    return scored.withColumns(
        {"bits_per_byte": bits / col("n_bytes"), "score": -bits * math.log10(2)}
    )


def _score_in_bundles(documents: DataFrame, model: ShardedModel) -> DataFrame:
    """Score documents in hash-partitioned bundles, looking up each required non-broadcast cell once per bundle."""
    spark = documents.sparkSession
    mixer = spark.sparkContext.broadcast(model.mixer)

    def request_missing_cells(bundle: pa.Table) -> pa.Table:
        cells = mixer.value.missing_cells(
            normalize_texts(bundle["text"].combine_chunks())
        )
        return context_tables.build_lookup_requests(bundle["bundle"][0].as_py(), cells)

    def score_bundle(bundle: pa.Table, lookup_results: pa.Table) -> pa.Table:
        costs = _compute_bit_costs(
            bundle["text"].combine_chunks(),
            mixer.value,
            context_tables.merge_lookup_results(lookup_results),
        )
        return pa.table(
            {name: bundle[name] for name in ("copies", "doc_id", "text_key")} | costs
        )

    total_bytes = (
        documents.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    num_bundles = max(
        total_bytes // BATCH_BYTES + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Bundle IDs are derived from row content, so the lookup and scoring stages agree even when a task is retried.
    partitioned = documents.withColumn(
        "bundle", pmod(xxhash64("doc_id", "text_key"), lit(num_bundles))
    ).repartition("bundle")
    bundles = (
        partitioned.groupBy(*partitioned.columns)
        .agg(count("*").alias("copies"))
        .groupBy("bundle")
    )
    lookup_results = context_tables.lookup_logits(
        model.counts, bundles.applyInArrow(request_missing_cells, SHARD_SCHEMA)
    )
    scored = bundles.cogroup(lookup_results.groupBy("bundle")).applyInArrow(
        score_bundle, f"copies bigint, {_COSTS_SCHEMA}"
    )
    return scored.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _sample_warm_up_texts(training_docs: DataFrame, sample_size: int) -> list[bytes]:
    """Sample up to ``sample_size`` texts, filtering by hash before sorting so not every partition returns that many."""
    is_sampled = (
        xxhash64("doc_id") % max(8, training_docs.count() // max(sample_size, 1)) == 0
    )
    candidates = training_docs.filter(
        is_sampled & (octet_length("text") <= WARM_UP_DOCUMENT_BYTES)
    )
    rows = (
        candidates.select(sanitize_text().alias("text"))
        .distinct()
        .orderBy(text_key())
        .take(sample_size)
    )
    return normalize_texts(pa.array([row["text"] for row in rows], pa.string()))


def _score(batches: Batches, model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, BATCH_BYTES):
        costs = _compute_bit_costs(batch["text"], model.value)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_key": batch["text_key"]} | costs
        )


def _compute_bit_costs(
    raw_texts: pa.Array, model: BitModel, fetched_logits: bytes = b""
) -> dict:
    texts = normalize_texts(raw_texts)
    return {
        "n_bytes": [len(text) for text in texts],
        "bits": model.bits(texts, fetched_logits),
    }
