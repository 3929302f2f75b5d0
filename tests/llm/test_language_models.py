"""Test the unigram baseline against reference counts, and context mixing as a probability model of held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_records
from tests.llm.corpus import (
    lower_ascii,
    documents_from_texts,
    generate_text,
    split_words,
)
from tickweave.llm import context_tables
from tickweave.llm.bit_mixer import BitModel, ContextConfig, path_logits
from tickweave.llm.context_mixing import fit_bit_model, score_documents
from tickweave.llm.numbering import factorize, sort_by_key, partial_deduplicate
from tickweave.llm.queries import language_model_scores
from tickweave.llm.unigram import compute_unigram_scores

SMALL_CONTEXT_CONFIG = ContextConfig(slot_bits=14)
TRAINING_TEXTS = [generate_text(seed, 300) for seed in range(80)]


@pytest.fixture(scope="module")
def model(spark) -> BitModel:
    return fit_bit_model(
        documents_from_texts(spark, TRAINING_TEXTS), SMALL_CONTEXT_CONFIG
    )


def test_unigram_scores_match_reference_counts(spark, corpus_folder, corpus):
    tokenized_docs = [
        (row["doc_id"], [*split_words(lower_ascii(row["text"])), None])
        for row in corpus
    ]
    held_out_ids = {
        doc_id
        for doc_id, _ in tokenized_docs
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in held_out_ids
        for token in tokens
    )
    total_tokens = counts.total()
    expected = Counter()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        expected[
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            in_vocab_count,
            total_tokens,
            round(score, 4),
        ] += 1
    rows = language_model_scores(spark, corpus_folder).collect()
    assert Counter((*row[:5], round(row["base_score"], 4)) for row in rows) == expected
    assert all(-math.inf < row["score"] < 0 for row in rows)
    assert np.median([row["bits_per_byte"] for row in rows if row["held_out"]]) < 3


def test_broadcast_limit_does_not_affect_unigram_scores(odd_documents):
    assert_same_rows(
        compute_unigram_scores(odd_documents, odd_documents, 200),
        compute_unigram_scores(odd_documents, odd_documents),
    )


def test_distributed_counts_match_local_counts(model):
    counts = np.zeros(SMALL_CONTEXT_CONFIG.cell_count, np.int64)
    for text in TRAINING_TEXTS:
        SMALL_CONTEXT_CONFIG.count(
            [" ".join(split_words(text)).encode() + b"\n"], counts
        )
    assert np.array_equal(model.logits, path_logits(counts))


@pytest.mark.parametrize("length", [0, 5, 256, 700])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = generate_text(500).encode()[:length]
    prefix_bits, *extended_bits = model.bits(
        [prefix, *(prefix + bytes([byte]) for byte in range(256))]
    )
    assert sum(2 ** (prefix_bits - bits) for bits in extended_bits) == pytest.approx(
        1, abs=1e-3
    )


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, model):
    text = generate_text(1000, 300)
    texts = [
        text,
        "".join(random.Random(0).sample(text, len(text))),
        text.replace(" ", " \t").replace("the", "THE"),
    ]
    original, shuffled, reformatted = to_records(
        score_documents(documents_from_texts(spark, texts), model).orderBy("doc_id")
    )
    assert (
        original["bits_per_byte"] < 2 < 5 < shuffled["bits_per_byte"]
        and reformatted["score"] == original["score"]
    )
    assert original["score"] == pytest.approx(-original["bits"] * math.log10(2))


def test_mixer_improves_with_online_learning_and_warm_up(model):
    line = b"der die und das ist nicht mit den".ljust(256, b"z")
    bits_1_line, bits_19_lines, bits_20_lines = model.bits([line, line * 19, line * 20])
    assert bits_20_lines - bits_19_lines < bits_1_line
    held_out_texts = [
        " ".join(split_words(generate_text(seed, 30))).encode()
        for seed in range(900, 930)
    ]
    assert (
        model.bits(held_out_texts).sum()
        < BitModel.averaging(SMALL_CONTEXT_CONFIG, model.logits)
        .bits(held_out_texts)
        .sum()
    )


def test_batch_scores_match_individual_scores(model):
    texts = [generate_text(seed, 10 + 17 * seed).encode() for seed in range(40)]
    assert model.bits(texts).tolist() == [model.bits([text])[0] for text in texts]


def test_empty_training_set_gives_eight_bits_per_byte(spark, odd_documents):
    rows = to_records(
        score_documents(
            odd_documents,
            fit_bit_model(documents_from_texts(spark, []), SMALL_CONTEXT_CONFIG),
        )
    )
    assert [row["bits_per_byte"] for row in rows] == pytest.approx(
        [8] * odd_documents.count()
    )


def test_distinguishes_long_contexts_at_high_cardinality(spark):
    # Synthetic random letters are predictable only from long contexts, and this corpus has half a million of them.
    texts = [
        "".join(random.Random(seed).choices("abcdefghijklmnop", k=2000))
        for seed in range(250)
    ]
    fitted_model = fit_bit_model(documents_from_texts(spark, texts * 4))
    rows = to_records(
        score_documents(documents_from_texts(spark, texts[:20]), fitted_model)
    )
    assert len(rows) == 20 and max(row["bits_per_byte"] for row in rows) < 1


@pytest.mark.parametrize("broadcast_bytes", [0, 1_500_000])
def test_sharded_lookup_does_not_affect_scores(
    spark, odd_documents, model, broadcast_bytes
):
    sharded_model = fit_bit_model(
        documents_from_texts(spark, TRAINING_TEXTS),
        SMALL_CONTEXT_CONFIG,
        broadcast_bytes=broadcast_bytes,
    )
    assert sharded_model.mixer.logits.nbytes == broadcast_bytes
    assert_same_rows(
        score_documents(odd_documents, sharded_model),
        score_documents(odd_documents, model),
    )


def test_lookup_requests_use_about_one_byte_per_cell():
    cells = np.unique(np.random.default_rng(0).integers(0, 1 << 24, 70_000))
    assert context_tables.build_lookup_requests(0, cells).nbytes < 1.5 * len(cells)


def test_frequent_cells_skip_shard_lookup(spark):
    mixer = fit_bit_model(
        documents_from_texts(spark, TRAINING_TEXTS),
        SMALL_CONTEXT_CONFIG,
        broadcast_bytes=1_500_000,
    ).mixer
    texts = [
        " ".join(split_words(text)).encode() + b"\n" for text in TRAINING_TEXTS[:5]
    ]
    assert (
        len(mixer.missing_cells(texts))
        < len(
            BitModel.averaging(SMALL_CONTEXT_CONFIG, mixer.logits).missing_cells(texts)
        )
        / 3
    )


@pytest.mark.parametrize("orders", [(1,), (7, 2), (3, 8)])
def test_distributed_counts_match_local_counts_across_context_orders(spark, orders):
    config = ContextConfig(orders, 10)
    texts = ["", "é ü 語 \x00\x00 ÿÿÿÿÿ", *TRAINING_TEXTS[:3]]
    counts = np.zeros(config.cell_count, np.int64)
    config.count(
        [" ".join(split_words(text)).encode() + b"\n" for text in texts], counts
    )
    assert np.array_equal(
        fit_bit_model(documents_from_texts(spark, texts), config, 0).logits,
        path_logits(counts),
    )


def test_partial_aggregation_preserves_counts_when_buffer_overflows(monkeypatch):
    monkeypatch.setattr(context_tables, "_WINDOWS_AT_ONCE", 900)
    texts = [text.encode() for text in TRAINING_TEXTS[:10]]
    partial_aggregates = list(
        context_tables._partial_aggregate(
            (SMALL_CONTEXT_CONFIG.window_counts([text]) for text in texts),
            SMALL_CONTEXT_CONFIG,
        )
    )
    assert max(len(counts) for _, _, counts in partial_aggregates) == 300
    assert all(
        map(
            np.array_equal,
            SMALL_CONTEXT_CONFIG.added_up(partial_aggregates),
            SMALL_CONTEXT_CONFIG.window_counts(texts),
        )
    )


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_factorize_and_partial_deduplicate_preserve_distinct_keys(size):
    keys = np.random.default_rng(0).integers(
        0, max(size, 1), size, np.uint64
    ) ** np.uint64(5)
    unique_keys, codes = factorize(keys)
    assert np.array_equal(unique_keys[codes], keys) and np.array_equal(
        np.sort(unique_keys), np.unique(keys)
    )
    assert np.array_equal(np.unique(partial_deduplicate(keys)), np.unique(keys))


@pytest.mark.parametrize(("key", "value"), [(9, 4), (9, -4), (1 << 61, 4)])
def test_sort_by_key_preserves_key_value_pairs(key, value):
    keys, values = sort_by_key(np.array([key, 0, 5]), np.array([value, 2, 1]))
    assert (keys.tolist(), values.tolist()) == ([0, 5, key], [2, 1, value])
