"""Test tokenization against the tokenizers library, packing against a flat token list, and exact token file round trips."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array_contains, reverse, spark_partition_id
from tokenizers import Tokenizer

from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    documents_from_texts,
    generate_text,
)
from tickweave.llm import tokenizing
from tickweave.llm.packing import assemble_sequences, pack_documents
from tickweave.llm.queries import packed_pieces, token_file_index
from tickweave.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlock,
    decode_block,
    encode_block,
)
from tickweave.llm.token_files import decode_documents, read_blocks, write_token_files
from tickweave.llm.tokenizing import Vocabulary, sort_by_doc_id, tokenize_batches


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def tokenize_in_order(
    rows: list[dict], tokenizer: Tokenizer, end_id: int
) -> list[tuple[int, list[int]]]:
    def sort_key(row: dict) -> tuple:
        tiebreaker = int.from_bytes(
            xxhash.xxh64_digest((row["text"] or "").encode(), 42), signed=True
        )
        return row["doc_id"] is not None, row["doc_id"], tiebreaker

    sorted_rows = sorted(rows, key=sort_key)
    encodings = tokenizer.encode_batch(
        [row["text"] or "" for row in sorted_rows], add_special_tokens=False
    )
    return [
        (row["doc_id"], [*encoding.ids, end_id])
        for row, encoding in zip(sorted_rows, encodings, strict=True)
    ]


def assert_ids_match_tokenizer(
    texts: list[str], vocabulary: Vocabulary, tokenizer: Tokenizer
) -> None:
    [batch] = tokenize_batches(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})], vocabulary
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]
    assert [
        ids.tolist() for ids in np.split(batch.ids, np.cumsum(batch.lengths)[:-1])
    ] == expected


@settings(database=None, deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.text() | st.text("aStÀàßíÿÞ×.,!'\"#)1 \ń \x85\x1f"), min_size=1, max_size=6
    )
)
def test_cached_word_ids_match_tokenizer(texts, vocabulary, tokenizer):
    assert_ids_match_tokenizer(texts, vocabulary, tokenizer)


def test_cache_eviction_does_not_change_token_ids(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    for seed in range(6):
        assert_ids_match_tokenizer(
            [generate_text(seed, 300), generate_text(seed // 2, 300)],
            vocabulary,
            tokenizer,
        )


def test_whitespace_preserving_vocabulary_tokenizes_whole_texts():
    byte_bpe_vocabulary = Vocabulary.named("byte_bpe_50k.json", end_id=50256)
    assert_ids_match_tokenizer(
        [row[1] or "" for row in EDGE_CASE_ROWS],
        byte_bpe_vocabulary,
        Tokenizer.from_file(byte_bpe_vocabulary.path),
    )


def test_packed_pieces_match_sequential_reference(
    spark, corpus_folder, corpus, tokenizer, many_partitions
):
    expected, position = [], 0
    for doc_id, ids in tokenize_in_order(corpus, tokenizer, end_id=1):
        start = 0
        while start < len(ids):
            piece = ids[start : start + 2048 - position % 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    crc32(piece),
                    len(ids),
                    *divmod(position, 2048),
                )
            )
            start = start + len(piece)
            position = position + len(piece)
    assert Counter(to_sorted_tuples(packed_pieces(spark, corpus_folder))) == Counter(
        expected
    )


def test_sequences_preserve_all_tokens_and_document_boundaries(
    odd_documents, vocabulary, tokenizer
):
    pieces_df = pack_documents(odd_documents, vocabulary, 1000)
    sequences = to_records(assemble_sequences(pieces_df, 1000).orderBy("sequence_id"))
    tokens = [
        token
        for row in sequences
        for token in np.frombuffer(row["ids"], "<u4")[: row["n_tokens"]].tolist()
    ]
    assert tokens == [
        token
        for _, ids in tokenize_in_order(to_records(odd_documents), tokenizer, end_id=1)
        for token in ids
    ]
    for row in sequences:
        end_offsets = accumulate(boundary["length"] for boundary in row["boundaries"])
        assert [boundary["offset"] for boundary in row["boundaries"]] + [
            row["n_tokens"]
        ] == [0, *end_offsets]


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 16)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, words, padded
):
    pieces_df = pack_documents(
        documents_from_texts(spark, ["a " * words]), vocabulary, 16
    )
    [row] = to_records(assemble_sequences(pieces_df, 16, pad_id=9))
    assert np.frombuffer(row["ids"], "<u4")[words:].tolist() == [1] + [9] * (
        padded - words - 1
    )


@pytest.mark.parametrize("count", [0, 1, 511, 513, 70_001])
@pytest.mark.parametrize("alphabet", [1, 3, 49_408, MAX_ALPHABET])
def test_blocks_round_trip(count, alphabet):
    rng = np.random.default_rng(count)
    skewed_ids = (rng.zipf(1.3, count) - 1) % alphabet
    for ids in (
        rng.integers(0, alphabet, count),
        np.full(count, alphabet - 1),
        skewed_ids,
    ):
        assert np.array_equal(decode_block(encode_block(ids, alphabet)), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids: np.ndarray) -> float:
        return 8 * len(encode_block(ids, 50_000)) / len(ids)

    order0_ids = np.random.default_rng(0).integers(0, 61, 200_000)
    order1_ids = np.arange(200_000) % 61
    order2_ids = np.tile(
        np.concatenate([np.arange(61) * step % 61 for step in range(1, 61)]), 55
    )
    assert 5.9 < bits_per_id(order0_ids) < 6.3
    assert bits_per_id(order1_ids) < 0.3 and bits_per_id(order2_ids) < 0.8


def test_decode_block_detects_corruption_in_any_byte():
    block = encode_block(np.arange(100), 100)
    # These blocks are corrupted on purpose.
    corrupted_blocks = [
        block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupted_block in [*corrupted_blocks, block[:-4], block[:3]]:
        with pytest.raises(CorruptBlock):
            decode_block(corrupted_block)


def test_token_file_index_matches_tokenizer(
    spark, corpus_folder, corpus, tokenizer, many_partitions
):
    documents = tokenize_in_order(corpus, tokenizer, end_id=2)
    start_offsets = accumulate((len(ids) for _, ids in documents), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, ids), start in zip(documents, start_offsets, strict=False)
    ]
    assert Counter(to_sorted_tuples(token_file_index(spark, corpus_folder))) == Counter(
        expected
    )


def test_blocks_decode_independently_and_corrupt_index_raises(
    spark, odd_documents, vocabulary, tokenizer, tmp_path
):
    write_token_files(odd_documents, f"{tmp_path}/ids", vocabulary, block_ids=300)
    blocks_df = read_blocks(spark, f"{tmp_path}/ids")
    expected = tokenize_in_order(to_records(odd_documents), tokenizer, end_id=1)
    assert blocks_df.count() > 4
    assert [
        (row["doc_id"], row["ids"])
        for row in to_records(decode_documents(blocks_df).orderBy("start"))
    ] == expected
    assert (
        to_records(
            decode_documents(blocks_df.filter(array_contains("doc_ids", 2**40)))
        )[-1]["ids"]
        == expected[-1][1]
    )
    with pytest.raises(PythonException, match="CorruptBlock"):
        decode_documents(blocks_df.withColumn("doc_ids", reverse("doc_ids"))).collect()


def test_duplicate_rows_are_balanced_across_range_partitions_and_all_packed(
    spark, vocabulary, many_partitions
):
    rows = [(doc_id, None, "en", "a") for doc_id in [*range(10), *[5] * 990]]
    docs_df = make_documents_df(spark, rows).repartition(20)
    partition_sizes_df = sort_by_doc_id(docs_df).groupBy(spark_partition_id()).count()
    assert max(size for _, size in partition_sizes_df.collect()) <= 300
    pieces = sorted(
        to_sorted_tuples(pack_documents(docs_df, vocabulary).select("offset", "doc_id"))
    )
    assert pieces == list(enumerate(sorted(row[0] for row in rows)))
