"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from tickweave.llm.documents import text_key, sanitize_text
from tickweave.llm.tasks import Batches, limit_batch_bytes, slice_by_bytes, split_words

_BATCH_BYTES = 10 << 20
_CALL_BYTES = 4 << 10
_MEMO_BYTES = 36 << 20
_ID_LIST_TYPE = pa.list_(pa.int32())

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")#$%&*'
# Byte-level vocabularies map the UTF-8 bytes of these letters to Latin-1, except for three non-printable bytes.
_CHAR_SUBSTITUTIONS = {"\x9f": "Ł", "\xa0": "ł", "\xad": "Ń"}
_PROBE_TEXT = " One  two\tthree,\n\nfour's\r\n5 6\x0b.\x0c! New York " + " ".join(
    [
        *(f"{letter}a{letter}" for letter in _LETTERS),
        *(f"end{mark}{mark}" for mark in _PUNCTUATION),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file path and its end-of-document token id. The path must be readable from every executor."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> Vocabulary:
        """Create a vocabulary from a file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )


class TokenBatch(NamedTuple):
    """Flattened token ids of consecutive documents, with per-document lengths and an exclusive upper bound on ids."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray
    alphabet: int


def sort_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return ids and texts globally sorted by ascending id, with nulls first and ties broken by text hash.

    Rows are salted with their source partition id so that heavily duplicated rows spread across range partitions.
    Unlike a row number or a random salt, the partition id is stable across task retries.
    """
    texts_df = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    sort_keys = (col("doc_id"), text_key())
    partitioned_df = texts_df.withColumn(
        "salt", spark_partition_id()
    ).repartitionByRange(*sort_keys, "salt")
    return partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", sanitize_text().alias("text")
    )


def tokenize_batches(batches: Batches, vocabulary: Vocabulary) -> Iterator[TokenBatch]:
    """Tokenize a task's batches, appending the end-of-document token to each document."""
    encoder = _get_encoder(vocabulary.path)
    vocab_size = max(encoder.alphabet, vocabulary.end_id + 1)
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        yield TokenBatch(
            batch["doc_id"],
            np.insert(ids, offsets[1:], vocabulary.end_id),
            np.diff(offsets) + 1,
            vocab_size,
        )


class _TokenCache:
    """A size-bounded cache of the token ids that an encoding function returns for each string."""

    def __init__(self, encode_fn: Callable[[list[str]], list[list[int]]]) -> None:
        self._compute = encode_fn
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        # Frequent strings tend to appear early, so evict the newer half when the cache is full.
        while self._strings.nbytes + self._ids.nbytes > _MEMO_BYTES:
            half = len(self._strings) // 2
            self._strings, self._ids = self._strings[:half], self._ids[:half]
        num_cached = len(self._strings)
        dict_encoded = pa.concat_arrays([self._strings, strings]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._ids,
                _encode_in_chunks(self._compute, dict_encoded.dictionary[num_cached:]),
            ]
        )
        self._strings, self._ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[num_cached:])


class _Encoder:
    """An encoder that produces the same token ids as the ``tokenizers`` library.

    A tokenizer that lowercases and drops whitespace encodes a word the same way in any context. In that case, each
    distinct word is encoded once and its Latin letters go directly to the merge step, which is about eight times
    faster. If this fast path changes the ids of the probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.alphabet = max(self._tokenizer.get_vocab().values()) + 1
        self._stems, self._rests = _TokenCache(self._merged), _TokenCache(self._encoded)
        can_encode_by_word = (
            self._by_word(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._encoded([_PROBE_TEXT])[0]
        )
        self.encode = self._by_word if can_encode_by_word else self._by_text

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts and return the flattened token ids and per-text offsets."""
        ids = _encode_in_chunks(self._encoded, texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            words.offsets.to_numpy()
        ].astype(np.int64)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode words made of letters and trailing punctuation in two parts, and all other words whole."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        can_split = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        parts = [
            self._stems(pc.if_else(can_split, pc.utf8_lower(stems), "")),
            self._rests(pc.if_else(can_split, suffixes, words)),
        ]
        interleaved = pa.concat_arrays(parts).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(interleaved.offsets[::2], interleaved.values)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _merged(self, stems: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        byte_level_text = " ".join(stems).encode().decode("latin-1")
        for byte, replacement in _CHAR_SUBSTITUTIONS.items():
            byte_level_text = byte_level_text.replace(byte, replacement)
        return [
            [token.id for token in tokenize(stem)]
            for stem in byte_level_text.split(" ")
        ]


def _encode_in_chunks(
    encode_fn: Callable[[list[str]], list[list[int]]], strings: pa.Array
) -> pa.ListArray:
    encoded_chunks = (
        encode_fn(strings[row_slice].to_numpy(False).tolist())
        for row_slice in slice_by_bytes(strings, _CALL_BYTES)
    )
    return pa.concat_arrays(
        [pa.array(chunk, _ID_LIST_TYPE) for chunk in chain([[]], encoded_chunks)]
    )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)
