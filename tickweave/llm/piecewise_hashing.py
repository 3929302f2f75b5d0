"""Context-triggered piecewise hashing (Kornblum, 2006): fuzzy fingerprints in which local edits cause only local changes.

A rolling hash over a seven-byte window marks a chunk boundary wherever it falls below a threshold, on average once
per block size. Each chunk adds one character to a signature. A fingerprint, ``size:fine:coarse``, holds the signatures
for a block size and for twice that size, so texts whose block sizes differ by a factor of two remain comparable.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickweave.llm.tasks import ship_library

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_CHARS = 64
# Signatures must share a substring of this length to rule out coincidental similarity.
MIN_COMMON_SUBSTRING = 5

_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_MIXING_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
_SLICE_BYTES = 1 << 20


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of an entire text of any length. Null is treated as empty text, which yields ``3::``."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"")
                for text in texts.cast(pa.binary())
            ],
            pa.string(),
        )

    ship_library(SparkSession.active())
    return arrow_udf(fingerprint_batch, "string")(text)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Compute similarity as one minus the normalized edit distance between signatures of the same block size.

    Returns 1 for identical fingerprints, 0 if they share no block size or long enough substring, and null if either is null.
    """

    def compare_batch(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        pairs = zip(first_batch.to_pylist(), second_batch.to_pylist(), strict=True)
        return pa.array(
            [None if None in pair else _compute_similarity(*pair) for pair in pairs],
            pa.float64(),
        )

    ship_library(SparkSession.active())
    return arrow_udf(compare_batch, "double")(first, second)


def edit_distance(first: str, second: str) -> int:
    """Compute the insertion/deletion distance with a bit-parallel algorithm that stores each DP row in one integer."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for character in second:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(second) - len(first) + 2 * unmatched.bit_count()


def _compute_fingerprint(text: bytes) -> str:
    """Fingerprint one text. ``SIGNATURE_CHARS`` is only a target: repetitive text can yield more chunks and exceed it."""
    triggers, prefix_sums = _find_trigger_points(text)
    block_size = _choose_block_size(len(text), triggers)
    return f"{block_size}:{_build_signature(prefix_sums[triggers < 2**64 // block_size])}:{_build_signature(prefix_sums[triggers < 2**63 // block_size])}"


def _choose_block_size(text_length: int, triggers: np.ndarray) -> int:
    """Start from the block size that would fill a signature, and halve it while the signature is under half full."""
    block_size = MIN_BLOCK_SIZE
    while block_size * SIGNATURE_CHARS < text_length:
        block_size *= 2
    while (
        block_size > MIN_BLOCK_SIZE
        and np.count_nonzero(triggers < 2**64 // block_size) < SIGNATURE_CHARS // 2
    ):
        block_size //= 2
    return block_size


def _find_trigger_points(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash and the prefix sum of all rolling hashes at each candidate chunk boundary.

    The end of the text is always a boundary. Long texts are processed in slices. Later triggers can only increase the
    block size, so only those that qualify at the current block size are carried over to the next slice.
    """
    padded = bytes(WINDOW_BYTES) + text
    triggers = np.empty(0, np.uint64)
    prefix_sums = np.empty(0, np.uint64)
    running_total = np.uint64(0)
    for offset in range(0, len(text), _SLICE_BYTES):
        if offset:
            is_candidate = triggers < 2**64 // _choose_block_size(len(text), triggers)
            triggers = triggers[is_candidate]
            prefix_sums = prefix_sums[is_candidate]
        windows = np.ndarray(
            min(_SLICE_BYTES, len(text) - offset), "<u8", padded, offset, strides=(1,)
        )
        rolling_hashes = _mix_hash(windows | np.uint64(0xFF))
        triggers = np.append(triggers, rolling_hashes)
        prefix_sums = np.append(prefix_sums, np.cumsum(rolling_hashes) + running_total)
        running_total = prefix_sums[-1]
    triggers[-1:] = 0
    return triggers, prefix_sums


def _build_signature(boundary_sums: np.ndarray) -> str:
    """Build a signature with one character per chunk from the prefix sums at the chunk boundaries."""
    return (
        _ALPHABET[
            _mix_hash(boundary_sums - np.append(np.uint64(0), boundary_sums)[:-1])
            >> np.uint64(58)
        ]
        .tobytes()
        .decode()
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values *= np.uint64(_MIXING_FACTORS[0])
    values ^= values >> np.uint64(32)
    values *= np.uint64(_MIXING_FACTORS[1])
    return values


def _compute_similarity(first: str, second: str) -> float:
    if first == second:
        return 1.0
    first_signatures = _parse_signatures(first)
    second_signatures = _parse_signatures(second)
    pairs = [
        (first_signatures[size], second_signatures[size])
        for size in first_signatures.keys() & second_signatures.keys()
    ]
    return max(
        (
            1 - edit_distance(a, b) / (len(a) + len(b))
            for a, b in pairs
            if _has_common_substring(a, b)
        ),
        default=0.0,
    )


def _parse_signatures(fingerprint_str: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint_str.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _has_common_substring(first: str, second: str) -> bool:
    substrings = {
        first[start : start + MIN_COMMON_SUBSTRING]
        for start in range(len(first) - MIN_COMMON_SUBSTRING + 1)
    }
    return any(substring in second for substring in substrings)
