"""Factorize and deduplicate large integer arrays within a task, without an argsort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_UINT64_MASK = np.uint64(2**64 - 1)
_KEY_BATCH_SIZE = 1 << 14


def factorize(
    keys: np.ndarray, mask: np.uint64 = _UINT64_MASK
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of ``keys & mask``, in arbitrary order, and each key's index into them.

    Each hash bucket stores the first key assigned to it. The few keys that collide are encoded in a second pass.
    """
    bits = _bucket_bits(len(keys) // 3)
    hash_table = np.full(1 << bits, -1, np.int32)
    codes = np.empty(len(keys), np.int32)
    uniques = np.empty(len(keys), np.uint64)
    num_uniques = 0
    collisions = [np.empty(0, np.intp)]
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch = keys[start : start + _KEY_BATCH_SIZE].astype(np.uint64) & mask
        buckets = _hash_to_buckets(batch, bits)
        batch_codes = hash_table.take(buckets)
        misses = np.flatnonzero(batch_codes < 0)
        new_buckets = buckets[misses]
        hash_table[new_buckets] = misses
        inserted = misses[hash_table[new_buckets] == misses]
        (
            hash_table[buckets[inserted]],
            uniques[num_uniques : num_uniques + len(inserted)],
        ) = (np.arange(num_uniques, num_uniques + len(inserted)), batch[inserted])
        num_uniques += len(inserted)
        batch_codes[misses] = hash_table[new_buckets]
        codes[start : start + _KEY_BATCH_SIZE] = batch_codes
        collisions.append(start + np.flatnonzero(uniques.take(batch_codes) != batch))
    collision_indices = np.concatenate(collisions)
    encoded = pa.array(
        keys[collision_indices].astype(np.uint64) & mask
    ).dictionary_encode()
    codes[collision_indices] = encoded.indices.to_numpy() + num_uniques
    return np.append(uniques[:num_uniques], encoded.dictionary.to_numpy()), codes


def partial_deduplicate(keys: np.ndarray, mask: np.uint64 = _UINT64_MASK) -> np.ndarray:
    """Remove most duplicates from ``keys & mask``, keeping every distinct value at least once."""
    bits = _bucket_bits(len(keys) // 5)
    last_seen = np.zeros(1 << bits, np.uint64)
    output_batches = [np.empty(0, np.uint64)]
    # Initialize each bucket with a key that hashes to a different bucket, to avoid false matches.
    last_seen[0] = 1
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch = keys[start : start + _KEY_BATCH_SIZE].astype(np.uint64) & mask
        new_keys = np.sort(
            batch.compress(last_seen.take(_hash_to_buckets(batch, bits)) != batch)
        )
        new_keys = new_keys.compress(is_run_start(new_keys))
        last_seen[_hash_to_buckets(new_keys, bits)] = new_keys
        output_batches.append(new_keys)
    return np.concatenate(output_batches)


def sum_by_index(indices: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Sum ``counts`` by index into an array of length ``size``."""
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, counts)
    return totals


def sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and their values by ascending key, packing each pair into one integer when it fits."""
    value_bits = int(values.max(initial=0)).bit_length()
    if (
        values.min(initial=0) < 0
        or int(keys.max(initial=0)).bit_length() + value_bits > 63
    ):
        sort_order = np.argsort(keys)
        return keys[sort_order], values[sort_order]
    packed = keys << value_bits
    packed |= values
    packed.sort()
    values = packed & (1 << value_bits) - 1
    packed >>= value_bits
    return packed, values


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _bucket_bits(min_buckets: int) -> int:
    return max(min_buckets.bit_length(), 1)


def _hash_to_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * np.uint64(GOLDEN_RATIO_64) >> np.uint64(64 - bits)).view(np.int64)
