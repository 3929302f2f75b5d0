"""Test piecewise fingerprints against a byte-by-byte reference implementation, and their similarity under edits."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tickweave.llm.piecewise_hashing import (
    edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from tickweave.sources.files import create_local_dataframe

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def reference_mix_hash(value: int) -> int:
    value = value * 0x9E3779B97F4A7C15 % 2**64
    return (value ^ value >> 32) * 0xBF58476D1CE4E5B9 % 2**64


def reference_fingerprint(text: str | None) -> str:
    window, rolling_hashes = 0, []
    for byte in (text or "").encode():
        window = window >> 8 | byte << 56
        rolling_hashes.append(reference_mix_hash(window | 0xFF))

    def compute_signature(block_size: int) -> str:
        signature, chunk_hash = "", 0
        for position, rolling_hash in enumerate(rolling_hashes, start=1):
            chunk_hash += rolling_hash
            if position == len(rolling_hashes) or rolling_hash < 2**64 // block_size:
                signature = (
                    signature + BASE64_ALPHABET[reference_mix_hash(chunk_hash) >> 58]
                )
                chunk_hash = 0
        return signature

    block_size = next(
        3 << shift for shift in range(40) if (3 << shift) * 64 >= len(rolling_hashes)
    )
    while block_size > 3 and len(compute_signature(block_size)) < 32:
        block_size //= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "ab" * 4000,
        generate_text(8, 180_000),
    ]
    actual = (
        create_local_dataframe(spark, [(text,) for text in texts], "text string")
        .select(fingerprint("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [reference_fingerprint(text) for text in texts]


def test_similarity_decreases_with_larger_edits(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 600)
    variants = [
        text,
        text[:900] + "inserted" + text[900:],
        text[:2000] + other_text[:2000],
        other_text,
    ]
    identical, lightly_edited, half_replaced, unrelated = compute_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert (
        identical == 1
        and lightly_edited > 0.9
        and 0.3 < half_replaced < 0.8
        and unrelated == 0
    )


def test_similarity_reflects_text_after_repetitive_prefix(spark):
    # Some of these synthetic banners hit a chunk boundary on every repeat, producing 100 chunks before the body text.
    banners = [f"sale {i} " * 100 for i in range(40)]
    similarities = compute_similarities(
        spark,
        [
            (banner + generate_text(1, 600), banner + generate_text(2, 600))
            for banner in banners
        ],
    )
    assert max(similarities) < 0.9


def test_only_equal_or_adjacent_block_sizes_are_comparable(spark):
    base_fingerprint = "6:ABCDEFGHIJ:KLMNOPQR"
    pairs = [
        (base_fingerprint, "12:KLMNOPxy:z"),
        (base_fingerprint, "24:KLMNOPQR:ABCDEFGHIJ"),
        (base_fingerprint, None),
        ("3::", "3::"),
        ("3::", base_fingerprint),
    ]
    actual = (
        create_local_dataframe(spark, pairs, "a string, b string")
        .select(fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a"))
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (value, value) for value in (0.75, 0, None, 1, 0)
    ]


def test_treats_null_text_as_empty_and_handles_empty_input(spark):
    assert compute_similarities(spark, [(None, ""), (None, "text")]) == [1, 0]
    assert compute_similarities(spark, []) == []


@settings(database=None, deadline=None)
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(first, second):
    row = list(range(len(second) + 1))
    for first_char in first:
        previous_row, row = row, [row[0] + 1]
        for i, second_char in enumerate(second):
            row.append(
                previous_row[i]
                if first_char == second_char
                else 1 + min(row[-1], previous_row[i + 1])
            )
    assert edit_distance(first, second) == row[-1]
