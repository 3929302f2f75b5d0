"""Test SimHash fingerprints, pairs and groups against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import make_documents_df, lower_ascii, generate_text, split_words
from tickweave.llm.components import find_connected_components
from tickweave.llm.queries import near_duplicates
from tickweave.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_pairs,
    drop_near_duplicates,
)
from tickweave.sources.files import create_local_dataframe
from tickweave.workspace import materialize


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_groups_match_brute_force_reference(spark, corpus_folder, corpus):
    fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in corpus]
    expected = Counter()
    for doc_id, fingerprint in fingerprints:
        component = [fingerprint]
        for member in component:
            component += {
                other for _, other in fingerprints if (member ^ other).bit_count() <= 2
            } - set(component)
        ids = [
            other_id
            for other_id, other in fingerprints
            if other in component and other_id is not None
        ]
        expected[doc_id, f"{fingerprint:016x}", min(ids, default=None)] += 1
    assert Counter(to_sorted_tuples(near_duplicates(spark, corpus_folder))) == expected


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(bucket_size=16),
        SimHashConfig(max_distance=3, key_blocks=1),
        SimHashConfig(max_distance=0),
    ],
)
def test_splitting_oversized_buckets_preserves_all_pairs(spark, settings):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flippable_bits = [*rng.sample(range(63), 13), 63]
    unsigned = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
        for centre in centres * 200
    }
    signed = sorted(value - (value >> 63 << 64) for value in unsigned)
    expected = {
        (b, a)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= settings.max_distance
    }
    actual = to_sorted_tuples(
        find_near_duplicate_pairs(
            create_local_dataframe(
                spark, [(value,) for value in signed], "fingerprint bigint"
            ),
            settings,
        )
    )
    assert Counter(actual) == Counter(expected)


def test_pairs_are_found_without_a_cross_join(spark, monkeypatch, capsys):
    def explain_and_materialize(df, purpose):
        df.explain()
        return materialize(df, purpose)

    monkeypatch.setattr("tickweave.llm.simhash.materialize", explain_and_materialize)
    fingerprints_df = create_local_dataframe(
        spark, [(0b000,), (0b011,), (0b111,)], "fingerprint bigint"
    )
    pairs_df = find_near_duplicate_pairs(materialize(fingerprints_df, "values"))
    assert sorted(to_sorted_tuples(pairs_df)) == [(0b011, 0b000), (0b111, 0b011)]
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and not re.search("NestedLoop|Cartesian", plans)


def test_connected_components_resolve_chains_and_stars_across_partitions(
    spark, many_partitions
):
    nodes = random.Random(2).sample(range(-5000, 5000), 700)
    chain = nodes[:200]
    hub = nodes[200]
    spokes = nodes[201:]
    edges = [
        (max(pair), min(pair))
        for pair in [*pairwise(chain), *((hub, spoke) for spoke in spokes)]
    ]
    expected = {
        node: min(component)
        for component in (chain, nodes[200:])
        for node in component
        if node != min(component)
    }
    assert (
        dict(
            to_sorted_tuples(
                find_connected_components(
                    create_local_dataframe(spark, edges, "high bigint, low bigint")
                )
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(row["doc_id"] for row in to_records(deduplicated_df)) == Counter(
        [-3, 1, 4, 5, 6, 7, 7, 8, 9, None]
    )


def test_identical_rows_are_deduplicated_map_side_before_single_text_shuffle(
    spark, many_partitions, capsys
):
    duplicate_rows = [(None, generate_text(1), "en", "a")] * 300
    unique_rows = [(doc_id, generate_text(doc_id), "en", "a") for doc_id in (2, 3)]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + unique_rows)
    )
    deduplicated_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "row_number(), 1, Partial" in plan
        and len(re.findall(r"\) Exchange\nInput .*document#", plan)) == 1
    )
    assert Counter(row["doc_id"] for row in to_records(deduplicated_df)) == Counter(
        [None, 2, 3]
    )
