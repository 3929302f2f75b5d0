"""Test source targets against iterative budget redistribution, and sampling rates against planned probabilities."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col

from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import make_documents_df, split_words
from tickweave.llm.mixing import MixConfig, mix_documents, named_weights, plan_mix
from tickweave.llm.prefix_sums import with_prefix_sums
from tickweave.llm.queries import TRAINING_MIX, source_mix
from tickweave.sources.files import create_local_dataframe


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while capped_sources := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values())
        > 2 * source_sizes[name]
    ]:
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * source_sizes[source],
                remaining_budget - 2 * source_sizes[source],
            )
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def test_targets_are_redistributed_and_met_within_half_a_document(
    spark, corpus_folder, corpus, many_partitions
):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in corpus:
        source_sizes[row["source"]] += len(split_words(row["text"]))
    plan = to_records(source_mix(spark, corpus_folder))
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in corpus
    )
    for row in plan:
        rows_by_source[row["source"]].append(row)
        assert (
            row["taken"] in (0, row["size"], 2 * row["size"])
            and row["source_size"] == source_sizes[row["source"]]
        )
    for source, target in reference_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_sampling_rates_match_planned_probabilities(spark):
    rows = [
        (doc_id, "w " * size, "en", "hot")
        for doc_id, size in enumerate([1, 2, 4] * 2000 + [900])
    ]
    plan_df = plan_mix(
        make_documents_df(spark, rows), MixConfig(named_weights({"hot": 1}), budget=1.4)
    )
    rates_by_size = {
        row[0]: row[1:]
        for row in plan_df.groupBy("size")
        .agg(avg("chance"), avg("copies") - 1)
        .collect()
    }
    assert rates_by_size[900] == (1, 1) and rates_by_size[4][0] == pytest.approx(
        4 * rates_by_size[1][0]
    )
    assert all(
        observed_rate == pytest.approx(probability, abs=0.025)
        for probability, observed_rate in rates_by_size.values()
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(
        spark,
        [
            (doc_id, "w " * (1 + doc_id % 7), "en", "abc"[doc_id % 3])
            for doc_id in range(300)
        ],
    )
    config = MixConfig(named_weights({"a": 3, "b": 1}), budget=0.5)
    plan = to_sorted_tuples(plan_mix(docs, config))
    assert (
        plan
        == to_sorted_tuples(plan_mix(docs.repartition(7), config))
        != to_sorted_tuples(plan_mix(docs, replace(config, seed=1)))
    )
    assert {row[-1] for row in plan if row[1] == "c"} == {0}


def test_mix_preserves_columns_and_matches_planned_copies(odd_documents):
    mixed_df = mix_documents(odd_documents, TRAINING_MIX)
    planned_copies = Counter()
    for row in to_records(plan_mix(odd_documents, TRAINING_MIX)):
        planned_copies[row["doc_id"]] += row["copies"]
    assert mixed_df.columns == odd_documents.columns
    assert Counter(row["doc_id"] for row in to_records(mixed_df)) == planned_copies


def test_prefix_sums_handle_skewed_key_across_partitions(spark, many_partitions):
    rows = [(None if i % 4 else f"key {i % 12}", i) for i in range(600)]
    df = create_local_dataframe(spark, rows, "key string, amount bigint")
    expected = []
    for key in {key for key, _ in rows}:
        amounts = [amount for row_key, amount in rows if row_key == key]
        expected += [
            (key, amount, total - amount)
            for amount, total in zip(amounts, accumulate(amounts), strict=True)
        ]
    result_df = with_prefix_sums(df, ["key"], ["amount"], {"before": col("amount")})
    assert Counter(to_sorted_tuples(result_df)) == Counter(expected)
