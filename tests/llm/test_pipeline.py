"""Test each corpus pipeline stage and run every query on empty tables. The injected texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, to_records
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.test_recovery import losing_shuffle_output
from tickweave.llm.__main__ import main
from tickweave.llm.queries import (
    QUERIES,
    near_duplicates,
    packed_pieces,
    token_file_index,
)
from tickweave.parallel import run_concurrently
from tickweave.sources.files import table_path, write_parquet


def test_each_stage_transforms_previous_stage_output(spark, tokenizer, tmp_path):
    clean_rows = [
        (100 + i, generate_text(100 + i, 400), "en", "cde"[i % 3]) for i in range(45)
    ]
    injected_rows = [
        (200, generate_text(200).upper(), "en", "c"),
        (201, clean_rows[0][1], "en", "d"),
        (202, generate_text(5, 40_000) + " and more", "en", "d"),
        (203, generate_text(203) + " write to kim@example.org", "en", "b"),
    ]
    docs_df = write_parquet(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *clean_rows, *injected_rows]),
        table_path(str(tmp_path), "documents"),
    )
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_parquet(
            stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        outputs[name] = to_records(docs_df)
        assert name == "pack" or docs_df.dtypes == input_dtypes
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in outputs.items()
    }

    assert set(id_counts["quality"]) == {
        -3,
        6,
        7,
        9,
        2**40,
        None,
        *range(100, 145),
        201,
        202,
        203,
    }
    assert id_counts["quality"] - id_counts["near_dedup"] == Counter(
        [6, 2**40, 201, 202]
    )
    [redacted] = [row for row in outputs["pii"] if row not in outputs["near_dedup"]]
    assert redacted["text"] == generate_text(203) + " write to [EMAIL]" and redacted[
        "n_chars"
    ] == len(redacted["text"])
    assert all(row in outputs["pii"] for row in outputs["mix"])
    assert set(Counter(row["text"] for row in outputs["mix"]).values()) == {1, 2}
    token_count = sum(
        len(tokenizer.encode(row["text"]).ids) + 1 for row in outputs["mix"]
    )
    assert sum(piece["length"] for piece in outputs["pack"]) == token_count
    assert (
        max(piece["sequence_id"] for piece in outputs["pack"])
        == (token_count - 1) // 2048
    )
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), docs_df)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_documents):
    tasks = [
        lambda stage=stage: stage(spark, odd_documents, "").toArrow()
        for _, stage in corpus_pipeline.STAGES
    ]
    *filtered, packed = run_concurrently(spark, tasks)
    assert (
        all(
            table.num_rows and table.column_names == odd_documents.columns
            for table in filtered
        )
        and packed.num_rows
    )


def test_queries_return_no_rows_for_empty_tables(spark, empty_folder):
    queries = (*QUERIES, corpus_pipeline.run)
    tasks = [
        lambda query=query: query(spark, empty_folder).collect() for query in queries
    ]
    assert run_concurrently(spark, tasks) == [[]] * len(queries)


def test_cli_writes_query_result(spark, corpus_folder, corpus, tmp_path):
    main(
        ["text_fingerprints", "--data", corpus_folder, "--output", f"{tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(corpus)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("query", [packed_pieces, token_file_index, near_duplicates])
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus_folder, query):
    expected = query(spark, corpus_folder).toArrow()
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, corpus_folder), expected)
