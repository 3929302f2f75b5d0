"""Test the quality rules against reference counts, labelled documents and synthetic low-quality text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.compare import to_records
from tests.llm.corpus import (
    GERMAN_STOPWORDS,
    make_documents_df,
    generate_text,
    split_words,
)
from tickweave.llm.quality import (
    BASE_COUNTS,
    QualityRules,
    assess_documents,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
)
from tickweave.llm.queries import quality_verdicts
from tickweave.sources.files import table_path

CLEAN_ROWS = [(doc_id, generate_text(doc_id, 300), "en", "a") for doc_id in range(20)]
CLEAN_ROWS += [
    (doc_id, generate_text(doc_id, 300, GERMAN_STOPWORDS), "de", "a")
    for doc_id in range(20, 40)
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(make_documents_df(spark, CLEAN_ROWS))


def reference_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_base_counts_match_reference(spark, corpus_folder, corpus):
    rows = to_records(quality_verdicts(spark, corpus_folder))
    actual = Counter(
        tuple(row[name] for name in ("doc_id", *BASE_COUNTS, "base_failed"))
        for row in rows
    )
    assert actual == Counter(
        (row["doc_id"], *reference_base_counts(row["text"])) for row in corpus
    )
    assert not any(row["kept"] for row in rows if row["base_failed"])


def test_jensen_shannon_distance_matches_known_values():
    actual = jensen_shannon_distance(np.array([[4, 0], [0, 9], [1, 1]]), [1.0, 0.0])
    assert actual == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_char_and_word_histograms_detect_different_quality_issues(spark, references):
    cases = {
        "clean": (generate_text(100), "en"),
        "mislabelled": (generate_text(101, 200, GERMAN_STOPWORDS), "en"),
        "shouted": (generate_text(102).upper(), "en"),
        "keywords": (
            " ".join(
                word for word in split_words(generate_text(103, 600)) if len(word) > 6
            ),
            "en",
        ),
        "no reference": (generate_text(104).upper(), "fi"),
        "clean without a label": (generate_text(105), None),
    }
    docs_df = make_documents_df(
        spark, [(doc_id, *case, "a") for doc_id, case in enumerate(cases.values())]
    )
    results = dict(
        zip(
            cases,
            to_records(assess_documents(docs_df, references).orderBy("doc_id")),
            strict=True,
        )
    )
    assert [name for name, row in results.items() if not row["kept"]] == [
        "shouted",
        "keywords",
        "no reference",
    ]
    assert (
        results["mislabelled"]["nearest_lang"] == "de"
        and results["no reference"]["char_distance"] > 0.3
    )
    assert (
        results["shouted"]["word_distance"] < 0.3 < results["shouted"]["char_distance"]
    )
    assert (
        results["keywords"]["char_distance"]
        < 0.3
        < results["keywords"]["word_distance"]
    )


def test_short_texts_skip_distance_checks(spark, references):
    advert_df = make_documents_df(spark, [(1, "### SALE 50 %", "en", "a")])
    [row] = to_records(
        assess_documents(advert_df, references, QualityRules(min_words=1))
    )
    assert row["kept"] and row["char_distance"] is None and row["word_distance"] is None


def test_fit_references_deduplicates_identical_texts(spark):
    duplicates = [
        (doc_id, generate_text(7, 80, ("buy", "now")).upper(), "en", "a")
        for doc_id in range(100, 400)
    ]
    actual, expected = (
        fit_references(make_documents_df(spark, CLEAN_ROWS + copies))
        for copies in (duplicates, duplicates[:1])
    )
    assert actual == expected


def test_verdicts_agree_with_quality_labels(spark, small_data):
    labelled_df = quality_verdicts(spark, small_data).join(
        spark.read.parquet(table_path(small_data, "labels")), "doc_id"
    )
    confusion = Counter(
        (row["quality"], row["kept"])
        for row in to_records(labelled_df.filter("not base_failed"))
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_filtering_preserves_columns_and_duplicate_rows(odd_documents, references):
    filtered_df = drop_low_quality(odd_documents, references)
    assert filtered_df.columns == odd_documents.columns
    assert Counter(row["doc_id"] for row in to_records(filtered_df)) == Counter(
        [-3, 6, 6, 7, 7, 9, 2**40, None]
    )


@pytest.mark.parametrize("flood_id", [99, None])
def test_fit_references_deduplicates_identical_rows(spark, flood_id):
    clean_rows = [(doc_id, generate_text(doc_id), "en", "a") for doc_id in range(20)]
    mislabelled_rows = [(flood_id, generate_text(99, 400, GERMAN_STOPWORDS), "en", "a")]
    expected, actual = (
        fit_references(make_documents_df(spark, clean_rows + mislabelled_rows * copies))
        for copies in (1, 40)
    )
    assert actual == expected


def test_rare_language_reference_applies_only_to_that_language(spark):
    # Synthetic texts: the filler rows push every language except English below 0.1% of the corpus.
    filler_rows = [(1000 + i, f"stub {i}", "en", "a") for i in range(10_000)]
    uppercase_rows = [
        (50 + i, generate_text(i, 300).upper(), "caps", "a") for i in range(5)
    ]
    low_quality_rows = [
        (i, generate_text(i, 300).upper(), lang, "a")
        for i, lang in enumerate(("en", "de", "dr", None), 60)
    ]
    docs_df = make_documents_df(
        spark, CLEAN_ROWS[:27] + filler_rows + uppercase_rows + low_quality_rows
    )
    fitted_references = fit_references(docs_df)
    results = {
        row["doc_id"]: row
        for row in to_records(
            assess_documents(docs_df, fitted_references).filter("not base_failed")
        )
    }
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {
        60,
        61,
        62,
        63,
    }
    assert {results[doc_id]["nearest_lang"] for doc_id in range(20, 27)} == {"de"}
    assert sorted(
        row["doc_id"]
        for row in to_records(drop_low_quality(docs_df, fitted_references))
    ) == [*range(27), *range(50, 55)]


def test_languages_are_pooled_when_all_have_too_few_documents(spark):
    # Synthetic texts, each with a distinct language label.
    clean_rows = [
        (doc_id, generate_text(doc_id, 300), f"en-{doc_id}", "a")
        for doc_id in range(10)
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (10, generate_text(10, 300).upper(), "en-10", "a")]
    )
    results = to_records(
        assess_documents(docs_df, fit_references(docs_df)).orderBy("doc_id")
    )
    assert [(row["kept"], row["nearest_lang"]) for row in results] == [
        (True, "*")
    ] * 10 + [(False, "*")]
