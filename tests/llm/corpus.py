"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickweave.llm.documents import DOCUMENTS_SCHEMA
from tickweave.sources.files import create_local_dataframe

ENGLISH_STOPWORDS = ("the", "of", "and", "to", "in", "is", "that", "it", "was", "for")
GERMAN_STOPWORDS = (
    "der",
    "die",
    "und",
    "das",
    "ist",
    "nicht",
    "mit",
    "den",
    "ein",
    "zu",
)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "document unit row part start size copies spans leader fingerprint of kept".split()
)


def generate_text(
    seed: int, num_words: int = 120, stopwords: Sequence[str] = ENGLISH_STOPWORDS
) -> str:
    """Generate sentences of stopwords and random pseudowords."""
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(
            rng.choices(
                ("ka", "lo", "mi", "ter", "sun", "ba", "rö", "ven"), k=rng.randint(2, 4)
            )
        )
        return rng.choice(stopwords) if rng.random() < 0.4 else pseudoword

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z, treating None as empty."""
    return (text or "").encode().lower().decode()


# Covers nulls in every column, empty, blank and long texts, special characters, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = (
    (-3, generate_text(1), "en", "b"),
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, "One", "en", "é"),
    (5, "﻿Two  WÖRDS\x1c\x00😀́ é İΣ it's <|endoftext|>", "xx", "B"),
    (6, generate_text(2), "en", "a"),
    (6, generate_text(2), "en", "a"),
    (7, generate_text(3), "en", "b"),
    (7, generate_text(4), "en", "b"),
    (8, "a b c a b c\n\nline\nline\n \n \nline \na b", "en", "b"),
    (9, generate_text(5, 40_000), "en", "a"),
    (2**40, generate_text(2), "en", None),
    (None, generate_text(6), "en", "b"),
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text, language, source) tuples."""
    return create_local_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create English documents with a single source and sequential ids starting at 0."""
    return make_documents_df(
        spark, [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit(name) for name in (*_CONFLICTING_COLUMNS, "dotted.name")}
    )
