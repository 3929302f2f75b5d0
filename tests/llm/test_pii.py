"""Test PII detection against reference regexes and held-out examples. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import monotonically_increasing_id, size

from tests.compare import get_physical_plan, to_records
from tests.llm.corpus import documents_from_texts
from tickweave.llm.pii import detect_pii, redact_pii
from tickweave.llm.pii_examples import generate_synthetic_examples
from tickweave.llm.pii_model import built_in_model, fit_pii_model
from tickweave.llm.queries import personal_data_report
from tickweave.models.fitting import InsufficientDataError
from tickweave.workspace import materialize


def parse_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(parse_digits(value)))
    )
    return 16 <= len(parse_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(parse_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


def redact_texts(spark, texts) -> list[str]:
    redacted_df = redact_pii(documents_from_texts(spark, texts), built_in_model(spark))
    return [
        row["text"]
        for row in sorted(to_records(redacted_df), key=lambda row: row["doc_id"])
    ]


def test_report_matches_reference_without_udfs_or_shuffles(
    spark, corpus_folder, corpus
):
    expected = Counter()
    for row in corpus:
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        expected[
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ] += 1
    report_df = personal_data_report(spark, corpus_folder)
    rows = report_df.collect()
    assert Counter(row[:6] for row in rows) == expected
    assert all(bool(row["spans"]) == any(row[1:5]) for row in rows)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange|UDF", get_physical_plan(report_df)
    )


def test_strict_spans_match_reference_on_fuzzed_text(spark):
    rng = random.Random(3)
    fragments = [
        *"_@.1 -(😀\n",
        "a@b.c",
        "25",
        "0256",
        "1.2.3",
        "+4",
        "4111 1111 1111 1111",
        "5550123",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    for row in to_records(
        detect_pii(documents_from_texts(spark, texts), built_in_model(spark))
    ):
        strict_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["strict"]
        ]
        assert strict_spans == reference_spans(texts[row["doc_id"]])


def test_redaction_depends_on_format_and_context(spark):
    pii_cases = {
        "Ring (415) 555-2671 tonight": "Ring [PHONE] tonight",
        "my phone is 4155552671": "my phone is [PHONE]",
        "kim [at] example [dot] org wrote": "[EMAIL] wrote",
        "Pay to DE89 3704 0044 0532 0130 00.": "Pay to [IBAN].",
        "SSN 123-45-6789, born 1984-03-12": "SSN [SSN], born [BIRTH]",
        "amex 3782 822463 10005": "amex [CARD]",
        "from 2001:db8::8a2e:370:7334 today": "from [IP] today",
        "+1 (415) 555-2671 4111111111111111 ok": "[PHONE] [CARD] ok",
        "﻿😀 a@b.org﻿ é 10.0.0.1": "﻿😀 [EMAIL]﻿ é [IP]",
    }
    non_pii_texts = [
        "order 4155552671",
        "published 1984-03-12 at 12:30:45",
        "install lodash@latest",
        "ISBN 9780306406157",
    ]
    assert redact_texts(spark, [*pii_cases, *non_pii_texts]) == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_recall_precision_and_calibration_on_held_out_examples(spark):
    examples_df = materialize(
        generate_synthetic_examples(spark, 1500, seed=7), "held-out"
    )
    examples_df = examples_df.withColumn("doc_id", monotonically_increasing_id())
    ground_truth = {
        (row["doc_id"], *span.values())
        for row in to_records(examples_df)
        for span in row["spans"]
    }
    rows = to_records(detect_pii(examples_df, built_in_model(spark)))
    detected = {
        (row["doc_id"], span["kind"], span["start"], span["end"]): span
        for row in rows
        for span in row["spans"]
    }
    probabilities = {
        key: span["chance"] for key, span in detected.items() if not span["strict"]
    }
    precision = len(probabilities.keys() & ground_truth) / len(probabilities)
    assert (
        len(detected.keys() & ground_truth) / len(ground_truth) > 0.95
        and precision > 0.93
    )
    assert sum(probabilities.values()) / len(probabilities) == pytest.approx(
        precision, abs=0.04
    )


def test_redaction_handles_long_runs_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "x@y" + ".z" * 50_000,
        "é a@b.org " * 5_000,
    ]
    assert redact_texts(spark, texts) == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 5_000]


def test_documents_without_pii_are_unchanged(spark, odd_documents):
    assert to_records(redact_pii(odd_documents, built_in_model(spark))) == to_records(
        odd_documents
    )


def test_fit_rejects_single_class_labels(spark):
    with pytest.raises(InsufficientDataError):
        fit_pii_model(generate_synthetic_examples(spark, 100).where(size("spans") == 0))
