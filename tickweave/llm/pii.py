"""PII detection and redaction: generate candidate spans, score them with boosted trees and filter by threshold.

The trees are evaluated per row as SQL expressions, so the corpus is scanned once, in the JVM, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    create_map,
    expr,
    lit,
    make_valid_utf8,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tickweave.llm.documents import wrap_in_struct, sanitize_text
from tickweave.llm.pii_candidates import (
    PREFILTER_PATTERN,
    CANDIDATE_DETECTORS,
    PII_KINDS,
    STRICT_DETECTORS,
    features,
)
from tickweave.llm.pii_model import PiiModel
from tickweave.llm.spans import find_spans, drop_nested_spans, format_spans, sort_spans
from tickweave.operators.columns import named


def detect_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start``, ``end``, ``strict`` and ``chance``.

    Spans include all strict pattern matches, with probability 1, and the candidates that meet their kind's threshold and
    are not nested in another such span. Among candidates with identical offsets, the most probable is kept. Spans are
    sorted by kind, in ``PII_KINDS`` order, then by start. Null or empty text has no spans, long text is scanned in full,
    and duplicate rows are each scanned.
    """
    return _with_spans(
        wrap_in_struct(documents.select("doc_id", "text")), model
    ).select("document.doc_id", "spans")


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII spans with ``[EMAIL]``, ``[PHONE]`` and so on, preserving all rows and columns. Null text stays null."""
    redacted_text = format_spans(make_valid_utf8("document.text"), col("spans"))
    annotated = _with_spans(wrap_in_struct(documents), model)
    columns = {name: col("document")[name] for name in documents.columns} | {
        "text": redacted_text
    }
    return annotated.select(*named(columns))


def _with_spans(df: DataFrame, model: PiiModel) -> DataFrame:
    def build_span(match: Column, is_strict: bool, probability: Column) -> Column:
        fields = (match[name].alias(name) for name in ("kind", "start", "end"))
        return struct(
            *fields, lit(is_strict).alias("strict"), probability.alias("chance")
        )

    def apply_prefilter(spans: Column) -> Column:
        return when(col("has_sign"), spans).otherwise(array())

    text = col("text")
    df = df.withColumn("text", sanitize_text("document.text")).withColumn(
        "has_sign", text.rlike(PREFILTER_PATTERN)
    )
    strict_spans = transform(
        find_spans(STRICT_DETECTORS, text),
        lambda match: build_span(match, True, lit(1.0)),
    )
    candidates = transform(
        find_spans(CANDIDATE_DETECTORS, text),
        lambda match: match.withField("features", features(match)),
    )
    df = df.select(
        "document",
        apply_prefilter(strict_spans).alias("strict"),
        apply_prefilter(candidates).alias("candidates"),
    )

    probabilities = expr(
        f"transform(candidates.features, numbers -> {model.chance_sql('numbers')})"
    )
    scored_spans = zip_with(
        "candidates",
        probabilities,
        lambda match, probability: build_span(match, False, probability),
    )
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["chance"] >= try_element_at(thresholds, span["kind"]),
    )
    outermost_spans = drop_nested_spans(
        concat("strict", accepted_spans),
        lambda span: struct(~span["strict"], -span["chance"]),
    )
    selected_spans = concat(
        "strict", F.filter(outermost_spans, lambda span: ~span["strict"])
    )
    sorted_spans = sort_spans(
        selected_spans,
        lambda span: (
            array_position(lit(list(PII_KINDS)), span["kind"]),
            span["start"],
        ),
    )
    return df.select("document", sorted_spans.alias("spans"))
