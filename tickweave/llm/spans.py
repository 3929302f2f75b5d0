"""Column expressions for finding, comparing and replacing text spans.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are zero-based code point positions, end exclusive.
All operations are row-local, and none has a per-span cost proportional to the text length.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 32


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Stride doubling takes O(n log n) steps, versus O(n^2) for repeated appends."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, index: when(
                index >= stride, combine(get(acc, index - stride), x)
            ).otherwise(x),
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), length(F.bin(size(items))) - 1)
        return aggregate(levels, items, scan_step)

    return bind_once(values, scan)


@dataclass(frozen=True)
class SpanMatcher:
    """Regex matcher for one kind of span. Finds the leftmost non-overlapping matches and filters them by ``accept``.

    ``needs`` is a substring required for any match; texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    needs: str = ""

    def find(self, text: Column) -> Column:
        """Return the spans in a non-null text, each with its ``value`` and its ``before`` and ``after`` context."""

        def build_spans(matches: Column, gaps: Column) -> Column:
            def build_span(end: Column, index: Column) -> Column:
                return struct(
                    lit(self.kind).alias("kind"),
                    (end - length(get(matches, index))).alias("start"),
                    end.alias("end"),
                    get(matches, index).alias("value"),
                    right(get(gaps, index), lit(CONTEXT_CHARS)).alias("before"),
                    left(get(gaps, index + 1), lit(CONTEXT_CHARS)).alias("after"),
                )

            offset_deltas = transform(
                matches, lambda match, index: length(get(gaps, index)) + length(match)
            )
            return transform(prefix_scan(offset_deltas, operator.add), build_span)

        def locate_matches(matches: Column) -> Column:
            spans = bind_once(
                split(text, self.pattern), lambda gaps: build_spans(matches, gaps)
            )
            return when(size(matches) > 0, spans).otherwise(array())

        spans = bind_once(
            when(
                text.contains(self.needs),
                regexp_extract_all(text, lit(self.pattern), 0),
            ),
            locate_matches,
        )
        return (
            F.filter(spans, lambda span: self.accept(span["value"]))
            if self.accept
            else spans
        )


def find_spans(matchers: Iterable[SpanMatcher], text: Column) -> Column:
    """Concatenate the spans found by each matcher, in matcher order. Spans from different matchers may overlap."""
    return concat(*(matcher.find(text) for matcher in matchers))


def sort_spans(spans: Column, keys: Callable[[Column], Sequence[Column]]) -> Column:
    """Sort spans by the expressions that ``keys`` returns for each span."""

    def with_sort_keys(span: Column) -> Column:
        return struct(
            *(key.alias(f"key{index}") for index, key in enumerate(keys(span))),
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_keys))["span"]


def drop_nested_spans(
    spans: Column, rank: Callable[[Column], Column] = lambda span: span["kind"]
) -> Column:
    """Drop spans contained in another span and sort by start. For identical offsets, keep the lowest ``rank``."""

    def keep_outermost(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: (i == 0) | (span["end"] > get(max_ends, i - 1)),
            ),
        )

    return bind_once(
        sort_spans(spans, lambda span: (span["start"], -span["end"], rank(span))),
        keep_outermost,
    )


def format_spans(text: Column, spans: Column) -> Column:
    """Redact the text by replacing each span with ``[KIND]``. Every character covered by any span is removed."""

    def redact(utf32: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any BOM in the text itself.
            segment = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return decode(segment, "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = when(
                index > 0, get(sorted_spans, index - 1)["end"]
            ).otherwise(0)
            return concat(
                slice_text(previous_end, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )

        suffix = slice_text(element_at(sorted_spans, -1)["end"], length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    # UTF-32 is fixed-width (four bytes per code point), so slicing does not need to scan the preceding text.
    redacted = bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(
            drop_nested_spans(spans), lambda outer_spans: redact(utf32, outer_spans)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def describe_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    descriptions = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(descriptions, ",")
