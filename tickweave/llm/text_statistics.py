"""Exact per-text statistics for a batch: counts of character classes, words, duplicate lines and repeated n-grams."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickweave.llm.tasks import list_parent_indices, split_words

CHARACTER_CLASSES = (
    "space",
    "lower",
    "upper",
    "caseless",
    "digit",
    "stop",
    "punctuation",
    "markup",
    "symbol",
    "other",
)

_CLASS_MEMBERS = {"space": " \t\n\v\f\r", "stop": ".,", "markup": "#*$%&|<>"}
# Keyed by Unicode general category or its first letter (the major class).
_CATEGORY_CLASS = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_WORD_TRIM_CHARS = ".,;:!?\"'()¿¡«»“”‘’"
_NGRAM_SIZE = 3


class TextStatistics:
    """Statistics for a batch of non-null texts. Each count is an array with one entry per text."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        words = split_words(texts)
        self._words = words.values.dictionary_encode()
        self.word_owner = list_parent_indices(words)
        self.n_words = self.tally(self.word_owner)

    @cached_property
    def class_counts(self) -> np.ndarray:
        """Number of code points in each of ``CHARACTER_CLASSES``, with one row per text."""
        encoded_texts = (
            np.frombuffer(text.encode("utf-32-le"), "<u4")
            for text in self._texts.to_pylist()
        )
        return np.array(
            [
                np.bincount(
                    _build_char_class_table().take(code_points),
                    minlength=len(CHARACTER_CLASSES),
                )
                for code_points in encoded_texts
            ]
        )

    @property
    def word_chars(self) -> np.ndarray:
        """Number of code points, excluding ASCII whitespace."""
        return (
            self.class_counts.sum(axis=1)
            - self.class_counts[:, CHARACTER_CLASSES.index("space")]
        )

    @property
    def n_symbols(self) -> np.ndarray:
        """Number of characters in the ``markup`` class, which are typical of leftover markup and spam."""
        return self.class_counts[:, CHARACTER_CLASSES.index("markup")]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        lines = pc.split_pattern(self._texts, "\n")
        is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.values), "")
        text_indices = list_parent_indices(lines)[
            is_non_blank.to_numpy(zero_copy_only=False)
        ]
        line_ids = (
            lines.values.filter(is_non_blank).dictionary_encode().indices.to_numpy()
        )
        return self.tally(
            text_indices[~is_first_pair_occurrence(text_indices, line_ids)]
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by word trigrams that occur more than once in the same text."""
        word_ids = self._words.indices.to_numpy()
        starts = np.flatnonzero(
            self.word_owner[: 1 - _NGRAM_SIZE] == self.word_owner[_NGRAM_SIZE - 1 :]
        )
        ngram_ids = self.word_owner[starts]
        for offset in range(_NGRAM_SIZE):
            ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
        in_repeated_ngram = np.zeros(len(word_ids), bool)
        in_repeated_ngram[
            starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(_NGRAM_SIZE)
        ] = True
        return self.tally(self.word_owner[in_repeated_ngram])

    @cached_property
    def terms(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encoded words as ``(indices, dictionary)``, lowercased and stripped of surrounding punctuation."""
        normalized = pc.utf8_trim(
            pc.utf8_lower(self._words.dictionary), _WORD_TRIM_CHARS
        ).dictionary_encode()
        return (
            normalized.indices.to_numpy()[self._words.indices.to_numpy()],
            normalized.dictionary,
        )

    def tally(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's index in ``text_indices``."""
        return np.bincount(text_indices, minlength=len(self._texts))


def is_first_pair_occurrence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each ``(left, right)`` pair."""
    return np.diff(np.maximum.accumulate(_factorize_pairs(left, right)), prepend=-1) > 0


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based integer code, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table mapping every code point to its index in ``CHARACTER_CLASSES``."""

    @cache
    def get_class_index(category: str) -> int:
        return CHARACTER_CLASSES.index(
            _CATEGORY_CLASS.get(category, _CATEGORY_CLASS.get(category[0], "other"))
        )

    table = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    for class_name, chars in _CLASS_MEMBERS.items():
        table[list(chars.encode())] = CHARACTER_CLASSES.index(class_name)
    return table
