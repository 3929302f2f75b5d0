"""Synthetic training data for the PII model, for teams without labelled data of their own.

Each example is a short sentence containing one generated value: either PII or a hard negative that resembles it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lpad,
    pmod,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tickweave.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_mod97,
    passes_luhn,
)

# Each placeholder expands to one character of its charset. '!' marks a Luhn digit and '==' the IBAN check digits.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "^": "0123456789abcdef",
}

# Formats that are PII with or without a context keyword.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "?????.????@?????.com",
        "????## @ ??????.org",
        "????? [at] ????? [dot] net",
        "??????(at)????.de",
    ),
    "ip": (
        "1##.%#.1##.%",
        "%#[.]1##[.]%#[.]%#",
        "2^^^:^^^^:^^:^^^^:^:^^^^:^^^:^^^^",
        "2^^^:^^^::^^^^:^^",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "37## ###### ####!",
        "37############!",
    ),
    "phone": (
        *(
            "+1 (%##) %##-####",
            "+1 %## %## ####",
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
        ),
        *("0% ## ## ## ##", "0%# #### ####", "0%#/########"),
    ),
    "ssn": ("1##-%#-###%", "5##-#%-%###"),
    "iban": (
        "DE== #### #### #### #### ##",
        "FR==#######################",
        "GB== WEST #### #### #### ##",
    ),
}
# Formats that are PII only when preceded by a matching keyword.
_AMBIGUOUS_FORMATS = {
    "phone": ("%##%######", "%## %## ####"),
    "ssn": ("4##%####%", "2## %# ###%"),
    "birth": ("19##-0%-1#", "1#.0%.19##", "%/1#/200#"),
}
# Non-PII formats: versions, times, amounts, codes and numbers that fail validation.
_HARD_NEGATIVE_FORMATS = (
    *(
        "??????@%.#.#",
        "???? @ ?????",
        "????@??????",
        "%.#.%##.%##",
        "1#:3#:4#",
        "??::^^^",
        "%##.%##.%##.###",
    ),
    *(
        "1%###########",
        "978##########",
        "9###############",
        "%###############",
        "19## 19## 20## 20##",
        "%.##########",
    ),
    *(
        "1%########",
        "0.####",
        "0%.##",
        "0#-##-20##",
        "%####-####",
        "AB##############",
        "??-%##-%##-####",
    ),
    *("^^?%########?^", "0.4##############!", "%## %## %### %##", "??/%##%######"),
)
_PREFIXES = (
    "",
    "please see ",
    "as noted, ",
    "und hier ",
    "voir aussi ",
    "line one.\n",
    "(",
)
_SEPARATORS = (" ", ": ", " is ", " number ", " no. ")
_SUFFIXES = ("", ".", ", thanks", " and so on", ")\nnext line", " 12 times", " 4 more")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with the ``spans`` that label its PII."""

    def random_index(salt: object, size: Column | int) -> Column:
        return pmod(xxhash64(lit(seed), "id", lit(salt)), lit(size)).cast("int")

    def random_choice(salt: str, options: Sequence[str] | Column) -> Column:
        options = options if isinstance(options, Column) else lit(list(options))
        return get(options, random_index(salt, F.size(options)))

    def fill_placeholder(char: Column, position: Column) -> Column:
        charset = coalesce(
            *(
                when(char == placeholder, chars)
                for placeholder, chars in _PLACEHOLDER_CHARSETS.items()
            ),
            char,
        )
        return substring(charset, random_index(position, length(charset)) + 1, 1)

    template = split(random_choice("recipe", _build_templates()), "\t")
    kind = col("kind")
    keyword = col("cue")
    value = col("value")
    raw_examples = spark.range(count, numPartitions=1).select(
        "id",
        template[0].alias("kind"),
        array_join(transform(split(template[1], ""), fill_placeholder), "").alias(
            "value"
        ),
        random_choice("cue", split(template[2], ",")).alias("cue"),
    )
    prefix = concat_ws(
        "",
        random_choice("opening", _PREFIXES),
        when(keyword != "", concat(keyword, random_choice("link", _SEPARATORS))),
    )
    sentences = raw_examples.select(
        "id", "kind", _with_check_digits(value).alias("value"), prefix.alias("lead")
    )
    span = struct(
        kind,
        length("lead").alias("start"),
        (length("lead") + length(value)).alias("end"),
    )
    spans = F.filter(array(span), lambda s: s["kind"] != "")
    return sentences.select(
        concat("lead", value, random_choice("ending", _SUFFIXES)).alias("text"),
        spans.alias("spans"),
    )


def _build_templates() -> list[str]:
    """Build tab-separated templates of kind (empty for negatives), format and context keywords (some may be empty)."""

    def make_optional(keywords: tuple[str, ...]) -> tuple[str, ...]:
        return keywords + ("",) * len(keywords)

    templates = [
        (kind, fmt, make_optional(PII_KEYWORDS[kind]))
        for kind, formats in _UNAMBIGUOUS_FORMATS.items()
        for fmt in formats
    ]
    templates += [
        (kind, fmt, PII_KEYWORDS[kind])
        for kind, formats in _AMBIGUOUS_FORMATS.items()
        for fmt in formats
    ]
    templates += [
        ("", fmt, make_optional(NON_PII_KEYWORDS))
        for fmt in chain(_HARD_NEGATIVE_FORMATS, *_AMBIGUOUS_FORMATS.values())
    ]
    templates += [
        ("", fmt, NON_PII_KEYWORDS) for fmt in ("%##-%##-####", "1##-%#-###%")
    ]
    return [
        "\t".join((kind, fmt, ",".join(keywords))) for kind, fmt, keywords in templates
    ]


def _with_check_digits(value: Column) -> Column:
    card_candidates = transform(
        lit(list(string.digits)), lambda digit: replace(value, lit("!"), digit)
    )
    iban_check_digits = lpad(
        (98 - iban_mod97(replace(value, lit("=="), lit("00")))).cast("string"), 2, "0"
    )
    with_luhn = when(value.contains("!"), F.filter(card_candidates, passes_luhn)[0])
    return with_luhn.when(
        value.contains("=="), replace(value, lit("=="), iban_check_digits)
    ).otherwise(value)
