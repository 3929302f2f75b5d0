"""PII detection patterns: strict detectors, high-recall candidate detectors, and candidate feature extraction.

The patterns use possessive quantifiers and only match from the start of a character run, which avoids stack overflows
and catastrophic backtracking on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    conv,
    length,
    lit,
    regexp_count,
    regexp_replace,
    split,
    transform,
    when,
)

from tickweave.llm.spans import SpanMatcher

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth")

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DOT_PATTERN = r"(?:\.| ?[\[(](?:\.|dot)[\])] ?)"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"


def extract_digits(value: Column) -> Column:
    """Strip all non-digit characters from the value."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the value's digits pass the Luhn checksum."""
    return call_function("luhn_check", extract_digits(value))


def iban_mod97(value: Column) -> Column:
    """Compute the ISO 7064 mod-97 remainder of an account number, which is 1 for a valid IBAN."""
    rotated = regexp_replace(
        regexp_replace(value, "[^A-Z0-9]", ""), "^(.{4})(.*)", "$2$1"
    )
    char_values = transform(
        split(rotated, ""), lambda char: conv(char, 36, 10).try_cast("int")
    )
    return aggregate(
        char_values,
        lit(0),
        lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(extract_digits(value)).between(min_digits, max_digits)


# Matches from these detectors are always treated as PII, regardless of the model's score.
STRICT_DETECTORS = (
    SpanMatcher(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    SpanMatcher(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    SpanMatcher(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        lambda value: _digit_count_between(value, 16, 19) & passes_luhn(value),
    ),
    SpanMatcher(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _digit_count_between(value, 8, 15),
        needs="+",
    ),
)

CANDIDATE_DETECTORS = (
    SpanMatcher(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++ ?@ ?[\w-]++(?:{_DOT_PATTERN}[\w-]++)*+",
        needs="@",
    ),
    SpanMatcher(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++ ?\[at\] ?[\w-]++(?:{_DOT_PATTERN}[\w-]++)*+",
        needs="[at]",
    ),
    SpanMatcher(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++ ?\(at\) ?[\w-]++(?:{_DOT_PATTERN}[\w-]++)*+",
        needs="(at)",
    ),
    SpanMatcher(
        "ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])"
    ),
    SpanMatcher(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        needs=":",
    ),
    SpanMatcher("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    SpanMatcher(
        "card",
        r"(?<![0-9-])[0-9]{4}(?:(?:[ .-][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    ),
    SpanMatcher(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    SpanMatcher(
        "phone", r"(?<![0-9])0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])", needs="0"
    ),
    SpanMatcher("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    SpanMatcher(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    SpanMatcher(
        "birth",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
    ),
)

# Any match of the patterns above also contains a match of this prefilter.
PREFILTER_PATTERN = r"[0-9@\[(]|:[A-Fa-f]*+:"

_FORMAT_VALIDATORS: Mapping[str, Callable[[Column], Column]] = {
    "email": lambda value: value.rlike(rf"[\w-]{_DOT_PATTERN}[A-Za-z]{{2,12}}$"),
    "ip": lambda value: value.rlike(
        rf"^{_OCTET_PATTERN}(?:{_DOT_PATTERN}{_OCTET_PATTERN}){{3}}$|^[0-9A-Fa-f]{{4}}(?:.*::|(?::\w+){{7}}$)"
    ),
    "card": lambda value: value.rlike("^[2-6]") & passes_luhn(value),
    "phone": lambda value: extract_digits(value).rlike(
        "^(?:[0-9]{0,3}[2-9][0-9]{2}[2-9][0-9]{6}|0[1-9][0-9]{8,10})$"
    ),
    "ssn": lambda value: value.rlike(
        r"^(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}$"
    ),
    "iban": lambda value: iban_mod97(value) == 1,
    "birth": lambda value: value.rlike(
        f"^(?:{_YEAR}-{_MONTH}-{_DAY}|{_DAY}[./]{_DAY}[./]{_YEAR})$"
    ),
}

# Context keywords (English, German, French and Spanish) that indicate each PII kind or a non-PII number.
PII_KEYWORDS = {
    "email": ("email", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login from", "adresse"),
    "card": ("card", "visa", "amex", "payment", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birth": ("born", "birth", "dob", "geboren", "naissance", "nacimiento"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "version",
        "build",
        "isbn",
        "serial",
        "tracking",
        "part",
        "sku",
        "ticket",
        "id",
    ),
    *("timestamp", "total", "published", "updated", "rechnung", "commande", "pedido"),
)


def _has_preceding_keyword(candidate: Column, keywords: tuple[str, ...]) -> Column:
    return candidate["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})[^0-9\n]{{0,16}}$"
    )


def features(candidate: Column) -> Column:
    """Build the model's feature array from the candidate's kind, format and surrounding text."""
    kind = candidate["kind"]
    value = candidate["value"]
    format_features = (
        coalesce(
            *(
                when(kind == name, validator(value))
                for name, validator in _FORMAT_VALIDATORS.items()
            ),
            lit(False),
        ),
        length(extract_digits(value)),
        regexp_count(value, lit("[A-Za-z0-9]+")),
        value.rlike(r"^[+(]"),
        value.contains("-"),
        value.contains(" "),
    )
    context_features = (
        coalesce(
            *(
                when(kind == name, _has_preceding_keyword(candidate, keywords))
                for name, keywords in PII_KEYWORDS.items()
            )
        ),
        _has_preceding_keyword(candidate, NON_PII_KEYWORDS),
        candidate["before"].rlike(r"(?:[\w/#$=]|\w[.,-])\z")
        | candidate["after"].rlike(r"^(?:[\w/%]|[.,:-]\w)"),
        candidate["before"].rlike(r"[0-9] \z") | candidate["after"].rlike("^ [0-9]"),
    )
    kind_one_hot = (kind == name for name in PII_KINDS)
    return array(
        *(
            feature.cast("double")
            for feature in (*kind_one_hot, *format_features, *context_features)
        )
    )
