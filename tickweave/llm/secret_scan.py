"""Secret scanning that classifies each candidate by its number of owners across the corpus.

An example key from documentation is copied by many unrelated owners, while a leaked key appears only in one owner's
repositories. Candidates are therefore hashed and counted by distinct repository and owner; raw values are never stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tickweave.llm.documents import sanitize_text
from tickweave.llm.spans import SpanMatcher, find_spans, bind_once, sort_spans
from tickweave.workspace import materialize

_SECRET_NAME_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_MIN_VALUE = 12
_ASSIGNMENT_PATTERN = (
    rf"""{_SECRET_NAME_PATTERN}\x20*+[:=]\x20*+["']?({_VALUE_CHAR_PATTERN}++)"""
)
# Java regexes match explicitly listed characters with one table lookup, but test ranges sequentially.
_HEX_DIGIT = "[0123456789abcdef]"
_PEM_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
# Token prefixes used by well-known services.
_TOKEN_PREFIXES = (
    "gh[pousr]_",
    "github_pat_",
    "glpat-",
    "xox[abprs]-",
    "[sr]k_live_",
    "sk-",
    "AIza",
    "ASIA",
    "npm_",
)
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx"
)

# These matches are always reported, regardless of ownership.
STRICT_MATCHERS = (
    SpanMatcher(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 1))
        >= _MIN_VALUE,
    ),
    SpanMatcher("access", "AKIA[A-Z0-9]{14,}+", needs="AKIA"),
    # Match the first digit separately so most characters are rejected before entering the quantifier.
    SpanMatcher("hex", f"{_HEX_DIGIT}{_HEX_DIGIT}{{15,}}+"),
)
# These matches are reported only if classified as live or shared.
CANDIDATE_MATCHERS = (
    SpanMatcher("service", rf"(?<![\w-])(?:{'|'.join(_TOKEN_PREFIXES)})[\w-]{{16,}}+"),
    SpanMatcher("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", needs="eyJ"),
    SpanMatcher("bearer", r"(?<=Bearer )[\w.~+/=-]{20,}+", needs="Bearer "),
    SpanMatcher("url", r"(?<=://)[^\s/:@]++:[^\s/@]{8,}+(?=@)", needs="://"),
    SpanMatcher(
        "pem",
        rf"-----BEGIN {_PEM_LABEL}[A-Za-z0-9+/=\s]++-----END {_PEM_LABEL}",
        needs="-----BEGIN ",
    ),
)
SECRET_KINDS = tuple(matcher.kind for matcher in STRICT_MATCHERS + CANDIDATE_MATCHERS)

# Every candidate of these kinds matches its prefilter, starting at an anchor character. The full matchers for these
# kinds run only on texts with a prefilter hit.
_PREFILTER_ANCHOR = "[:=_ABJ-]"
_PREFILTER_PATTERNS = {
    # Lookbehind must have a bounded length, so accept any name when two spaces precede the separator.
    "assign": rf"""[:=](?<!=.)(?=\x20*+["']?{_VALUE_CHAR_PATTERN}{{{_MIN_VALUE}}})(?<={_SECRET_NAME_PATTERN}\x20?.|\x20\x20.)""",
    "access": "AKIA",
    "service": rf"[_-](?<![_-].)(?=[\w-]{{16}})(?<={'|'.join(_TOKEN_PREFIXES)})|AIza|ASIA",
    "jwt": "J(?<=eyJ)",
    "bearer": "Bearer ",
    "url": r"://[^\s/:@]++:[^\s/@]++@",
    "pem": "-----BEGIN ",
}
# Run all prefilters in one pass: scan for an anchor character, then use a lookbehind to try the patterns only there.
_COMBINED_PREFILTER = (
    f"{_PREFILTER_ANCHOR}(?<=(?={'|'.join(_PREFILTER_PATTERNS.values())}).)"
)


@dataclass(frozen=True)
class SecretScanConfig:
    """Ownership columns and classification thresholds for secret scanning.

    ``repository`` and ``owner`` are column names. If ``owner`` is unset, the owner is the repository name up to the
    first slash. A candidate with at least ``example_owners`` owners is an ``example``. Otherwise it is a
    ``placeholder`` if it contains a placeholder keyword or has less than ``min_entropy`` bits per character. The
    remaining candidates are ``live`` if they have one owner and ``shared`` if they have more.
    """

    repository: str = "source"
    owner: str | None = None
    example_owners: int = 3
    min_entropy: float = 2.5


def scan_secrets(
    documents: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, with findings sorted by start, then in ``SECRET_KINDS`` order.

    Each finding has ``kind``, ``start``, ``end``, ``strict``, the ``secret_sha256`` of its value, the corpus-wide
    ``n_repositories`` and ``n_owners``, a ``verdict`` and a ``reported`` flag. Strict matches are always reported;
    other candidates are reported unless they are examples or placeholders.

    Null or empty texts have no findings, and long texts are scanned in full. Nulls count as a single repository or
    owner. Duplicate rows are preserved and do not increase the repository or owner counts.
    """
    scanned = materialize(_extract_candidates(documents, config), "secret-candidates")
    candidates = scanned.select(
        "row", "doc_id", "repository", "owner", inline("candidates")
    )
    # Partial aggregation reduces a hot key before each shuffle: to one row per repository, per owner, then per hash.
    repositories = candidates.select("secret_sha256", "owner", "repository").distinct()
    owners = repositories.groupBy("secret_sha256", "owner").count()
    count_exprs = (F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    ownership_counts = owners.groupBy("secret_sha256").agg(*count_exprs)

    verdict = (
        when(col("n_owners") >= config.example_owners, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    is_reported = col("strict") | verdict.isin("live", "shared")
    finding_fields = (
        "kind",
        "start",
        "end",
        "strict",
        "secret_sha256",
        "n_repositories",
        "n_owners",
    )
    findings = collect_list(
        struct(*finding_fields, verdict.alias("verdict"), is_reported.alias("reported"))
    )
    sorted_findings = sort_spans(
        findings,
        lambda span: (
            span["start"],
            array_position(lit(list(SECRET_KINDS)), span["kind"]),
        ),
    )
    # Both join inputs are materialized, so Spark can split the skewed partition of a hot key.
    enriched = candidates.join(
        materialize(ownership_counts, "secret-holders"), "secret_sha256"
    )
    flagged = (
        enriched.groupBy("row", "doc_id")
        .agg(sorted_findings.alias("findings"))
        .drop("row")
    )
    return flagged.union(
        scanned.filter(size("candidates") == 0).select("doc_id", array())
    )


def entropy(value: Column) -> Column:
    """Return the Shannon entropy of a non-empty string, in bits per character."""

    def char_probability(character: Column) -> Column:
        return 1 - length(replace(value, character)) / length(value)

    probabilities = transform(array_distinct(split(value, "")), char_probability)
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _extract_candidates(documents: DataFrame, config: SecretScanConfig) -> DataFrame:
    def to_candidate(span: Column) -> Column:
        def build_struct(secret: Column) -> Column:
            return struct(
                *(span[name].alias(name) for name in ("kind", "start", "end")),
                span["kind"]
                .isin([matcher.kind for matcher in STRICT_MATCHERS])
                .alias("strict"),
                sha2(secret, 256).alias("secret_sha256"),
                (
                    ~secret.rlike(_PLACEHOLDER_PATTERN)
                    & (entropy(secret) >= config.min_entropy)
                ).alias("looks_live"),
            )

        assigned_value = when(
            span["kind"] == "assign",
            regexp_extract(span["value"], _ASSIGNMENT_PATTERN, 1),
        )
        return bind_once(
            assigned_value.otherwise(regexp_replace(span["value"], r"\s+", "")),
            build_struct,
        )

    repository = col(config.repository)
    owner = col(config.owner) if config.owner else substring_index(repository, "/", 1)
    df = documents.select(
        "doc_id",
        repository.alias("repository"),
        owner.alias("owner"),
        sanitize_text().alias("text"),
    )
    candidates = transform(_find_secret_spans(col("text")), to_candidate)
    return df.withColumns(
        {"row": monotonically_increasing_id(), "candidates": candidates}
    ).drop("text")


def _find_secret_spans(text: Column) -> Column:
    matchers = STRICT_MATCHERS + CANDIDATE_MATCHERS
    prefiltered_spans = find_spans(
        (matcher for matcher in matchers if matcher.kind in _PREFILTER_PATTERNS), text
    )
    other_spans = find_spans(
        (matcher for matcher in matchers if matcher.kind not in _PREFILTER_PATTERNS),
        text,
    )
    return concat(
        when(text.rlike(_COMBINED_PREFILTER), prefiltered_spans).otherwise(array()),
        other_spans,
    )
