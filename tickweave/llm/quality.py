"""Quality filtering: reject texts whose character or common-word distributions match no language in the corpus."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    percentile,
    row_number,
    sort_array,
    struct,
)

from tickweave.llm.documents import wrap_in_struct, text_key, sanitize_text
from tickweave.llm.tasks import (
    Batches,
    limit_batch_bytes,
    slice_by_bytes,
    map_batches,
    ship_library,
)
from tickweave.llm.text_statistics import (
    CHARACTER_CLASSES,
    TextStatistics,
    is_first_pair_occurrence,
)
from tickweave.workspace import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
POOLED_LANG = "*"

_VERDICT_SCHEMA = ", ".join(f"{name} bigint" for name in BASE_COUNTS) + (
    ", base_failed boolean, kept boolean, char_distance double, word_distance double, nearest_lang string"
)
_BATCH_BYTES = 3 << 20
_PROPORTION_BINS = 1000
# Corpus proportion at which a language's reference is shared by all texts and a duplicated text is a heavy hitter.
_MIN_SIGNIFICANT_PROPORTION = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and both Jensen-Shannon distances, with the minimum lengths for comparison."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.30
    max_word_distance: float = 0.30
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    common_words: int = 24
    min_reference_texts: int = 5

    def base_failed(self, stats: TextStatistics) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        is_repetitive = (
            100 * stats.n_repeat_words > self.max_repeated_percent * stats.n_words
        )
        return (stats.n_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and common ``words``, with a final bin for other words."""

    lang: str
    class_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class ReferenceSet:
    """Shared references used for every text, and a table of rare references used only for their own ``lang``."""

    shared: tuple[LanguageReference, ...]
    rare: DataFrame | None = None


def fit_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> ReferenceSet:
    """Fit a reference for each ``lang`` with ``min_reference_texts``, using all its documents that pass the base rules.

    To keep low-quality text from skewing the references, class proportions are medians across documents, common words
    are ranked by document frequency, and a text whose duplicates exceed 0.1% of the corpus is counted once. A reference
    is shared only if its language has at least 0.1% of the distinct texts, so a few junk texts with their own label
    cannot let other junk pass. If no language qualifies, one ``POOLED_LANG`` reference is fitted on all languages
    combined. A null language is treated as ''.
    """
    df = documents.select("doc_id", _normalize_language().alias("lang"), "text")
    languages, heavy_hitters = _compute_corpus_stats(df, rules)
    schema = "lang string, word string, char_class bigint, share bigint, texts bigint, uses bigint"
    feature_counts = map_batches(
        _deduplicate_heavy_hitters(df, heavy_hitters),
        partial(_count_language_features, rules=rules),
        schema,
    )
    feature_counts = materialize(
        _merge_feature_counts(feature_counts), "language-tallies"
    )
    profiles = materialize(
        _build_language_profiles(feature_counts, rules).join(languages, "lang"),
        "language-profiles",
    )
    shared = profiles.where("notable").collect()
    shared = (
        shared
        or _build_language_profiles(
            _merge_feature_counts(feature_counts.withColumn("lang", lit(POOLED_LANG))),
            rules,
        ).collect()
    )
    rare = profiles.where(~col("notable")).drop("notable")
    return ReferenceSet(
        tuple(map(_build_reference, sorted(shared))), None if rare.isEmpty() else rare
    )


def assess_documents(
    documents: DataFrame, references: ReferenceSet, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept``, both distances and ``nearest_lang``.

    A text is kept if it passes the base rules and is close enough to its own language's reference, if there is one, or
    to any shared reference. Each histogram's divergence is corrected for sampling bias at that text length and divided
    by its squared threshold, and the two scores must sum to at most 1. A distance is null and never causes a rejection
    if the text is below its minimum length or the corpus is too small to fit any reference. Null or empty texts fail
    the base rules, long texts are not truncated, and duplicate rows get the same verdict.
    """
    return _with_verdict(documents, references, rules).select(
        "document.doc_id", "verdict.*"
    )


def drop_low_quality(
    documents: DataFrame, references: ReferenceSet, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_documents`` keeps, with all their columns. Only rare languages require a join."""
    return (
        _with_verdict(documents, references, rules)
        .where(col("verdict.kept"))
        .select("document.*")
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: Sequence[float]
) -> np.ndarray:
    """Compute the distance from each row of counts to a reference distribution: 0 if identical, 1 if disjoint."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.asarray(reference_probs)
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def _normalize_language(lang_col: str = "lang") -> Column:
    return make_valid_utf8(coalesce(lang_col, lit("")))


def _to_proportions(values: Sequence[float]) -> tuple[float, ...]:
    return tuple(value / sum(values) for value in values)


def _compute_corpus_stats(
    df: DataFrame, rules: QualityRules
) -> tuple[DataFrame, dict[int, int | None]]:
    """Return the languages with enough distinct texts, and a map from heavy-hitter text key to representative id."""
    grouped = df.groupBy("lang", text_key().alias("key"))
    distinct_texts = grouped.agg(
        count("*").alias("copies"), F.min("doc_id").alias("id")
    )
    distinct_texts = materialize(distinct_texts, "distinct-texts")
    n_distinct, n_total = (
        distinct_texts.agg(count("*"), F.sum("copies")).fillna(0).first()
    )
    languages = (
        distinct_texts.groupBy("lang")
        .count()
        .where(col("count") >= rules.min_reference_texts)
    )
    languages = languages.select(
        "lang",
        (col("count") >= _MIN_SIGNIFICANT_PROPORTION * n_distinct).alias("notable"),
    )
    return languages, dict(
        distinct_texts.where(
            col("copies") > max(1, _MIN_SIGNIFICANT_PROPORTION * n_total)
        )
        .select("key", "id")
        .collect()
    )


def _deduplicate_heavy_hitters(
    df: DataFrame, heavy_hitters: dict[int, int | None]
) -> DataFrame:
    """Return ``lang`` and ``text``, keeping one row per heavy hitter even if its representative id is duplicated."""
    columns = ("lang", sanitize_text().alias("text"))
    is_heavy_hitter = text_key().isin(list(heavy_hitters))
    is_representative = col("doc_id").isin(list(heavy_hitters.values())) | isnull(
        "doc_id"
    )
    representatives = (
        df.where(is_representative & is_heavy_hitter).select(*columns).distinct()
    )
    return df.where(~is_heavy_hitter).select(*columns).union(representatives)


def _count_language_features(
    batches: Batches, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield per-language histograms of character class proportions, and each word's document and term frequency."""

    def build_batch(lang: pa.Scalar, **columns: object) -> pa.RecordBatch:
        n_rows = len(columns["texts"])
        null_columns = dict.fromkeys(
            ("char_class", "share", "texts", "uses"), pa.nulls(n_rows, pa.int64())
        )
        return pa.record_batch(
            {"lang": pa.repeat(lang, n_rows), "word": pa.nulls(n_rows, pa.string())}
            | null_columns
            | columns
        )

    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        for lang in batch["lang"].unique():
            stats = TextStatistics(batch["text"].filter(pc.equal(batch["lang"], lang)))
            passed = ~rules.base_failed(stats)
            counts = stats.class_counts[passed]
            bins = (
                counts
                * _PROPORTION_BINS
                // np.maximum(counts.sum(axis=1, keepdims=True), 1)
            )
            bin_keys, doc_counts = np.unique(
                bins * len(CHARACTER_CLASSES) + np.arange(counts.shape[1]),
                return_counts=True,
            )
            proportion_bin, char_class = np.divmod(bin_keys, len(CHARACTER_CLASSES))
            yield build_batch(
                lang, char_class=char_class, share=proportion_bin, texts=doc_counts
            )

            (term_ids, terms), word_mask = stats.terms, passed[stats.word_owner]
            term_counts = np.bincount(term_ids[word_mask], minlength=len(terms))
            doc_counts = np.bincount(
                term_ids[
                    word_mask & is_first_pair_occurrence(stats.word_owner, term_ids)
                ],
                minlength=len(terms),
            )
            yield build_batch(
                lang, word=terms, texts=doc_counts, uses=term_counts
            ).filter(term_counts > 0)


def _merge_feature_counts(feature_counts: DataFrame) -> DataFrame:
    grouped = feature_counts.groupBy("lang", "word", "char_class", "share")
    return grouped.agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses"))


def _build_language_profiles(
    feature_counts: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute class ``medians``, ``common`` words and total word count (``uses``) per language with enough texts."""

    def collect_sorted(*columns: str) -> Column:
        return sort_array(collect_list(struct(*columns)))

    classes = feature_counts.where(isnull("word"))
    words = feature_counts.where(isnotnull("word"))
    median = percentile("share", 0.5, col("texts")).alias("median")
    medians = classes.groupBy("lang", "char_class").agg(
        median, F.sum("texts").alias("texts")
    )
    medians = medians.where(col("texts") >= rules.min_reference_texts)
    medians = medians.groupBy("lang").agg(
        collect_sorted("char_class", "median")["median"].alias("medians")
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("texts"), desc("uses"), "word")
    )
    ranked_words = words.where(col("word").rlike(r"\p{L}")).select(
        "lang", rank.alias("rank"), "word", "uses"
    )
    common_words = ranked_words.where(col("rank") <= rules.common_words)
    common_words = common_words.groupBy("lang").agg(
        collect_sorted("rank", "word", "uses").alias("common")
    )
    totals = words.groupBy("lang").agg(F.sum("uses").alias("uses"))
    return medians.join(totals, "lang").join(common_words, "lang", "left")


def _build_reference(profile: Mapping) -> LanguageReference:
    word_counts = {row["word"]: row["uses"] for row in profile["common"] or ()}
    class_probs = _to_proportions([median + 0.1 for median in profile["medians"]])
    word_probs = _to_proportions(
        [*word_counts.values(), profile["uses"] - sum(word_counts.values())]
    )
    return LanguageReference(
        profile["lang"], class_probs, tuple(word_counts), word_probs
    )


def _with_verdict(
    documents: DataFrame, references: ReferenceSet, rules: QualityRules
) -> DataFrame:
    """Wrap each row in a ``document`` struct and add its ``verdict``."""
    shared = references.shared

    def evaluate(texts: pa.Array, candidates: Sequence[LanguageReference]) -> pa.Array:
        return pa.concat_arrays(
            [
                _evaluate_texts(texts[chunk], candidates, rules)
                for chunk in slice_by_bytes(texts, _BATCH_BYTES)
            ]
        )

    def evaluate_with_shared(texts: pa.Array) -> pa.Array:
        return evaluate(texts, shared)

    def evaluate_with_shared_and_rare(texts: pa.Array, profiles: pa.Array) -> pa.Array:
        lang_ids = (
            pc.struct_field(profiles, "lang")
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        sort_order, verdicts = np.argsort(lang_ids), []
        for indices in np.split(
            sort_order, np.flatnonzero(np.diff(lang_ids[sort_order])) + 1
        ):
            profile = profiles[indices[0]].as_py()
            verdicts.append(
                evaluate(
                    texts.take(indices),
                    (*shared, _build_reference(profile)) if profile else shared,
                )
            )
        return pa.concat_arrays(verdicts).take(np.argsort(sort_order))

    def apply_verdict_udf(
        df: DataFrame, func: Callable[..., pa.Array], *columns: str
    ) -> DataFrame:
        # Mark the UDF nondeterministic so Spark does not re-evaluate it in each filter on its result.
        verdict = arrow_udf(func, _VERDICT_SCHEMA).asNondeterministic()(
            sanitize_text("document.text"), *columns
        )
        return df.select("document", verdict.alias("verdict"))

    ship_library(documents.sparkSession)
    if references.rare is None:
        return apply_verdict_udf(wrap_in_struct(documents), evaluate_with_shared)
    is_shared = _normalize_language().isin([reference.lang for reference in shared])
    profiles = references.rare.select(struct("*").alias("profile"))
    rare_documents = wrap_in_struct(documents.where(~is_shared))
    rare_documents = rare_documents.join(
        profiles, _normalize_language("document.lang") == col("profile.lang"), "left"
    )
    return apply_verdict_udf(
        wrap_in_struct(documents.where(is_shared)), evaluate_with_shared
    ).union(apply_verdict_udf(rare_documents, evaluate_with_shared_and_rare, "profile"))


def _evaluate_texts(
    texts: pa.Array, references: Sequence[LanguageReference], rules: QualityRules
) -> pa.Array:
    stats, n_texts = TextStatistics(texts), len(texts)
    (term_ids, terms), class_counts = stats.terms, stats.class_counts
    vocabulary = pa.array(
        sorted({word for reference in references for word in reference.words}),
        pa.string(),
    )
    vocab_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
    text_idx = stats.word_owner[vocab_idx >= 0]
    vocab_idx = vocab_idx[vocab_idx >= 0]

    languages = pa.array([reference.lang for reference in references], pa.string())
    best_scores = np.full(n_texts, np.inf if references else 0.0)
    nearest_idx = np.full(n_texts, -1)
    best_distances = np.full((2, n_texts), np.nan)
    for i, reference in enumerate(references):
        n_bins = len(reference.word_shares)
        vocab_to_bin = (
            pc.index_in(vocabulary, pa.array(reference.words, pa.string()))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        word_counts = np.bincount(
            text_idx * n_bins + vocab_to_bin[vocab_idx], minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)
        word_counts[:, -1] = stats.n_words - word_counts[:, :-1].sum(axis=1)
        char_result = _score_distances(
            class_counts,
            reference.class_shares,
            rules.max_char_distance,
            rules.min_chars_to_compare,
        )
        word_result = _score_distances(
            word_counts,
            reference.word_shares,
            rules.max_word_distance,
            rules.min_words_to_compare,
        )
        distances = np.stack([char_result[0], word_result[0]])
        scores = char_result[1] + word_result[1]
        is_closer = scores < best_scores
        nearest_idx[is_closer], best_distances[:, is_closer], best_scores[is_closer] = (
            i,
            distances[:, is_closer],
            scores[is_closer],
        )

    base_failed = rules.base_failed(stats)
    verdict = {name: getattr(stats, name) for name in BASE_COUNTS} | {
        "base_failed": base_failed,
        "kept": ~base_failed & (best_scores <= 1),
        "char_distance": pa.array(best_distances[0], from_pandas=True),
        "word_distance": pa.array(best_distances[1], from_pandas=True),
        "nearest_lang": languages.take(
            pa.array(nearest_idx, mask=np.isnan(best_distances).all(axis=0))
        ),
    }
    return pa.record_batch(verdict).to_struct_array()


def _score_distances(
    counts: np.ndarray,
    reference_probs: Sequence[float],
    max_distance: float,
    min_length: int,
) -> tuple[np.ndarray, ...]:
    """Return each text's distance (NaN if too short) and its bias-corrected divergence over ``max_distance**2``."""
    length = counts.sum(axis=1)
    distance = np.where(
        length >= max(min_length, 1),
        jensen_shannon_distance(counts, reference_probs),
        np.nan,
    )
    # The expected divergence between a distribution over k values and n samples from it is (k - 1) / (8 n ln 2).
    sampling_bias = (len(reference_probs) - 1) / (
        8 * math.log(2) * np.maximum(length, 1)
    )
    return distance, np.fmax(distance**2 - sampling_bias, 0) / max_distance**2
