"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is met with full copies of all its documents, plus a fixed-size sample for the remainder. Sizes
are measured in words, since a fixed number of documents of very different lengths would miss the target widely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from tickweave.llm.documents import (
    WORD_PATTERN,
    wrap_in_struct,
    text_key,
    sanitize_text,
)
from tickweave.llm.prefix_sums import with_prefix_sums
from tickweave.workspace import materialize

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``budget`` times the corpus word count, with at most ``max_copies`` copies per document.

    ``weights`` adds a ``weight`` column to a DataFrame with one row per ``source``. A document's inclusion probability is
    proportional to its size raised to ``size_exponent``: at 1 the longest documents are selected with certainty, and at 0
    sampling is uniform within each source.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_copies: int = 2
    size_exponent: float = 1.0
    seed: int = 42


def named_weights(weights: dict[str, float], default: float = 0.0) -> WeightFunction:
    """Return a function that assigns weights by source name, using ``default`` for unlisted and null sources."""
    lookup = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(lookup, "source"), lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, [], [asc_nulls_last("source")], {"rank": lit(1)}
        )
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), weight_index)
        ).drop("rank")

    return assign_weights


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``chance``, ``copies`` and ``taken`` per row.

    Targets are proportional to the weights and capped at ``max_copies`` times the source size, with any excess
    redistributed by weight. Each source's sampled word count is within half a document of its target. The plan depends
    only on the rows and the seed. A null source is treated like any other. Null or empty text has size 0 and is included
    only in the full copies. Rows with the same id, source and text are sampled as one unit. Empty input gives an empty plan.
    """
    rows = _sample_units(documents, config).withColumn(
        "row", explode(sequence(lit(1), "rows"))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return rows.select(
        "unit.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "chance",
        "copies",
        sampled_words,
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row as many times as ``plan_mix`` specifies, preserving all columns."""
    copies = materialize(
        _sample_units(documents, config)
        .filter(col("copies") > 0)
        .select("unit", "copies"),
        "copies",
    )
    sampled = (
        wrap_in_struct(documents)
        .withColumn("unit", _unit(col("document")))
        .join(copies, "unit")
    )
    return sampled.select(inline(array_repeat("document", col("copies").cast("int"))))


def _unit(document: Column) -> Column:
    content_hash = xxhash64(document["source"], text_key(document["text"]))
    return struct(document["doc_id"].alias("doc_id"), content_hash.alias("content"))


def _sample_units(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Rank each source's units by random odds / inclusion odds, and select the prefix closest in size to the remainder."""
    units = _build_sampling_units(documents, config)
    sources = _compute_source_targets(units, config)
    groups = units.groupBy("origin", "importance").agg(
        F.sum("words").alias("cap"), F.sum("rate").alias("rate")
    )
    budgets = sources.select("origin", col("remainder").alias("budget"), "total_rate")
    levels = _solve_water_filling(groups.join(budgets, "origin"), ["origin"])
    sources = materialize(sources.join(levels, "origin", "left"), "sources")

    inclusion_prob = least(lit(1.0), coalesce("level", lit(0.0)) * col("importance"))
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(config.seed), "unit"), 12) + 0.5
    ) / 2**52
    odds_ratio = try_divide(
        uniform_draw * (1 - inclusion_prob), (1 - uniform_draw) * inclusion_prob
    )
    scored = units.join(sources, "origin").withColumns(
        {"chance": inclusion_prob, "odds_ratio": odds_ratio}
    )
    order_by = [asc_nulls_last("odds_ratio"), "unit"]
    ranked = with_prefix_sums(
        scored, ["origin"], order_by, {"words_before": col("words")}
    )
    within_budget = col("words_before") + col("words") / 2 <= col("remainder")
    return ranked.withColumn(
        "copies",
        col("whole_copies") + (within_budget & (col("words") > 0)).cast("long"),
    )


def _build_sampling_units(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the sampling units, dropping the text. ``origin`` wraps the source in a struct as a null-safe join key."""
    word_counts = wrap_in_struct(documents).select(
        _unit(col("document")).alias("unit"),
        struct("document.source").alias("origin"),
        regexp_count(sanitize_text("document.text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    units = word_counts.groupBy("unit", "origin", "size").agg(count("*").alias("rows"))
    words = col("size") * col("rows")
    importance = F.pow(greatest("size", lit(1)), config.size_exponent)
    measures = {"words": words, "importance": importance, "rate": importance * words}
    return materialize(units.withColumns(measures), "sizes")


def _compute_source_targets(units: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count and split it into full copies of the source plus a remainder."""
    sizes = units.groupBy("origin").agg(
        F.sum("words").alias("source_size"), F.sum("rate").alias("total_rate")
    )
    sources = config.weights(sizes.withColumn("source", col("origin.source")))
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    sources = materialize(
        sources.withColumns({"rate": weight, "cap": size * config.max_copies}),
        "weights",
    )
    total_words, total_weight = (
        sources.agg(F.sum(size), F.sum("rate")).fillna(0).first()
    )
    with_budget = sources.withColumns(
        {"budget": lit(config.budget * total_words), "total_rate": lit(total_weight)}
    )
    target = least(
        (_solve_water_filling(with_budget, []).first()["level"] or 0.0) * col("rate"),
        col("cap").cast("double"),
    )
    whole_copies = coalesce(floor(try_divide(target, size)), lit(0))
    target_columns = {
        "target": target,
        "whole_copies": whole_copies,
        "remainder": target - whole_copies * size,
    }
    return sources.withColumns(target_columns).select(
        "origin", "source_size", "total_rate", *target_columns
    )


def _solve_water_filling(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, find the ``level`` at which the sum of ``min(level * rate, cap)`` over items equals ``budget``.

    Items saturate in order of ``cap / rate``. Treating those before a given item as saturated and the rest as uncapped
    gives a lower bound on the level. The bound is exact for one item, so the solution is the maximum over all items.
    """
    sum_columns = {"full": col("cap"), "full_rate": col("rate")}
    order_by = [col("cap") / col("rate"), "origin"]
    cumulative = with_prefix_sums(
        items.filter(col("rate") > 0), keys, order_by, sum_columns
    )
    level = (col("budget") - col("full")) / greatest(
        col("total_rate") - col("full_rate"), "rate"
    )
    return cumulative.groupBy(*keys).agg(F.max(level).alias("level"))
