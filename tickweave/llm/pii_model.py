"""Gradient-boosted tree classifier for PII candidates, with calibrated probabilities and per-kind thresholds."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    exists,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tickweave.functions.numbers import indicator
from tickweave.llm.documents import text_key, sanitize_text
from tickweave.llm.pii_candidates import CANDIDATE_DETECTORS, PII_KINDS, features
from tickweave.llm.pii_examples import generate_synthetic_examples
from tickweave.llm.spans import find_spans
from tickweave.models.fitting import InsufficientDataError, as_binary_label
from tickweave.workspace import materialize

MAX_TRAINING_CANDIDATES = 50_000

_GBT_PARAMS = {
    "maxIter": 20,
    "maxDepth": 5,
    "stepSize": 0.3,
    "minInstancesPerNode": 5,
    "seed": 42,
}
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_THRESHOLDS = [step / 20 for step in range(1, 20)]


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble as SQL over ``{features}``, with Platt scaling parameters and per-kind probability thresholds.

    It holds only strings and numbers, so it can be fully serialized with ``dataclasses.asdict``.
    """

    margin: str
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def chance_sql(self, features_sql: str) -> str:
        """Return SQL for the probability that a candidate is PII, given SQL for its feature array."""
        margin_sql = self.margin.format(features=features_sql)
        return (
            f"1 / (1 + exp(-({self.slope!r}D * ({margin_sql}) + {self.intercept!r}D)))"
        )


def fit_pii_model(
    labelled_df: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Fit on rows of ``text`` and ground-truth ``spans``, using at most ``max_candidates`` hash-sampled candidates.

    A candidate is positive if a labelled span has the same kind and offsets. The trees are trained on 75% of the texts.
    The rest are used for calibration and to pick each kind's lowest-cost threshold, where a false negative counts as
    ``false_negative_cost`` false positives. Raises ``InsufficientDataError`` unless both splits contain both classes.
    """
    sample = materialize(
        _sample_labelled_candidates(labelled_df, max_candidates), "pii-candidates"
    ).coalesce(1)
    if sample.select("calibrates", "label").distinct().count() < 4:
        raise InsufficientDataError(
            "true and false candidates are needed, both for the trees and for their calibration"
        )

    feature_vector = array_to_vector(col("numbers")).alias("features")
    train_df = sample.filter(~col("calibrates")).select(
        feature_vector, as_binary_label("label")
    )
    margin_sql = _build_margin_sql(GBTClassifier(**_GBT_PARAMS).fit(train_df))
    calibration_df = sample.filter("calibrates").withColumn(
        "margin", F.expr(margin_sql.format(features="numbers"))
    )
    calibration_df = materialize(calibration_df, "pii-margins").coalesce(1)
    margins = calibration_df.select(
        array_to_vector(array("margin")).alias("features"), "label"
    )
    platt_model = LogisticRegression(regParam=0.001, maxIter=20).fit(margins)
    calibrated_model = PiiModel(
        "margin", float(platt_model.coefficients[0]), platt_model.intercept, {}
    )
    scored_df = calibration_df.withColumn(
        "chance", F.expr(calibrated_model.chance_sql(""))
    )
    return replace(
        calibrated_model,
        margin=margin_sql,
        thresholds=_tune_thresholds(scored_df, false_negative_cost),
    )


@lru_cache(maxsize=1)
def built_in_model(spark: SparkSession) -> PiiModel:
    """Return the model fitted on the synthetic examples. It is corpus-independent, so it is cached per session."""
    return fit_pii_model(generate_synthetic_examples(spark))


def _sample_labelled_candidates(
    labelled_df: DataFrame, max_candidates: int
) -> DataFrame:
    def span_key(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    texts = labelled_df.select(
        sanitize_text().alias("text"), text_key().alias("key"), "spans"
    )
    candidates = texts.select(
        "key",
        "spans",
        explode(find_spans(CANDIDATE_DETECTORS, col("text"))).alias("found"),
    )
    candidate = col("found")
    sample = candidates.orderBy(xxhash64("key", candidate)).limit(max_candidates)
    return sample.select(
        "found.kind",
        features(candidate).alias("numbers"),
        indicator(
            exists("spans", lambda span: span_key(span) == span_key(candidate))
        ).alias("label"),
        (col("key") % 4 == 0).alias("calibrates"),
    )


def _tune_thresholds(
    scored_df: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Pick each kind's lowest-cost threshold, using the Bayes-optimal one to break ties and for unseen kinds."""
    bayes_threshold = 1 / (1 + false_negative_cost)
    threshold = col("threshold")
    label = col("label")
    cost = when(col("chance") >= threshold, 1 - label).otherwise(
        false_negative_cost * label
    )
    grid_df = scored_df.withColumn("threshold", explode(lit(_THRESHOLDS)))
    costs = grid_df.groupBy("kind", "threshold").agg(F.sum(cost).alias("cost"))
    best_thresholds = costs.groupBy("kind").agg(
        min_by(threshold, struct("cost", F.abs(threshold - bayes_threshold), threshold))
    )
    return dict.fromkeys(PII_KINDS, bayes_threshold) | dict(best_thresholds.collect())


def _build_margin_sql(model: GBTClassificationModel) -> str:
    def node_to_sql(lines: Iterator[str]) -> str:
        line = next(lines)
        if not (split := _TREE_SPLIT_PATTERN.fullmatch(line)):
            return f"{float(line.removeprefix('Predict: '))!r}D"
        return f"if({{features}}[{split[1]}] <= {float(split[2])!r}D, {node_to_sql(lines)}, {node_to_sql(lines)})"

    tree_exprs = (
        node_to_sql(iter(re.findall(r"If \(.*|Predict: .*", tree.toDebugString)))
        for tree in model.trees
    )
    return " + ".join(
        f"{weight!r}D * {expr}"
        for weight, expr in zip(model.treeWeights, tree_exprs, strict=True)
    )
