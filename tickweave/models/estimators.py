"""Estimators and their hyperparameters. All expect ``features`` and ``label`` columns."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from tickweave.models.logistic import ScaledLogistic
from tickweave.operators.predictions import (
    BOOSTED_TREES,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from tickweave.operators.splits import SEED


def build_classifiers() -> dict[str, Estimator]:
    """Return the candidate classifiers for direction and spike labels, keyed by name."""
    return {
        LOGISTIC_REGRESSION: ScaledLogistic(),
        RANDOM_FOREST: RandomForestClassifier(numTrees=80, maxDepth=6, seed=SEED),
        BOOSTED_TREES: GBTClassifier(maxIter=50, maxDepth=4, seed=SEED),
    }


def build_volatility_regressors() -> dict[str, Estimator]:
    """Return the candidate regressors for realized volatility, keyed by name."""
    return {
        # Leave cacheNodeIds off: one id per row per tree would nearly triple the data a task reads on each pass.
        RANDOM_FOREST: RandomForestRegressor(numTrees=120, maxDepth=8, seed=SEED),
        BOOSTED_TREES: GBTRegressor(maxIter=80, maxDepth=5, seed=SEED),
    }


def build_price_regressor() -> Estimator:
    """Return the random forest regressor for daily prices."""
    return RandomForestRegressor(numTrees=20, seed=SEED)
