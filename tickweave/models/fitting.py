"""Steps that every model goes through: vectors, a repeatable training layout, and class probabilities."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickweave.functions.numbers import indicator, is_finite
from tickweave.operators.predictions import positive_probability
from tickweave.workspace import checkpoint, create_scratch_dir

# Every pass of a fit runs a task per partition, so partitions should be neither tiny nor huge. A forest grows
# all its trees in each pass, which makes a task worthwhile for far fewer rows.
_MIN_FOREST_ROWS = 2_000
_MIN_PARTITION_ROWS = 15_000
_MAX_PARTITION_ROWS = 500_000
# Partitions stay at their least size up to this many. It is fixed, since a seeded fit must not vary with the cluster.
_SMALL_PARTITIONS = 8


class InsufficientDataError(Exception):
    """The data at hand is too little to fit a model."""


def filter_complete_rows(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """The rows whose features are all finite, with the features as doubles. A flag is 1 if true, else 0."""
    types = dict(rows.dtypes)
    numbers = {
        name: (
            indicator(col(name))
            if types[name] == "boolean"
            else col(name).cast("double")
        )
        for name in features
        if types[name] != "double"
    }
    return rows.withColumns(numbers).filter(
        reduce(operator.and_, map(is_finite, features))
    )


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the column ``features`` to complete rows."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def as_binary_label(column: str) -> Column:
    """The column as ``label``, declared to have two classes even if the training rows show only one."""
    return col(column).alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )


def checkpoint_training_rows(
    rows: DataFrame, key: Sequence[str], estimator: Estimator
) -> DataFrame:
    """Training rows checkpointed in a layout that follows from their unique ``key``; refuses an empty table.

    Trees draw their samples by partition and position, so fixing both makes a seeded fit repeatable. The
    checkpoint lets a lost partition be read back as it was, and keeps the plan that made the rows out of
    the hundreds of tasks that each partition goes through.
    """
    count = rows.count()
    if not count:
        raise InsufficientDataError("there are no training rows")
    is_forest = isinstance(estimator, RandomForestClassifier | RandomForestRegressor)
    worthwhile = math.ceil(
        count / (_MIN_FOREST_ROWS if is_forest else _MIN_PARTITION_ROWS)
    )
    partitions = max(
        min(worthwhile, _SMALL_PARTITIONS), math.ceil(count / _MAX_PARTITION_ROWS)
    )
    return checkpoint(rows.repartition(partitions, *key).sortWithinPartitions(*key))


def fit(
    estimator: Estimator, rows: DataFrame, key: Sequence[str] = ("row_num",)
) -> Model:
    """Fit on rows that have ``features``, ``label`` and a unique ``key``."""
    model = estimator.fit(
        checkpoint_training_rows(rows.select(*key, "features", "label"), key, estimator)
    )
    if not getattr(model, "hasSummary", False):
        return model
    # A training summary takes the session into every scoring task, which fails once it has used an Observation.
    # A saved model has none.
    path = f"{create_scratch_dir(rows.sparkSession, 'model')}/saved"
    model.write().session(rows.sparkSession).save(path)
    return model.read().session(rows.sparkSession).load(path)


def get_training_rows(split: DataFrame) -> DataFrame:
    """The rows of a split that a model may learn from."""
    return split.filter(~col("is_test"))


def classify(model: Model, rows: DataFrame) -> DataFrame:
    """Add ``probability``, a list for classes 0 and 1, and ``prediction``, 1 where class 1 is more likely."""
    scored = model.transform(rows).withColumn(
        "probability", vector_to_array(col("probability"))
    )
    return scored.withColumn("prediction", indicator(positive_probability() > 0.5))
