"""Logistic regression on features scaled to unit standard deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, lit, log1p

# Logistic models minimize: mean loss + L2_PENALTY / 2 * sum of squared coefficients.
L2_PENALTY = 0.01
MAX_ITERATIONS = 50


def build_scaler() -> StandardScaler:
    """Return a scaler that divides by the sample standard deviation without centering. Constant features become 0."""
    return StandardScaler(
        inputCol="features", outputCol="scaled_features", withMean=False
    )


def sigmoid(margin: Column) -> Column:
    """Convert a margin (log-odds) to the probability of class 1."""
    return 1 / (1 + exp(-margin))


class ScaledLogistic(Estimator):
    """An estimator that fits a feature scaler and then an L2-regularized logistic regression on the same data."""

    def _fit(self, dataset: DataFrame) -> ScaledLogisticModel:
        scaler = build_scaler().fit(dataset)
        regression = LogisticRegression(
            featuresCol="scaled_features", regParam=L2_PENALTY, maxIter=MAX_ITERATIONS
        )
        # Adding 0.0 drops the two-class metadata, which would make Spark treat all-0 labels as all-1.
        model = regression.fit(
            scaler.transform(dataset).withColumn("label", col("label") + 0.0)
        )
        return ScaledLogisticModel(
            scaler.std.tolist(), model.coefficients.toArray().tolist(), model.intercept
        )


class ScaledLogisticModel(Model):
    """A fitted logistic model that applies feature scaling and coefficients in a single column expression."""

    def __init__(
        self,
        deviations: Sequence[float],
        coefficients: Sequence[float],
        intercept: float,
    ) -> None:
        super().__init__()
        self.deviations = deviations
        self.coefficients = coefficients
        self.intercept = intercept

    def objective(self, df: DataFrame) -> float:
        """Return the mean logistic loss on ``df`` plus the L2 penalty."""
        neg_signed_margin = col("margin") * (1 - 2 * col("label"))
        loss = greatest(neg_signed_margin, lit(0.0)) + log1p(
            exp(-F.abs(neg_signed_margin))
        )
        penalty = (
            L2_PENALTY / 2 * sum(coefficient**2 for coefficient in self.coefficients)
        )
        return self.transform(df).agg(avg(loss)).first()[0] + penalty

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_params = enumerate(zip(self.coefficients, self.deviations, strict=True))
        terms = (
            col("_values")[index] * (weight / stddev)
            for index, (weight, stddev) in feature_params
            if stddev
        )
        probability = sigmoid(col("margin"))
        return (
            dataset.withColumn("_values", vector_to_array(col("features")))
            .withColumn("margin", sum(terms, start=lit(self.intercept)))
            .withColumn(
                "probability", array_to_vector(array(1 - probability, probability))
            )
            .drop("_values")
        )
