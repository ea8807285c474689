"""Linear models trained with Spark ML and scored with native column expressions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAR_SCHEMA = "intercept double, coefficients map<string, double>"


class LinearModel(NamedTuple):
    """An intercept and coefficients keyed by feature column name."""

    intercept: float
    coefficients: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (
            F.col(name) * value for name, value in sorted(self.coefficients.items())
        )
        return sum(terms, F.lit(self.intercept))


def train_linear_model(
    estimator: Estimator, train_df: DataFrame, features: list[str]
) -> LinearModel:
    """Fit a linear estimator to the given feature columns."""
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    coefficients = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, coefficients, strict=True)))


def sigmoid(value: Column) -> Column:
    """Apply the standard logistic function."""
    return 1.0 / (1.0 + F.exp(-value))
