"""Regression hyperparameters and the fitted linear model."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, size, sqrt, when

from tallyfit.errors import StoredStateError
from tallyfit.functions.vectors import is_finite_vector, weighted_sum
from tallyfit.learning.expansion import Expansion
from tallyfit.sources.journal import Journal


@dataclass(frozen=True)
class Regression:
    """Hyperparameters for regularised least squares with an unpenalised intercept. Minimises::

        mse / 2 + penalty * (l1_ratio * sum(|b|) + (1 - l1_ratio) / (2 * sd_y) * sum(b^2))

    where each b is a weight times its term's standard deviation, and sd_y is the label's standard
    deviation. This matches the objective of ``pyspark.ml.regression.LinearRegression``.
    ``max_iterations`` limits the number of passes that iterative solvers make over the data.
    """

    penalty: float
    l1_ratio: float = 0.0
    expansion: Expansion = Expansion.LINEAR
    max_iterations: int = 50

    def __post_init__(self):
        if self.penalty < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                "penalty must not be negative, and l1_ratio must lie in [0, 1]"
            )


# Hyperparameter presets for the standard models.
RIDGE = Regression(penalty=0.1)
INTERACTION = Regression(
    penalty=1e-10, expansion=Expansion.PRODUCTS, max_iterations=500
)
POLYNOMIAL = Regression(
    1e-10, l1_ratio=0.2, expansion=Expansion.POLYNOMIAL, max_iterations=500
)


@dataclass(frozen=True)
class LinearModel:
    """A linear model that scores raw features using a feature expansion and per-term weights.

    Takes ``width`` features and predicts the label minus ``label_shift``.
    """

    width: int
    weights: tuple[float, ...]
    intercept: float = 0.0
    expansion: Expansion = Expansion.LINEAR
    label_shift: float = 0.0

    def accepts(self) -> Column:
        """Return a predicate for rows whose ``features`` are finite and match the model's width."""
        return is_finite_vector("features") & (size("features") == self.width)

    def prediction(self) -> Column:
        """Return an expression that predicts the shifted label for rows the model accepts."""
        if self.expansion is Expansion.LINEAR:
            return weighted_sum("features", self.weights) + self.intercept

        # Prepend a 1 to the features and evaluate x' M x to avoid materialising the expanded terms.
        matrix = np.zeros((self.width + 1, self.width + 1))
        matrix[tuple(zip(*self.expansion.terms(self.width)))] = self.weights
        matrix[0, 0] = self.intercept

        @arrow_udf("double")
        def quadratic_form(features: pa.Array) -> pa.Array:
            x = np.insert(
                features.flatten().to_numpy().reshape(-1, len(matrix) - 1), 0, 1, axis=1
            )
            values = np.einsum("ij,ij->i", x @ matrix, x)
            nulls = pa.nulls(len(features), pa.float64())
            return pc.replace_with_mask(nulls, features.is_valid(), values)

        return quadratic_form(when(self.accepts(), col("features")))

    def transform(self, points: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from ``features``."""
        return points.withColumn("prediction", self.prediction())

    def numbered_weights(self) -> list[tuple[int, float]]:
        """Return ``(index, weight)`` pairs, with the intercept at index 0."""
        return list(enumerate((self.intercept, *self.weights)))

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> "LinearModel":
        converted = {
            "weights": tuple(data["weights"]),
            "expansion": Expansion(data["expansion"]),
        }
        return cls(**data | converted)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version at ``path``, keeping earlier versions."""
        Journal(spark, path).record({"model": self.to_dict()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the latest model version from ``path``."""
        data = Journal(spark, path).state.get("model")
        if not data:
            raise StoredStateError(f"no model has been saved to {path}")
        return cls.from_dict(data)


def rmse() -> Column:
    """Return an aggregate expression for the RMSE of ``prediction`` against ``label``."""
    residual = col("prediction") - col("label")
    return sqrt(avg(residual * residual)).alias("rmse")
