"""Significance tests and influence diagnostics for ordinary least squares (OLS)."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from tallyfit.errors import DegenerateFitError
from tallyfit.learning.samples import Sample

# Relative tolerance below which a variance is treated as rounding noise.
ZERO_TOLERANCE = 1e-12

# A point with leverage this close to 1 fully determines one of the weights.
LEVERAGE_TOLERANCE = 1e-9


class Significance(NamedTuple):
    term: int
    weight: float
    std_error: float
    t_value: float
    p_value: float
    variance_inflation: float | None


class LeastSquares:
    """OLS fit of an intercept and the non-constant features, computed from a sample's moments.

    Raises :class:`DegenerateFitError` if the terms are linearly dependent, if there are no more
    points than terms, or if the fit is exact.
    """

    def __init__(self, train: Sample):
        axes = train.principal_axes()
        self._n = train.n
        self._n_terms = len(axes.features) + 1
        if self._n <= self._n_terms:
            raise DegenerateFitError(
                f"{self._n} points are too few for {self._n_terms} terms"
            )
        if (axes.variances <= ZERO_TOLERANCE).any():
            raise DegenerateFitError("the features are linearly dependent")

        self._features = axes.features
        self._means = axes.means
        self._sd = axes.sd
        # The whitening matrix maps centred features to uncorrelated, unit-variance scores.
        self._whitener = axes.loadings / np.sqrt(axes.variances)
        whitened_weights = axes.label_covariances / np.sqrt(axes.variances)
        label_variance = train.moments.covariance()[0, 0]
        residual_variance = label_variance - whitened_weights @ whitened_weights
        if residual_variance <= ZERO_TOLERANCE * label_variance:
            raise DegenerateFitError("the fit is exact")
        self._noise = residual_variance * self._n / (self._n - self._n_terms)
        weights = self._whitener @ whitened_weights
        self.model = train.model(weights, train.moments.mean[0] - self._means @ weights)

    def significance(self) -> list[Significance]:
        """Run a t-test on the intercept (term 0) and on each non-constant feature's weight."""
        precisions = (self._whitener**2).sum(axis=1)
        variance_factors = np.append(
            1 + ((self._means @ self._whitener) ** 2).sum(), precisions
        )
        std_errors = np.sqrt(self._noise / self._n * variance_factors)
        weights = dict(self.model.numbered_weights())
        results = []
        for term in [0, *(self._features + 1).tolist()]:
            t_value = weights[term] / std_errors[term]
            vif = precisions[term - 1] * self._sd[term - 1] ** 2 if term else None
            p_value = two_sided_p_value(t_value, self._n - self._n_terms)
            results.append(
                Significance(
                    term, weights[term], std_errors[term], t_value, p_value, vif
                )
            )
        return results

    def influence(self, points: DataFrame) -> DataFrame:
        """Add prediction, leverage and leave-one-out diagnostics to the training points.

        ``left_out_prediction`` and ``cooks_distance`` are derived from the leverage without
        refitting, and are null where the leverage is 1.
        """
        means = self._means
        whitener = self._whitener
        n = self._n

        @arrow_udf("double")
        def compute_leverage(features: pa.Array) -> pa.Array:
            scores = (
                features.flatten().to_numpy().reshape(-1, len(means)) - means
            ) @ whitener
            return pa.array((1 + (scores**2).sum(axis=1)) / n)

        leverage = col("leverage")
        label = col("label")
        one_minus_leverage = when(
            F.abs(1 - leverage) > LEVERAGE_TOLERANCE, 1 - leverage
        )
        loo_residual = (label - col("prediction")) / one_minus_leverage
        scored_df = self.model.transform(points).withColumn(
            "leverage", compute_leverage("features")
        )
        return scored_df.withColumns(
            {
                "left_out_prediction": label - loo_residual,
                "cooks_distance": loo_residual**2
                * leverage
                / float(self._n_terms * self._noise),
            }
        )


def two_sided_p_value(t_value: float, dof: int) -> float:
    """Return the two-sided p-value under Student's t-distribution with ``dof`` degrees of freedom.

    In terms of the angle ``atan(t_value / sqrt(dof))`` the density is a power of the cosine, which
    is smooth enough for a single Gauss-Legendre quadrature rule at any ``dof``.
    """
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_tail(start: float) -> float:
        width = min(math.pi / 2 - start, 12 / math.sqrt(dof))
        tangents = np.tan(start + width * (nodes + 1) / 2)
        return width * weights @ np.exp(-(dof - 1) / 2 * np.log1p(tangents**2))

    return float(
        integrate_tail(math.atan(abs(t_value) / math.sqrt(dof))) / integrate_tail(0)
    )
