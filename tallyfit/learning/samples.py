"""Datasets of labelled points for model training and evaluation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import transform, when

from tallyfit.errors import ConvergenceError, DivergenceError, NoDataError
from tallyfit.learning import passes, solvers, wide_products
from tallyfit.learning.expansion import Expansion, Term, merge_symmetric_weights
from tallyfit.learning.model import LinearModel, Regression
from tallyfit.learning.moments import Moments, compute_total_moments


class PrincipalAxes(NamedTuple):
    """Principal axes of the standardised non-constant ``features`` (0-based indices).

    Component scores are ``(x - means) @ loadings`` for raw features x with standard deviations
    ``sd``. ``variances`` (in descending order) and ``label_covariances`` describe these scores.
    """

    features: np.ndarray
    means: np.ndarray
    sd: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    label_covariances: np.ndarray


@dataclass(frozen=True, eq=False)
class Sample:
    """A dataset of points with ``width`` features and ``label_shift`` subtracted from each label.

    ``moments`` cover the label and ``terms``. Models that use only those terms are fitted and
    evaluated without a Spark job. Other models require passes over ``points``.
    """

    moments: Moments
    terms: Sequence[Term]
    width: int
    label_shift: float = 0.0
    points: DataFrame | None = None

    @property
    def n(self) -> int:
        return self.moments.n

    def require_points(self, purpose: str) -> None:
        if not self.n:
            raise NoDataError(f"there are no points for {purpose}")

    def model(
        self,
        weights: Iterable[float],
        intercept: float = 0.0,
        expansion: Expansion = Expansion.LINEAR,
    ) -> LinearModel:
        """Build a model with the given weights and this sample's width and label shift."""
        weights = tuple(map(float, weights))
        return LinearModel(
            self.width, weights, float(intercept), expansion, self.label_shift
        )

    def baseline(self) -> LinearModel:
        """Return a model that always predicts this sample's mean label."""
        self.require_points("the baseline")
        return self.model(np.zeros(self.width), self.moments.mean[0])

    def fit(self, regression: Regression) -> LinearModel:
        """Fit the model that minimises the regression objective on this sample.

        Falls back to an iterative solver if the moments don't cover the model's terms, and raises
        :class:`ConvergenceError` if that solver doesn't reach the minimum.
        """
        self.require_points("the fit")
        expansion = regression.expansion
        if moments := self._moments_of(expansion):
            weights = solvers.solve_weights(
                moments, regression, expansion.copies(self.width)
            )
            return self.model(
                weights, moments.mean[0] - moments.mean[1:] @ weights, expansion
            )
        if expansion is Expansion.PRODUCTS and not regression.l1_ratio:
            model, result = self.fit_products(regression)
            kkt_violation = result.slope
        else:
            model = self.model(
                *passes.fit(self.points, self.width, regression), expansion
            )
            gradient = passes.compute_error_covariances(self.points, model)
            sd = passes.compute_stddevs(self.points, expansion)
            multiplicities = expansion.copies(self.width)
            kkt_violation = solvers.max_kkt_violation(
                gradient, sd, model.weights, regression, multiplicities
            )
        if not kkt_violation <= solvers.GRADIENT_TOLERANCE:
            raise ConvergenceError(
                f"the objective still has a slope of {kkt_violation:.1e}; allow more iterations than"
                f" {regression.max_iterations}, or enough max_terms for an exact fit"
            )
        return model

    def fit_products(
        self, regression: Regression
    ) -> tuple[LinearModel, wide_products.ProductFit]:
        """Iteratively fit a ridge model on pairwise products and return it with diagnostics."""
        self.require_points("the fit")
        result = wide_products.fit_products(
            self.points, self.width, self.moments, regression
        )
        return (
            self.model(
                merge_symmetric_weights(result.matrix),
                result.intercept,
                Expansion.PRODUCTS,
            ),
            result,
        )

    def rmse(self, model: LinearModel) -> float | None:
        """Return the model's RMSE on this sample, or None if the sample is empty."""
        if not self.n:
            return None
        if moments := self._moments_of(model.expansion):
            return moments.gradient_and_rmse(model.weights, model.intercept)[1]
        return passes.error(self.points, model)

    def gradient_and_rmse(self, weights: np.ndarray) -> tuple[np.ndarray, float | None]:
        """Return the gradient (the mean of ``(w.x - label) * x``) and the RMSE of ``w.x``.

        Returns a zero vector and None if the sample is empty.
        """
        if not self.n:
            return np.zeros(self.width), None
        if moments := self._moments_of(Expansion.LINEAR):
            return moments.gradient_and_rmse(weights)
        return passes.compute_gradient_and_error(self.points, self.model(weights))

    def objective(self, model: LinearModel, regression: Regression) -> float:
        """Compute the regularised loss that :meth:`fit` minimises."""
        moments = self._moments_of(model.expansion)
        sd = (
            moments.sd()
            if moments
            else passes.compute_stddevs(self.points, model.expansion)
        )
        multiplicities = model.expansion.copies(self.width)
        penalty = solvers.compute_penalty(sd, model.weights, regression, multiplicities)
        return self.rmse(model) ** 2 / 2 + penalty

    def principal_axes(self) -> PrincipalAxes:
        """Run PCA on the correlation matrix of the non-constant features."""
        self.require_points("the fit")
        moments = (
            self._moments_of(Expansion.LINEAR)
            or summarize_sample(self.points, self.width).moments
        )
        covariance = moments.covariance()
        sd = moments.sd()[1:]
        if not np.isfinite(covariance).all():
            raise DivergenceError(
                "the values are too large for their squares to be finite"
            )
        nonconstant = np.flatnonzero(sd)
        correlation = covariance[np.ix_(nonconstant + 1, nonconstant + 1)] / np.outer(
            sd[nonconstant], sd[nonconstant]
        )
        variances, eigenvectors = np.linalg.eigh(correlation)
        loadings = np.zeros((self.width, len(nonconstant)))
        loadings[nonconstant] = eigenvectors[:, ::-1] / sd[nonconstant, None]
        label_cov = covariance[0, 1:] @ loadings
        return PrincipalAxes(
            nonconstant, moments.mean[1:], sd, loadings, variances[::-1], label_cov
        )

    def without(self, feature: int) -> "Sample":
        """Return a copy with ``feature`` (1-based index) zeroed out so that no model can use it."""
        columns = [
            column for column, term in enumerate(self.terms, start=1) if feature in term
        ]
        ablated = replace(self, moments=self.moments.zeroed(columns))
        if self.points is None:
            return ablated
        features = transform(
            "features", lambda x, j: when(j == feature - 1, 0.0).otherwise(x)
        )
        return replace(ablated, points=self.points.withColumn("features", features))

    def _moments_of(self, expansion: Expansion) -> Moments | None:
        """Return the precomputed moments of the label and the expansion's terms, if available."""
        column_by_term = {
            term: column for column, term in enumerate(self.terms, start=1)
        }
        columns = [column_by_term.get(term) for term in expansion.terms(self.width)]
        if None not in columns:
            return self.moments.select([0, *columns])
        if self.points is None:
            raise ValueError(
                f"the sample has neither points nor moments for {expansion} terms"
            )
        return None


def summarize_sample(points: DataFrame, width: int) -> Sample:
    """Build a sample from all ``points`` (``label``, ``features``), with linear-term moments."""
    terms = Expansion.LINEAR.terms(width)
    return Sample(compute_total_moments(points, terms), terms, width, points=points)
