"""Ridge regression on all pairwise products of many features, without materializing the products.

Ninety features have 8,100 products, whose covariances would take 500 MB in every task. But the
model is just ``x' W x`` for a d-by-d matrix W, and its gradient is ``X' diag(r) X``. Each pass
therefore costs two small matrix products per block of points, and returns d*d numbers per task.

The solver is conjugate gradient, preconditioned by the features' second moments. This corrects for
their scales and correlations, so it converges in a few dozen passes given enough points.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.errors import DivergenceError
from tallyfit.learning.model import Regression
from tallyfit.learning.moments import Moments, extract_labels_and_features
from tallyfit.learning.solvers import GRADIENT_TOLERANCE

# Partial sums are collected directly up to this size; above it they are reduced on executors first.
MAX_COLLECTED_BYTES = 32 * 2**20

# Target number of products per task, at d*d per point. Smaller partitions are coalesced.
PRODUCTS_WORTH_A_TASK = 5_000_000

BlockSum = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ProductFit:
    """The fitted model ``intercept + x' matrix x`` and its convergence diagnostics.

    ``slope`` is the max norm of the objective's final gradient, with label and terms standardised.
    """

    matrix: np.ndarray
    intercept: float
    n_iterations: int
    slope: float

    @property
    def converged(self) -> bool:
        return self.slope <= GRADIENT_TOLERANCE


def fit_products(
    points: DataFrame, width: int, label: Moments, regression: Regression
) -> ProductFit:
    """Fit the pairwise product model. ``label`` holds the point count and the label's moments."""
    label_mean = label.mean[0]
    label_sd = label.sd()[0]
    weights = np.zeros((width, width))
    if label_sd == 0:
        return ProductFit(weights, label_mean, 0, 0.0)

    def compute_initial_sums(y: np.ndarray, x: np.ndarray) -> np.ndarray:
        return np.stack([x.T @ x, (x * x).T @ (x * x), (x.T * (y - label_mean)) @ x])

    with closing(_CachedBlocks(points, label.n, width)) as blocks:
        means, mean_squares, label_cov = (
            blocks.sum(compute_initial_sums, (3, width, width)) / label.n
        )
        variances = mean_squares - means**2
        if not np.isfinite(variances).all():
            raise DivergenceError(
                "the products are too large for their squares to be finite"
            )
        has_variance = variances > mean_squares * 1e-12
        preconditioner = _scaled_pseudo_inverse(means)

        def apply_hessian(direction: np.ndarray) -> np.ndarray:
            mean_projection = np.vdot(direction, means)

            def block_sum(_: np.ndarray, x: np.ndarray) -> np.ndarray:
                return (
                    x.T * (np.einsum("ij,ij->i", x @ direction, x) - mean_projection)
                ) @ x

            ridge_term = regression.penalty / label_sd * variances * direction
            return has_variance * (
                blocks.sum(block_sum, direction.shape) / label.n + ridge_term
            )

        def gradient_norm(gradient: np.ndarray) -> float:
            standardised = (
                np.abs(gradient[has_variance])
                / np.sqrt(variances[has_variance])
                / label_sd
            )
            return float(standardised.max(initial=0))

        residual = has_variance * label_cov
        direction, previous_rho = np.zeros_like(weights), np.inf
        n_iterations = 0
        while (
            n_iterations < regression.max_iterations
            and gradient_norm(residual) > GRADIENT_TOLERANCE
        ):
            preconditioned_residual = has_variance * (
                preconditioner @ residual @ preconditioner
            )
            rho = np.vdot(residual, preconditioned_residual)
            if rho <= 0:
                break
            direction = preconditioned_residual + rho / previous_rho * direction
            hessian_product = apply_hessian(direction)
            step_size = rho / np.vdot(direction, hessian_product)
            weights = weights + step_size * direction
            residual = residual - step_size * hessian_product
            n_iterations, previous_rho = n_iterations + 1, rho

    intercept = label_mean - np.vdot(weights, means)
    return ProductFit(weights, intercept, n_iterations, gradient_norm(residual))


def _scaled_pseudo_inverse(second_moments: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse, rescaling so small-scale features aren't treated as redundant."""
    feature_scales = np.sqrt(np.diag(second_moments))
    feature_scales[feature_scales == 0] = 1
    scale = np.outer(feature_scales, feature_scales)
    return np.linalg.pinv(second_moments / scale, 1e-10, hermitian=True) / scale


class _CachedBlocks:
    """Points cached as dense matrices, to avoid per-row deserialization on each pass."""

    def __init__(self, points: DataFrame, n_points: int, width: int):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield _serialize_array(
                    np.column_stack(extract_labels_and_features(batch))
                )

        self._width = width
        self._max_tasks = math.ceil(n_points * width**2 / PRODUCTS_WORTH_A_TASK)
        points = points.select("label", "features").coalesce(self._max_tasks)
        self._packed = points.mapInArrow(serialize_blocks, "values binary").persist()

    def close(self) -> None:
        self._packed.unpersist()

    def sum(self, block_sum: BlockSum, shape: tuple[int, ...]) -> np.ndarray:
        """Sum ``block_sum(labels, features)``, an array of the given shape, over all blocks."""
        n_columns = self._width + 1

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                values.reshape(-1, n_columns) for values in _deserialize_arrays(batches)
            )
            return _sum_arrays(block_sum(block[:, 0], block[:, 1:]) for block in blocks)

        partial_sums = self._packed.mapInArrow(sum_blocks, "values binary")
        max_partitions = max(1, MAX_COLLECTED_BYTES // (8 * math.prod(shape)))
        if self._max_tasks > max_partitions:
            repartitioned_df = partial_sums.repartition(max_partitions)
            partial_sums = repartitioned_df.mapInArrow(
                lambda batches: _sum_arrays(_deserialize_arrays(batches)),
                "values binary",
            )
        return sum(
            np.frombuffer(row["values"]) for row in partial_sums.collect()
        ).reshape(shape)


def _serialize_array(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"values": [values.tobytes()]})


def _deserialize_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(values.as_buffer())
        for batch in batches
        for values in batch.column(0)
    )


def _sum_arrays(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(arrays, None)) is not None:
        yield _serialize_array(sum(arrays, first))
