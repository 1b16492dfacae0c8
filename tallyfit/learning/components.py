"""PCA of the standardised features, and ridge regression on the leading components."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size, when

from tallyfit.errors import StoredStateError
from tallyfit.functions.vectors import is_finite_vector
from tallyfit.learning.model import RIDGE
from tallyfit.learning.samples import Sample
from tallyfit.learning.study import Experiment
from tallyfit.sources.journal import Journal

MIN_EIGENVALUE = 1e-9


class ComponentScore(NamedTuple):
    k: int
    eigenvalue: float
    explained_share: float
    train_rmse: float
    validation_rmse: float | None


@dataclass(frozen=True, eq=False)
class Reduction:
    """PCA projection of raw features to component scores: ``(features - means) @ loadings``."""

    means: np.ndarray
    loadings: np.ndarray

    @classmethod
    def of(cls, train: Sample) -> "Reduction":
        """Fit PCA, keeping components with an eigenvalue above ``MIN_EIGENVALUE``, largest first."""
        axes = train.principal_axes()
        return cls(axes.means, axes.loadings[:, axes.variances > MIN_EIGENVALUE])

    def transform(self, points: DataFrame, k: int | None = None) -> DataFrame:
        """Add the first ``k`` (default all) ``scores``; null for wrong-length or non-finite features."""
        means, loadings = self.means, self.loadings[:, :k]

        @arrow_udf("array<double>")
        def compute_scores(features: pa.Array) -> pa.Array:
            scores = (
                features.flatten().to_numpy().reshape(-1, len(means)) - means
            ) @ loadings
            is_valid = features.is_valid().to_numpy(zero_copy_only=False)
            offsets = np.append(0, np.cumsum(is_valid) * loadings.shape[1]).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, scores.ravel(), mask=features.is_null()
            )

        has_valid_features = is_finite_vector("features") & (
            size("features") == len(means)
        )
        return points.withColumn(
            "scores", compute_scores(when(has_valid_features, col("features")))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this projection as the latest version at ``path``. Earlier versions are kept."""
        Journal(spark, path).record(
            {name: array.tolist() for name, array in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Reduction":
        """Load the latest projection saved at ``path``."""
        state = Journal(spark, path).state
        if not state:
            raise StoredStateError(f"no reduction has been saved to {path}")
        return cls(**{name: np.array(values) for name, values in state.items()})


def compute_pcr_curve(
    experiment: Experiment, penalty: float = RIDGE.penalty
) -> list[ComponentScore]:
    """Compute the RMSE of ridge regression on the first k components, for every k.

    Scores are uncorrelated on the training set, so each component's weight is independent of k.
    """
    train = experiment.train
    axes = experiment.train.principal_axes()
    label_mean = train.moments.mean[0]
    label_sd = train.moments.sd()[0]
    shrinkage = label_sd / (label_sd + penalty) if label_sd else 0.0
    weights, curve = np.zeros(experiment.width), []
    for j, variance in enumerate(axes.variances[axes.variances > MIN_EIGENVALUE]):
        weights += (
            axes.loadings[:, j] * axes.label_covariances[j] / variance * shrinkage
        )
        model = train.model(weights, label_mean - axes.means @ weights)
        explained_ratio = axes.variances[: j + 1].sum() / len(axes.features)
        errors = train.rmse(model), experiment.validation.rmse(model)
        curve.append(ComponentScore(j + 1, variance, explained_ratio, *errors))
    return curve
