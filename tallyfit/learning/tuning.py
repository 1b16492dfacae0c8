"""Penalty tuning, learning curves, feature importance and regularization paths."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from statistics import fmean
from typing import NamedTuple

from pyspark.sql.functions import lit

from tallyfit.learning.model import RIDGE, LinearModel, Regression
from tallyfit.learning.splits import TRAIN, PointSet, SplitRule, hash_fraction
from tallyfit.learning.study import Experiment

# Default penalty grids for ridge regression and the elastic-net path.
RIDGE_PENALTIES = (1e-10, 1e-5, 1.0)
PATH_PENALTIES = (0.1, 0.3, 1.0, 3.0, 10.0)


@dataclass(frozen=True)
class PenaltyScore:
    """A penalty's RMSE on each held-out fold, and their unweighted mean."""

    penalty: float
    fold_rmses: tuple[float, ...]

    @property
    def cv_rmse(self) -> float:
        return fmean(self.fold_rmses)


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation scores, the best score, and its model refitted on the full training set."""

    fold_sizes: tuple[int, ...]
    scores: tuple[PenaltyScore, ...]
    best: PenaltyScore
    model: LinearModel


class CurvePoint(NamedTuple):
    percent: int
    n_train: int
    train_rmse: float | None
    validation_rmse: float | None


class PathPoint(NamedTuple):
    penalty: float
    objective: float
    train_rmse: float
    validation_rmse: float | None
    n_nonzero: int


class Importance(NamedTuple):
    feature: int
    rmse_without: float | None
    rmse_increase: float | None


def cross_validate(
    experiment: Experiment,
    regression: Regression = RIDGE,
    penalties: Sequence[float] = RIDGE_PENALTIES,
    n_folds: int = SplitRule.n_folds,
) -> CrossValidation:
    """Cross-validate each penalty on the training set. The experiment's parts must be the folds."""
    folds = range(n_folds)
    held_out = [experiment.sample(TRAIN, [fold]) for fold in folds]
    train_samples = [experiment.sample(TRAIN, set(folds) - {fold}) for fold in folds]
    for fold in folds:
        held_out[fold].require_points(f"fold {fold}")

    def score_penalty(penalty: float) -> PenaltyScore:
        candidate = replace(regression, penalty=penalty)
        fold_rmses = (
            held_out[fold].rmse(train_samples[fold].fit(candidate)) for fold in folds
        )
        return PenaltyScore(penalty, tuple(fold_rmses))

    scores = tuple(map(score_penalty, penalties))
    best = min(scores, key=lambda score: score.cv_rmse)
    model = experiment.train.fit(replace(regression, penalty=best.penalty))
    return CrossValidation(tuple(sample.n for sample in held_out), scores, best, model)


def compute_learning_curve(
    data: PointSet,
    regression: Regression = RIDGE,
    percents: Sequence[int] = (10, 25, 50, 100),
    rule: SplitRule = SplitRule(),
) -> list[CurvePoint]:
    """Fit on nested subsets of the training set, each taking the points with the lowest hashes."""
    percents = sorted(percents)
    cutoffs = [
        float(Fraction(str(rule.train_below)) * percent / 100) for percent in percents
    ]
    bucket = sum(
        ((hash_fraction() >= cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    experiment = Experiment(data, regression.expansion, part=bucket)

    curve = []
    for max_bucket, percent in enumerate(percents):
        subset = experiment.sample(TRAIN, range(max_bucket + 1))
        if subset.n:
            model = subset.fit(regression)
            rmses = subset.rmse(model), experiment.validation.rmse(model)
        else:
            rmses = None, None
        curve.append(CurvePoint(percent, subset.n, *rmses))
    return curve


def compute_feature_importance(
    experiment: Experiment, regression: Regression = RIDGE
) -> list[Importance]:
    """Compute drop-column importance: the validation RMSE increase on refitting without a feature."""
    full_rmse = experiment.validation.rmse(experiment.train.fit(regression))
    importances = []
    for feature in range(1, experiment.width + 1):
        rmse = experiment.validation.rmse(
            experiment.train.without(feature).fit(regression)
        )
        importances.append(
            Importance(feature, rmse, None if rmse is None else rmse - full_rmse)
        )
    return importances


def compute_elastic_net_path(
    experiment: Experiment,
    penalties: Sequence[float] = PATH_PENALTIES,
    l1_ratio: float = 0.2,
) -> list[PathPoint]:
    """Fit an elastic net per penalty, to show the trade-off between sparsity and error."""
    path = []
    for penalty in penalties:
        regression = Regression(penalty, l1_ratio, max_iterations=500)
        model = experiment.train.fit(regression)
        path.append(
            PathPoint(
                penalty,
                experiment.train.objective(model, regression),
                experiment.train.rmse(model),
                experiment.validation.rmse(model),
                sum(weight != 0 for weight in model.weights),
            )
        )
    return path
