"""Gradient descent on the squared error, without an intercept, scaling or regularisation.

Starting from w = 0, step i subtracts ``alpha / sqrt(i)`` times the mean of ``(w.x - label) * x``.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count, islice
from typing import NamedTuple

import numpy as np

from tallyfit.errors import DivergenceError, StoredStateError
from tallyfit.learning.expansion import Expansion
from tallyfit.learning.model import LinearModel
from tallyfit.learning.moments import Moments
from tallyfit.learning.samples import Sample
from tallyfit.sources.journal import Journal

log = logging.getLogger(__name__)

# Default step size, number of steps, and candidate step sizes for a sweep.
ALPHA = 0.001
N_STEPS = 50
SWEEP_ALPHAS = (0.0001, 0.0003, 0.001, 0.003, 0.01)
MAX_ATTEMPTS = 20


class DescentStep(NamedTuple):
    """The model and its training RMSE after ``number`` steps."""

    number: int
    model: LinearModel
    train_rmse: float | None


class StepSizeTrial(NamedTuple):
    """The result for one step size. Both RMSE values are None if the trial diverged."""

    alpha: float
    diverged: bool
    train_rmse: float | None
    validation_rmse: float | None
    is_best: bool = False


class DescentAttempt(NamedTuple):
    """An attempt that did not diverge: its 1-based ``number``, step size and ``last`` step."""

    number: int
    alpha: float
    last: DescentStep


@np.errstate(over="ignore", invalid="ignore")
def take_step(
    weights: np.ndarray, gradient: np.ndarray, number: int, alpha: float
) -> np.ndarray:
    """Return the updated weights for step ``number`` (1-based), given the mean gradient."""
    return weights - alpha / math.sqrt(number) * gradient


def check_finite_loss(loss: float | None, number: int, alpha: float) -> None:
    """Raise :class:`DivergenceError` if the loss after a step is NaN or infinite."""
    if loss is not None and not math.isfinite(loss):
        raise DivergenceError(
            f"the loss is no longer finite after step {number};"
            f" use a smaller step size than {alpha}, or scale the features"
        )


def iter_descent_steps(
    train: Sample,
    alpha: float = ALPHA,
    initial_weights: Sequence[float] | None = None,
    start_step: int = 0,
) -> Iterator[DescentStep]:
    """Yield steps indefinitely, starting with the initial state (by default step 0, at w = 0)."""
    weights = (
        np.zeros(train.width) if initial_weights is None else np.array(initial_weights)
    )
    for step_number in count(start_step):
        gradient, loss = train.gradient_and_rmse(weights)
        yield DescentStep(step_number, train.model(weights), loss)
        weights = take_step(weights, gradient, step_number + 1, alpha)


def run_gradient_descent(
    train: Sample, alpha: float = ALPHA, n_steps: int = N_STEPS
) -> list[DescentStep]:
    """Return steps 0 to ``n_steps``. Raises :class:`DivergenceError` on a non-finite loss."""
    train.require_points("gradient descent")
    steps = []
    for step in islice(iter_descent_steps(train, alpha), n_steps + 1):
        check_finite_loss(step.train_rmse, step.number, alpha)
        steps.append(step)
    return steps


def run_descent_with_backoff(
    train: Sample, alpha: float = ALPHA, n_steps: int = N_STEPS
) -> DescentAttempt:
    """Run gradient descent, restarting with a tenth of the step size whenever it diverges.

    An attempt diverges if the loss after any step is non-finite or exceeds the loss at w = 0.
    """
    train.require_points("gradient descent")
    for attempt in range(1, MAX_ATTEMPTS + 1):
        losses, diverged = [], False
        for step in islice(iter_descent_steps(train, alpha), n_steps + 1):
            losses.append(step.train_rmse)
            if diverged := not math.isfinite(losses[-1]) or losses[-1] > losses[0]:
                break
        log.info(
            "attempt %d at step size %g, error per step: %s", attempt, alpha, losses[1:]
        )
        if not diverged:
            return DescentAttempt(attempt, alpha, step)
        alpha /= 10
    raise DivergenceError(
        f"{MAX_ATTEMPTS} ever smaller step sizes overshot; scale the features"
    )


def compute_error_curve(
    train: Sample, validation: Sample, alpha: float = ALPHA, n_steps: int = N_STEPS
) -> list[tuple[int, float | None, float | None]]:
    """Return each step's number, training RMSE and validation RMSE, even if the run diverges."""
    steps = islice(iter_descent_steps(train, alpha), 1, n_steps + 1)
    return [
        (step.number, step.train_rmse, validation.rmse(step.model)) for step in steps
    ]


def sweep_step_sizes(
    train: Sample,
    validation: Sample,
    alphas: Sequence[float] = SWEEP_ALPHAS,
    n_steps: int = N_STEPS,
) -> list[StepSizeTrial]:
    """Evaluate each step size. A trial diverges if its final training RMSE is worse than at w = 0.

    The best trial has the lowest validation RMSE, with ties broken by the smaller step size.
    """
    trials = []
    for alpha in alphas:
        first, *_, last = islice(iter_descent_steps(train, alpha), n_steps + 1)
        if train.n and not last.train_rmse <= first.train_rmse:
            trials.append(StepSizeTrial(alpha, True, None, None))
        else:
            trials.append(
                StepSizeTrial(
                    alpha, False, last.train_rmse, validation.rmse(last.model)
                )
            )
    scored_trials = (trial for trial in trials if trial.validation_rmse is not None)
    best = min(
        scored_trials,
        key=lambda trial: (trial.validation_rmse, trial.alpha),
        default=None,
    )
    return [trial._replace(is_best=trial is best) for trial in trials]


def run_minibatch_descent(
    batches: Sequence[Sample], alpha: float = ALPHA, n_steps: int = N_STEPS
) -> LinearModel:
    """Cycle through the batches, one per step. An empty batch is a no-op but counts as a step."""
    weights = np.zeros(batches[0].width)
    for step_number in range(n_steps):
        gradient, loss = batches[step_number % len(batches)].gradient_and_rmse(weights)
        check_finite_loss(loss, step_number, alpha)
        weights = take_step(weights, gradient, step_number + 1, alpha)
    return batches[0].model(weights)


def load_or_compute_sample(
    journal: Journal, compute_sample: Callable[[], Sample]
) -> Sample:
    """Load the cached sample or call ``compute_sample``, so resumed runs avoid rescanning the data.

    The moments are cached in ``journal`` only for a non-empty sample with exactly the linear terms.
    """
    if state := journal.state:
        terms = Expansion.LINEAR.terms(state["width"])
        return Sample(
            Moments.from_dict(state["moments"]), terms, state["width"], state["shift"]
        )
    sample = compute_sample()
    if sample.n and sample.terms == Expansion.LINEAR.terms(sample.width):
        moments = sample.moments.to_dict()
        journal.record(
            {"moments": moments, "width": sample.width, "shift": sample.label_shift}
        )
    return sample


def run_descent_until_converged(
    train: Sample,
    journal: Journal,
    alpha: float = ALPHA,
    tolerance: float = 0.0001,
    max_steps: int = 500,
    save_every: int = 50,
) -> tuple[DescentStep, bool]:
    """Run until the relative change in loss is at most ``tolerance``, or ``max_steps`` is reached.

    Returns the last step and whether it converged. Weights, step number and losses are checkpointed
    to ``journal``; a later call resumes from there with the same result as an uninterrupted run.
    """
    train.require_points("gradient descent")
    run_config = {"alpha": alpha, "width": train.width, "n_points": train.n}
    state = journal.state
    if state and state["problem"] != run_config:
        raise StoredStateError(
            f"{journal.path} holds a run on {state['problem']}, not {run_config}"
        )

    start_step = state.get("n_steps", 0)
    losses = state.get("errors", [])[:start_step]
    for step in iter_descent_steps(train, alpha, state.get("weights"), start_step):
        check_finite_loss(step.train_rmse, step.number, alpha)
        converged = (
            bool(losses) and abs(step.train_rmse - losses[-1]) <= tolerance * losses[-1]
        )
        losses = [*losses, step.train_rmse]
        is_last = converged or step.number >= max_steps
        if step.number > start_step and (is_last or step.number % save_every == 0):
            progress = {
                "n_steps": step.number,
                "weights": step.model.weights,
                "errors": losses,
            }
            journal.record({"problem": run_config} | progress)
        if is_last:
            return step, converged
