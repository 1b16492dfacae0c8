"""End-to-end workflows: compare models on CSV input, and select and save the best model."""

import logging
import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.errors import StoredStateError
from tallyfit.learning.descent import ALPHA, N_STEPS, run_gradient_descent
from tallyfit.learning.expansion import Expansion
from tallyfit.learning.model import INTERACTION, POLYNOMIAL, RIDGE, LinearModel, rmse
from tallyfit.learning.points import HEAD_ID_LIMIT, get_first_numeric_values
from tallyfit.learning.splits import SPLITS, TEST, TRAIN, VALIDATION, StoredSplits
from tallyfit.learning.study import Experiment
from tallyfit.learning.tuning import cross_validate
from tallyfit.sources.journal import Journal
from tallyfit.sources.tables import create_local_dataframe
from tallyfit.sources.text_files import (
    read_first_lines,
    read_numbered_lines,
    scan_lines,
)

log = logging.getLogger(__name__)

N_PREVIEW_LINES = 5


class ModelScore(NamedTuple):
    model: str
    split: str
    rmse: float | None


class ModelCandidate(NamedTuple):
    model: str
    validation_rmse: float | None
    test_rmse: float | None
    chosen: bool


@dataclass(frozen=True)
class RegressionReport:
    """The result of :func:`compare_models`. ``summary`` has the counts and the label ranges."""

    summary: dict
    n_bad_lines: int
    first_lines: list[str]
    first_point: dict
    descent_weights: tuple[float, ...]
    descent_errors: list[float]
    ridge_weights: tuple[float, ...]
    ridge_intercept: float
    best_penalty: float
    validation_predictions: list[float]
    test_labels: list[float]
    scores: list[ModelScore]

    def score_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, self.scores, "model string, split string, rmse double"
        )


def collect_first_values(df: DataFrame, column: str, k: int) -> list:
    """Collect a column's values from the first ``k`` rows by ``line_id``, for display."""
    return [
        row[column] for row in df.select("line_id", column).orderBy("line_id").take(k)
    ]


def compare_models(
    spark: SparkSession,
    path: str,
    output_dir: str,
    line_separator: str | None = None,
    alpha: float = ALPHA,
    n_steps: int = N_STEPS,
) -> RegressionReport:
    """Read the CSV files at ``path``, fit a baseline and five linear models, and compare them.

    The split points and invalid lines are written to ``<output_dir>/splits``, and the report to
    ``<output_dir>/report``. All models are fitted from a single pass over the stored points.
    ``alpha`` and ``n_steps`` are the step size and the number of steps for gradient descent.
    """
    head = read_first_lines(spark, path, HEAD_ID_LIMIT, line_separator)
    preview_df = create_local_dataframe(
        spark, enumerate(head, start=1), "line_id bigint, line string"
    )
    first_values = get_first_numeric_values(preview_df)
    if not first_values or len(head) < N_PREVIEW_LINES:
        preview_df = read_numbered_lines(spark, path, line_separator)
        first_values = get_first_numeric_values(preview_df)
    lines = scan_lines(spark, path, line_separator)
    splits = StoredSplits.write(lines, len(first_values[1:]), f"{output_dir}/splits")
    experiment = Experiment(splits.point_set(), Expansion.POLYNOMIAL, part=col("fold"))

    descent_steps = run_gradient_descent(experiment.train, alpha, n_steps)
    ridge = experiment.train.fit(RIDGE)
    best_score = cross_validate(experiment).best

    def score_model(
        name: str, model: LinearModel, *split_names: str
    ) -> list[ModelScore]:
        return [
            ModelScore(name, split, experiment.sample(split).rmse(model))
            for split in split_names
        ]

    report = RegressionReport(
        summary=splits.summary,
        n_bad_lines=splits.summary["n_lines"] - splits.summary["n_points"],
        first_lines=collect_first_values(preview_df, "line", N_PREVIEW_LINES),
        first_point={"label": first_values[0], "features": first_values[1:]},
        descent_weights=descent_steps[-1].model.weights,
        descent_errors=[step.train_rmse for step in descent_steps[1:]],
        ridge_weights=ridge.weights,
        ridge_intercept=ridge.intercept,
        best_penalty=best_score.penalty,
        validation_predictions=collect_first_values(
            experiment.predictions(ridge, VALIDATION), "prediction", 10
        ),
        test_labels=collect_first_values(experiment.points(TEST), "label", 50),
        scores=[
            *score_model("baseline", experiment.train.baseline(), *SPLITS),
            *score_model(
                "gradient_descent", descent_steps[-1].model, TRAIN, VALIDATION
            ),
            *score_model("ridge", ridge, VALIDATION),
            ModelScore("tuned_ridge", "cv", best_score.cv_rmse),
            *score_model(
                "interaction", experiment.train.fit(INTERACTION), VALIDATION, TEST
            ),
            # The experiment also holds the second-degree terms, but this model uses only the
            # original features. It is the test set reference that the expansion has to beat.
            *score_model("expanded_ridge", ridge, TEST),
        ],
    )
    Journal(spark, f"{output_dir}/report").record(asdict(report))
    for name, value in vars(report).items():
        log.info("%s: %s", name.replace("_", " "), value)
    return report


def select_model(experiment: Experiment, path: str) -> list[ModelCandidate]:
    """Fit every model type, and save the one with the lowest validation RMSE to ``path``.

    Ties go to the simpler model. The saved model is reloaded and evaluated on the test set, and
    must reproduce its test RMSE. The experiment must cover the ``POLYNOMIAL`` expansion.
    """
    models = {
        "baseline": experiment.train.baseline(),
        "gradient_descent": run_gradient_descent(experiment.train)[-1].model,
        "ridge": experiment.train.fit(RIDGE),
        "interaction": experiment.train.fit(INTERACTION),
        "polynomial": experiment.train.fit(POLYNOMIAL),
    }
    validation_rmses = {
        name: experiment.validation.rmse(model) for name, model in models.items()
    }
    test_rmses = {name: experiment.test.rmse(model) for name, model in models.items()}
    best_name = min(models, key=lambda name: validation_rmses[name] or 0.0)

    test_points = experiment.points(TEST)
    models[best_name].save(test_points.sparkSession, path)
    reloaded = LinearModel.load(test_points.sparkSession, path)
    if experiment.test.n:
        reloaded_rmse = reloaded.transform(test_points).agg(rmse()).first()[0]
        tolerance = 1e-5 * experiment.train.moments.sd()[0]
        if not math.isclose(
            reloaded_rmse, test_rmses[best_name], rel_tol=1e-6, abs_tol=tolerance
        ):
            raise StoredStateError(
                f"the model at {path} scores {reloaded_rmse}, not {test_rmses[best_name]}"
            )
    return [
        ModelCandidate(
            name, validation_rmses[name], test_rmses[name], name == best_name
        )
        for name in models
    ]
