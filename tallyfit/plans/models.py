"""Jobs that fit, tune and compare models of a song's release year."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyfit.learning import components, descent, diagnostics, tuning, workflow
from tallyfit.learning.descent import ALPHA, N_STEPS
from tallyfit.learning.expansion import Expansion
from tallyfit.learning.inference import LeastSquares
from tallyfit.learning.model import INTERACTION, POLYNOMIAL, RIDGE, LinearModel, rmse
from tallyfit.learning.splits import SPLITS, TEST, TRAIN, VALIDATION, shift_labels
from tallyfit.learning.study import Experiment
from tallyfit.operators.ranking import top_k
from tallyfit.plans.song_inputs import load_song_points
from tallyfit.sources.journal import Journal
from tallyfit.sources.scratch import materialize, create_scratch_folder
from tallyfit.sources.tables import read_table, create_local_dataframe
from tallyfit.sources.text_files import write_lines

log = logging.getLogger(__name__)

WEIGHTS_SCHEMA = "term int, weight double"
ERRORS_SCHEMA = "train_rmse double, validation_rmse double"


def _create_study(
    spark: SparkSession,
    data_dir: str,
    expansion: Expansion = Expansion.LINEAR,
    part: Column | None = None,
) -> Experiment:
    return Experiment(load_song_points(spark, data_dir), expansion, part)


def _errors_by_split(
    spark: SparkSession, study: Experiment, model: LinearModel, *on: str
) -> DataFrame:
    samples = {split: study.sample(split) for split in on}
    rows = [(split, sample.n, sample.rmse(model)) for split, sample in samples.items()]
    return create_local_dataframe(spark, rows, "split string, n bigint, rmse double")


def song_year_regression(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a baseline and five linear models end to end from CSV files.

    Counts, previews and weights are logged and saved in ``work_dir`` with the splits and invalid
    lines. The table is first exported as text so that the run matches one on file input.
    """
    csv_dir = f"{create_scratch_folder(spark, 'songs')}/csv"
    write_lines(read_table(spark, data_dir, "song_lines"), csv_dir, order_by="line_id")
    work_dir = work_dir or create_scratch_folder(spark, "regression")
    return workflow.compare_models(
        spark, csv_dir, work_dir, line_separator="\n"
    ).score_table(spark)


def select_best_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit all candidate models and save the one with the lowest validation RMSE.

    The model is saved to ``<work_dir>/model``. The test split is not used for selection.
    """
    experiment = _create_study(spark, data_dir, Expansion.POLYNOMIAL)
    work_dir = work_dir or create_scratch_folder(spark, "selection")
    candidates = workflow.select_model(experiment, f"{work_dir}/model")
    schema = "model string, validation_rmse double, test_rmse double, chosen boolean"
    return create_local_dataframe(spark, candidates, schema)


def baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean training label for every song."""
    songs_df = load_song_points(spark, data_dir).points
    baseline = diagnostics.compute_mean_baseline(songs_df)
    prediction = lit(baseline.prediction).alias("prediction")
    return shift_labels(songs_df, baseline.label_shift).select(
        "line_id", "split", "label", prediction
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-split RMSE of a baseline that always predicts the mean training label.

    A model that doesn't beat this has learnt nothing from the features.
    """
    baseline = diagnostics.compute_mean_baseline(
        load_song_points(spark, data_dir).points
    )
    rows = [
        (split, n, baseline.prediction, split_rmse)
        for split, n, split_rmse in baseline.errors
    ]
    return create_local_dataframe(
        spark, rows, "split string, n bigint, prediction double, rmse double"
    )


def gd_fit(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_steps: int = N_STEPS
) -> DataFrame:
    """Return the weights after ``n_steps`` steps of full-batch gradient descent.

    Uses no intercept or feature scaling. Fails with an explicit error if the loss overflows.
    """
    model = descent.run_gradient_descent(
        _create_study(spark, data_dir).train, alpha, n_steps
    )[-1].model
    return create_local_dataframe(
        spark, enumerate(model.weights, start=1), WEIGHTS_SCHEMA
    )


def gd_error_curve(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_steps: int = N_STEPS
) -> DataFrame:
    """Compute the training and validation RMSE after each step of gradient descent.

    The curve shows whether ``n_steps`` is sufficient and whether the step size is too large.
    """
    experiment = _create_study(spark, data_dir)
    curve = descent.compute_error_curve(
        experiment.train, experiment.validation, alpha, n_steps
    )
    return create_local_dataframe(spark, curve, f"iteration int, {ERRORS_SCHEMA}")


def gd_validation_rmse(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_steps: int = N_STEPS
) -> DataFrame:
    """Compute the validation RMSE of the final gradient descent model."""
    experiment = _create_study(spark, data_dir)
    model = descent.run_gradient_descent(experiment.train, alpha, n_steps)[-1].model
    return _errors_by_split(spark, experiment, model, VALIDATION)


def gd_train(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_steps: int = N_STEPS
) -> DataFrame:
    """Run gradient descent, restarting with a tenth of the step size whenever it diverges.

    This makes a large initial step size safe. Each attempt's step size and errors are logged.
    """
    experiment = _create_study(spark, data_dir)
    attempt, alpha, final_step = descent.run_descent_with_backoff(
        experiment.train, alpha, n_steps
    )
    run_summary = (
        attempt,
        alpha,
        n_steps,
        final_step.train_rmse,
        experiment.validation.rmse(final_step.model),
    )
    rows = [
        (term, weight, *run_summary)
        for term, weight in enumerate(final_step.model.weights, start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"{WEIGHTS_SCHEMA}, attempt int, alpha double, n_steps int, {ERRORS_SCHEMA}",
    )


def gd_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``gd_train`` for 500 steps with an initial step size of 0.01."""
    return gd_train(spark, data_dir, alpha=0.01, n_steps=500)


def gd_step_size_sweep(
    spark: SparkSession, data_dir: str, n_steps: int = N_STEPS
) -> DataFrame:
    """Sweep gradient descent step sizes, reporting which diverge and which performs best."""
    experiment = _create_study(spark, data_dir)
    trials = descent.sweep_step_sizes(
        experiment.train, experiment.validation, n_steps=n_steps
    )
    rows = [(index, *trial) for index, trial in enumerate(trials, start=1)]
    schema = (
        f"trial int, alpha double, diverged boolean, {ERRORS_SCHEMA}, is_best boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def gd_fit_to_convergence(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    alpha: float = ALPHA,
    n_steps: int = 500,
) -> DataFrame:
    """Run gradient descent until convergence, resuming from any checkpoint in ``work_dir``.

    A resumed run reuses the original training sample and does not re-read the input.
    """
    work_dir = work_dir or create_scratch_folder(spark, "descent")
    sample_journal = Journal(spark, f"{work_dir}/songs")
    progress_journal = Journal(spark, f"{work_dir}/progress")
    train_sample = descent.load_or_compute_sample(
        sample_journal, lambda: _create_study(spark, data_dir).train
    )
    final_step, converged = descent.run_descent_until_converged(
        train_sample, progress_journal, alpha, max_steps=n_steps
    )
    run_summary = (final_step.number, final_step.train_rmse, converged)
    rows = [
        (term, weight, *run_summary)
        for term, weight in enumerate(final_step.model.weights, start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"{WEIGHTS_SCHEMA}, n_steps int, train_rmse double, converged boolean",
    )


def minibatch_gd_fit(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 10,
    alpha: float = ALPHA,
    n_steps: int = N_STEPS,
) -> DataFrame:
    """Return the weights from mini-batch gradient descent, cycling over ``n_batches`` batches."""
    experiment = _create_study(spark, data_dir, part=col("draw") % n_batches)
    batches = [experiment.sample(TRAIN, [batch_id]) for batch_id in range(n_batches)]
    model = descent.run_minibatch_descent(batches, alpha, n_steps)
    return create_local_dataframe(
        spark, enumerate(model.weights, start=1), WEIGHTS_SCHEMA
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model and return its intercept (term 0) and weights.

    The weights apply to unscaled features and predict the offset from the earliest year.
    """
    return create_local_dataframe(
        spark,
        _create_study(spark, data_dir).train.fit(RIDGE).numbered_weights(),
        WEIGHTS_SCHEMA,
    )


def ridge_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's validation RMSE."""
    experiment = _create_study(spark, data_dir)
    return _errors_by_split(spark, experiment, experiment.train.fit(RIDGE), VALIDATION)


def ridge_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's predictions on the validation split."""
    experiment = _create_study(spark, data_dir)
    model = experiment.train.fit(RIDGE)
    predictions_df = materialize(
        experiment.predictions(model, VALIDATION), "predictions"
    )
    log.info("ridge error on validation: %s", experiment.validation.rmse(model))
    log.info(
        "first predictions: %s",
        workflow.collect_first_values(predictions_df, "prediction", 10),
    )
    return predictions_df


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's first ten predictions on the validation split."""
    experiment = _create_study(spark, data_dir)
    predictions_df = experiment.predictions(experiment.train.fit(RIDGE), VALIDATION)
    return top_k(predictions_df, 10, "line_id").select("rank", "line_id", "prediction")


def rmse_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's RMSE per source file, to help detect bad input files."""
    experiment = _create_study(spark, data_dir)
    predictions_df = experiment.train.fit(RIDGE).transform(experiment.points())
    return predictions_df.groupBy("song_file").agg(count("*").alias("n"), rmse())


def error_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's test bias and RMSE per decade, alongside the baseline RMSE.

    Most songs are recent, so a low overall RMSE can hide large errors for old songs.
    """
    experiment = _create_study(spark, data_dir)
    return diagnostics.compute_errors_by_decade(experiment, experiment.train.fit(RIDGE))


def ridge_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's RMSE when fitted on increasing fractions of the training split.

    If the validation RMSE has plateaued, more training data won't help this model.
    """
    curve = tuning.compute_learning_curve(load_song_points(spark, data_dir))
    return create_local_dataframe(
        spark, curve, f"percent int, n_train bigint, {ERRORS_SCHEMA}"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in the ridge model's validation RMSE when each feature is dropped."""
    importances = tuning.compute_feature_importance(_create_study(spark, data_dir))
    return create_local_dataframe(
        spark, importances, "term int, rmse_without double, rmse_increase double"
    )


def weight_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of the ordinary least squares weights; term 0 is the intercept.

    A high variance inflation factor indicates that a feature is collinear with others.
    """
    weight_stats = LeastSquares(_create_study(spark, data_dir).train).significance()
    stats_schema = (
        "std_error double, t_value double, p_value double, variance_inflation double"
    )
    return create_local_dataframe(
        spark, weight_stats, f"{WEIGHTS_SCHEMA}, {stats_schema}"
    )


def influential_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training song's influence on the ordinary least squares fit.

    A large Cook's distance indicates an incorrect year or outlying features that distort the fit.
    """
    experiment = _create_study(spark, data_dir)
    train_df = experiment.points(TRAIN).select("line_id", "label", "features")
    return LeastSquares(experiment.train).influence(train_df).drop("features")


def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of three ridge penalties on each of three cross-validation folds.

    The folds come from the training split, so validation stays held out for model comparison.
    """
    cv_result = tuning.cross_validate(_create_study(spark, data_dir, part=col("fold")))
    rows = [
        (
            index,
            fold,
            score.penalty,
            cv_result.fold_sizes[fold],
            fold_rmse,
            score.cv_rmse,
        )
        for index, score in enumerate(cv_result.scores, start=1)
        for fold, fold_rmse in enumerate(score.fold_rmses)
    ]
    schema = "grid_index int, fold int, penalty double, n bigint, fold_rmse double, cv_rmse double"
    return create_local_dataframe(spark, rows, schema)


def cv_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the ridge model with the best cross-validated penalty and return its weights."""
    cv_result = tuning.cross_validate(_create_study(spark, data_dir, part=col("fold")))
    best_summary = (cv_result.best.penalty, cv_result.best.cv_rmse)
    rows = [
        (*weight_row, *best_summary)
        for weight_row in cv_result.model.numbered_weights()
    ]
    return create_local_dataframe(
        spark, rows, f"{WEIGHTS_SCHEMA}, penalty double, cv_rmse double"
    )


def interaction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction model's weight for each feature pair; (0, 0) is the intercept."""
    model = _create_study(spark, data_dir, Expansion.PRODUCTS).train.fit(INTERACTION)
    terms = [(0, 0), *model.expansion.terms(model.width)]
    rows = [(*terms[index], weight) for index, weight in model.numbered_weights()]
    return create_local_dataframe(spark, rows, "term_a int, term_b int, weight double")


def interaction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interaction model's RMSE on the validation and test splits."""
    experiment = _create_study(spark, data_dir, Expansion.PRODUCTS)
    return _errors_by_split(
        spark, experiment, experiment.train.fit(INTERACTION), VALIDATION, TEST
    )


def interaction_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction model's predictions on the test split."""
    experiment = _create_study(spark, data_dir, Expansion.PRODUCTS)
    model = experiment.train.fit(INTERACTION)
    predictions_df = materialize(experiment.predictions(model, TEST), "predictions")
    for split in (VALIDATION, TEST):
        log.info(
            "interaction error on %s: %s", split, experiment.sample(split).rmse(model)
        )
    log.info(
        "first test labels: %s",
        workflow.collect_first_values(predictions_df, "label", 50),
    )
    return predictions_df


def polynomial_elastic_net_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-split RMSE of an elastic net fitted on all terms of degree one and two."""
    experiment = _create_study(spark, data_dir, Expansion.POLYNOMIAL)
    return _errors_by_split(
        spark, experiment, experiment.train.fit(POLYNOMIAL), *SPLITS
    )


def wide_elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elastic net regularisation path on ``wide_song_lines``.

    Each penalty's RMSE and nonzero weight count show how many features can be dropped before the
    error increases.
    """
    reg_path = tuning.compute_elastic_net_path(
        Experiment(load_song_points(spark, data_dir, "wide_song_lines"))
    )
    rows = [(index, *point) for index, point in enumerate(reg_path, start=1)]
    schema = f"grid_index int, penalty double, objective double, {ERRORS_SCHEMA}, n_nonzero int"
    return create_local_dataframe(spark, rows, schema)


def wide_component_regression(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the ridge model's RMSE on ``wide_song_lines`` by number of principal components.

    Shows how many components are needed. The PCA model is saved to ``<work_dir>/components``.
    """
    experiment = Experiment(load_song_points(spark, data_dir, "wide_song_lines"))
    work_dir = work_dir or create_scratch_folder(spark, "components")
    components.Reduction.of(experiment.train).save(spark, f"{work_dir}/components")
    schema = f"k int, eigenvalue double, explained_share double, {ERRORS_SCHEMA}"
    return create_local_dataframe(
        spark, components.compute_pcr_curve(experiment), schema
    )


def wide_interaction_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the interaction model on ``wide_song_lines``, and compare it to the baseline.

    With thousands of terms and almost no regularisation, it needs many more training rows than
    terms to beat the baseline on held-out data.
    """
    experiment = Experiment(load_song_points(spark, data_dir, "wide_song_lines"))
    model, solver_result = experiment.train.fit_products(INTERACTION)
    model.save(
        spark, f"{work_dir or create_scratch_folder(spark, 'wide-products')}/model"
    )
    errors_df = diagnostics.compute_errors_by_group(
        experiment.points(), col("split"), model, experiment.train.baseline()
    )
    return errors_df.withColumns(
        {
            "n_terms": lit(model.width**2),
            "n_iterations": lit(solver_result.n_iterations),
            "converged": lit(solver_result.converged),
        }
    )
