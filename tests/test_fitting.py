"""Test model fitting against NumPy references on the raw points and against Spark's estimator."""

from contextlib import closing
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array_repeat, col, lit, when

from tallyfit.errors import ConvergenceError, DivergenceError, StoredStateError
from tallyfit.learning import (
    descent,
    diagnostics,
    moments,
    solvers,
    tuning,
    wide_products,
)
from tallyfit.learning.expansion import Expansion
from tallyfit.learning.model import (
    INTERACTION,
    POLYNOMIAL,
    RIDGE,
    LinearModel,
    Regression,
)
from tallyfit.learning.moments import Moments, compute_grouped_moments
from tallyfit.learning.samples import Sample
from tallyfit.learning.splits import split_points
from tallyfit.learning.study import Experiment
from tallyfit.plans import models
from tallyfit.plans.songs_sql import WIDE_SONGS
from tallyfit.sources.journal import Journal
from tallyfit.sources.tables import create_local_dataframe, table_path
from tests.support import (
    Stopped,
    assert_rows,
    make_lines_df,
    collect_sorted_rows,
    run_sql,
    interrupt_at_commit,
)


def make_points(n=300, width=3, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) + 2
    return 10 + x[:, 0] - 2 * x[:, 1] + x[:, 0] * x[:, -1] + rng.normal(size=n), x


def expand_features(x, expansion):
    padded = np.insert(x, 0, 1, axis=1)
    return np.column_stack(
        [padded[:, i] * padded[:, j] for i, j in expansion.terms(x.shape[1])]
    )


def compute_pairwise_products(x):
    return (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)


def make_sample(y, x, expansion=Expansion.LINEAR):
    sample_moments = Moments.of(np.column_stack([y, expand_features(x, expansion)]))
    return Sample(sample_moments, expansion.terms(x.shape[1]), x.shape[1])


def predict(model, x):
    return model.intercept + expand_features(x, model.expansion) @ model.weights


def rms(errors):
    return np.sqrt(np.mean(errors**2))


def predict_reference_ridge(y, terms, penalty):
    z = (terms - terms.mean(axis=0)) / terms.std(axis=0)
    penalty_matrix = np.sqrt(len(y) * penalty / y.std()) * np.eye(z.shape[1])
    targets = np.append(y - y.mean(), np.zeros(z.shape[1]))
    return y.mean() + z @ np.linalg.lstsq(np.vstack([z, penalty_matrix]), targets)[0]


def fit_reference_elastic_net(y, x, penalty, l1_ratio):
    """Fit an elastic net by proximal gradient descent and return its weights and objective."""
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    l1 = penalty * l1_ratio
    l2 = penalty * (1 - l1_ratio) / y.std()
    hessian = z.T @ z / len(y) + l2 * np.eye(z.shape[1])
    rhs = z.T @ (y - y.mean()) / len(y)
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    b = np.zeros(z.shape[1])
    for _ in range(30_000):
        b = b - step_size * (hessian @ b - rhs)
        b = np.sign(b) * np.maximum(np.abs(b) - step_size * l1, 0)
    objective = (
        rms(z @ b - y + y.mean()) ** 2 / 2 + l1 * np.abs(b).sum() + l2 * b @ b / 2
    )
    return b / x.std(axis=0), objective


def load_wide_songs(data_dir, split):
    sql = (
        f"WITH {WIDE_SONGS} SELECT label, features FROM points WHERE split = '{split}'"
    )
    return (np.array(column.to_pylist()) for column in run_sql(sql, data_dir).columns)


@pytest.fixture(scope="module")
def point_set(spark):
    lines = [",".join(map(str, row)) for row in np.column_stack(make_points()).tolist()]
    return split_points(make_lines_df(spark, lines).coalesce(3), 3)


@pytest.fixture(scope="module")
def summarized(point_set):
    return Experiment(point_set, Expansion.POLYNOMIAL, col("fold"))


@pytest.fixture(scope="module")
def scanned(point_set):
    return Experiment(point_set, Expansion.POLYNOMIAL, col("fold"), max_terms=0)


def test_moments_are_numerically_stable_with_large_offset(spark, many_partitions):
    y, x = make_points()
    x += 1e9
    rows = [
        (i % 2, label, features)
        for i, (label, features) in enumerate(zip(y, x.tolist()))
    ]
    points_df = create_local_dataframe(
        spark, rows, "key int, label double, features array<double>"
    )
    moments_by_key = compute_grouped_moments(
        points_df.repartition(11), Expansion.LINEAR.terms(3), ["key"]
    )
    for key in (0, 1):
        group_rows = np.column_stack([y, x])[key::2]
        assert moments_by_key[(key,)].n == len(group_rows)
        assert moments_by_key[(key,)].covariance() == pytest.approx(
            np.cov(group_rows.T, bias=True), abs=1e-5
        )


def test_fits_match_worked_example():
    sample = make_sample(
        np.array([0.0, 2, 4, 6]), np.array([[1.0, 2], [2, 0], [3, 1], [4, 3]])
    )
    assert sample.rmse(sample.baseline()) == pytest.approx(5**0.5)
    first_step = descent.run_gradient_descent(sample, n_steps=1)[1]
    assert (*first_step.model.weights, first_step.train_rmse) == pytest.approx(
        (0.01, 0.0055, 3.706862)
    )
    ridge = sample.fit(RIDGE)
    expected = (-1.806815, 1.899680, 0.038410)
    assert (ridge.intercept, *ridge.weights) == pytest.approx(expected, abs=1e-6)


def test_constant_columns_get_zero_weight():
    y, x = make_points()
    with_constant = make_sample(y, np.insert(x, 1, 0.1, axis=1)).fit(RIDGE)
    without_constant = make_sample(y, x).fit(RIDGE)
    assert with_constant.weights == pytest.approx(
        np.insert(without_constant.weights, 1, 0)
    )
    assert with_constant.weights[1] == 0
    constant_label_model = make_sample(
        np.full(len(x), 0.7), x, Expansion.POLYNOMIAL
    ).fit(POLYNOMIAL)
    assert not any(
        constant_label_model.weights
    ) and constant_label_model.intercept == pytest.approx(0.7)


@pytest.mark.parametrize("n, penalty", [(300, 5.0), (300, 1e-10), (5, 1e-10)])
def test_fit_on_distinct_products_matches_fit_on_all_ordered_products(n, penalty):
    y, x = make_points(n)
    model = make_sample(y, x, Expansion.POLYNOMIAL).fit(
        replace(INTERACTION, penalty=penalty)
    )
    assert predict(model, x) == pytest.approx(
        predict_reference_ridge(y, compute_pairwise_products(x), penalty)
    )


@pytest.mark.parametrize(
    "n, penalty, l1_ratio", [(200, 0.5, 0.2), (200, 2.0, 1.0), (12, 1.0, 0.5)]
)
def test_elastic_net_matches_reference_solution(n, penalty, l1_ratio):
    y, x = make_points(n, width=20)
    weights, objective = fit_reference_elastic_net(y, x, penalty, l1_ratio)
    sample = make_sample(y, x)
    regression = Regression(penalty, l1_ratio)
    model = sample.fit(regression)
    assert model.weights == pytest.approx(weights, abs=1e-7)
    assert np.count_nonzero(model.weights) == np.count_nonzero(weights) < 20
    assert sample.objective(model, regression) == pytest.approx(objective)


@pytest.mark.parametrize("l1_ratio", [0.0, 0.2, 1.0])
@pytest.mark.parametrize("penalty", [1e-5, 0.1])
@pytest.mark.parametrize("n", [3, 40, 400])
def test_kkt_conditions_hold_with_duplicate_features_or_few_points(
    n, penalty, l1_ratio
):
    y, x = make_points(n, width=12)
    x[:, 2] = x[:, 0]
    regression = Regression(penalty, l1_ratio, Expansion.POLYNOMIAL)
    model = make_sample(y, x, regression.expansion).fit(regression)

    terms = expand_features(x, regression.expansion)
    b = model.weights * terms.std(axis=0)
    gradient = (
        (predict(model, x) - y) @ (terms - terms.mean(axis=0)) / terms.std(axis=0) / n
    )
    gradient += penalty * (1 - l1_ratio) / y.std() * b
    l1 = penalty * l1_ratio
    kkt_violations = np.where(
        b == 0, np.abs(gradient) - l1, np.abs(gradient + l1 * np.sign(b))
    )
    assert kkt_violations.max() < penalty * 1e-4


@pytest.mark.parametrize(
    "regression",
    [
        RIDGE,
        Regression(0.3, 0.2, Expansion.POLYNOMIAL, 500),
        Regression(0.3, 0.2, Expansion.PRODUCTS, 500),
    ],
)
def test_fit_from_moments_matches_spark_estimator(summarized, scanned, regression):
    moments_model = summarized.train.fit(regression)
    spark_model = scanned.train.fit(regression)
    assert spark_model.weights == pytest.approx(moments_model.weights, abs=1e-4)
    assert scanned.test.rmse(moments_model) == pytest.approx(
        summarized.test.rmse(moments_model)
    )
    min_objective = summarized.train.objective(moments_model, regression)
    assert scanned.train.objective(spark_model, regression) == pytest.approx(
        min_objective
    )


def test_descent_and_tuning_match_between_scans_and_moments(summarized, scanned):
    scan_step = descent.run_gradient_descent(scanned.train, alpha=0.01, n_steps=3)[-1]
    moments_step = descent.run_gradient_descent(
        summarized.train, alpha=0.01, n_steps=3
    )[-1]
    assert scan_step.model.weights == pytest.approx(moments_step.model.weights)
    assert scan_step.train_rmse == pytest.approx(moments_step.train_rmse)
    cv_results = [
        tuning.cross_validate(experiment, penalties=[1.0])
        for experiment in (scanned, summarized)
    ]
    assert cv_results[0].best.fold_rmses == pytest.approx(cv_results[1].best.fold_rmses)


def test_feature_ablation_matches_between_scans_and_moments(summarized, scanned):
    moments_model, spark_model = (
        experiment.train.without(2).fit(RIDGE) for experiment in (summarized, scanned)
    )
    assert moments_model.weights[1] == 0
    assert (spark_model.intercept, *spark_model.weights) == pytest.approx(
        (moments_model.intercept, *moments_model.weights)
    )


@pytest.mark.parametrize("collected_bytes", [1, 2**20])
def test_matrix_free_fit_converges_to_minimum(
    summarized, scanned, monkeypatch, collected_bytes
):
    monkeypatch.setattr(wide_products, "PRODUCTS_WORTH_A_TASK", 90)
    monkeypatch.setattr(wide_products, "MAX_COLLECTED_BYTES", collected_bytes)
    regression = replace(INTERACTION, penalty=0.5)
    model, solver_result = scanned.train.fit_products(regression)
    train = summarized.train
    assert solver_result.converged
    min_objective = train.objective(train.fit(regression), regression)
    assert train.objective(model, regression) == pytest.approx(min_objective, rel=1e-4)


def test_matrix_free_fit_stops_at_max_iterations(scanned):
    _, solver_result = scanned.train.fit_products(
        replace(INTERACTION, max_iterations=1)
    )
    assert (solver_result.n_iterations, solver_result.converged) == (1, False)


@pytest.mark.parametrize("regression", [INTERACTION, POLYNOMIAL])
def test_scan_based_fit_raises_when_not_converged(scanned, regression):
    with pytest.raises(ConvergenceError, match="more iterations than 2"):
        scanned.train.fit(replace(regression, max_iterations=2))


def test_sign_search_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(solvers, "MAX_SIGN_SEARCHES", 1)
    with pytest.raises(ConvergenceError):
        make_sample(*make_points()).fit(Regression(0.5, 0.5))


def test_scan_of_small_wide_dataset_uses_every_partition(spark):
    features = array_repeat(lit(1.0), 90).alias("features")
    points_df = spark.range(0, 4700, numPartitions=8).select(
        lit(1.0).alias("label"), features
    )
    with closing(wide_products._CachedBlocks(points_df, 4700, 90)) as blocks:
        rows_per_partition = blocks.sum(
            lambda y, _: len(y) * np.eye(8)[TaskContext.get().partitionId()], (8,)
        )
    assert rows_per_partition.min() > 500


@pytest.mark.parametrize("width", [12, 32, 40])
def test_expanded_models_minimize_objective_at_every_width(spark, tmp_path, width):
    y, x = make_points(1600, width)
    lines_df = make_lines_df(
        spark, [",".join(map(str, row)) for row in np.column_stack([y, x / 9])]
    )
    for name in ("song_lines", "wide_song_lines"):
        lines_df.write.parquet(table_path(tmp_path, name))
    (y, x), (test_y, test_x) = load_wide_songs(tmp_path, "train"), load_wide_songs(
        tmp_path, "test"
    )

    experiment = Experiment(split_points(lines_df, width), Expansion.POLYNOMIAL)
    for regression in (INTERACTION, POLYNOMIAL):
        terms = expand_features(x, regression.expansion)
        multiplicities = regression.expansion.copies(width)
        model = experiment.train.fit(regression)
        z = (terms - terms.mean(axis=0)) / terms.std(axis=0)
        l1 = regression.penalty * regression.l1_ratio
        hessian = z.T @ z / len(y) + np.diag(
            (regression.penalty - l1) / y.std() / multiplicities
        )
        active = np.flatnonzero(model.weights)
        rhs = z.T @ (y - y.mean()) / len(y) - l1 * np.sign(model.weights)
        b = np.zeros(len(multiplicities))
        b[active] = np.linalg.solve(hessian[np.ix_(active, active)], rhs[active])
        assert np.array_equal(np.sign(b), np.sign(model.weights))
        assert np.abs(hessian @ b - rhs).max() <= l1 + 1e-10
        test_z = (
            expand_features(test_x, regression.expansion) - terms.mean(axis=0)
        ) / terms.std(axis=0)
        expected = y.mean() + test_z @ b
        assert predict(model, test_x) == pytest.approx(expected, rel=1e-6)
        assert experiment.test.rmse(model) == pytest.approx(
            rms(expected - test_y), rel=1e-6
        )
    rmse_df = models.polynomial_elastic_net_rmse(spark, str(tmp_path)).filter(
        "split = 'test'"
    )
    assert rmse_df.first().rmse == pytest.approx(rms(expected - test_y), rel=1e-6)


def test_banded_moments_and_correlations_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(moments, "BAND_BYTES", 8 * 8 * 3)
    y, x = make_points(width=7)
    points_df = create_local_dataframe(
        spark, zip(y, x.tolist()), "label double, features array<double>"
    )
    points_df = points_df.repartition(3)
    columns = np.column_stack([y, x]).T
    covariance = np.cov(columns, bias=True)
    correlation = np.corrcoef(columns)
    terms = Expansion.LINEAR.terms(7)
    assert len(moments.compute_partial_moments_by_band(points_df, terms)) == 3
    assert moments.compute_total_moments(
        points_df, terms
    ).covariance() == pytest.approx(covariance)
    expected = [
        (a, b, covariance[a, b], correlation[a, b])
        for a, b in combinations(range(8), 2)
    ]
    assert_rows(diagnostics.compute_correlations(points_df, 7), expected)


def test_descent_with_backoff_reduces_step_size_until_stable():
    y, x = make_points()
    n_attempts, alpha, last_step = descent.run_descent_with_backoff(
        make_sample(y, x), alpha=1e9, n_steps=30
    )

    def run_reference_descent(step_size):
        weights, errors = np.zeros(3), []
        for step in range(1, 31):
            weights = (
                weights - step_size / len(y) / np.sqrt(step) * (x @ weights - y) @ x
            )
            errors.append(rms(x @ weights - y))
        return weights, max(errors)

    assert alpha == pytest.approx(1e10 / 10**n_attempts)
    assert (
        run_reference_descent(alpha)[1] <= rms(y) < run_reference_descent(10 * alpha)[1]
    )
    assert last_step.model.weights == pytest.approx(run_reference_descent(alpha)[0])
    with pytest.raises(DivergenceError):
        descent.run_descent_with_backoff(make_sample(y, x), alpha=1e300)


def test_training_run_matches_plain_descent_with_final_step_size(spark, data_dir):
    run_df = models.gd_training_run(spark, data_dir)
    expected_df = models.gd_fit(
        spark, data_dir, alpha=run_df.first().alpha, n_steps=500
    )
    assert_rows(run_df.select("term", "weight"), collect_sorted_rows(expected_df))


def test_resumed_job_does_not_reread_input(spark, hostile_dir, tmp_path):
    expected = collect_sorted_rows(models.gd_fit_to_convergence(spark, hostile_dir))
    with pytest.raises(Stopped), interrupt_at_commit(2):
        models.gd_fit_to_convergence(spark, hostile_dir, str(tmp_path))
    resumed_df = models.gd_fit_to_convergence(
        spark, str(tmp_path / "no songs"), str(tmp_path)
    )
    assert_rows(resumed_df, expected)


def test_divergence_raises_in_descent_but_is_flagged_in_sweep():
    sample = make_sample(*make_points())
    with pytest.raises(DivergenceError, match="step size"):
        descent.run_gradient_descent(sample, alpha=1e9)
    trials = descent.sweep_step_sizes(sample, sample, alphas=[1e9, 0.01, 0.001])
    assert [(trial.diverged, trial.is_best) for trial in trials] == [
        (1, 0),
        (0, 1),
        (0, 0),
    ]


def test_empty_minibatch_counts_as_step():
    sample = make_sample(*make_points())
    empty_batch = Sample(Moments.empty(3), Expansion.LINEAR.terms(3), 3)
    first_step = descent.run_gradient_descent(sample, n_steps=1)[1].model.weights
    second_step = descent.run_minibatch_descent(
        [empty_batch, sample], n_steps=2
    ).weights
    assert second_step == pytest.approx(np.array(first_step) / 2**0.5)


def test_resumed_descent_matches_uninterrupted_run(spark, tmp_path):
    sample = make_sample(*make_points())

    def run_descent(journal_name, **options):
        journal = Journal(spark, str(tmp_path / journal_name))
        return (
            descent.run_descent_until_converged(sample, journal, **options),
            journal.state,
        )

    expected = run_descent("unbroken", alpha=0.01)
    with pytest.raises(Stopped), interrupt_at_commit(2):
        run_descent("resumed", alpha=0.01, save_every=7)
    assert Journal(spark, str(tmp_path / "resumed")).state["n_steps"] == 7
    assert run_descent("resumed", alpha=0.01) == expected
    assert run_descent("resumed", alpha=0.01)[0] == expected[0]
    with pytest.raises(StoredStateError):
        run_descent("resumed", alpha=0.02)


@pytest.mark.parametrize(
    "regression, width", [(RIDGE, 3), (RIDGE, 40), (POLYNOMIAL, 3)]
)
def test_saved_model_scores_raw_features(spark, tmp_path, regression, width):
    y, x = make_points(width=width)
    fitted = replace(
        make_sample(y, x, regression.expansion).fit(regression), label_shift=1922.0
    )
    fitted.save(spark, str(tmp_path))
    model = LinearModel.load(spark, str(tmp_path))
    assert model == fitted

    features = [
        None,
        x[0].tolist(),
        [1.0],
        [np.nan] * width,
        [None] * width,
        x[1].tolist(),
    ]
    features_df = create_local_dataframe(
        spark, enumerate(features), "id int, features array<double>"
    ).coalesce(1)
    first, second = predict(model, x[:2])
    scored_df = features_df.select(
        "id", when(model.accepts(), model.prediction()).alias("prediction")
    )
    assert_rows(scored_df, enumerate([None, first, None, None, None, second]))


def test_wide_elastic_net_path_matches_reference(spark, tables):
    (y, x), (val_y, val_x) = load_wide_songs(tables, "train"), load_wide_songs(
        tables, "validation"
    )
    expected = []
    for index, penalty in enumerate([0.1, 0.3, 1.0, 3.0, 10.0], start=1):
        weights, objective = fit_reference_elastic_net(y, x, penalty, 0.2)
        intercept = np.mean(y - x @ weights)
        rmses = rms(x @ weights + intercept - y), rms(
            val_x @ weights + intercept - val_y
        )
        expected.append(
            (index, penalty, objective, *rmses, int(np.count_nonzero(weights)))
        )
    assert_rows(models.wide_elastic_net_path(spark, tables), expected)


def test_wide_interaction_fit_matches_reference(spark, tables, tmp_path):
    rows = models.wide_interaction_fit(spark, tables, str(tmp_path)).collect()
    report = {row.split: row for row in rows}
    model = LinearModel.load(spark, str(tmp_path / "model"))
    for split, row in report.items():
        y, x = load_wide_songs(tables, split)
        assert (row.n, row.n_terms) == (len(y), x.shape[1] ** 2)
        assert row.rmse == pytest.approx(rms(predict(model, x) - y), abs=1e-8)

    y, x = load_wide_songs(tables, "train")
    terms = expand_features(x, Expansion.PRODUCTS)
    z = (terms - terms.mean(axis=0)) / terms.std(axis=0)
    ols_rmse = rms(z @ np.linalg.lstsq(z, y - y.mean())[0] - y + y.mean())
    assert report["train"].converged and report["train"].n_iterations <= 500
    assert report["train"].rmse ** 2 <= ols_rmse**2 + 1e-4 * y.var()
