"""Test significance, influence and principal components against NumPy references on the raw points."""

import math

import numpy as np
import pytest

from tallyfit.errors import DegenerateFitError
from tallyfit.learning.components import Reduction
from tallyfit.learning.inference import LeastSquares, two_sided_p_value
from tallyfit.plans import models
from tallyfit.sources.tables import create_local_dataframe, table_path
from tests.support import assert_rows, make_lines_df
from tests.test_fitting import make_points, rms, make_sample, load_wide_songs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write song tables with a constant second feature and return their directory."""
    data_dir = tmp_path_factory.mktemp("songs")
    y, x = make_points(120, width=4)
    rows = np.column_stack([y, np.insert(x, 1, 0.1, axis=1)]).tolist()
    for name in ("song_lines", "wide_song_lines"):
        lines_df = make_lines_df(spark, [",".join(map(str, row)) for row in rows])
        lines_df.write.parquet(table_path(data_dir, name))
    return str(data_dir)


def build_design_matrix(x):
    return np.insert(np.delete(x, 1, axis=1), 0, 1, axis=1)


def test_two_sided_p_values_match_closed_forms():
    for t in (0, 0.3, -2, 9, 1e4):
        assert two_sided_p_value(t, 1) == pytest.approx(
            1 - 2 / math.pi * math.atan(abs(t))
        )
        assert two_sided_p_value(t, 2) == pytest.approx(
            1 - abs(t) / math.sqrt(2 + t * t)
        )
        assert two_sided_p_value(t, 10**12) == pytest.approx(
            math.erfc(abs(t) / math.sqrt(2))
        )
    assert two_sided_p_value(2.042272456, 30) == pytest.approx(0.05)


def test_weight_significance_matches_reference(spark, folder):
    y, x = load_wide_songs(folder, "train")
    design = build_design_matrix(x)
    weights, (rss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt(rss / (len(y) - 5) * np.diag(np.linalg.inv(design.T @ design)))
    expected = []
    for column, term in enumerate([0, 1, 3, 4, 5]):
        predictor = design[:, column]
        t = weights[column] / std_errors[column]
        (predictor_rss,) = np.linalg.lstsq(
            np.delete(design, column, axis=1), predictor
        )[1]
        stats = (
            t,
            two_sided_p_value(t, len(y) - 5),
            len(y) * predictor.var() / predictor_rss if term else None,
        )
        expected.append((term, weights[column], std_errors[column], *stats))
    assert_rows(models.weight_significance(spark, folder), expected)


def test_influence_matches_leave_one_out_refits(spark, folder):
    y, x = load_wide_songs(folder, "train")
    design = build_design_matrix(x)
    hat_matrix = design @ np.linalg.pinv(design)
    fitted = hat_matrix @ y
    residual_variance = ((fitted - y) ** 2).sum() / (len(y) - 5)
    expected = []
    for i in range(len(y)):
        loo_fitted = (
            design @ np.linalg.lstsq(np.delete(design, i, axis=0), np.delete(y, i))[0]
        )
        cooks_distance = ((loo_fitted - fitted) ** 2).sum() / (5 * residual_variance)
        expected.append(
            (y[i], fitted[i], hat_matrix[i, i], loo_fitted[i], cooks_distance)
        )
    assert_rows(models.influential_songs(spark, folder).drop("line_id"), expected)


def test_cooks_distance_is_null_when_leverage_is_one(spark):
    y, x = make_points(20)
    x[:, 1] = np.arange(20) == 0
    points_df = create_local_dataframe(
        spark, zip(y, x.tolist()), "label double, features array<double>"
    )
    rows = LeastSquares(make_sample(y, x)).influence(points_df).collect()
    assert [row.label for row in rows if row.cooks_distance is None] == [y[0]]
    assert sum(row.leverage for row in rows) == pytest.approx(4)


def test_least_squares_raises_on_degenerate_fits():
    y, x = make_points()
    cases = {
        "too few": (y[:4], x[:4]),
        "dependent": (y, np.column_stack([x, x[:, 0] - 3 * x[:, 1]])),
        "exact": (x @ [1, 2, 3] + 4, x),
    }
    for message, points in cases.items():
        with pytest.raises(DegenerateFitError, match=message):
            LeastSquares(make_sample(*points))


def test_component_regression_and_saved_pca_match_svd(spark, folder, tmp_path):
    (y, x), (val_y, val_x) = load_wide_songs(folder, "train"), load_wide_songs(
        folder, "validation"
    )
    nonconstant_x = np.delete(x, 1, axis=1)
    z, val_z = (
        (np.delete(a, 1, 1) - nonconstant_x.mean(0)) / nonconstant_x.std(0)
        for a in (x, val_x)
    )
    _, singular_values, components = np.linalg.svd(z, full_matrices=False)
    eigenvalues = singular_values**2 / len(y)
    expected = []
    for k in range(1, 5):
        whitened, val_whitened = (
            a @ components[:k].T / np.sqrt(eigenvalues[:k]) for a in (z, val_z)
        )
        hessian = whitened.T @ whitened / len(y) + 0.1 / y.std() * np.eye(k)
        b = np.linalg.solve(hessian, whitened.T @ (y - y.mean()) / len(y))
        rmses = rms(y.mean() + whitened @ b - y), rms(
            y.mean() + val_whitened @ b - val_y
        )
        expected.append((k, eigenvalues[k - 1], eigenvalues[:k].sum() / 4, *rmses))
    assert_rows(
        models.wide_component_regression(spark, folder, str(tmp_path)), expected
    )

    features = [None, val_x[0].tolist(), [1.0], val_x[1].tolist()]
    features_df = create_local_dataframe(
        spark, enumerate(features), "id int, features array<double>"
    ).coalesce(1)
    reduced_rows = (
        Reduction.load(spark, str(tmp_path / "components"))
        .transform(features_df, k=2)
        .collect()
    )
    assert [row.scores for row in reduced_rows[::2]] == [None, None]
    scores = np.abs([row.scores for row in reduced_rows[1::2]])
    assert scores == pytest.approx(np.abs(val_z[:2] @ components[:2].T))
