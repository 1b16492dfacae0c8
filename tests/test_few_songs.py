"""Test the model jobs on a tiny dataset with empty splits and constant features."""

import hashlib
from itertools import count

import pytest

from tallyfit.errors import NoDataError
from tallyfit.plans import models, songs
from tallyfit.sources.tables import table_path
from tests.support import assert_rows, make_lines_df


def is_training_line(line):
    """Return True if the line hashes into the second half of the training split."""
    return (
        0.4 <= int(hashlib.md5(f"42:{line}".encode()).hexdigest()[:8], 16) / 2**32 < 0.8
    )


def make_training_line(year):
    """Build a line with constant feature 0.1, zero-padded until it hashes into the training split."""
    candidates = (f"{year},0.1{'0' * n_zeros}" for n_zeros in count())
    return next(filter(is_training_line, candidates))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("few")
    lines_df = make_lines_df(
        spark, [make_training_line(2000), make_training_line(2004), "n/a"]
    )
    for name in ("song_lines", "wide_song_lines"):
        lines_df.write.parquet(table_path(data_dir, name))
    return str(data_dir)


MODEL_TYPES = ["baseline", "gradient_descent", "ridge", "interaction", "polynomial"]
EXPECTED = {
    models.baseline_rmse: [
        ("train", 2, 2.0, 2.0),
        ("validation", 0, 2.0, None),
        ("test", 0, 2.0, None),
    ],
    models.ridge_fit: [(0, 2.0), (1, 0.0)],
    models.ridge_validation_predictions: [],
    models.interaction_test_predictions: [],
    models.error_by_decade: [],
    models.feature_importance: [(1, None, None)],
    models.ridge_learning_curve: [
        *((percent, 0, None, None) for percent in (10, 25, 50)),
        (100, 2, 2.0, None),
    ],
    models.select_best_model: [
        (model_type, None, None, model_type == "baseline") for model_type in MODEL_TYPES
    ],
    models.wide_elastic_net_path: [
        (index, penalty, 2.0, 2.0, None, 0)
        for index, penalty in enumerate([0.1, 0.3, 1.0, 3.0, 10.0], start=1)
    ],
    models.wide_interaction_fit: [("train", 2, 0.0, 2.0, 2.0, 1, 0, True)],
    songs.feature_correlations: [(0, 1, 0.0, None)],
    songs.feature_profile: [
        ("train", 0, 2, 0.0, 4.0, 2.0, 2.0, 1.0),
        ("train", 1, 2, 0.1, 0.1, 0.1, 0.0, None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_empty_splits_and_constant_features(spark, folder, job):
    assert_rows(job(spark, folder), EXPECTED[job])


def test_sweep_selects_no_step_size_when_validation_split_is_empty(spark, folder):
    trials_df = models.gd_step_size_sweep(spark, folder)
    assert_rows(
        trials_df.select("diverged", "validation_rmse", "is_best"),
        [(False, None, False)] * 5,
    )


def test_cross_validation_raises_on_empty_fold(spark, folder):
    with pytest.raises(NoDataError, match="fold"):
        models.cv_grid_search(spark, folder)


def test_extreme_feature_value_does_not_affect_baseline(spark, tmp_path):
    outlier_line = next(
        filter(is_training_line, (f"2004,{mantissa}e200" for mantissa in count(1)))
    )
    lines_df = make_lines_df(spark, [make_training_line(2000), outlier_line])
    lines_df.write.parquet(table_path(tmp_path, "song_lines"))
    assert_rows(
        models.baseline_rmse(spark, str(tmp_path)), EXPECTED[models.baseline_rmse]
    )
