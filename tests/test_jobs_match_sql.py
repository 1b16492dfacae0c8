"""Every job with an exact result returns what its SQL returns."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfit.errors import NoDataError
from tallyfit.plans import (
    access_log,
    archive,
    estimators,
    lists,
    models,
    songs,
    streams,
    tracks,
)
from tests.expected_sql import EXPECTED_SQL_BY_JOB
from tests.support import assert_matches_sql

JOB_MODULES = [access_log, archive, lists, songs, models, estimators, tracks, streams]


def get_module_jobs(*modules):
    return [
        job
        for job in EXPECTED_SQL_BY_JOB
        if job.__module__ in {module.__name__ for module in modules}
    ]


def assert_all_match(spark, jobs, data_dir):
    """Jobs on small tables mostly wait for one another's stages, so several run at a time."""

    def check(job):
        try:
            assert_matches_sql(job(spark, data_dir), EXPECTED_SQL_BY_JOB[job], data_dir)
        except Exception as error:
            error.add_note(f"in the job {job.__name__}")
            raise

    with ThreadPoolExecutor(4) as pool:
        checks = [pool.submit(check, job) for job in jobs]
    if errors := [done.exception() for done in checks if done.exception()]:
        raise ExceptionGroup("jobs differ from their SQL", errors)


def family_name(module):
    return module.__name__.rpartition(".")[2]


@pytest.mark.parametrize("family", JOB_MODULES, ids=family_name)
def test_on_the_given_tables(spark, data_dir, family):
    assert_all_match(spark, get_module_jobs(family), data_dir)


@pytest.mark.parametrize(
    "family", [access_log, archive, lists, songs, models, tracks], ids=family_name
)
def test_on_hostile_tables(spark, hostile_dir, many_partitions, family):
    assert_all_match(spark, get_module_jobs(family), hostile_dir)


@pytest.mark.parametrize(
    "family", [access_log, archive, lists, songs, streams], ids=family_name
)
def test_on_empty_tables(spark, empty_dir, family):
    assert_all_match(spark, get_module_jobs(family), empty_dir)


@pytest.mark.parametrize(
    "job",
    [models.baseline_rmse, models.gd_fit, models.ridge_fit, models.cv_grid_search],
)
def test_fitting_without_songs_is_an_error(spark, empty_dir, job):
    with pytest.raises(NoDataError):
        job(spark, empty_dir)


def test_jobs_give_the_same_results_from_stored_splits(spark, hostile_dir, tmp_path):
    songs.prepare_song_splits(spark, hostile_dir, str(tmp_path))
    jobs = (
        models.cv_grid_search,
        models.minibatch_gd_fit,
        models.rmse_by_file,
        songs.first_point,
    )
    for job in (*jobs, *get_module_jobs(estimators)):
        assert_matches_sql(
            job(spark, str(tmp_path)), EXPECTED_SQL_BY_JOB[job], hostile_dir
        )
