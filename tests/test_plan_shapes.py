"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest

from tallyfit.plans import access_log, archive, lists, models, songs, tracks
from tallyfit.sources.tables import read_for_parsing, table_path
from tests.support import make_lines_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        access_log.ingest_access_log,
        access_log.newly_broken_paths,
        access_log.suggest_redirects,
        archive.concurrent_visits,
        archive.directory_rollup,
        archive.hourly_error_rates,
        archive.host_sessions,
        lists.list_summaries,
        models.baseline_predict,
        songs.quadratic_features,
        tracks.linear_predict,
    ],
)
def test_plans_avoid_python_udfs_and_non_equi_joins(spark, hostile_dir, plan_of, job):
    plan = plan_of(job(spark, hostile_dir))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_unused_fields_are_not_parsed(spark, hostile_dir, plan_of):
    plan = plan_of(access_log.frequent_hosts(spark, hostile_dir))
    assert plan.count("regexp_extract") == 1
    assert "TakeOrderedAndProject" in plan


def test_status_filter_does_not_duplicate_regex_evaluation(spark, hostile_dir, plan_of):
    jobs = access_log.filter_non_ok, access_log.ingest_access_log
    filtered_calls, baseline_calls = (
        plan_of(job(spark, hostile_dir)).count("regexp_") for job in jobs
    )
    assert filtered_calls == baseline_calls


def test_first_point_avoids_full_table_scan(spark, hostile_dir, plan_of):
    assert "parquet" not in plan_of(songs.first_point(spark, hostile_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, hostile_dir, plan_of):
    plan = plan_of(archive.daily_top_not_found_paths(spark, hostile_dir))
    assert "EqualTo(status,404)" in plan
    assert "bytes" not in plan


@pytest.mark.parametrize("job", [archive.path_before_exit, lists.second_to_last])
def test_window_group_limit_is_applied_before_shuffle(spark, hostile_dir, plan_of, job):
    assert "row_number(), 2, Partial" in plan_of(job(spark, hostile_dir))


@pytest.mark.parametrize("is_large", [False, True])
def test_only_small_tables_are_repartitioned_for_parsing(
    spark, tmp_path, plan_of, is_large
):
    n_cores = spark.sparkContext.defaultParallelism
    lines_df = make_lines_df(spark, ["1,2"] * 50 * n_cores).repartition(
        n_cores if is_large else 1
    )
    lines_df.write.parquet(table_path(tmp_path, "song_lines"))
    plan = plan_of(read_for_parsing(spark, str(tmp_path), "song_lines"))
    assert ("Exchange" not in plan) == (is_large or n_cores == 1)
