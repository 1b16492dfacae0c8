"""Test that mid-batch restarts and late-arriving rows do not change streaming results."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyfit.errors import StoredStateError
from tallyfit.plans import songs_sql, streams, tracks_sql
from tallyfit.sources.stored_table import StoredTable
from tallyfit.sources.tables import SCHEMAS
from tallyfit.streaming.feeds import read_parquet_stream, replay
from tallyfit.streaming.log_lines import LogIngest
from tallyfit.streaming.points import OnlineDescent
from tallyfit.streaming.requests import LiveSessions
from tests.expected_sql import EXPECTED_SQL_BY_JOB
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
    interrupt_at_commit,
    table,
)


def stop_and_restart(spark, job, data_dir, work_dir, commit):
    with pytest.raises(StreamingQueryException, match="Stopped"), interrupt_at_commit(
        commit
    ):
        job(spark, data_dir, str(work_dir))
    result = job(spark, data_dir, str(work_dir))
    assert_matches_sql(result, EXPECTED_SQL_BY_JOB[job], data_dir)
    return result


def append_and_read_stream(spark, inbox, table_name, rows):
    """Write the rows to a new Parquet file in ``inbox`` and read the directory as a stream."""
    inbox.mkdir(exist_ok=True)
    file_path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(table(spark, table_name, rows).toArrow(), file_path)
    return read_parquet_stream(
        spark, str(inbox), SCHEMAS[table_name], files_per_batch=1
    )


@pytest.mark.parametrize(
    "job, commit",
    [
        (streams.stream_access_log_report, 2),
        (streams.stream_error_windows, 2),
        (streams.stream_host_sessions, 2),
        (streams.stream_sequence_state, 4),
    ],
)
def test_restart_processes_rows_exactly_once(spark, hostile_dir, tmp_path, job, commit):
    stop_and_restart(spark, job, hostile_dir, tmp_path, commit)


@pytest.mark.parametrize(
    "job, commit",
    [(streams.stream_ingest_song_points, 4), (streams.stream_ridge_refit, 2)],
)
def test_restart_processes_songs_exactly_once(spark, data_dir, tmp_path, job, commit):
    stop_and_restart(spark, job, data_dir, tmp_path, commit)


@pytest.mark.parametrize(
    "job", [streams.stream_error_windows, streams.stream_ridge_refit]
)
def test_restart_does_not_reapply_committed_batch(spark, data_dir, tmp_path, job):
    with pytest.raises(StreamingQueryException, match="Stopped"), interrupt_at_commit(
        2, after=True
    ):
        job(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path)), EXPECTED_SQL_BY_JOB[job], data_dir
    )


def test_alerts_once_per_frequent_host(spark, hostile_dir, tmp_path):
    hosts = stop_and_restart(
        spark, streams.stream_frequent_hosts, hostile_dir, tmp_path, 2
    )
    alerts = StoredTable(spark, str(tmp_path / "alerts")).read()
    assert_rows(alerts.select("host"), collect_sorted_rows(hosts.select("host")))
    assert alerts.filter("n <= 10").isEmpty()


def test_each_prediction_is_appended_once(spark, hostile_dir, tmp_path):
    stop_and_restart(spark, streams.stream_score_tracks, hostile_dir, tmp_path, 4)
    key_cols = ["model_id", "track_id", "measured_at"]
    stored = StoredTable(spark, str(tmp_path / "predictions")).read().select(key_cols)
    assert_rows(
        stored,
        collect_sorted_rows(
            run_sql(tracks_sql.PREDICTIONS, hostile_dir).select(key_cols)
        ),
    )


def test_replay_ignores_incomplete_delivery_and_is_idempotent(spark, tmp_path):
    rows = table(
        spark, "access_lines", [(line_id, "a.log", "") for line_id in range(9)]
    ).toArrow()
    (tmp_path / "inbox" / "delivery-1").mkdir(parents=True)
    pq.write_table(rows[:2], tmp_path / "inbox" / "delivery-1" / "part.parquet")
    pq.write_table(rows, tmp_path / "lines.parquet")

    source = str(tmp_path / "lines.parquet")
    inbox = str(tmp_path / "inbox")
    for expected_sizes in ([3, 3, 3], []):
        job = LogIngest(spark, str(tmp_path / "job"))
        query = job.start(replay(spark, source, SCHEMAS["access_lines"], inbox))
        query.awaitTermination()
        batch_sizes = [
            batch.numInputRows for batch in query.recentProgress if batch.numInputRows
        ]
        assert batch_sizes == expected_sizes
        assert_rows(
            job.result().select("line_id"), [(line_id,) for line_id in range(9)]
        )


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_ingests_all_rows_from_incrementally_added_files(
    spark, tmp_path, is_partitioned
):
    for n_files in (1, 2, 3):
        # Synthetic log lines for a single host.
        rows = [(100 * n_files + i, "a.log", 'a "GET /x" 200 5') for i in range(100)]
        part = table(spark, "access_lines", rows).toArrow()
        directory = tmp_path / "access_lines.parquet"
        if is_partitioned:
            part = part.drop_columns("log_file")
            directory = directory / f"log_file={n_files}.log"
        directory.mkdir(parents=True, exist_ok=True)
        pq.write_table(part, directory / f"{n_files}.parquet")

        records = streams.stream_ingest_access_log(
            spark, str(tmp_path), str(tmp_path / "records")
        )
        hosts = streams.stream_frequent_hosts(
            spark, str(tmp_path), str(tmp_path / "hosts")
        )
        assert records.count() == 100 * n_files
        assert_rows(hosts, [("a", 100 * n_files, 110)])
    assert_rows(
        StoredTable(spark, str(tmp_path / "hosts" / "alerts")).read(), [("a", 100, 0)]
    )
    assert not list(tmp_path.glob("*/inbox/**/*.parquet"))


def test_replay_respects_max_batch_bytes(spark, tmp_path):
    for line_id in range(6):
        append_and_read_stream(
            spark, tmp_path / "lines", "access_lines", [(line_id, "a.log", "")]
        )
    file_size = (tmp_path / "lines" / "0.parquet").stat().st_size
    source = str(tmp_path / "lines")
    inbox = str(tmp_path / "inbox")
    stream = replay(
        spark, source, SCHEMAS["access_lines"], inbox, max_batch_bytes=file_size
    )
    query = LogIngest(spark, str(tmp_path / "job")).start(stream)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1] * 6


def test_rejects_modified_single_file_source(spark, tmp_path):
    def write_and_ingest(n_rows):
        rows = table(spark, "access_lines", [(i, "a.log", "") for i in range(n_rows)])
        pq.write_table(rows.toArrow(), tmp_path / "access_lines.parquet")
        return streams.stream_ingest_access_log(
            spark, str(tmp_path), str(tmp_path / "job")
        ).count()

    assert write_and_ingest(3) == 3
    with pytest.raises(StoredStateError, match="can't carry on"):
        write_and_ingest(4)


def test_ingestion_resumes_with_files_added_between_runs(spark, tmp_path):
    for line_id in (1, 2):
        # A synthetic log line, delivered twice with different ids.
        rows = [(line_id, "a.log", 'a "GET /x" 200 5')]
        stream = append_and_read_stream(spark, tmp_path / "inbox", "access_lines", rows)
        records = LogIngest(spark, str(tmp_path / "job")).catch_up(stream)
    assert_rows(records, [(line_id, "a", "0", "/x", 200, 5) for line_id in (1, 2)])


def test_late_request_merges_two_sessions(spark, tmp_path):
    times = [datetime(2024, 3, 9, 23, 45) + timedelta(minutes=30 * i) for i in range(3)]

    def ingest_requests(*indices):
        rows = [(i, "a", times[i], "/", 200, 1) for i in indices]
        stream = append_and_read_stream(
            spark, tmp_path / "inbox", "request_archive", rows
        )
        return LiveSessions(spark, str(tmp_path / "job")).catch_up(stream)

    assert_rows(
        ingest_requests(0, 2),
        [("a", times[0], times[0], 1, 1), ("a", times[2], times[2], 1, 1)],
    )
    assert_rows(ingest_requests(1, 2), [("a", times[0], times[2], 3, 3)])


def test_online_descent_preserves_weights_and_step_across_restarts(spark, tmp_path):
    batches = [
        np.array([[2001.0, 1, 2], [2003, 2, 0]]),
        np.array([[2005.0, 3, 1], [1999, 4, 3]]),
    ]
    weights, expected_steps, expected_predictions = np.zeros(2), [], []
    for step, batch in enumerate(batches, start=1):
        y, x = batch[:, 0] - 2001, batch[:, 1:]
        expected_predictions += [(step, i, y[i], (x @ weights)[i]) for i in range(2)]
        rmse_before = np.sqrt(np.mean((x @ weights - y) ** 2))
        weights = weights - 0.05 / np.sqrt(step) * x.T @ (x @ weights - y) / 2
        rmse_after = np.sqrt(np.mean((x @ weights - y) ** 2))
        expected_steps.append(
            (step, 2, rmse_before, rmse_after, 2001.0, weights.tolist())
        )

        rows = [
            (i, "songs.csv", ",".join(map(str, row))) for i, row in enumerate(batch)
        ]
        stream = append_and_read_stream(
            spark, tmp_path / "inbox", "song_lines", [*rows, (9, "songs.csv", "")]
        )
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), interrupt_at_commit(2):
            OnlineDescent(spark, str(tmp_path / "job"), 2, alpha=0.05).catch_up(stream)
        job = OnlineDescent(spark, str(tmp_path / "job"), 2, alpha=0.05)
        assert_rows(job.catch_up(stream), expected_steps)
    assert_rows(job.predictions.read(), expected_predictions)


def test_online_descent_predicts_each_song_once_and_reduces_rmse(
    spark, data_dir, tmp_path
):
    steps = (
        streams.stream_online_gd(spark, data_dir, str(tmp_path))
        .orderBy("step")
        .collect()
    )
    assert [row.step for row in steps] == [1, 2, 3, 4, 5]
    assert steps[-1].rmse_before < steps[0].rmse_before / 2
    predicted_ids = (
        StoredTable(spark, str(tmp_path / "predictions")).read().select("line_id")
    )
    expected_ids = run_sql(songs_sql.LABELLED_POINTS, data_dir).select(["line_id"])
    assert_rows(predicted_ids, collect_sorted_rows(expected_ids))
