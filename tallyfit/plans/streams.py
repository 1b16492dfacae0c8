"""Streaming jobs, each of which replays a full input table as several micro-batches.

Rerunning a job with the same ``work_dir`` resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.learning.scoring import ModelTable
from tallyfit.plans.song_inputs import SONG_WIDTH
from tallyfit.sources.scratch import create_scratch_folder
from tallyfit.sources.tables import SCHEMAS, read_table, table_path
from tallyfit.streaming.entries import ListStats
from tallyfit.streaming.feeds import replay
from tallyfit.streaming.job import StreamJob
from tallyfit.streaming.log_lines import FrequentHosts, LiveOverview, LogIngest
from tallyfit.streaming.points import LiveRegression, OnlineDescent, PointIngest
from tallyfit.streaming.readings import LiveScoring
from tallyfit.streaming.requests import ErrorWindows, LiveSessions


def _replay_table(
    job: StreamJob, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    source_path = table_path(data_dir, table)
    landing_dir = f"{job.path}/inbox"
    return job.catch_up(
        replay(job.spark, source_path, SCHEMAS[table], landing_dir, n_batches)
    )


def _folder(spark: SparkSession, work_dir: str | None) -> str:
    return work_dir or create_scratch_folder(spark, "stream")


def stream_ingest_access_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse incoming log lines and append each record to a stored table exactly once."""
    return _replay_table(
        LogIngest(spark, _folder(spark, work_dir)), data_dir, "access_lines"
    )


def stream_access_log_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the standard traffic and error reports from incoming log lines."""
    return _replay_table(
        LiveOverview(spark, _folder(spark, work_dir)), data_dir, "access_lines"
    )


def stream_frequent_hosts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit each host once when it exceeds ten requests, and keep its count up to date."""
    job = FrequentHosts(spark, _folder(spark, work_dir), limit=10)
    hosts = _replay_table(job, data_dir, "access_lines")
    return hosts.withColumnRenamed("passing_line_id", "eleventh_line_id")


def stream_error_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate traffic and failures over ten-minute windows that slide every five minutes.

    Requests are deduplicated, and late requests update the windows they belong to.
    """
    return _replay_table(
        ErrorWindows(spark, _folder(spark, work_dir)), data_dir, "request_archive"
    )


def stream_host_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize requests by host, extending and merging sessions as late requests arrive."""
    return _replay_table(
        LiveSessions(spark, _folder(spark, work_dir)), data_dir, "request_archive"
    )


def stream_sequence_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each list's second-to-last amount and first occurrences as entries arrive."""
    return _replay_table(
        ListStats(spark, _folder(spark, work_dir)), data_dir, "sequence_entries"
    )


def stream_ingest_song_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate incoming song lines, routing valid points and invalid lines to separate tables."""
    return _replay_table(
        PointIngest(spark, _folder(spark, work_dir), SONG_WIDTH), data_dir, "song_lines"
    )


def stream_ridge_refit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refit a release-year ridge model to match a batch fit on all songs so far."""
    job = LiveRegression(spark, _folder(spark, work_dir), SONG_WIDTH)
    return _replay_table(job, data_dir, "song_lines")


def stream_online_gd(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each micro-batch of songs, then take one gradient descent step on it.

    The error before each step is therefore measured on unseen data.
    """
    job = OnlineDescent(spark, _folder(spark, work_dir), SONG_WIDTH)
    return _replay_table(job, data_dir, "song_lines", n_batches=5)


def stream_score_tracks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score incoming readings and track each pretrained model's daily error.

    A shift in the daily error or mean predicted year indicates data drift.
    """
    models = ModelTable(read_table(spark, data_dir, "weight_sets"))
    return _replay_table(
        LiveScoring(spark, _folder(spark, work_dir), models), data_dir, "track_readings"
    )
