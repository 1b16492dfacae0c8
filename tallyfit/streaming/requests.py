"""Streaming jobs over typed requests, which may include duplicates and late-arriving rows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, window

from tallyfit.sources.stored_table import AggregateTable
from tallyfit.streaming.job import (
    BatchAccessMode,
    MicroBatchJob,
    drain,
    deduplicate_stream,
)
from tallyfit.weblog.records import (
    count_failures,
    count_not_found,
    count_requests,
    sum_bytes,
)
from tallyfit.weblog.sessions import (
    SESSION_TIMEOUT,
    has_host_and_time,
    join_spans,
    aggregate_session_spans,
)


class ErrorWindows(MicroBatchJob):
    """Tracks requests, failures and bytes per sliding window. Late requests update past windows."""

    output_mode = "update"
    batch_use = BatchAccessMode.DIRECT

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, path)
        self.windows = AggregateTable(spark, f"{path}/windows", _get_latest_windows)
        self._length = length
        self._slide = slide

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.filter(col("requested_at").isNotNull())
        requests = timestamped.select("request_id", "requested_at", "status", "bytes")
        windows = (
            deduplicate_stream(requests, ["request_id"])
            .groupBy(window("requested_at", self._length, self._slide))
            .agg(count_requests(), count_failures(), count_not_found(), sum_bytes())
        )
        return windows.select(col("window.start").alias("window_start"), "*").drop(
            "window"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.windows.holds(batch_id):
            drain(batch)
        self.windows.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def _get_latest_windows(windows: DataFrame) -> DataFrame:
    """Return the latest row per window, relying on ``n_requests`` increasing with each update."""
    metrics = struct(*(name for name in windows.columns if name != "window_start"))
    latest = windows.groupBy("window_start").agg(
        max_by(metrics, "n_requests").alias("latest")
    )
    return latest.select("window_start", "latest.*")


class LiveSessions(MicroBatchJob):
    """Tracks each host's sessions, including open ones. A late request may merge two sessions.

    Spark's built-in session windows emit a session only after the watermark closes it, and then
    drop its late requests. Instead, each batch writes its own sessions, and the table merges those
    within ``max_gap`` of each other.
    """

    batch_use = BatchAccessMode.DIRECT

    def __init__(
        self, spark: SparkSession, path: str, max_gap: timedelta = SESSION_TIMEOUT
    ):
        super().__init__(spark, path)
        self.sessions = AggregateTable(
            spark, f"{path}/sessions", partial(join_spans, max_gap=max_gap)
        )
        self._max_gap = max_gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = stream.select("request_id", "host", "requested_at", "bytes")
        return deduplicate_stream(requests.filter(has_host_and_time()), ["request_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.sessions.holds(batch_id):
            drain(batch)
        self.sessions.merge(
            join_spans(aggregate_session_spans(batch, self._max_gap), self._max_gap),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
