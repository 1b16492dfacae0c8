"""Base classes and helpers for streaming jobs: startup, checkpoint recovery and deduplication.

Jobs don't use watermarks, because arbitrarily late rows must still be processed. Unbounded state
is therefore stored on disk, either in RocksDB or in the job's own Parquet tables.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from enum import Enum, auto

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfit.session import default_settings, is_local
from tallyfit.sources.scratch import staged

# State store defaults applied at query start. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that store their results and checkpoint under ``path``.

    A job created with the same path resumes from the existing checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``.

        By default, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        settings = dict(STATE_SETTINGS)
        if is_local(self.spark):
            # Streaming doesn't coalesce small partitions, and the default 200 is too many locally.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with _SETTINGS_LOCK, default_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the results."""
        self.start(stream).awaitTermination()
        return self.result()


class BatchAccessMode(Enum):
    """How a micro-batch is passed to a job. Unless materialized, it is recomputed on each use."""

    # Not materialized. For jobs that read the batch only once.
    DIRECT = auto()
    # Cached. For stateless jobs, where recomputation is safe.
    CACHED = auto()
    # Written to scratch storage. Unlike caching, this also prevents recomputation in a self-join.
    STAGED = auto()


class MicroBatchJob(StreamJob):
    """Base class for jobs that apply each micro-batch to stored tables.

    Spark retries an incomplete batch with the same batch ID and rows. Table writes are idempotent
    on the batch ID, which gives exactly-once semantics.
    """

    output_mode = "append"
    batch_use = BatchAccessMode.STAGED

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations whose output is passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored results with a micro-batch."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._run_batch)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            if self.batch_use is BatchAccessMode.STAGED:
                batch = cleanup.enter_context(staged(self.spark, batch))
            elif self.batch_use is BatchAccessMode.CACHED:
                cleanup.callback(batch.persist().unpersist)
            self.apply(batch, batch_id)


def drain(batch: DataFrame) -> None:
    """Consume an otherwise skipped retry batch. Spark only commits state once the batch is read."""
    batch.count()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, no matter how far apart the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to the same task. Deduplicating
    each Arrow batch before the shuffle prevents skew from heavily duplicated rows.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices.column("row_min").combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
