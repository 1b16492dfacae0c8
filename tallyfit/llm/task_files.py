"""Read and write binary files from tasks, for formats that have no Spark data source.

Each task attempt writes uniquely named files and emits metadata rows, which Spark commits as a
Parquet manifest in the same directory. Readers rely only on the manifest, so orphaned files from
failed or duplicate attempts are never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyfit.errors import TallyfitError
from tallyfit.session import shuffle_partitions
from tallyfit.sources.files import Location


class CorruptFileError(TallyfitError):
    """Raised when a file is truncated, fails a checksum, or is not in the expected format."""


class TaskFolder:
    """A directory that tasks access through Arrow, on a shared disk, HDFS, S3, GCS or Azure."""

    def __init__(self, spark: SparkSession, path: str):
        self._uri = Location(spark, path).uri.replace("s3a://", "s3://", 1)

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Create the directory, which must not already exist."""
        Location(spark, path).create_folder()
        return cls(spark, path)

    @contextmanager
    def new_file(
        self, file_index: int, suffix: str
    ) -> Iterator[tuple[str, pa.NativeFile]]:
        """Yield the name and output stream of a new file, which is hidden until fully written."""
        task = TaskContext.get()
        name = f"part-{task.partitionId():07d}-{file_index:05d}-{task.taskAttemptId()}{suffix}"
        fs, folder = FileSystem.from_uri(self._uri)
        with fs.open_output_stream(f"{folder}/.{name}", compression=None) as stream:
            yield name, stream
        fs.move(f"{folder}/.{name}", f"{folder}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access."""
        fs, folder = FileSystem.from_uri(self._uri)
        return fs.open_input_file(f"{folder}/{name}")


def repartition_file_listing(listing: DataFrame) -> DataFrame:
    """Repartition a file listing evenly, since its rows are small but expensive to process."""
    return listing.repartition(shuffle_partitions(listing.sparkSession))
