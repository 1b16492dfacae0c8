"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

import math
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

HIDDEN_PREFIXES = (".", "_")

# Spark's default minimum input split size.
MIN_SPLIT_BYTES = 4 * 2**20


class Location:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(self._hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, so every node resolves it alike."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def n_bytes(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def create_folder(self) -> None:
        """Create a folder. Raises ``FileExistsError`` if the path already exists."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(self._path.toString())

    def names(self) -> list[str]:
        """Return a folder's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def n_entries(self) -> int:
        """Count a folder's non-hidden entries without fetching their names; 0 for a file."""
        pattern = self._spark._jvm.org.apache.hadoop.fs.Path(self._path, "[!._]*")
        return len(self._fs.globStatus(pattern) or [])

    def can_feed(self, n_tasks: int) -> bool:
        """Return whether the Parquet data at this path has enough splits for ``n_tasks`` tasks.

        A row group cannot be split across tasks. Reads at most ``n_tasks`` footers.
        """
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        files = self._fs.listFiles(self._path, True)
        total_splits = 0
        while total_splits < n_tasks and files.hasNext():
            status = files.next()
            if status.getLen() and not status.getPath().getName().startswith(
                HIDDEN_PREFIXES
            ):
                input_file = parquet.util.HadoopInputFile.fromStatus(
                    status, self._hadoop_conf
                )
                with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                    n_splits = math.ceil(status.getLen() / MIN_SPLIT_BYTES)
                    total_splits += min(n_splits, max(1, reader.getRowGroups().size()))
        return total_splits >= n_tasks

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a text file. Never overwrites an existing file."""
        temp_path = self._new_path(self._path.getParent(), ".draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def create_temporary_folder(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named subfolder that is deleted on close or when Spark exits."""
        return TemporaryFolder(self._fs, self._new_path(self._path, prefix))

    def _new_path(self, parent: JavaObject, prefix: str) -> JavaObject:
        return self._spark._jvm.org.apache.hadoop.fs.Path(
            parent, f"{prefix}-{uuid.uuid4().hex}"
        )


class TemporaryFolder:
    """A temporary folder created by this run. The library never deletes anything else."""

    def __init__(self, fs: JavaObject, path: JavaObject):
        self._fs = fs
        self._path = path
        self.path = path.toString()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def close(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
