"""Scratch space on the cluster's shared storage, so that results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import default_settings, is_local
from tallyfit.sources.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# While materializing, let Spark optimize skewed joins even at the cost of an extra shuffle, and
# clean up shuffle files as soon as the query finishes. Explicit session settings take precedence.
MATERIALIZE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_INTERMEDIATE_FOLDERS: ContextVar[ExitStack | None] = ContextVar(
    "folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfit-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return Location(spark, shared_folder(spark)).create_temporary_folder(
        f"tallyfit-{purpose}"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage. It is deleted when the application exits."""
    folder = _create_temp_folder(spark, purpose)
    if cleanup_stack := _INTERMEDIATE_FOLDERS.get():
        cleanup_stack.callback(folder.close)
    return folder.path


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, truncating the lineage."""
    spark = rows.sparkSession
    with default_settings(spark, MATERIALIZE_SETTINGS):
        return write_table(
            rows, f"{create_scratch_folder(spark, purpose)}/rows", *partition_by
        )


def materialize_and_clean_up(
    compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch folders."""
    with ExitStack() as cleanup_stack:
        token = _INTERMEDIATE_FOLDERS.set(cleanup_stack)
        try:
            rows = compute()
        finally:
            _INTERMEDIATE_FOLDERS.reset(token)
        return materialize(rows, purpose)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read back via ``spark`` and deleted when the context exits."""
    with closing(_create_temp_folder(spark, "staged")) as folder:
        rows.write.parquet(f"{folder.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
