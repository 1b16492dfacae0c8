"""File-based streaming sources, including replay of stored tables as streams."""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfit.errors import StoredStateError
from tallyfit.sources.files import Location

BATCH_BYTES_PER_CORE = 256 * 2**20
MIN_ROWS_PER_TASK = 20_000


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)


def read_text_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream text files in ``source_dir`` as a ``line`` column. Files must be added atomically."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        source_dir
    )
    return lines.withColumnRenamed("value", "line")


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    staging_dir: str,
    n_batches: int = 3,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Replay the Parquet table at ``path`` as a stream to backfill a job.

    The table is split into roughly ``n_batches`` micro-batches, or more if they would exceed
    ``max_batch_bytes``, whose default scales with the cluster size.

    A directory, partitioned or not, is streamed in place without splitting files across batches,
    and later runs pick up newly added files. Spark can't stream a single file, so one is first
    split into ``staging_dir``, once. A job's checkpoint is tied to its source, so reusing
    ``staging_dir`` for a different table or a modified single file raises ``StoredStateError``.
    """
    source = Location(spark, path)
    _require_same_source(spark, source, staging_dir)
    n_bytes = source.n_bytes()
    byte_limit = (
        max_batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    n_batches = max(n_batches, math.ceil(n_bytes / byte_limit))
    if source.is_folder():
        reader = spark.readStream.schema(schema)
        return reader.option(
            "maxBytesPerTrigger", max(1, n_bytes // n_batches)
        ).parquet(path)

    staged_path = _stage_table_once(
        spark.read.schema(schema).parquet(path), staging_dir, n_batches
    )
    n_files = Location(spark, staged_path).n_entries()
    files_per_batch = math.ceil(n_files / n_batches)
    if files_per_batch * (n_batches - 1) >= n_files:
        files_per_batch = max(1, files_per_batch - 1)
    return read_parquet_stream(spark, staged_path, schema, files_per_batch)


def _require_same_source(
    spark: SparkSession, source: Location, staging_dir: str
) -> None:
    version = [] if source.is_folder() else [source.n_bytes(), source.modified_at()]
    fingerprint = json.dumps([source.uri, *version])
    marker_file = Location(spark, f"{staging_dir}/_source.json")
    if not marker_file.exists():
        marker_file.create_text(fingerprint)
    elif (stored_fingerprint := marker_file.read_text()) != fingerprint:
        raise StoredStateError(
            f"this stream began on {stored_fingerprint}, and can't carry on with {fingerprint}"
        )


def _stage_table_once(df: DataFrame, staging_dir: str, n_batches: int) -> str:
    """Return the path of the table's complete staged copy, writing one if none exists."""
    spark = df.sparkSession
    attempts = Location(spark, staging_dir).names()
    for attempt in attempts:
        if Location(spark, f"{staging_dir}/{attempt}/_SUCCESS").exists():
            return f"{staging_dir}/{attempt}"

    rows_per_batch = max(1, math.ceil(df.count() / n_batches))
    cores = spark.sparkContext.defaultParallelism
    files_per_batch = min(cores, math.ceil(rows_per_batch / MIN_ROWS_PER_TASK))
    rows_per_file = math.ceil(rows_per_batch / files_per_batch)
    staged_path = f"{staging_dir}/delivery-{len(attempts) + 1}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staged_path)
    return staged_path
