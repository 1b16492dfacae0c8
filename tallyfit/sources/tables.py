"""Schemas and readers for the built-in jobs' input tables, and a helper for small result tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.sources.files import Location
from tallyfit.sources.text_files import read_numbered_lines

SCHEMAS = {
    "access_lines": "line_id bigint, log_file string, line string",
    "request_archive": (
        "request_id bigint, host string, requested_at timestamp_ntz,"
        " request_uri string, status int, bytes bigint"
    ),
    "song_lines": "line_id bigint, song_file string, line string",
    "wide_song_lines": "line_id bigint, song_file string, line string",
    "track_readings": (
        "track_id bigint, measured_at timestamp_ntz, release_year double, features array<double>"
    ),
    "weight_sets": "model_id bigint, base_year int, weights array<double>",
    "sequence_entries": "seq_id bigint, pos bigint, amount int, word string",
    "short_lists": "list_id bigint, amounts array<int>, words array<string>",
    "documents": "doc_id bigint, text string",
}

# Maps each table of raw lines to its source file column.
LINE_TABLES = {
    "access_lines": "log_file",
    "song_lines": "song_file",
    "wide_song_lines": "song_file",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table whose rows are much more expensive to process than to shuffle.

    A table with fewer input splits than cores is repartitioned by its unique first column.
    Larger tables are scanned without a shuffle.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if Location(spark, table_path(data_dir, table_name)).can_feed(parallelism):
        return df
    return df.repartition(parallelism, df.columns[0])


def read_line_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the text files at ``path``, in file name order, as one of the ``LINE_TABLES``."""
    file_col = col("file").alias(LINE_TABLES[table_name])
    return read_numbered_lines(spark, path).select("line_id", file_col, "line")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side data such as weights or scores, without running a job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
