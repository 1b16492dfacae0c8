"""Read and write text files as DataFrames of lines.

Lines end with LF, CR or CRLF. Nothing is skipped or trimmed, except that a byte-order mark (BOM)
at the start of a file is stripped on read. If a part file's first line itself starts with that
character, an extra BOM is prepended on write to preserve it.

A logical file is either a single file or a ``file=<name>`` folder of part files read in name
order. The latter lets multiple tasks write a file that is too large for one.
"""

from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from tallyfit.operators.joins import broadcast_if_small
from tallyfit.operators.running import ROW_INDEX_MASK
from tallyfit.sources.scratch import materialize

BYTE_ORDER_MARK = "\ufeff"
DEFAULT_PARTITION_FOLDER = "file=__HIVE_DEFAULT_PARTITION__"


def read_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read the files under ``path`` as one row per ``line``, in no guaranteed order."""
    lines = spark.read.text(path, lineSep=line_separator, recursiveFileLookup=True)
    return lines.withColumnRenamed("value", "line")


def read_numbered_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read the lines under ``path`` as rows of ``file``, ``line_no``, ``line_id`` and ``line``.

    ``line_no`` is the 1-based position within a file; ``line_id`` is the 1-based position across
    all files in name order. Files with the same name in different folders are treated as one.

    Lines are numbered within each input split, so only per-split counts are shuffled. The scan is
    materialized first because rescanning could split the files differently.
    """
    scanned_df = materialize(scan_lines(spark, path, line_separator), "lines")
    return assign_line_numbers(
        scanned_df, materialize(compute_split_offsets(scanned_df), "splits")
    )


def read_first_lines(
    spark: SparkSession, path: str, n: int, line_separator: str | None = None
) -> list[str]:
    """Return up to ``n`` lines with the lowest IDs, limited to the first file's first split."""
    lines = read_lines(spark, path, line_separator)
    files_df = spark.createDataFrame(
        pa.table({"path": pa.array(lines.inputFiles(), pa.string())})
    )
    uri = col("path")
    first_file = files_df.orderBy(
        _file_sort_key(_file_name(uri)), _file_sort_key(uri)
    ).first()
    if not first_file:
        return []
    is_first_file = col("_metadata.file_path").endswith(urlsplit(first_file.path).path)
    first_split_df = lines.filter(
        is_first_file & (col("_metadata.file_block_start") == 0)
    )
    return [row.line for row in first_split_df.take(n)]


def scan_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read each ``line`` with its split's ``path`` and ``start`` offset and a per-scan ``row`` ID.

    Materialize these rows, or all rows derived from them, before :func:`assign_line_numbers`.
    """
    return read_lines(spark, path, line_separator).select(
        "line",
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("row"),
    )


def assign_line_numbers(scanned_df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace the scan position columns with ``file``, ``line_no`` and ``line_id``."""
    return scanned_df.join(broadcast_if_small(offsets), ["path", "start"]).select(
        "file",
        (col("row") + col("to_line_no")).alias("line_no"),
        (col("row") + col("to_line_id")).alias("line_id"),
        *(name for name in scanned_df.columns if name not in ("path", "start", "row")),
    )


def compute_split_offsets(scanned_df: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert scan row IDs to line numbers and line IDs.

    The windows process only one row per split, and a million splits cover more than 100 TB.
    """
    splits = scanned_df.groupBy("path", "start").agg(
        count("*").alias("n"), F.min("row").alias("first_row")
    )

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("n").over(window) - col("n") - col("first_row") + 1

    split_order = [_file_sort_key(col("path")), "start"]
    return splits.withColumn("file", _file_name(col("path"))).select(
        "path",
        "start",
        "file",
        compute_offset(Window.orderBy(_file_sort_key(col("file")), *split_order)).alias(
            "to_line_id"
        ),
        compute_offset(Window.partitionBy("file").orderBy(*split_order)).alias(
            "to_line_no"
        ),
    )


def _file_sort_key(name: Column) -> Column:
    """Pad part numbers to six digits; Spark's five would sort part 100000 before 20000."""
    return regexp_replace(name, r"(^|/)part-(?=\d{5}-)", "$1part-0")


def _file_name(uri: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    segments = split(uri, "/")
    folder = percent_decode(element_at(segments, -2))
    name = percent_decode(element_at(segments, -1))
    partition_value = url_decode(percent_decode(substring_index(folder, "=", -1)))
    return (
        when(folder == DEFAULT_PARTITION_FOLDER, "")
        .when(folder.startswith("file="), partition_value)
        .otherwise(name)
    )


def write_lines(lines: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write the ``line`` column as text, sorted across part files by ``order_by`` if given."""
    if order_by:
        lines = lines.repartitionByRange(order_by).sortWithinPartitions(order_by)
    lines.select(_escape_line(lit(False))).write.option("maxRecordsPerFile", 0).text(
        path
    )


def write_named_files(
    lines: DataFrame, path: str, file_name: str, order_by: str
) -> None:
    """Write the ``line`` column as one sorted logical file per value of column ``file_name``."""
    first_positions = lines.groupBy(file_name).agg(F.min(order_by).alias("opening"))
    joined_df = lines.join(broadcast_if_small(first_positions), file_name).select(
        url_encode(file_name).alias("file"), order_by, "opening", "line"
    )
    sorted_df = joined_df.repartitionByRange("file", order_by).sortWithinPartitions(
        "file", order_by
    )
    output_df = sorted_df.select("file", _escape_line(col(order_by) == col("opening")))
    output_df.write.option("maxRecordsPerFile", 0).partitionBy("file").text(path)


def _escape_line(is_first_in_file: Column) -> Column:
    """Return ``line``, prepending an extra BOM if readers would otherwise strip its leading one."""
    line = col("line")
    is_first_in_partition = (
        monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) == 0
    )
    needs_bom = (is_first_in_partition | is_first_in_file) & line.startswith(
        BYTE_ORDER_MARK
    )
    return (
        when(needs_bom, concat(lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )
