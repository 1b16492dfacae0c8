"""Document keys and helpers for joining results back to their source rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallyfit.sources.scratch import materialize


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def doc_key() -> Column:
    """Build a non-null join key shared by rows with the same id and text."""
    return concat_ws(":", F.hex(xxhash64("text")), "doc_id").alias("doc_key")


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def deduplicate_by_doc_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_key``. Duplicates are dropped within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy("doc_key"))
    return df.withColumn("_repeat", row_number).filter("_repeat = 1").drop("_repeat")


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row_id``, a compact surrogate key for rows of any size."""
    return materialize(df.withColumn("row_id", monotonically_increasing_id()), "rows")


def join_results(df: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` on ``row_id`` and flatten ``row``, adding or overwriting result columns."""
    row = col("row")
    for name in results.drop("row_id").columns:
        row = row.withField(name, col(name))
    joined = df.select("row_id", "row").join(results, "row_id")
    return joined.select(row.alias("row")).select("row.*")


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on ``doc_key``."""
    return (
        wrap_with_doc_key(docs)
        .join(excluded_keys.select("doc_key"), "doc_key", "left_anti")
        .select("row.*")
    )
