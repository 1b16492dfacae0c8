"""Operations on ordered lists stored as one row per entry.

A list consists of the rows that share a non-null ``key``, sorted by the ``order_by`` columns. Rows
with the same key and order values must be exact duplicates, and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct, when

from tallyfit.errors import ListTooShortError
from tallyfit.operators.ranking import top_k_per_key
from tallyfit.operators.running import with_row_number
from tallyfit.sources.scratch import materialize


def get_last_two_entries(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each list's ``last`` and ``before_last`` entries as structs of the non-key columns.

    ``before_last`` is null for single-entry lists.
    """
    last_two = top_k_per_key(df.distinct(), 2, [key], [desc(name) for name in order_by])
    entry = struct(*(name for name in df.columns if name != key))
    return last_two.groupBy(key).agg(
        F.max(when(col("rank") == 1, entry)).alias("last"),
        F.max(when(col("rank") == 2, entry)).alias("before_last"),
    )


def second_to_last(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each list's ``n_entries`` and second-to-last value (null for single-entry lists)."""
    df = df.select(key, *order_by, value_col)
    lengths = df.distinct().groupBy(key).agg(count("*").alias("n_entries"))
    values = get_last_two_entries(df, key, order_by).select(
        key, col("before_last")[value_col].alias(value_col)
    )
    return lengths.join(values, key)


def second_to_last_strict(
    df: DataFrame, key: str, order_by: Sequence[str], quarantine_path: str | None = None
) -> DataFrame:
    """Return each list's second-to-last entry, raising :class:`ListTooShortError` if it has none.

    If ``quarantine_path`` is set, single-entry lists are written there instead of raising.
    """
    is_too_short = col("before_last").isNull()
    last_two = materialize(get_last_two_entries(df, key, order_by), "list-ends")
    if quarantine_path:
        last_two.filter(is_too_short).select(key, "last.*").write.parquet(
            quarantine_path
        )
    elif short_list := last_two.filter(is_too_short).orderBy(key).first():
        raise ListTooShortError(
            f"the list with {key} = {short_list[key]!r} has fewer than two entries"
        )
    return last_two.filter(~is_too_short).select(key, "before_last.*")


def deduplicate_lists(
    df: DataFrame, key: str, position_col: str, value_col: str
) -> DataFrame:
    """Deduplicate each list, keeping first occurrences and renumbering them in ``new_pos``.

    For example, b, a, b, c, a becomes b, a, c. Null is treated as a regular value.
    """
    deduped = df.groupBy(key, value_col).agg(F.min(position_col).alias(position_col))
    return with_row_number(
        deduped.select(key, position_col, value_col), "new_pos", [key], [position_col]
    )


def first_occurrences(df: DataFrame, position_col: str, value_col: str) -> DataFrame:
    """Deduplicate the whole table on ``value_col``, keeping the first row by ``position_col``.

    Adds ``n_copies`` (the occurrence count) and ``new_pos`` (the row number after deduplication).
    """
    other_cols = [name for name in df.columns if name not in (position_col, value_col)]
    deduped = df.groupBy(value_col).agg(
        F.min(position_col).alias(position_col),
        *(min_by(name, position_col).alias(name) for name in other_cols),
        count("*").alias("n_copies"),
    )
    return with_row_number(
        deduped.select(*df.columns, "n_copies"), "new_pos", [], [position_col]
    )
