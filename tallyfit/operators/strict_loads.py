"""All-or-nothing loading: a file is rejected if any of its lines is malformed."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyfit.errors import MalformedLineError
from tallyfit.operators.joins import broadcast_if_small
from tallyfit.sources.scratch import write_table


def require_valid_lines(parsed: DataFrame, is_malformed: Column) -> None:
    """Raise :class:`MalformedLineError` for the first malformed line, if any."""
    malformed = (
        parsed.filter(is_malformed).select("line_id", "line").orderBy("line_id").first()
    )
    if malformed:
        raise MalformedLineError(
            f"line {malformed.line_id} cannot be read: {malformed.line!r}"
        )


def load_clean_files(
    lines: DataFrame,
    file_col: str,
    parse: Callable[[DataFrame], DataFrame],
    error_conditions: Mapping[str, Column],
    columns: Sequence[str],
    path: str,
) -> DataFrame:
    """Write ``columns`` from fully valid files to ``<path>/records`` and return a load report.

    ``parse`` adds the parsed columns to ``lines``. ``error_conditions`` maps each error count's
    name to a predicate on those columns that marks a line as malformed. The report has one row per
    input file: ``n_lines``, the error counts, ``first_bad_line_id``, ``accepted``, and ``n_loaded``
    (counted from the written table). Validation results are also saved to ``<path>/verdicts``.
    """
    is_malformed = reduce(or_, error_conditions.values())
    validation = (
        parse(lines)
        .groupBy(file_col)
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
            F.min(when(is_malformed, col("line_id"))).alias("first_bad_line_id"),
        )
    )
    validation = validation.withColumn("accepted", col("first_bad_line_id").isNull())
    validation = write_table(validation, f"{path}/verdicts")

    accepted_files = broadcast_if_small(validation.filter("accepted").select(file_col))
    records = parse(lines.join(accepted_files, file_col, "left_semi")).select(
        file_col, *columns
    )
    records = write_table(records, f"{path}/records")

    loaded_counts = records.groupBy(file_col).agg(count("*").alias("n_loaded"))
    return validation.join(loaded_counts, file_col, "left").fillna({"n_loaded": 0})
