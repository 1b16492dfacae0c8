"""Parse labelled points from headerless CSV lines: ``label,f1,...,fd``.

The input has a ``line`` column and a ``line_id`` column that defines the order. A line is
*numeric* if it has at least two fields and all are finite numbers. The feature count d, or
*width*, is inferred from the first numeric line.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, size, when

from tallyfit.functions.numeric_csv import parse_numeric_fields
from tallyfit.functions.vectors import is_finite_vector
from tallyfit.operators.columns import with_column_once
from tallyfit.operators.ranking import top_k
from tallyfit.operators.strict_loads import load_clean_files, require_valid_lines
from tallyfit.sources.scratch import write_table

MALFORMED = "malformed"
WRONG_WIDTH = "wrong_width"

# Size of the initial id range searched for a numeric line before falling back to a full scan.
HEAD_ID_LIMIT = 1000


def is_valid() -> Column:
    """Return a predicate for lines that passed validation in :func:`parse_points`."""
    return col("problem").isNull()


def _is_numeric(values: Column) -> Column:
    return is_finite_vector(values) & (size(values) > 1)


def find_first_numeric_line(lines: DataFrame) -> Row | None:
    """Return the first numeric line, with its label and features in ``values``, or None."""
    first_row = lines.select("line_id").orderBy("line_id").first()
    if not first_row:
        return None
    # Only ids have been read so far; predicate pushdown on them skips nearly all the text.
    head = lines.filter(
        col("line_id") < min(first_row.line_id + HEAD_ID_LIMIT, 2**63 - 1)
    )
    for candidates in (head, lines):
        parsed = with_column_once(
            candidates, "values", parse_numeric_fields(col("line"))
        )
        if (
            numeric_row := parsed.filter(_is_numeric(col("values")))
            .orderBy("line_id")
            .first()
        ):
            return numeric_row
    return None


def get_first_numeric_values(lines: DataFrame) -> list[float]:
    """Return the label and features of the first numeric line, or an empty list if none exists."""
    first_row = find_first_numeric_line(lines)
    return first_row["values"] if first_row else []


def infer_width(lines: DataFrame) -> int:
    """Return the number of features in the first numeric line, or 0 if no line is numeric."""
    return len(get_first_numeric_values(lines)[1:])


def parse_points(lines: DataFrame, width: int) -> DataFrame:
    """Add ``label``, ``features`` and ``problem`` columns. Supports streaming DataFrames.

    ``problem`` is null for valid lines. Invalid lines are flagged as ``MALFORMED`` or
    ``WRONG_WIDTH``, and their label and features are null.
    """
    values = col("_values")
    problem = when(~_is_numeric(values), MALFORMED).when(
        size(values) != width + 1, WRONG_WIDTH
    )
    parsed = with_column_once(lines, "_values", parse_numeric_fields(col("line")))
    return parsed.withColumn("problem", problem).select(
        *lines.columns,
        when(is_valid(), values[0]).alias("label"),
        when(is_valid(), F.slice(values, 2, width)).alias("features"),
        "problem",
    )


def parse_points_strictly(lines: DataFrame, width: int) -> DataFrame:
    """Parse a batch of lines into points, raising ``MalformedLineError`` if any is invalid."""
    parsed = parse_points(lines, width)
    require_valid_lines(parsed, ~is_valid())
    return parsed.drop("line", "problem")


def load_points(lines: DataFrame, width: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid points and quarantine invalid lines with their text and problem, in one pass.

    Writes the ``table=points`` and ``table=quarantine`` partitions under ``path``, then reads
    them back and returns them in that order.
    """
    classified = parse_points(lines, width).withColumns(
        {
            "line": when(~is_valid(), col("line")),
            "table": when(is_valid(), "points").otherwise("quarantine"),
        }
    )
    stored = write_table(classified, path, "table")
    return (
        stored.filter(col("table") == "points").drop("table", "line", "problem"),
        stored.filter(col("table") == "quarantine").drop("table", "label", "features"),
    )


def load_valid_point_files(
    lines: DataFrame, width: int, file_col: str, path: str
) -> DataFrame:
    """Write the points from files with no invalid lines and return a report covering all files."""
    error_flags = {
        f"n_{problem}": col("problem").eqNullSafe(problem)
        for problem in (MALFORMED, WRONG_WIDTH)
    }
    parse = partial(parse_points, width=width)
    return load_clean_files(
        lines, file_col, parse, error_flags, ["line_id", "label", "features"], path
    )


def preview_points(lines: DataFrame, width: int, k: int = 5) -> DataFrame:
    """Return the first ``k`` lines, including invalid ones, with their parsed values."""
    preview = parse_points(
        top_k(lines, k, "line_id").select("rank", "line_id", "line"), width
    )
    return preview.drop("problem").withColumn("n_features", array_size("features"))
