"""Small helpers for projections and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but ensure ``expr`` is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every reference to its column, which
    can repeat a parse many times. Spark does not inline the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def sum_columns(*names: str) -> list[Column]:
    """Return sum expressions that roll up pre-aggregated columns, keeping their names."""
    return [F.sum(name).alias(name) for name in names]
