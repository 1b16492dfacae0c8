"""Arithmetic on ``array<double>`` columns of any length.

Spark interprets higher-order array functions, which is about 20x slower than generated code. When
the expected ``width`` is known and small, the loop is unrolled, with a higher-order function as the
fallback for other rows. These functions take column names.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_prepend,
    col,
    expr,
    flatten,
    lit,
    size,
    transform,
    when,
    zip_with,
)

# Beyond this width the generated method would be too large for the JVM to compile.
MAX_UNROLLED_WIDTH = 16


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether the array is non-empty and contains only finite numbers; never null."""
    # NaN sorts above infinity, and array_contains returns null for a miss on an array with nulls.
    is_finite = (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf)
    return is_finite.eqNullSafe(True)


def _element_exprs(vector: str, width: int) -> list[str]:
    return [f"coalesce(get(`{vector}`, {j}), 0D)" for j in range(width)]


def _sum_of_products(left: Sequence[str], right: Sequence[str]) -> Column:
    return expr(" + ".join(["0D", *(f"{a} * {b}" for a, b in zip(left, right))]))


def _looped_dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def dot(left: str, right: str, width: int = 0) -> Column:
    """Compute the dot product of two equal-length arrays; fastest for lengths up to ``width``."""
    width = min(width, MAX_UNROLLED_WIDTH)
    unrolled = _sum_of_products(
        _element_exprs(left, width), _element_exprs(right, width)
    )
    return when(size(left) <= width, unrolled).otherwise(_looped_dot(left, right))


def weighted_sum(vector: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array and a constant weight vector of the same length."""
    literals = [f"double('{float(weight)!r}')" for weight in weights]
    if len(weights) > MAX_UNROLLED_WIDTH:
        return _looped_dot(vector, expr(f"array({', '.join(literals)})"))
    return _sum_of_products(_element_exprs(vector, len(weights)), literals)


def _scale_vector(vector: Column | str, factor: Column) -> Column:
    return transform(vector, lambda value: value * factor)


def _unroll_with_fallback(
    vector: str, width: int, terms: Sequence[str], fallback: Column
) -> Column:
    if not 0 < width <= MAX_UNROLLED_WIDTH:
        return fallback
    return when(size(vector) == width, expr(f"array({', '.join(terms)})")).otherwise(
        fallback
    )


def ordered_products(vector: str, width: int = 0) -> Column:
    """Compute the flattened outer product: [2, 3, 5] gives [4, 6, 10, 6, 9, 15, 10, 15, 25]."""
    elements = _element_exprs(vector, width)
    fallback = flatten(transform(vector, lambda value: _scale_vector(vector, value)))
    return _unroll_with_fallback(
        vector, width, [f"{a} * {b}" for a in elements for b in elements], fallback
    )


def distinct_products(vector: str) -> Column:
    """Compute each pairwise product once: [2, 3, 5] gives [4, 6, 9, 10, 15, 25]."""
    rows = transform(
        vector, lambda value, j: _scale_vector(F.slice(vector, 1, j + 1), value)
    )
    return flatten(rows)


def polynomial_terms(vector: str, width: int = 0) -> Column:
    """Compute the monomials of degree 1 and 2: [2, 3, 5] gives [2, 4, 3, 6, 9, 5, 10, 15, 25].

    The order matches ``pyspark.ml.feature.PolynomialExpansion``.
    """

    def expand_feature(value: Column, j: Column) -> Column:
        return _scale_vector(array_prepend(F.slice(vector, 1, j + 1), 1.0), value)

    elements = _element_exprs(vector, width)
    terms = [
        f"{a} * {b}" for j, b in enumerate(elements) for a in ["1D", *elements[: j + 1]]
    ]
    return _unroll_with_fallback(
        vector, width, terms, flatten(transform(vector, expand_feature))
    )
