"""Row-level operations on array and string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)


def validate_gram_length(k: int) -> None:
    """Raise ``ValueError`` if the k-gram length is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def kgrams(text: Column, k: int) -> Column:
    """Return all overlapping substrings of ``k`` code points, in order.

    A text shorter than ``k`` becomes a single gram. Null and empty texts give an empty array.
    """
    validate_gram_length(k)
    # A single regex scan runs in linear time; calling ``substring`` at every position does not.
    pattern = rf"(?s)(?=(.{{{k}}}|\A.{{1,{k}}}\z))."
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 1)


def second_to_last(values: Column) -> Column:
    """Return the second-to-last element, or null if there is none."""
    return try_element_at(values, lit(-2))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per array element."""
    return transform(array(value), func)[0]


def most_frequent(strings: Column) -> Column:
    """Return the array's mode and its count as ``struct<value, n>``; ties pick the smallest string.

    The array must not contain nulls. An empty or null array gives a null value and a count of 0.
    """

    def find_longest_run(sorted_values: Column) -> Column:
        def select_longest(run_starts: Column) -> Column:
            run_lengths = transform(
                run_starts, lambda start, i: get(run_starts, i + 1) - start
            )
            n = array_max(run_lengths)
            start = get(run_starts, array_position(run_lengths, n).cast("int") - 1)
            return struct(
                get(sorted_values, start).alias("value"), zeroifnull(n).alias("n")
            )

        def is_run_start(i: Column) -> Column:
            return ~get(sorted_values, i).eqNullSafe(get(sorted_values, i - 1))

        return _evaluate_once(
            F.filter(sequence(lit(0), array_size(sorted_values)), is_run_start),
            select_longest,
        )

    return _evaluate_once(sort_array(strings), find_longest_run)
