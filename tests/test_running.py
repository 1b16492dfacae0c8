"""Check running aggregates and exact percentiles against plain Python reference results."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyfit.operators.quantiles import exact_percentiles
from tallyfit.operators.running import (
    with_previous,
    with_row_number,
    with_running_max,
    with_running_total,
)
from tallyfit.sources.tables import create_local_dataframe
from tests.support import assert_rows

RNG = random.Random(5)
ROWS = [
    (
        RNG.choice(["hot", "hot", "hot", None, str(RNG.randrange(200))]),
        position,
        RNG.randrange(-50, 50) if RNG.random() < 0.05 else None,
    )
    for position in RNG.sample(range(-(10**15), 10**15), 2000)
]


def running(keys, update_fn, initial):
    groups = {}
    for row in sorted(ROWS, key=lambda row: row[1]):
        groups.setdefault(row[0] if keys else None, []).append(row)
    for group_rows in groups.values():
        _, *running_values = accumulate(
            [initial, *(row[2] for row in group_rows)], update_fn
        )
        yield from ((*row, value) for row, value in zip(group_rows, running_values))


@pytest.fixture
def rows(spark, many_partitions):
    return create_local_dataframe(
        spark, ROWS, "key string, position bigint, value bigint"
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers(rows, keys):
    expected = running(keys, lambda row_number, _: row_number + 1, 0)
    assert_rows(with_row_number(rows, "place", keys, ["position"]), expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals(rows, keys):
    expected = running(keys, lambda total, value: total + (value or 0), 0)
    assert_rows(
        with_running_total(rows, "total", col("value"), keys, ["position"]), expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_max(rows, keys):
    expected = running(keys, lambda *pair: max(set(pair) - {None}, default=None), None)
    assert_rows(
        with_running_max(rows, "top", col("value"), keys, ["position"]), expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_previous_non_null_values(rows, keys):
    def update_state(state, value):
        return state[1], state[1] if value is None else value

    expected = [
        (*row, state[0]) for *row, state in running(keys, update_state, (None, None))
    ]
    assert_rows(
        with_previous(rows, "previous", col("value"), keys, ["position"]), expected
    )


def test_skewed_key_is_distributed_across_partitions(rows):
    numbered_df = with_row_number(rows, "place", ["key"], ["position"])
    results = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in results).values()) < len(ROWS) / 4


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_rows_within_one_millisecond_are_distributed_across_partitions(
    spark, time_type
):
    input_rows = [
        (None, datetime(2024, 3, 10) + timedelta(microseconds=n)) for n in range(1000)
    ]
    df = create_local_dataframe(spark, input_rows, f"key string, at {time_type}")
    numbered_df = with_row_number(df, "place", ["key"], ["at"])
    results = sorted(
        numbered_df.select("at", "place", spark_partition_id().alias("task")).collect()
    )
    assert [row.place for row in results] == list(range(1, 1001))
    assert max(Counter(row.task for row in results).values()) < len(input_rows) / 4


@pytest.mark.parametrize("n_blocks", [1, 3, 37])
@pytest.mark.parametrize("n_rows", [0, 1, 5, 500])
def test_row_numbers_are_independent_of_partition_count(
    spark, monkeypatch, n_blocks, n_rows
):
    monkeypatch.setattr(
        "tallyfit.operators.running.shuffle_partitions", lambda _: n_blocks
    )
    df = spark.range(n_rows).withColumn("key", col("id") % 2)
    expected = [(n, n % 2, n // 2 + 1) for n in range(n_rows)]
    assert_rows(with_row_number(df, "place", ["key"], ["id"]), expected)


def test_input_is_computed_once(spark, rows):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    with_row_number(
        rows.mapInArrow(count_rows, rows.schema), "place", ["key"], ["position"]
    ).collect()
    assert n_computed.value == len(ROWS)


def test_exact_percentiles_at_boundaries(spark, many_partitions):
    histogram = [("wide", value, 1) for value in range(1, 201)] + [
        ("tie", 1, 99),
        ("tie", 9, 1),
    ]
    df = create_local_dataframe(spark, histogram, "key string, value bigint, n bigint")
    result_df = exact_percentiles(
        df, "key", "value", {"median": 50, "p99": 99, "top": 100}
    )
    assert_rows(result_df, [("wide", 100, 198, 200), ("tie", 1, 1, 9)])
