import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfit.errors import StoredStateError
from tallyfit.llm.sharding import (
    ShardMaps,
    assign_shards,
    moved_records,
    rebalance_slots,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus: a third of the rows share one text and 30 rows share another."""
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(4000)]
    return make_documents_df(
        spark, enumerate(texts + [generate_text(rng, 15)] * 2000 + ["few"] * 30)
    )


def validate_and_sum_shard_bytes(rows):
    """Assert that positions are contiguous within each shard and return total bytes per shard."""
    positions_by_shard = defaultdict(list)
    shard_bytes = Counter()
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
        shard_bytes[row.shard] += len((row.text or "").encode()) + 16
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return shard_bytes


def test_shards_are_balanced_and_only_hot_keys_are_salted(
    spark, many_partitions, docs, tmp_path
):
    shard_map = ShardMaps(spark, str(tmp_path)).balance(docs, 10)
    rows = assign_shards(docs, shard_map).collect()
    shard_bytes = validate_and_sum_shard_bytes(rows)
    assert sorted(shard_bytes) == list(range(10))
    assert max(shard_bytes.values()) < 1.01 * min(shard_bytes.values())
    assert (
        len(shard_map.salted)
        == len({row.shard for row in rows if row.text == "few"})
        == 1
    )
    assert set(assign_shards(docs.repartition(7), shard_map).collect()) == set(rows)


def test_rebalancing_updates_stored_map_and_moves_few_records(spark, docs, tmp_path):
    initial_map = ShardMaps(spark, str(tmp_path)).balance(docs, 10)
    map_store = ShardMaps(spark, str(tmp_path))
    unchanged_map = map_store.balance(docs, 10)
    expanded_map = map_store.balance(docs, 11)
    assert (map_store.get(1), map_store.get(), expanded_map.version) == (
        initial_map,
        expanded_map,
        3,
    )
    assert unchanged_map.shard_of_slot == initial_map.shard_of_slot

    move_counts = Counter(
        row.new_shard
        for row in moved_records(docs, initial_map, expanded_map).collect()
    )
    assert 0.95 * move_counts.total() < move_counts[10] < 0.12 * docs.count()
    shard_bytes = validate_and_sum_shard_bytes(
        assign_shards(docs, expanded_map).collect()
    )
    assert max(shard_bytes.values()) < 1.01 * min(shard_bytes.values())
    with pytest.raises(StoredStateError):
        map_store.get(4)


@given(st.lists(st.tuples(st.integers(-1, 6), st.integers(1, 100))), st.integers(1, 6))
def test_rebalanced_map_is_locally_optimal(slots, n_shards):
    weights = [weight for _, weight in slots]
    shards = rebalance_slots([shard for shard, _ in slots], weights, n_shards)
    assignments = list(zip(shards, weights, strict=True))
    loads = [
        sum(weight for shard, weight in assignments if shard == n)
        for n in range(n_shards)
    ]
    assert sum(loads) == sum(weights)
    assert all(loads[shard] - weight <= min(loads) for shard, weight in assignments)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assign_shards_preserves_input_rows(spark, tmp_path, rows):
    docs = make_documents_df(spark, rows)
    actual = assign_shards(
        docs, ShardMaps(spark, str(tmp_path)).balance(docs, 40)
    ).collect()
    assert set(validate_and_sum_shard_bytes(actual)) <= set(range(40))
    assert Counter(row[:-3] for row in actual) == Counter(map(tuple, docs.collect()))
