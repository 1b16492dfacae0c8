from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm.bin_genetics import Island
from tallyfit.llm.packing import (
    EvolutionConfig,
    _Deal,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, pack_token_ids, make_documents_df, ids_of


def generate_triplet_lengths(n_bins, capacity=100):
    """Generate length triplets that each fill a bin exactly, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(1)
    first = rng.integers(38, 49, n_bins)
    second = rng.integers(25, 31, n_bins)
    return np.concatenate([first, second, capacity - first - second])


def make_chunks_df(spark, lengths):
    rows = [(n, 0, length, "kept", "replaced") for n, length in enumerate(lengths)]
    schema = "doc_id bigint, piece int, length bigint, rank string, offset string"
    return create_local_dataframe(spark, rows, schema)


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in map(sorted, sequences.values()):
        boundaries = [0, *accumulate(length for _, length in chunks)]
        assert [offset for offset, _ in chunks] == boundaries[:-1]
        assert boundaries[-1] <= capacity
    return len(sequences)


def test_splits_only_long_documents_and_packs_all_tokens(spark):
    capacity = 64
    rows = EDGE_CASE_ROWS + [(n, " a" * n) for n in (62, 63, 64, 127, 128)]
    expected = Counter()
    for doc_id, text in rows:
        ids = ids_of(text, 0)
        for chunk_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            expected[
                doc_id, chunk_index, start, end - start, pack_token_ids(ids[start:end])
            ] += 1

    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, rows), capacity), capacity
    )
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == expected
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(actual, capacity)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )


def test_genetic_algorithm_beats_best_fit_decreasing_and_is_deterministic(
    spark, many_partitions
):
    chunks_df = make_chunks_df(spark, generate_triplet_lengths(300).tolist())
    baseline_df = pack_chunks(
        chunks_df,
        100,
        EvolutionConfig(island_size=301, population=1, epochs=1, generations=0),
    )
    config = EvolutionConfig(island_size=301, generations=300)
    evolved = pack_chunks(chunks_df, 100, config).collect()
    assert sorted(row.doc_id for row in evolved) == list(range(900))
    assert {row.rank for row in evolved} == {"kept"}
    assert (
        validate_and_count_sequences(evolved, 100)
        <= 312
        < 330
        <= validate_and_count_sequences(baseline_df.collect(), 100)
    )
    assert set(pack_chunks(chunks_df.repartition(5), 100, config).collect()) == set(
        evolved
    )


def test_crossover_assigns_each_item_once_and_inherits_donor_bins():
    lengths = generate_triplet_lengths(40)
    island = Island(lengths, 100, np.random.default_rng(0))
    parent = island.founders(1)[0]
    donor = np.arange(120, dtype=np.int32) % 40

    def get_bins(packing):
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    for _ in range(20):
        child = island.cross(parent, donor)
        assert island.loads(child).sum() == lengths.sum()
        assert 0 < island.loads(child).min() and island.loads(child).max() <= 100
        assert get_bins(child) & get_bins(donor) - get_bins(parent)


def test_ring_migration_forwards_and_repairs_elite():
    island_model = _Deal(
        np.bincount(100 - generate_triplet_lengths(30), minlength=100),
        100,
        EvolutionConfig(island_size=30),
    )
    empty_population = pa.table(
        {"island": [2], "packing": pa.array([None], pa.list_(pa.int32()))}
    )
    output_rows = island_model.breed_and_migrate(1, empty_population).to_pylist()
    assert output_rows[-1] == {"island": 0, "packing": output_rows[0]["packing"]}

    island = Island(np.array([60, 50, 40, 30]), 100, np.random.default_rng(0))
    assert sorted(island.loads(island.adopt(np.array([0, 0, 1])))) in (
        [80, 100],
        [90, 90],
    )


def test_equal_length_chunks_are_distributed_across_islands(spark):
    packed_rows = pack_chunks(
        make_chunks_df(spark, [25] * 1000), 100, EvolutionConfig(island_size=100)
    ).collect()
    assert validate_and_count_sequences(packed_rows, 100) == 250


def test_empty_input_returns_no_chunks(spark):
    assert pack_chunks(chunk_documents(make_documents_df(spark, []))).count() == 0


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 100"):
        pack_chunks(make_chunks_df(spark, [5, length]), 100)
