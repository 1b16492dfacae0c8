"""Pack documents into fixed-length training sequences with as little padding as possible.

Packing uses an island-model genetic algorithm. Chunks are ranked by length and assigned to islands
round-robin, so the j-th chunk of every island has nearly the same length. Each island evolves
packings of its own chunks. Because the islands solve nearly identical problems, the best packing
from one is a useful migrant for the next. Islands derive their chunk lengths from a global
histogram, so only packings are shuffled during evolution.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyfit.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyfit.llm.bin_genetics import Island
from tallyfit.llm.documents import materialize_with_row_ids, sanitize_text, join_results
from tallyfit.llm.tokens import DocumentEncoder
from tallyfit.operators.running import with_row_number
from tallyfit.session import shuffle_partitions

SEQUENCE_LENGTH = 2048

PACKINGS_SCHEMA = "island bigint, packing array<int>"
PLACEMENTS_SCHEMA = "rank bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``generations`` is per epoch; elites migrate between epochs."""

    island_size: int = 4096
    population: int = 6
    epochs: int = 3
    generations: int = 60
    seed: int = 0


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Only a document's first chunk may be shorter than ``capacity``. Empty or null text produces one
    chunk containing ``end_id``, and duplicate rows are chunked independently. Returns ``doc_id``,
    ``piece`` (the zero-based chunk index), ``start``, ``length`` and the token ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    encoder = DocumentEncoder(docs.sparkSession, end_id, tokenizer)

    def encode_and_chunk(batches: Batches) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoder.encode(batches):
            n_chunks = -(-np.diff(offsets) // capacity)
            doc = np.repeat(np.arange(len(doc_ids)), n_chunks)
            chunk = concat_ranges(0, n_chunks)
            bounds = np.append(
                0, offsets[doc + 1] - capacity * (n_chunks[doc] - 1 - chunk)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc),
                    "piece": chunk.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc],
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids, bounds),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), sanitize_text()).mapInArrow(
        encode_and_chunk, schema
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, leaving no gaps between chunks.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Extra columns are preserved unless their names collide with the
    two new ones. Duplicate rows are placed separately, and chunks of equal length are distributed
    in id order. Sequence ids are not consecutive.
    """
    rows = materialize_with_row_ids(chunks.select(struct("*").alias("row")))
    assignment = _Deal.of(rows, capacity, evolution)
    length_desc = (-col("row.length")).alias("longest")
    sort_keys = rows.select(length_desc, "row.doc_id", "row.piece", "row_id")
    ranked = with_row_number(sort_keys, "rank", [], sort_keys.columns)

    packings = chunks.sparkSession.range(assignment.n_islands).select(
        col("id").alias("island"), lit(None).cast("array<int>").alias("packing")
    )
    for epoch in range(1, evolution.epochs):
        packings = _apply_per_island(
            packings, assignment.breed_and_migrate, epoch, PACKINGS_SCHEMA
        )
    placements = _apply_per_island(
        packings, assignment.breed_and_place, evolution.epochs, PLACEMENTS_SCHEMA
    )
    # Force a sort-merge join: Spark sizes the placements by their small input and would broadcast them.
    placements = placements.hint("merge")
    # Full-length chunks are not assigned to an island; each gets its own sequence.
    row_placements = ranked.join(placements, "rank", "left").select(
        "row_id",
        coalesce("sequence_id", col("rank") - 1).alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )
    return join_results(rows, row_placements)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``doc_ids`` and ``ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", col("parts.doc_id").alias("doc_ids"), ids.alias("ids")
    )


def _apply_per_island(
    packings: DataFrame, step: Callable, epoch: int, schema: str
) -> DataFrame:
    # Set the partition count explicitly, or Spark would coalesce these small partitions.
    partitioned = packings.repartition(
        shuffle_partitions(packings.sparkSession), "island"
    )
    return partitioned.groupBy("island").applyInArrow(
        lambda rows: step(epoch, rows), schema
    )


class _Deal:
    """Round-robin assignment of chunks to islands.

    ``counts[n]`` is the number of chunks of length ``capacity - n``.
    """

    def __init__(self, counts: np.ndarray, capacity: int, evolution: EvolutionConfig):
        self._last_ranks = np.cumsum(counts)
        self._capacity = capacity
        self._evolution = evolution
        self._n_full = int(counts[0])
        self._n_pieces = int(counts.sum())
        self.n_islands = -(-(self._n_pieces - self._n_full) // evolution.island_size)

    @classmethod
    def of(cls, rows: DataFrame, capacity: int, evolution: EvolutionConfig) -> "_Deal":
        length = when(col("row.length").between(1, capacity), col("row.length"))
        histogram = dict(rows.groupBy(length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        counts = np.array(
            [histogram.get(length, 0) for length in range(capacity, 0, -1)]
        )
        return cls(counts, capacity, evolution)

    def breed_and_migrate(self, epoch: int, packings: pa.Table) -> pa.Table:
        """Evolve an island's population and copy its elite to the next island in the ring."""
        island_id, population = self._breed(epoch, packings)
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % self.n_islands
        ]
        return pa.table(
            {"island": target_islands, "packing": [*population, population[0]]}
        )

    def breed_and_place(self, epoch: int, packings: pa.Table) -> pa.Table:
        """Run an island's final epoch and return the chunk placements from its best packing."""
        island_id, (elite, *_) = self._breed(epoch, packings)
        ranks, lengths = self._pieces_of(island_id)
        order = np.argsort(elite, kind="stable")
        bins = elite[order].astype(np.int64)
        offsets = lengths_to_offsets(lengths[order])[:-1]
        return pa.table(
            {
                "rank": ranks[order],
                "sequence_id": self._n_full
                + island_id * self._evolution.island_size
                + bins,
                "offset": offsets - offsets[np.searchsorted(bins, bins)],
            }
        )

    def _pieces_of(self, island_id: int) -> tuple[np.ndarray, np.ndarray]:
        ranks = np.arange(self._n_full + island_id, self._n_pieces, self.n_islands) + 1
        return ranks, self._capacity - np.searchsorted(self._last_ranks, ranks)

    def _breed(self, epoch: int, packings: pa.Table) -> tuple[int, list[np.ndarray]]:
        """Run one epoch. A seeded RNG and sorted input keep task retries deterministic."""
        evolution = self._evolution
        island_id = packings["island"][0].as_py()
        rng = np.random.default_rng([evolution.seed, island_id, epoch])
        island = Island(self._pieces_of(island_id)[1], self._capacity, rng)
        incoming = [
            packing.values.to_numpy() for packing in packings["packing"].drop_null()
        ]
        population = [
            island.adopt(packing)
            for packing in sorted(incoming, key=np.ndarray.tobytes)
        ]
        population = population or island.founders(evolution.population)
        return island_id, island.evolve(
            population, evolution.population, evolution.generations
        )
