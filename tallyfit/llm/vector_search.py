"""Exact top-k search by inner product, with cover trees over both the queries and the vectors.

The top level of the vector tree consists of cells, each a pivot with a covering radius, by which
Spark partitions the vectors. Every query first searches one block of its most promising cell. The
k-th score found there is a lower bound used to prune the other cells. For each pair of a query
block and a vector block, a task builds a cover tree over each and runs a dual-tree traversal.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyfit.llm.arrays import Batches, lengths_to_offsets
from tallyfit.llm.cover_tree import NO_SCORE, DualTreeSearch, score_upper_bounds
from tallyfit.operators.joins import broadcast_if_small
from tallyfit.session import shuffle_partitions
from tallyfit.sources.scratch import materialize
from tallyfit.sources.tables import create_local_dataframe

MAX_CELLS = 4096
ROWS_PER_BATCH = 1024


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    return transform(embedding, quantize_component)


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` vectors: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and a ``vector`` of integers; other columns are ignored. Ranks
    start at 1. A query never matches its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. Rows are deduplicated, and different queries with the same id share one ranking.
    A row is dropped if its id, its vector or a component is null, or if its L2 norm reaches
    2 ** 31, since its scores could then overflow a bigint. Empty input gives an empty result.
    """
    queries = _usable(queries).withColumn("floor", lit(NO_SCORE))
    index = _CellIndex(_prune_duplicate_vectors(_usable(vectors), k), block_rows)
    routed = materialize(index.with_home(queries), "queries")

    home_probes = routed.withColumns({"cell": col("home"), "block": lit(0)})
    initial = materialize(_rank_top_k(index.search(home_probes, k), k), "neighbours")
    bounds = initial.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    bounded = routed.join(bounds, "vec_id", "left").withColumn(
        "floor", coalesce("score", "floor")
    )

    other_probes = index.blocks_in_reach(bounded.drop("score")).filter(
        "cell != home OR block > 0"
    )
    return _rank_top_k(
        initial.drop("rank").unionByName(index.search(other_probes, k)), k
    )


def _usable(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return df.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62)).distinct()


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector: ``k`` tie winners, plus the query's own id."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    pruned = vectors.withColumn("place", row_number).filter(col("place") <= k + 1)
    return materialize(pruned.drop("place"), "vectors")


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


class _CellIndex:
    """Vectors clustered around at most ``MAX_CELLS`` pivots and split into size-bounded blocks."""

    def __init__(self, vectors: DataFrame, block_rows: int):
        self._spark = vectors.sparkSession
        self._block_rows = block_rows
        n_rows, width = vectors.agg(count("*"), F.max(F.size("vector"))).first()
        self._width = width or 1
        sample = vectors.orderBy(xxhash64("vec_id", "vector"))
        sample = sample.limit(min(MAX_CELLS, 1 + 2 * n_rows // block_rows)).toArrow()[
            "vector"
        ]
        pivots = (
            _to_matrix(sample, self._width) if n_rows else np.zeros((1, self._width))
        )
        self._pivots = pivots_bc = self._spark.sparkContext.broadcast(
            pivots.astype(np.float64)
        )

        def assign_nearest_cell(points: np.ndarray, _: pa.RecordBatch) -> list:
            centres = pivots_bc.value
            cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            return [
                cell.astype(np.int32),
                np.linalg.norm(points - centres[cell], axis=1),
            ]

        members = self._with_columns(
            vectors, {"cell": "int", "distance": "double"}, assign_nearest_cell
        )
        members = materialize(members, "cells")
        cell_stats = (
            members.groupBy("cell").agg(count("*"), F.max("distance")).collect()
        )
        # Empty cells keep a NaN radius, so their bounds never meet a score threshold.
        self._radii = np.full(len(pivots), np.nan)
        for cell, _, radius in cell_stats:
            self._radii[cell] = radius
        n_blocks = [(cell, -(-size // block_rows)) for cell, size, _ in cell_stats]
        self._n_blocks = broadcast(
            create_local_dataframe(self._spark, n_blocks, "cell int, n_blocks int")
        )
        block = pmod(F.hash("vec_id", "vector"), "n_blocks")
        self._members = members.join(self._n_blocks, "cell").withColumn("block", block)

    def with_home(self, queries: DataFrame) -> DataFrame:
        """Add each query's ``home``, the cell whose pivot scores highest."""
        pivots_bc = self._pivots
        is_empty = np.isnan(self._radii)

        def find_best_cell(points: np.ndarray, _: pa.RecordBatch) -> list:
            scores = np.where(is_empty, -np.inf, points @ pivots_bc.value.T)
            return [scores.argmax(axis=1).astype(np.int32)]

        return self._with_columns(queries, {"home": "int"}, find_best_cell)

    def blocks_in_reach(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every ``block`` of every ``cell`` that may score >= ``floor``."""
        pivots_bc, radii = self._pivots, self._radii

        def find_candidate_cells(points: np.ndarray, batch: pa.RecordBatch) -> list:
            bounds = score_upper_bounds(
                points, np.zeros(len(points)), pivots_bc.value, radii
            )
            is_candidate = bounds >= batch["floor"].to_numpy()[:, None]
            offsets = lengths_to_offsets(is_candidate.sum(axis=1)).astype(np.int32)
            return [
                pa.ListArray.from_arrays(
                    offsets, is_candidate.nonzero()[1].astype(np.int32)
                )
            ]

        routed = self._with_columns(
            queries, {"cells": "array<int>"}, find_candidate_cells
        )
        return (
            materialize(routed, "routes")
            .withColumn("cell", explode("cells"))
            .join(self._n_blocks, "cell")
            .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
        )

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's top vectors in each block that it probes.

        A block's queries are salted into buckets of bounded size (the ``crowd`` column), and the
        block is replicated to each bucket.
        """
        width = self._width

        def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            matches = [np.empty(0, np.int64)] * 3
            if len(queries) and len(vectors):
                matches = DualTreeSearch(
                    queries["vec_id"].to_numpy(),
                    _to_matrix(queries["vector"], width),
                    queries["floor"].to_numpy(),
                    vectors["vec_id"].to_numpy(),
                    _to_matrix(vectors["vector"], width),
                    k,
                ).run()
            return pa.table(list(matches), ["query_id", "vec_id", "score"])

        n_salts = ceil(count("*") / self._block_rows).cast("int").alias("n_crowds")
        salt_counts = materialize(
            probes.groupBy("cell", "block").agg(n_salts), "crowds"
        )
        salt_counts = broadcast_if_small(salt_counts)

        def group_by_tile(df: DataFrame, salt: Column, *columns: str) -> GroupedData:
            salted = df.join(salt_counts, ["cell", "block"]).withColumn("crowd", salt)
            tiled = salted.select(
                struct("cell", "block", "crowd").alias("tile"), *columns
            )
            return tiled.repartition(shuffle_partitions(self._spark), "tile").groupBy(
                "tile"
            )

        query_salt = pmod(F.hash("vec_id", "vector"), "n_crowds")
        all_salts = explode(sequence(lit(0), col("n_crowds") - 1))
        left = group_by_tile(probes, query_salt, "vec_id", "vector", "floor")
        right = group_by_tile(self._members, all_salts, "vec_id", "vector")
        schema = "query_id bigint, vec_id bigint, score bigint"
        return left.cogroup(right).applyInArrow(search_tile, schema)

    def _with_columns(
        self, df: DataFrame, types: dict[str, str], compute: Callable
    ) -> DataFrame:
        """Append the columns that ``compute`` returns for each vector matrix and its batch."""
        width = self._width

        def append_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ROWS_PER_BATCH):
                    chunk = batch.slice(start, ROWS_PER_BATCH)
                    added = compute(
                        _to_matrix(chunk["vector"], width).astype(np.float64), chunk
                    )
                    yield pa.record_batch(
                        [*chunk.columns, *added], [*chunk.column_names, *types]
                    )

        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in [*df.dtypes, *types.items()]
        )
        return df.mapInArrow(append_columns, schema)
