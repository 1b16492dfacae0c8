"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tallyfit.operators.joins import join_aggregates
from tallyfit.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` has two columns of node ids. The number of iterations is logarithmic in the size of
    the largest component, and no step collects a node's adjacency list.
    """
    stars = materialize(_canonicalize_edges(edges.toDF("a", "b")), "edges")
    while not _is_star_forest(stars):
        stars = materialize(
            _small_star(materialize(_large_star(stars), "edges")), "edges"
        )
    return stars


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``; drop duplicates and self-loops."""
    oriented_df = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    return oriented_df.filter("node != root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node").alias("centre"), col("root").alias("a"))
    reverse = struct(col("root").alias("centre"), col("node").alias("a"))
    return edges.select(inline(array(forward, reverse)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("a").alias("b"), count("*").alias("n"))
    )
    return nodes.filter("b < centre AND n > 1").count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_aggregates(edges, parents, "root", how="left")
    return joined_df.select("node", coalesce("b", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_aggregates(edges, _find_min_neighbours(edges), "node")
    source_node = when(col("root") == col("b"), col("node")).otherwise(col("root"))
    return _canonicalize_edges(joined_df.select(source_node.alias("a"), "b"))
