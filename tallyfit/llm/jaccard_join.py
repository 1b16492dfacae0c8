"""Joining documents with each other by the Jaccard similarity of their word n-grams.

1. Equal texts are reduced to one, which gets a MinHash signature.
2. Spark counts the leaves under every node of the forest. From those counts each text decides how
   far to shorten its prefixes.
3. In a crowd of neighbours that fills more than a block, each text is verified against the crowd's
   centre. Those close to it form a clique, whose links are certain and are only counted.
4. Texts that have neighbours are cut into bounded blocks, neighbours mostly together. A text joins
   the tile of its own and another block only if it has a candidate there outside its clique.
5. Each tile verifies its candidates on the full sets of shingles. It reports how many links each
   text has and which texts hang together, so a large group of near copies is never listed in pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tallyfit.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_size,
    get_bytes_and_offsets,
)
from tallyfit.llm.cliques import CLIQUES_SCHEMA, find_cliques, build_clique_links
from tallyfit.llm.components import connected_components
from tallyfit.llm.documents import (
    doc_key,
    wrap_with_doc_key,
    deduplicate_by_doc_key,
    sanitize_text,
)
from tallyfit.llm.lsh_forest import LABEL_DTYPE, LSHForest, SortedTries, node_id
from tallyfit.llm.overlaps import label_components, count_overlaps
from tallyfit.llm.words import Words
from tallyfit.operators.joins import join_aggregates, prefilter_by_keys
from tallyfit.operators.running import with_running_total
from tallyfit.session import shuffle_partitions
from tallyfit.sources.scratch import materialize, materialize_and_clean_up
from tallyfit.sources.tables import create_local_dataframe

BATCH_BYTES = 2**19

# Minimum size, in shingles, that a text counts for against a block's capacity.
SHINGLES_PER_TEXT = 512


def jaccard_join(
    docs: DataFrame,
    ngram: int = 5,
    forest: LSHForest = LSHForest(),
    block_texts: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for each input row.

    Two rows are linked if their texts are identical, or if their sets of lower-cased ``ngram``-word
    shingles have a similarity of at least ``forest.threshold``. There are no false positives, and
    all of a document's links are found with probability ``forest.recall``. A text with fewer than
    ``ngram`` words is a single shingle. A text with no words, such as null, is linked only to its
    exact duplicates.

    ``n_links`` counts the other rows that a row is linked to, including its duplicates, and
    ``n_copies`` counts all rows with the same text. ``class_id`` is the smallest id in the row's
    connected component, or null if no row in the component has an id.
    """
    members, texts = _cluster_documents(docs, ngram, forest, block_texts)
    class_id = col("keeper.doc_id").alias("class_id")
    text_stats = texts.select("digest", class_id, "n_links", "n_copies")
    return members.select("digest", "doc_id").join(text_stats, "digest").drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = 5,
    forest: LSHForest = LSHForest(),
    block_texts: int = 2048,
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` cluster, choosing one with the smallest id."""
    _, texts = _cluster_documents(docs, ngram, forest, block_texts)
    canonical_keys = texts.filter("first = keeper").select("keeper.doc_key")
    return (
        deduplicate_by_doc_key(wrap_with_doc_key(docs))
        .join(canonical_keys, "doc_key", "left_semi")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, ngram: int, forest: LSHForest, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows with their text ``digest``, and texts with their canonical row (``keeper``)."""
    rows = docs.select(doc_key(), col("doc_id").cast("bigint"), sanitize_text())
    members = materialize(_add_sketches(rows, ngram, forest), "signatures")
    texts = members.groupBy("digest", "n_shingles", "signature").agg(
        F.min(struct(isnull("doc_id").alias("last"), "doc_id", "doc_key")).alias(
            "first"
        ),
        count("*").alias("n_copies"),
    )
    texts = materialize(
        texts.withColumn("text_id", monotonically_increasing_id()), "texts"
    )

    links = materialize_and_clean_up(
        lambda: _find_similarity_links(texts, rows, ngram, forest, block_texts), "links"
    )
    roots = connected_components(links.select("text_id", "connected_to")).toDF(
        "text_id", "root"
    )
    link_counts = links.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    clustered = (
        texts.join(link_counts, "text_id", "left")
        .join(roots, "text_id", "left")
        .select(
            "digest",
            "first",
            "n_copies",
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
            coalesce("root", "text_id").alias("root"),
        )
    )
    clustered = materialize(clustered, "classes")
    canonical_docs = clustered.groupBy("root").agg(F.min("first").alias("keeper"))
    return members, join_aggregates(clustered, canonical_docs, "root")


def _add_sketches(rows: DataFrame, ngram: int, forest: LSHForest) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            shingles, counts = Words(batch["text"]).shingles(ngram)
            labels = forest.signatures(shingles, counts)
            signatures = to_binary_array(
                labels.ravel(), np.arange(len(batch) + 1) * labels.shape[1]
            )
            sketched = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(counts)
            )
            yield sketched.append_column("signature", signatures)

    schema = "doc_key string, doc_id bigint, digest binary, n_shingles bigint, signature binary"
    return rows.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        sketch_batches, schema
    )


def _find_similarity_links(
    texts: DataFrame, rows: DataFrame, ngram: int, forest: LSHForest, block_texts: int
) -> DataFrame:
    """Return ``(text_id, connected_to)`` edges with partial ``n_links`` counts to sum per text."""
    block_capacity = block_texts * SHINGLES_PER_TEXT
    visits = _find_shared_nodes(texts, forest)
    plans = _plan_searches(texts, visits, forest)
    shallow_plans = plans.filter(col("depth") < forest.min_depth)
    if not shallow_plans.isEmpty():
        visits = visits.unionByName(_find_shallow_nodes(texts, shallow_plans, forest))
        plans = _plan_searches(texts, visits, forest)
    # Most texts have no neighbours, so filter them out before shuffling text or signatures.
    texts = prefilter_by_keys(texts, plans, "text_id")
    rows = prefilter_by_keys(rows, plans, "doc_key")
    cliques = _find_large_group_cliques(plans, rows, ngram, forest, block_capacity)
    routed = texts.join(
        _assign_blocks(visits, plans, cliques, block_capacity), "text_id"
    )
    return _verified(routed, rows, ngram, forest).unionByName(
        build_clique_links(cliques)
    )


def _build_leaves(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the ``path`` through each ``tree`` for every text with at least one shingle."""
    paths = posexplode(forest.paths(col("signature"))).alias("tree", "path")
    return texts.filter("n_shingles > 0").select("text_id", paths)


def _find_shared_nodes(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each text's shared nodes, with their ``level`` and smallest text id (``home``)."""
    tree, path = col("tree"), col("path")
    leaves = _build_leaves(texts, forest).withColumn(
        "top", node_id(tree, path, lit(forest.min_depth))
    )
    shared_prefixes = materialize(
        leaves.groupBy("top").count().filter("count > 1").select("top"), "forks"
    )
    leaves = materialize(
        prefilter_by_keys(leaves, shared_prefixes, "top")
        .join(shared_prefixes, "top")
        .drop("top"),
        "leaves",
    )
    visits = leaves.withColumn("level", explode(lit(forest.depths))).select(
        "text_id", "level", node_id(tree, path, col("level")).alias("node")
    )
    nodes = visits.groupBy("node").agg(
        count("*").alias("n"), F.min("text_id").alias("home")
    )
    return materialize(join_aggregates(visits, nodes.filter("n > 1"), "node"), "visits")


def _find_shallow_nodes(
    texts: DataFrame, shallow_plans: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return all visits to the nodes shallower than ``min_depth`` that ``shallow_plans`` query.

    These visits do not affect ``crowd`` assignments.
    """
    levels = [row.depth for row in shallow_plans.select("depth").distinct().collect()]
    node = node_id(col("tree"), col("path"), col("level")).alias("node")
    query_leaves = _build_leaves(
        prefilter_by_keys(texts, shallow_plans, "text_id"), forest
    )
    query_nodes = query_leaves.join(
        shallow_plans.select("text_id", col("depth").alias("level")), "text_id"
    )
    query_nodes = materialize(query_nodes.select(node).distinct(), "asked")
    visits = _build_leaves(texts, forest).withColumn("level", explode(lit(levels)))
    visits = prefilter_by_keys(
        visits.select("text_id", "level", node), query_nodes, "node"
    ).join(query_nodes, "node")
    placeholder_stats = {"n": lit(None).cast("bigint"), "home": col("text_id")}
    return materialize(visits.withColumns(placeholder_stats), "visits")


def _plan_searches(texts: DataFrame, visits: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the ``depth``, group (``crowd``) and size (``room``) of each text with neighbours."""
    neighbour_counts = {
        depth: F.max(when(col("level") == depth, col("n") - 1).otherwise(0))
        for depth in forest.depths
    }
    text_size = greatest("n_shingles", lit(SHINGLES_PER_TEXT)).alias("room")
    plans = (
        visits.groupBy("text_id")
        .agg(
            forest.sufficient_depth(neighbour_counts).alias("depth"),
            F.min("home").alias("crowd"),
        )
        .join(
            texts.select("text_id", "first.doc_key", "n_copies", text_size), "text_id"
        )
    )
    return materialize(plans, "plans")


def _find_large_group_cliques(
    plans: DataFrame,
    rows: DataFrame,
    ngram: int,
    forest: LSHForest,
    block_capacity: int,
) -> DataFrame:
    """Find cliques in groups larger than a block. No text is read if there are no such groups."""
    large_groups = (
        plans.groupBy("crowd")
        .agg(F.sum("room").alias("room"))
        .filter(f"room > {block_capacity}")
    )
    large_group_plans = materialize(
        join_aggregates(plans, large_groups, "crowd", how="left_semi"), "crowded"
    )
    if large_group_plans.isEmpty():
        return create_local_dataframe(rows.sparkSession, [], CLIQUES_SCHEMA)
    texts = deduplicate_by_doc_key(rows.join(large_group_plans, "doc_key"))
    texts = texts.select("text_id", "n_copies", "crowd", "text")
    return materialize_and_clean_up(
        lambda: find_cliques(texts, ngram, forest.threshold), "cliques"
    )


def _assign_blocks(
    visits: DataFrame, plans: DataFrame, cliques: DataFrame, block_capacity: int
) -> DataFrame:
    """Return each text's ``depth``, ``clique``, ``block`` and candidate blocks (``meets``)."""
    text_size = col("room")
    is_query = col("level") == col("depth")
    plans = plans.join(cliques, "text_id", "left").drop("doc_key", "n_copies")
    plans = with_running_total(
        plans, "end", text_size, [], ["clique", "crowd", "text_id"]
    )
    block = floor((col("end") - text_size) / block_capacity).alias("block")
    visits = visits.join(plans.select("text_id", "depth", "clique", block), "text_id")
    visits = materialize(visits.drop("n", "home"), "visits")

    def filter_blocks(predicate: Callable[[Column], Column]) -> Column:
        return sort_array(array_distinct(F.filter("visitors", predicate)["block"]))

    def is_outside_main_clique(visit: Column) -> Column:
        return ~visit["clique"].eqNullSafe(col("main_clique"))

    nodes = visits.groupBy("node").agg(
        F.min("clique").alias("main_clique"),
        collect_set(struct("block", "clique", is_query.alias("asks"))).alias(
            "visitors"
        ),
    )
    query_nodes = nodes.filter(array_contains("visitors.asks", True)).select(
        "node",
        "main_clique",
        filter_blocks(lambda _: lit(True)).alias("below"),
        filter_blocks(lambda visit: visit["asks"]).alias("asking"),
        filter_blocks(is_outside_main_clique).alias("outsiders_below"),
        filter_blocks(
            lambda visit: visit["asks"] & is_outside_main_clique(visit)
        ).alias("outsiders_asking"),
    )
    all_blocks = when(is_query, col("below")).otherwise(col("asking"))
    outside_clique_blocks = when(is_query, col("outsiders_below")).otherwise(
        col("outsiders_asking")
    )
    candidate_blocks = when(
        col("clique") == col("main_clique"), outside_clique_blocks
    ).otherwise(all_blocks)
    return (
        join_aggregates(visits, query_nodes, "node")
        .groupBy("text_id", "depth", "clique", "block")
        .agg(array_distinct(flatten(collect_set(candidate_blocks))).alias("meets"))
    )


def _verified(
    routed: DataFrame, rows: DataFrame, ngram: int, forest: LSHForest
) -> DataFrame:
    """Verify candidates and return ``n_links`` and ``connected_to`` per tile and linked text."""
    metadata_cols = ["text_id", "block", "depth", "clique", "n_copies", "signature"]
    tiled = (
        routed.select("first.doc_key", "meets", *metadata_cols)
        .join(deduplicate_by_doc_key(rows.drop("doc_id")), "doc_key")
        .select(*metadata_cols, "text", explode("meets").alias("other"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    tiles = tiled.repartition(shuffle_partitions(rows.sparkSession), "low", "high")
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _verify_tile(tile, ngram, forest),
        "text_id bigint, n_links bigint, connected_to bigint",
    )


def _verify_tile(tile: pa.Table, ngram: int, forest: LSHForest) -> pa.Table:
    """Link similar texts between the ``low`` and ``high`` blocks, which may be the same block."""
    tile = tile.sort_by("text_id")
    text_ids = tile["text_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )

    labels = get_bytes_and_offsets(tile["signature"].combine_chunks())[0].view(
        LABEL_DTYPE
    )
    tries = SortedTries(
        labels.reshape(len(tile), forest.n_trees, -1), tile["depth"].to_numpy()
    )
    is_similar = tries.finds(left, right) | tries.finds(right, left).T
    # Exclude links within a clique, which have already been counted.
    cliques = tile["clique"].fill_null(0).to_numpy()
    has_no_clique = tile["clique"].is_null().to_numpy()
    is_similar &= (
        (cliques[left, None] != cliques[right])
        | has_no_clique[left, None]
        | has_no_clique[right]
    )

    shingle_sets = []
    for batch in split_batches_by_size(tile.to_batches(), "text", BATCH_BYTES):
        shingle_sets.extend(Words(batch["text"]).shingle_sets(ngram))
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int32)
    overlaps = count_overlaps(
        [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
    )
    is_similar &= (
        overlaps / (sizes[left, None] + sizes[right] - overlaps) >= forest.threshold
    )

    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = is_similar
    adjacency[np.ix_(right, left)] = is_similar.T
    np.fill_diagonal(adjacency, False)
    n_links = np.einsum("ij,j->i", adjacency, tile["n_copies"].to_numpy())
    columns = [text_ids, n_links, text_ids[label_components(adjacency)]]
    return pa.table(columns, ["text_id", "n_links", "connected_to"]).filter(n_links > 0)
