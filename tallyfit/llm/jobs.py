"""Predefined jobs that run each corpus operator on a directory of input tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``). Large outputs, such as token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyfit.llm.decontamination import build_contamination_report
from tallyfit.llm.jaccard_join import jaccard_join
from tallyfit.llm.line_dedup import dedupe_lines
from tallyfit.llm.packing import chunk_documents, pack_chunks
from tallyfit.llm.pii import find_personal_data
from tallyfit.llm.pii_rules import RULE_KINDS
from tallyfit.llm.sharding import ShardMaps, assign_shards, record_size
from tallyfit.llm.token_files import read_tokens, write_tokens
from tallyfit.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from tallyfit.llm.vector_search import quantize, top_k_inner_products
from tallyfit.llm.warc import read_archive, write_archive
from tallyfit.sources.files import Location
from tallyfit.sources.scratch import create_scratch_folder
from tallyfit.sources.tables import table_path

N_SHARDS = 40
N_LABEL_FOLDS = 5
QUERY_ID_STEP = 50


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few files to use all cores."""
    docs = read(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if Location(spark, table_path(data_dir, "documents")).can_feed(n_cores):
        return docs
    return docs.repartition(n_cores, "doc_id")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % N_LABEL_FOLDS).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read(spark, data_dir, "labels").filter(~is_held_out())


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each chunk of ``docs``, with a checksum of its token ids."""
    chunks = chunk_documents(docs)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or chunk of a long one, a position in a 2,048-token sequence."""
    return build_packing_plan(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within 5% edit distance, or two edits, of an earlier line in the corpus."""
    return dedupe_lines(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document: addresses, card and phone numbers, and learned identifiers."""

    def format_spans(spans_col: str) -> Column:
        parts = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("bigint")

    pii = find_personal_data(read_documents(spark, data_dir))
    return pii.withColumn(
        "base", F.filter("spans", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (size("spans") - size("base")).cast("bigint").alias("n_learnt"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for each id divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def token_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents as compressed token ids, then read them back and summarize each."""
    path = f"{work_dir or create_scratch_folder(spark, 'tokens')}/tokens"
    write_tokens(read(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_documents(spark, data_dir)
    benchmark = read(spark, data_dir, "benchmark")
    return build_contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and summarize each record."""
    path = f"{work_dir or create_scratch_folder(spark, 'archive')}/archive"
    write_archive(read(spark, data_dir, "pages"), path)
    records = read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign each document a zero-based ``slot`` in one of 40 shards balanced by byte size.

    Rerunning with the same ``work_dir`` rebalances the stored shard map.
    """
    docs = read(spark, data_dir, "documents")
    shard_maps = ShardMaps(
        spark, f"{work_dir or create_scratch_folder(spark, 'shards')}/maps"
    )
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    columns = ["doc_id", record_size().alias("size"), checksum]
    return assign_shards(docs, shard_maps.balance(docs, N_SHARDS), *columns).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-gram Jaccard >= 0.8)."""
    return jaccard_join(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it at 0.5 and at its language's threshold."""
    scored = classify_toxicity(
        read_documents(spark, data_dir), training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
