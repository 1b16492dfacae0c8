"""Jobs on ordered lists (``sequence_entries``, ``short_lists``) and on text (``documents``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, flatten, transform

from tallyfit.functions import lists
from tallyfit.operators import kgrams, sequences
from tallyfit.operators.columns import with_column_once
from tallyfit.sources.scratch import create_scratch_folder
from tallyfit.sources.tables import read_for_parsing, read_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sequence_entries")


def second_to_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second-to-last amount of each list, or null if the list is too short."""
    return sequences.second_to_last(
        _entries(spark, data_dir), "seq_id", ["pos"], "amount"
    )


def second_to_last_strict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the second-to-last entry of each list, quarantining lists that are too short.

    Unlike in :func:`second_to_last`, a null amount always means the source value is null.
    """
    quarantine_path = (
        f"{work_dir or create_scratch_folder(spark, 'short-lists')}/quarantine"
    )
    entries_df = _entries(spark, data_dir).drop("word")
    return sequences.second_to_last_strict(
        entries_df, "seq_id", ["pos"], quarantine_path
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the words in each list, keeping first occurrences in order."""
    return sequences.deduplicate_lists(
        _entries(spark, data_dir), "seq_id", "pos", "word"
    )


def list_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each row's arrays: second-to-last amount, distinct words and top 2-gram."""
    bigrams = flatten(transform("words", lambda word: lists.kgrams(word, 2)))
    lists_df = read_for_parsing(spark, data_dir, "short_lists")
    return with_column_once(lists_df, "top", lists.most_frequent(bigrams)).select(
        "list_id",
        lists.second_to_last(col("amounts")).alias("second_to_last"),
        array_distinct("words").alias("unique_words"),
        col("top.value").alias("top_gram"),
        col("top.n").cast("bigint").alias("top_gram_n"),
    )


def most_frequent_kgram(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the most frequent substring of length ``k`` across all documents."""
    return kgrams.most_frequent_kgram(
        read_for_parsing(spark, data_dir, "documents"), "text", k
    )


def approx_frequent_kgrams(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Estimate which k-grams have at least 0.05% support, without counting the rare ones.

    Long k-grams are mostly unique, so exact counts would shuffle about as much data as the input.
    """
    return kgrams.frequent_kgrams(
        read_for_parsing(spark, data_dir, "documents"), "text", k
    )
