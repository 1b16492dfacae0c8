"""Streaming job over list entries with columns ``seq_id``, ``pos``, ``amount`` and ``word``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    flatten,
    get,
    sort_array,
    struct,
)

from tallyfit.operators.columns import sum_columns
from tallyfit.operators.ranking import top_k_per_key
from tallyfit.sources.stored_table import AggregateTable
from tallyfit.streaming.job import MicroBatchJob, deduplicate_stream


class ListStats(MicroBatchJob):
    """Tracks each list's length, second-to-last amount and the first position of each word.

    Entries may arrive out of order. Lists are never collected into a single row: ``words`` has one
    row per list and distinct word, and ``lists`` stores only each list's last two entries.
    Processing a micro-batch does not read either table.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.words = AggregateTable(spark, f"{path}/words", _first_positions)
        self.lists = AggregateTable(spark, f"{path}/lists", _merge_list_stats)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, ["seq_id", "pos"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.words.merge(_first_positions(batch), batch_id)

        lengths = batch.groupBy("seq_id").agg(count("*").alias("n_entries"))
        tails = (
            top_k_per_key(batch, 2, ["seq_id"], [desc("pos")])
            .groupBy("seq_id")
            .agg(
                sort_array(collect_list(struct("pos", "amount")), asc=False).alias(
                    "tail"
                )
            )
        )
        self.lists.merge(lengths.join(tails, "seq_id"), batch_id)

    def result(self) -> DataFrame:
        word_stats = (
            self.words.read()
            .groupBy("seq_id")
            .agg(count("*").alias("n_unique_words"), F.max("pos").alias("last_new_pos"))
        )
        list_stats = self.lists.read().join(word_stats, "seq_id")
        return list_stats.select(
            "seq_id",
            "n_entries",
            get("tail", 1)["amount"].alias("second_to_last"),
            "n_unique_words",
            "last_new_pos",
        )


def _first_positions(entries: DataFrame) -> DataFrame:
    return entries.groupBy("seq_id", "word").agg(F.min("pos").alias("pos"))


def _merge_list_stats(versions: DataFrame) -> DataFrame:
    tail = sort_array(flatten(collect_list("tail")), asc=False)
    return versions.groupBy("seq_id").agg(
        *sum_columns("n_entries"), F.slice(tail, 1, 2).alias("tail")
    )
