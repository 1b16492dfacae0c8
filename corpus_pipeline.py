"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns, regardless of their names.

Texts are never truncated, and empty input gives empty output. Null and empty texts are scored like
any text without words, and pass line deduplication and decontamination. They count as duplicates of
each other, as do repeated rows, so one per group is packed. A null id or language is a regular value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyfit.llm import jobs
from tallyfit.llm.decontamination import drop_contaminated
from tallyfit.llm.jaccard_join import drop_near_duplicates
from tallyfit.llm.line_dedup import drop_repeated_lines
from tallyfit.llm.toxicity import drop_toxic
from tallyfit.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold."""
    return drop_toxic(docs, jobs.training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with only duplicates."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or chunk of a long one, a position in a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
