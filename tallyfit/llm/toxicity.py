"""Score documents for toxicity with a convolutional classifier and apply per-language thresholds.

The classifier is trained on a bounded sample of labelled documents and uses only word features.
Spark then scores each full text and calibrates each language's threshold on all its labelled
documents. ``labels`` has columns ``doc_id`` and ``toxic``. Rows with a null in either are ignored,
any nonzero value means toxic, and an id with conflicting labels is treated as toxic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyfit.llm.arrays import (
    Batches,
    split_batches_by_size,
    lengths_to_offsets,
    iter_slices_by_size,
)
from tallyfit.llm.documents import (
    doc_key,
    deduplicate_by_doc_key,
    sanitize_text,
    without,
)
from tallyfit.llm.text_cnn import TextCnn, train
from tallyfit.llm.words import Words
from tallyfit.operators.joins import broadcast_if_small
from tallyfit.sources.scratch import materialize
from tallyfit.sources.tables import create_local_dataframe

BATCH_BYTES = 2**19
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 32 * 2**20,
) -> TextCnn:
    """Train on distinct labelled texts, sampled by hash up to ``max_documents`` and ``max_bytes``.

    With no labels, or only one class, all texts get the same score.
    """
    texts = docs.select(doc_key(), "doc_id", sanitize_text())
    metadata = texts.select(
        "doc_key",
        "doc_id",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("size"),
    )
    candidates = (
        metadata.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("doc_key").alias("doc_key"), F.max("label").alias("label"))
        .orderBy("draw", "size")
        .limit(max_documents)
    )
    selected, remaining_bytes = [], max_bytes
    for row in candidates.collect():
        if row.size <= remaining_bytes:
            selected.append((row.doc_key, len(selected), row.label))
            remaining_bytes -= row.size
    sample_keys = create_local_dataframe(
        docs.sparkSession, selected, "doc_key string, place int, label int"
    )
    sample = deduplicate_by_doc_key(texts.join(broadcast(sample_keys), "doc_key"))
    examples = _drop_near_duplicates(
        sorted(sample.select("place", "label", "text").collect())
    )
    return train(
        [row.text for row in examples], np.array([row.label for row in examples], int)
    )


def _drop_near_duplicates(examples: list[Row]) -> list[Row]:
    """Keep the first example per label and minimum shingle hash, which most near-duplicates share.

    Near-duplicates would make every rare word in a single toxic text appear predictive.
    """
    first_by_key = {}
    sizes = np.array([len(example.text) for example in examples], int)
    for batch in iter_slices_by_size(sizes, BATCH_BYTES):
        shingles, counts = Words(
            pa.array([example.text for example in examples[batch]])
        ).shingles(5)
        shingles_by_text = np.split(shingles, lengths_to_offsets(counts)[1:-1])
        for example, hashes in zip(examples[batch], shingles_by_text, strict=True):
            first_by_key.setdefault(
                (example.label, hashes.min(initial=2**64 - 1)), example
            )
    return list(first_by_key.values())


def score_documents(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Return each row's ``doc_key``, ``doc_id``, ``lang`` and toxicity ``score`` from 0 to 1.

    The score depends only on the text. All texts without words, including null, get the same score.
    """
    weights = docs.sparkSession.sparkContext.broadcast(vars(classifier))

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        model = TextCnn(**weights.value)
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            scores = model.probabilities(batch["text"])
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    metadata_cols = doc_key(), col("doc_id").cast("bigint"), col("lang").cast("string")
    rows = docs.select(*metadata_cols, sanitize_text())
    return rows.mapInArrow(
        score_partition, "doc_key string, doc_id bigint, lang string, score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 per ``lang``, treating null as its own language.

    Ties go to the threshold nearest 0.5, then to the higher one. Languages with fewer than
    ``min_examples`` of either class are omitted.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("level")
    labelled = scores.join(_deduplicate_labels(labels), "doc_id")
    histogram = labelled.groupBy("lang", "label", score_bin).count()
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    n_flagged = when(col("level") >= col("cut"), col("count")).otherwise(0)
    metrics = candidates.groupBy("lang", "cut").agg(
        F.sum("count").alias("all"),
        F.sum(col("count") * col("label")).alias("toxic"),
        F.sum(n_flagged).alias("flagged"),
        F.sum(n_flagged * col("label")).alias("caught"),
    )
    threshold = col("cut") / THRESHOLD_STEPS
    f1 = try_divide(2 * col("caught"), col("toxic") + col("flagged"))
    rank_key = struct(
        f1, -F.abs(col("cut") - DEFAULT_THRESHOLD * THRESHOLD_STEPS), "cut"
    )
    return (
        metrics.filter(least("toxic", col("all") - col("toxic")) >= min_examples)
        .groupBy("lang")
        .agg(max_by(threshold, rank_key).alias("threshold"))
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, classifier: TextCnn | None = None
) -> DataFrame:
    """Run :func:`score_documents` and add the language's ``threshold`` and a ``rejected`` flag.

    ``docs`` must have a ``lang`` column. If no classifier is given, one is trained on ``labels``.
    """
    classifier = classifier or fit_classifier(docs, labels)
    scores = materialize(score_documents(docs, classifier), "scores")
    thresholds = materialize(calibrate_thresholds(scores, labels), "thresholds")
    thresholds = broadcast_if_small(thresholds.withColumnRenamed("lang", "calibrated"))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scores.join(
        thresholds, col("lang").eqNullSafe(col("calibrated")), "left"
    ).select(
        *scores.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, classifier: TextCnn | None = None
) -> DataFrame:
    """Filter out the rows of ``docs`` rejected by :func:`classify_toxicity`."""
    return without(docs, classify_toxicity(docs, labels, classifier).filter("rejected"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("label")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
