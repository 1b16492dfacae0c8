"""Near copies that are certain to be linked with each other, found without comparing their pairs.

Jaccard distance obeys the triangle inequality. So all texts within half the permitted distance of
one set of shingles, the centre, are within that distance of each other. Any set would do, and the
shingles that most of a few texts hold come close to the original that they were copied from.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyfit.llm.arrays import Batches, split_batches_by_size
from tallyfit.llm.words import Words
from tallyfit.operators.joins import join_aggregates
from tallyfit.sources.scratch import materialize

BATCH_BYTES = 2**19
CLIQUES_SCHEMA = "text_id bigint, n_copies bigint, clique bigint"

# Texts sampled per group to estimate its centre. A poor centre costs time, but loses no links.
CENTRE_SAMPLE_SIZE = 15


def find_cliques(texts: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Return the texts close to their group's centre, with the columns of ``CLIQUES_SCHEMA``.

    ``texts`` has a unique ``text_id``, ``n_copies``, a ``text`` with at least one word, and an
    arbitrary grouping key, ``crowd``. Any two texts in a ``clique`` have a similarity of at least
    ``threshold``. Groups with the same centre share a clique.
    """

    def compute_centre(sample: pa.Table) -> pa.Table:
        shingle_sets = [
            Words(pa.array([text])).shingle_sets(ngram)[0] for text in sample["text"]
        ]
        shingles, counts = np.unique_counts(np.concatenate(shingle_sets))
        centre = np.sort(shingles[2 * counts > len(shingle_sets)])
        return pa.table({"crowd": sample["crowd"][:1], "centre": [centre.tobytes()]})

    def filter_near_centre(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            centres = (
                np.frombuffer(centre.as_buffer(), np.uint64)
                for centre in batch["centre"]
            )
            similarities = map(
                _jaccard_similarity, Words(batch["text"]).shingle_sets(ngram), centres
            )
            is_close = np.fromiter(similarities, float) > (1 + threshold) / 2
            yield batch.drop_columns(["text", "centre"]).filter(is_close)

    texts = materialize(texts, "crowds")
    row_number = F.row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("text"))
    )
    sample_df = texts.withColumn("place", row_number).filter(
        col("place") <= CENTRE_SAMPLE_SIZE
    )
    centres = sample_df.groupBy("crowd").applyInArrow(
        compute_centre, "crowd bigint, centre binary"
    )
    joined_df = join_aggregates(
        texts, centres.withColumn("clique", xxhash64("centre")), "crowd"
    )
    joined_df = joined_df.select("text_id", "n_copies", "clique", "text", "centre")
    return joined_df.mapInArrow(filter_near_centre, CLIQUES_SCHEMA)


def build_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each text's in-clique ``n_links``, and its clique's lowest id as ``connected_to``."""
    totals = cliques.groupBy("clique").agg(
        F.sum("n_copies").alias("n_rows"), F.min("text_id").alias("connected_to")
    )
    n_links = (col("n_rows") - col("n_copies")).alias("n_links")
    return join_aggregates(cliques, totals, "clique").select(
        "text_id", n_links, "connected_to"
    )


def _jaccard_similarity(one: np.ndarray, other: np.ndarray) -> float:
    n_shared = len(np.intersect1d(one, other, assume_unique=True))
    return n_shared / (len(one) + len(other) - n_shared)
