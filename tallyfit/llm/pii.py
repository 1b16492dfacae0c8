"""PII detection using fixed rules and bootstrapped context patterns.

Rule matches and strings that look like random keys are the seeds. The words next to an identifier
form its context patterns. Spark scores the pattern-identifier graph iteratively, following Pantel
and Pennacchiotti (2006): a pattern gains confidence from the trusted identifiers it extracts and
propagates it to its other identifiers, which in the next iteration can support patterns that never
occur with a seed.

Patterns are learned from contiguous strings containing a digit, an underscore or an at sign.
Trusted patterns are then applied to all documents to extract free-form values.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.llm import pii_rules
from tallyfit.llm.arrays import (
    Batches,
    split_batches_by_size,
    lengths_to_offsets,
    iter_rows,
)
from tallyfit.llm.documents import doc_key, sanitize_text
from tallyfit.llm.words import Words
from tallyfit.sources.scratch import materialize

BATCH_BYTES = 2**20
BITMAP_FILTER_BITS = 2**24

# A task flushes its partial counts once it holds more than this many distinct cues.
MAX_CUES_PER_TASK = 500_000

# Confidence never decreases. Stop when an iteration adds less than this to the sum over patterns.
CONVERGENCE_TOLERANCE = 0.01

MENTIONS_SCHEMA = pa.schema(
    {
        "doc_key": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "kind": pa.string(),
        "by_rule": pa.bool_(),
        "patterns": pa.list_(pa.string()),
    }
)
OCCURRENCES_SCHEMA = pa.schema([*list(MENTIONS_SCHEMA)[:4], ("by", pa.string())])


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern during bootstrapping.

    A pattern must extract at least ``min_support`` distinct trusted identifiers, and the mean
    confidence of everything it extracts must reach ``min_confidence``. The fraction of its corpus
    occurrences that are next to an identifier must reach ``min_selectivity``, which excludes stop
    words such as "the". Confidence is multiplied by ``decay`` at each step from the seeds and
    propagates for at most ``max_steps`` iterations.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.2
    decay: float = 0.9
    max_steps: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``. Null or empty text has no spans.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``confidence``
    and a ``by_rule`` flag. Rule matches come first, ordered by kind (``email``, ``ip``, ``card``,
    ``phone``) and then by start. Learned spans follow. They never overlap a rule match and take
    their kind from the seeds they derive from, e.g. ``phone_like``. An identifier discovered in one
    document is reported in all documents. Repeated occurrences do not increase its confidence.

    A value next to a trusted pattern may be grouped digits or any whitespace-delimited string.
    Values of one or two words must meet the same selectivity threshold as patterns. Otherwise they
    are treated as prose, like the "is" in "password is".
    """
    mentions = find_mentions(docs)
    patterns, trusted_values = learn_patterns(docs, mentions, config)
    span_columns = ["doc_key", "start", "end", "by_rule"]
    rule_spans = mentions.where("by_rule").select(
        *span_columns, "kind", lit(1.0).alias("confidence")
    )
    learned_spans = (
        mentions.where("NOT by_rule")
        .select(*span_columns, "value")
        .join(trusted_values, "value")
        .select(*span_columns, concat("kind", lit("_like")).alias("kind"), "confidence")
    )
    if not patterns.isEmpty():
        learned_spans = _add_freeform_values(learned_spans, docs, patterns, config)
    kind_order = array_position(lit(list(pii_rules.RULE_KINDS)), col("kind"))
    span = struct("kind", "start", "end", "confidence", "by_rule")
    sorted_spans = sort_array(
        collect_set(struct(~col("by_rule"), kind_order, span.alias("span")))
    )
    spans_by_doc = (
        rule_spans.unionByName(learned_spans)
        .groupBy("doc_key")
        .agg(sorted_spans["span"].alias("spans"))
    )
    docs_with_spans = docs.select(doc_key(), "doc_id").join(
        spans_by_doc, "doc_key", "left"
    )
    return docs_with_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return rule matches and other identifiers as ``MENTIONS_SCHEMA``. Seeds have a ``kind``."""

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            is_candidate = pc.match_substring_regex(
                batch["text"], pii_rules.IDENTIFIER_HINT
            )
            rows = iter_rows([batch.filter(is_candidate)])
            mentions = [
                (key, *mention)
                for key, text in rows
                for mention in _extract_mentions(text)
            ]
            if mentions:
                yield pa.record_batch(
                    list(zip(*mentions, strict=True)), MENTIONS_SCHEMA
                )

    texts = docs.select(doc_key(), sanitize_text())
    return materialize(
        texts.mapInArrow(scan_partition, from_arrow_schema(MENTIONS_SCHEMA)), "mentions"
    )


def learn_patterns(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the values they extract, each with a kind and confidence."""
    edges = _build_candidate_edges(docs, mentions, config)
    seeds = (
        mentions.where("kind IS NOT NULL")
        .groupBy("value")
        .agg(F.min("kind").alias("kind"))
    )
    trusted_values = seeds = materialize(
        seeds.withColumn("confidence", lit(1.0)), "seeds"
    )
    total_confidence = 0.0
    for _ in range(max(config.max_steps, 1)):
        patterns = materialize(
            _select_trusted_patterns(edges, trusted_values, config), "patterns"
        )
        extracted_values = materialize(
            _select_most_confident(edges.join(patterns, "pattern")), "identifiers"
        )
        previous_total = total_confidence
        total_confidence = patterns.agg(F.sum("confidence")).first()[0] or 0.0
        if total_confidence - previous_total < CONVERGENCE_TOLERANCE:
            break
        decayed_values = extracted_values.withColumn(
            "confidence", col("confidence") * config.decay
        )
        trusted_values = materialize(
            _select_most_confident(seeds.unionByName(decayed_values)), "identifiers"
        )
    return patterns, extracted_values


def _add_freeform_values(
    learned_spans: DataFrame,
    docs: DataFrame,
    patterns: DataFrame,
    config: BootstrapConfig,
) -> DataFrame:
    """Add the free-form values that ``patterns`` extract and drop shorter spans they contain."""
    cued_matches = _places(
        docs, _with_cues(patterns, "pattern"), "pattern", pii_rules.cued_values
    )
    if cued_matches.isEmpty():
        return learned_spans
    values = _select_most_confident(cued_matches).join(
        cued_matches.groupBy("value").count(), "value"
    )
    values = _with_cues(values, "value")
    is_selective = col("count") >= config.min_selectivity * zeroifnull("n_occurrences")
    values = values.join(_count_cues(docs, values), "cue", "left")
    values = values.where(is_selective | (col("n_words") > pii_rules.CUE_WORDS))
    values = materialize(values, "identifiers")
    if values.isEmpty():
        return learned_spans

    pattern_spans = cued_matches.drop("kind", "confidence").join(values, "value")
    value_spans = _places(docs, values, "value", pii_rules.known_values)
    label_columns = {"by_rule": lit(False), "kind": concat("kind", lit("_like"))}
    pattern_spans, value_spans = (
        df.withColumns(label_columns).select(learned_spans.columns)
        for df in (pattern_spans, value_spans)
    )
    freeform_spans = materialize(pattern_spans.union(value_spans).distinct(), "spans")
    enclosing_spans = freeform_spans.select("doc_key", "start", "end").toDF(
        "wide_key", "low", "high"
    )
    is_contained = "doc_key = wide_key AND low <= start AND end <= high AND end - start < high - low"
    return learned_spans.union(freeform_spans).join(
        enclosing_spans, expr(is_contained), "left_anti"
    )


def _places(
    docs: DataFrame, targets: DataFrame, column: str, find_matches: Callable
) -> DataFrame:
    """Run ``find_matches`` for the strings in ``column`` and join each match to ``targets``.

    Only documents containing a ``cue`` can match. Values that overlap a rule match are excluded.
    """
    cue_filter = _build_bitmap_filter(targets, col("cue"))
    target_filter = _build_bitmap_filter(targets, F.crc32(column))

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        bitmap = memoryview(target_filter.value)

        def is_wanted(string: str) -> bool:
            bit_index = crc32(string.encode()) % BITMAP_FILTER_BITS
            return bool(bitmap[bit_index >> 6] >> (bit_index & 63) & 1)

        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            is_candidate = np.zeros(len(batch), bool)
            for _, row_indices in _iter_candidate_cues(batch["text"], cue_filter.value):
                is_candidate[row_indices] = True
            occurrences = []
            for key, text in iter_rows([batch.filter(is_candidate)]):
                matches = pii_rules.exclude_overlapping(
                    pii_rules.find_rule_spans(text), find_matches(text, is_wanted)
                )
                occurrences += [
                    (key, start, end, text[start:end], target)
                    for start, end, target in matches
                ]
            if occurrences:
                yield pa.record_batch(
                    list(zip(*occurrences, strict=True)), OCCURRENCES_SCHEMA
                )

    occurrences_df = docs.select(doc_key(), sanitize_text()).mapInArrow(
        scan_partition, from_arrow_schema(OCCURRENCES_SCHEMA)
    )
    return materialize(
        occurrences_df.join(targets.withColumnRenamed(column, "by"), "by"), "places"
    )


def _extract_mentions(text: str) -> Iterator[tuple]:
    spans = pii_rules.find_rule_spans(text)
    for kind, start, end in spans:
        yield start, end, text[
            start:end
        ], kind, True, pii_rules.extract_context_patterns(text, start, end)
    for start, end in pii_rules.find_other_identifiers(text, spans):
        kind = "key" if pii_rules.looks_like_key(text[start:end]) else None
        yield start, end, text[
            start:end
        ], kind, False, pii_rules.extract_context_patterns(text, start, end)


def _select_trusted_patterns(
    edges: DataFrame, trusted_values: DataFrame, config: BootstrapConfig
) -> DataFrame:
    # Decimal sums are order-independent. The +1 in the denominator penalizes low-support patterns.
    confidence_sum = F.sum(col("confidence").cast("decimal(8, 6)"))
    scores_by_kind = (
        edges.join(trusted_values, "value")
        .groupBy("pattern", "n_values", "kind")
        .agg(confidence_sum.alias("trust"), count("*").alias("support"))
    )
    scored_patterns = scores_by_kind.groupBy("pattern", "n_values").agg(
        F.max(struct("trust", "kind"))["kind"].alias("kind"),
        (F.sum("trust").cast("double") / (col("n_values") + 1)).alias("confidence"),
        F.sum("support").alias("support"),
    )
    supported_patterns = scored_patterns.where(col("support") >= config.min_support)
    trusted_patterns = supported_patterns.where(
        col("confidence") >= config.min_confidence
    )
    return trusted_patterns.select("pattern", "kind", "confidence")


def _select_most_confident(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _build_candidate_edges(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct pattern-value pairs for patterns with enough values and selectivity."""
    edges = mentions.select(explode("patterns").alias("pattern"), "value")
    edges = materialize(edges.groupBy("pattern", "value").count(), "edges")
    patterns = (
        edges.groupBy("pattern")
        .agg(count("*").alias("n_values"), F.sum("count").alias("n_mentions"))
        .where(col("n_values") >= config.min_support)
    )
    patterns = _with_cues(patterns, "pattern")
    selective_patterns = patterns.join(_count_cues(docs, patterns), "cue").where(
        col("n_mentions") >= config.min_selectivity * col("n_occurrences")
    )
    edges = edges.join(selective_patterns, "pattern").select(
        "pattern", "n_values", "value"
    )
    return materialize(edges, "edges")


def _with_cues(df: DataFrame, column: str) -> DataFrame:
    """Add ``n_words``, the word count of ``column``, and ``cue``, the hash of its leading words."""

    def add_cue_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch[column])
            cues, n_cues = words.shingles(pii_rules.CUE_WORDS)
            first_cues = pa.array(cues.view(np.int64)[lengths_to_offsets(n_cues)[:-1]])
            with_counts = batch.append_column("n_words", pa.array(words.counts))
            yield with_counts.append_column("cue", first_cues)

    schema = f"{df.schema.toDDL()}, n_words bigint, cue bigint"
    return materialize(df.mapInArrow(add_cue_columns, schema), "cues")


def _build_bitmap_filter(df: DataFrame, hash_column: Column) -> Broadcast:
    """Broadcast a fixed-size bitmap with one bit set for each row's hash."""
    bit_index = pmod(hash_column, lit(BITMAP_FILTER_BITS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmap_words = df.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
    bitmap = np.zeros(BITMAP_FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def _iter_candidate_cues(
    texts: pa.Array, bitmap: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cue size, yield the cues that pass the bitmap filter and their row indices."""
    words = Words(texts)
    for size in range(1, pii_rules.CUE_WORDS + 1):
        cues, n_cues = words.shingles(size)
        cues = cues.view(np.int64)
        hit_indices = np.flatnonzero(
            bitmap[(cues & (BITMAP_FILTER_BITS - 1)) >> 6] >> (cues & 63) & 1
        )
        row_indices = (
            np.searchsorted(lengths_to_offsets(n_cues), hit_indices, "right") - 1
        )
        has_enough_words = words.counts[row_indices] >= size
        yield cues[hit_indices[has_enough_words]], row_indices[has_enough_words]


def _count_cues(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the occurrences of each pattern's ``cue`` (its hashed words) across the corpus.

    Tasks filter cues with a fixed-size bitmap. The caller's join removes any false positives.
    """
    cue_filter = _build_bitmap_filter(patterns, col("cue"))

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals: Counter[int] = Counter()
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            for cues, _ in _iter_candidate_cues(batch["text"], cue_filter.value):
                distinct_cues, counts = np.unique_counts(cues)
                totals.update(
                    dict(zip(distinct_cues.tolist(), counts.tolist(), strict=True))
                )
            if len(totals) > MAX_CUES_PER_TASK:
                yield pa.record_batch({"cue": list(totals), "n": list(totals.values())})
                totals.clear()
        if totals:
            yield pa.record_batch({"cue": list(totals), "n": list(totals.values())})

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_partition, "cue bigint, n bigint"
    )
    return partial_counts.groupBy("cue").agg(F.sum("n").alias("n_occurrences"))
