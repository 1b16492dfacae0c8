"""Detect benchmark contamination in training documents using only built-in Spark functions.

Both sides are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), which keeps only
the minimum k-gram hash in each window of words. Identical windows select the same k-gram, so a
join on the fingerprints finds every shared window. Each fingerprint includes its context words,
and matches are extended over that context word by word, which makes the result exact.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    getbit,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tallyfit.llm.documents import doc_key, without
from tallyfit.operators.columns import with_column_once
from tallyfit.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# Above the broadcast limit, only a bitmap filter of at most this many 64-bit cells is broadcast.
BITMAP_FILTER_SIZE = 2**21

# All non-alphanumeric ASCII characters. Java matches a character list much faster than ranges.
_SEPARATOR = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)


def find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find word spans that together cover every occurrence of a benchmark window in ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of
    an item, or the whole item if it is shorter. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lower-cased. Null and empty texts have no words and never match. The k-gram
    size ``gram`` affects only performance.

    Returns ``doc_key``, ``doc_id``, ``item_id`` and the zero-based word offsets ``start`` and
    ``end`` (exclusive). Spans may overlap or be duplicated.
    """
    gram = min(gram, window)
    items = with_column_once(
        benchmark.select("item_id", "text"), "words", _normalized_words()
    )
    items = items.drop("text").withColumn("needed", least(size("words"), lit(window)))
    lengths = {row.needed for row in items.select("needed").distinct().collect()} - {0}

    # Items shorter than a k-gram are fingerprinted whole, with one extra pass per distinct length.
    min_length = min((length for length in lengths if length >= gram), default=window)
    passes = [
        (gram, min_length, window),
        *((n, n, n) for n in sorted(lengths) if n < gram),
    ]

    texts = docs.select(doc_key(), "doc_id", "text")
    texts = with_column_once(texts, "words", _normalized_words()).drop("text")
    spans = []
    for k, min_window, max_window in passes:
        item_fps = _winnow_fingerprints(
            items.filter(col("needed").between(min_window, max_window)),
            k,
            min_window,
            max_window,
        )
        item_fps = item_fps.withColumnsRenamed(
            {"around": "item_around", "at": "item_at"}
        )
        item_fps = materialize(item_fps.drop("position").distinct(), "fingerprints")
        matches = _join_fingerprints(
            _winnow_fingerprints(texts, k, min_window, max_window),
            item_fps,
            max_broadcast_bytes,
        )
        spans.append(_extend_matches(matches, k, max_window))
    return reduce(DataFrame.unionByName, spans)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (contaminated words) and ``items`` for each row.

    ``items`` holds the distinct matching item ids as sorted strings, with a null id represented by
    the empty string. ``options`` are passed to :func:`find_contaminated_spans`.
    """
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    match_stats = (
        find_contaminated_spans(docs, benchmark, **options)
        .groupBy("doc_key")
        .agg(
            _count_covered_positions(
                sort_array(collect_set(struct("start", "end")))
            ).alias("n_hit"),
            sort_array(collect_set(item_id)).alias("items"),
        )
    )
    # Case does not affect word boundaries, so skip lower-casing when counting.
    n_words = array_size(_split_words(col("text")))
    word_counts = docs.select(doc_key(), "doc_id", n_words.alias("n_words"))
    return word_counts.join(match_stats, "doc_key", "left").select(
        "doc_id",
        zeroifnull("n_words").cast("bigint").alias("n_words"),
        zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contaminated_spans` finds a match."""
    contaminated_keys = (
        find_contaminated_spans(docs, benchmark, **options).select("doc_key").distinct()
    )
    return without(docs, materialize(contaminated_keys, "leaks"))


def _normalized_words() -> Column:
    text = coalesce("text", lit(""))
    return _split_words(translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR), "")


def _winnow_fingerprints(
    texts: DataFrame, k: int, min_window: int, max_window: int
) -> DataFrame:
    """Winnow ``words`` so that every window of ``min_window`` words has a selected ``k``-gram.

    Each fingerprint has its ``position`` in the text, the context words that could share a window
    of ``max_window`` words with it (``around``), and its offset within that context (``at``).
    If hashes tie within a window, the rightmost is selected.
    """
    other_cols = [name for name in texts.columns if name != "words"]
    words = col("words")
    hashes = col("hashes")
    window_start = col("first")
    gram_hashes = transform(
        sequence(lit(0), size(words) - k),
        lambda start: xxhash64(*(words[start + n] for n in range(k))),
    )
    hashed = with_column_once(
        texts.filter(size(words) >= min_window), "hashes", gram_hashes
    )
    windows = hashed.withColumn(
        "first", explode(sequence(lit(0), size(words) - min_window))
    )

    gram_positions = [window_start + n for n in range(min_window - k + 1)]
    min_hash = (
        least(*(hashes[n] for n in gram_positions))
        if min_window > k
        else hashes[window_start]
    )
    fingerprint = col("fingerprint")
    # A window selects a new k-gram if its last hash is the minimum or the old minimum just slid out.
    is_new = (
        (window_start == 0)
        | (hashes[gram_positions[-1]] == fingerprint)
        | (get(hashes, window_start - 1) < fingerprint)
    )
    position = coalesce(
        *(when(hashes[n] == fingerprint, n) for n in reversed(gram_positions))
    )
    selected = windows.withColumn("fingerprint", min_hash).filter(is_new)
    selected = selected.withColumn("position", position)

    offset = least("position", lit(max_window - k))
    context = F.slice(words, col("position") - offset + 1, offset + max_window)
    return selected.select(
        *other_cols,
        "fingerprint",
        "position",
        offset.alias("at"),
        context.alias("around"),
    )


def _join_fingerprints(
    doc_fps: DataFrame, item_fps: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Join document and item fingerprints while minimizing the document-side shuffle.

    Item fingerprints are broadcast if they fit in ``max_broadcast_bytes``. Otherwise, a broadcast
    bitmap prefilters the document fingerprints before a sort-merge join.
    """
    text_bytes = octet_length(concat_ws("", "item_id", "item_around"))
    estimated_bytes = (
        item_fps.agg(F.sum(text_bytes + 16 * size("item_around") + 64)).first()[0] or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        return doc_fps.join(broadcast(item_fps), "fingerprint")

    cell = pmod(shiftright("fingerprint", 6), lit(BITMAP_FILTER_SIZE))
    bit = pmod("fingerprint", lit(64)).cast("int")
    flags = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
    bitmap = item_fps.groupBy(cell.alias("cell")).agg(flags.alias("flags"))
    in_bitmap = (cell == col("cell")) & (getbit("flags", bit) == 1)
    candidates = doc_fps.join(broadcast(bitmap), in_bitmap, "left_semi")
    return candidates.join(item_fps.hint("merge"), "fingerprint")


def _extend_matches(matches: DataFrame, k: int, max_window: int) -> DataFrame:
    """Extend each match in both directions and keep the spans that cover a full window."""

    def count_matching_words(offsets: range) -> Column:
        comparisons = [
            get("around", col("at") + offset)
            == get("item_around", col("item_at") + offset)
            for offset in offsets
        ]
        mismatches = [
            when(~is_equal.eqNullSafe(True), n)
            for n, is_equal in enumerate(comparisons)
        ]
        return coalesce(*mismatches, lit(len(offsets)))

    start = col("position") - count_matching_words(range(-1, k - max_window - 1, -1))
    end = col("position") + count_matching_words(range(max_window))
    spans = with_column_once(
        matches, "span", struct(start.alias("start"), end.alias("end"))
    )
    valid_spans = spans.filter(col("span.end") - col("span.start") >= col("needed"))
    return valid_spans.select("doc_key", "doc_id", "item_id", "span.*")


def _count_covered_positions(sorted_spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        n_added = end - greatest(acc["end"], span["start"])
        return struct((acc["n"] + n_added).alias("n"), end.alias("end"))

    return aggregate(
        sorted_spans, struct(lit(0).alias("n"), lit(0).alias("end")), merge_span
    )["n"]
