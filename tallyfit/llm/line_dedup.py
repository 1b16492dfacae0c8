"""Exact and fuzzy (edit distance) line deduplication across a corpus.

Near duplicates are found with a segment-partition join (Li, Deng, Wang and Feng, 2011). If a line
is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits. Each
distinct line is therefore indexed by its length and segments, and probes the index with the few
substrings that could be a segment of a line of equal or slightly shorter length. The resulting
candidates are then verified.

Large index buckets are verified as a grid of bounded-size tiles. If that is still too expensive,
as with templated lines, the shared segment is stripped and the remaining text is joined again.

Longer lines are allowed more edits and are matched on segments chosen by
:mod:`tallyfit.llm.pivots`. Their buckets use the same tiling but are never rejoined. A large corpus
is joined in bands of line lengths, each of which frees its scratch space before the next begins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    floor,
    inline,
    isnull,
    lit,
    log,
    ltrim,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyfit.llm.documents import doc_key, wrap_with_doc_key, sanitize_text
from tallyfit.llm.edit_distance import EditLimit
from tallyfit.llm.line_tiles import verify_tiles
from tallyfit.llm.pivots import find_candidate_buckets
from tallyfit.operators.joins import join_aggregates, prefilter_by_keys
from tallyfit.session import default_settings
from tallyfit.sources.scratch import materialize, materialize_and_clean_up

# Adjacent bands overlap by the edit limit, so cap their number and split only at powers of the step.
MAX_BANDS, BAND_STEP = 4, 1.25

# Each file is sorted by line length, so small Parquet pages let a band skip other bands' lines.
LINE_TABLE_SETTINGS = {
    "parquet.page.row.count.limit": "1024",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class TilingConfig:
    """Settings for partitioning the verification work. They do not affect results.

    A tile holds about ``size`` characters of a bucket's indexed lines and as many of its probes. A
    bucket that needs more than ``max_rows`` rows of tiles is rejoined instead. Candidate pairs of
    long lines are enumerated only for segments that match at most ``max_partners`` lines. If long
    lines total more than ``band_size`` characters, they are joined in multiple length bands.
    """

    size: int = 2**21
    max_rows: int = 16
    max_partners: int = 64
    band_size: int = 2**28


def dedupe_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    tiling: TilingConfig = TilingConfig(),
    per_length: int = 40,
) -> DataFrame:
    """Remove duplicate lines, returning ``doc_id``, ``text``, ``n_lines`` and ``n_removed``.

    Text is split on line feeds. A line is removed if it equals an earlier line in any document, or
    if both have at least ``min_length`` characters and are within a Levenshtein distance limit.
    The limit is ``max_edits`` per ``per_length`` characters of the shorter line, rounded, with a
    minimum of ``max_edits``: by default 5%, and at least two edits. Lines are ordered by ``doc_id``
    (nulls first, ties broken by a hash of the text), then by line number. Blank lines are always
    kept.

    Null text stays null and has zero lines. Duplicate rows do not remove each other's lines.
    """
    limit = EditLimit(max_edits, per_length)
    deduped = _remove_duplicate_lines(
        docs.select("doc_id", "text"), limit, min_length, tiling
    )
    return deduped.select("row.doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    tiling: TilingConfig = TilingConfig(),
    per_length: int = 40,
) -> DataFrame:
    """Deduplicate like :func:`dedupe_lines`, keeping input columns and dropping newly blank rows."""
    deduped = _remove_duplicate_lines(
        docs, EditLimit(max_edits, per_length), min_length, tiling
    )
    row = col("row").withField("text", col("text")).alias("row")
    return deduped.filter(~col("emptied")).select(row).select("row.*")


def _is_blank(text: Column) -> Column:
    return ltrim(text, lit(" \t\r\n")) == ""


def _remove_duplicate_lines(
    docs: DataFrame, limit: EditLimit, min_length: int, tiling: TilingConfig
) -> DataFrame:
    if not 0 <= limit.max_edits < min_length:
        raise ValueError("max_edits must be from 0 to below min_length")
    if limit.per_length < max(2 * limit.max_edits, 1):
        raise ValueError("per_length must be positive, and twice max_edits at least")
    retained = materialize_and_clean_up(
        lambda: _find_retained_lines(docs, limit, min_length, tiling), "kept"
    )
    doc_lines = wrap_with_doc_key(docs).join(retained, "doc_key", "left")
    doc_lines = doc_lines.select("row", "kept", split("row.text", "\n").alias("lines"))
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(_is_blank(line), i))
    )
    retained_indices = sort_array(concat(coalesce("kept", array()), blank_indices))
    n_lines = array_size("lines").cast("bigint")
    return doc_lines.withColumn("staying", retained_indices).select(
        "row",
        array_join(transform("staying", lambda i: col("lines")[i]), "\n").alias("text"),
        zeroifnull(n_lines).alias("n_lines"),
        zeroifnull(n_lines - array_size("staying")).alias("n_removed"),
        (isnull("kept") & ~_is_blank(coalesce("row.text", lit("")))).alias("emptied"),
    )


def _find_retained_lines(
    docs: DataFrame, limit: EditLimit, min_length: int, tiling: TilingConfig
) -> DataFrame:
    """Return the retained non-blank line numbers for each ``doc_key`` in the ``kept`` column."""
    with default_settings(docs.sparkSession, LINE_TABLE_SETTINGS):
        lines = materialize(_find_first_occurrences(docs), "lines")
    duplicates = lines.select("line_id").limit(0)
    if limit.max_edits:
        for i, band in enumerate(
            _split_into_bands(lines.filter(col("length") >= min_length), limit, tiling)
        ):
            find_duplicates = partial(
                _near_repeats, band, limit, tiling, has_short_lines=i == 0
            )
            duplicates = duplicates.union(
                materialize_and_clean_up(find_duplicates, "repeats")
            )
    retained = lines.join(duplicates, "line_id", "left_anti")
    return retained.groupBy("doc_key").agg(collect_list("number").alias("kept"))


def _find_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with a ``line_id`` and its first occurrence."""
    lines = (
        docs.select("doc_id", doc_key(), sanitize_text())
        .select(
            "doc_id", "doc_key", posexplode(split("text", "\n")).alias("number", "line")
        )
        .filter(~_is_blank(col("line")))
    )
    # The sort-based aggregate compares this numeric key instead of text, which also sorts by length.
    sort_key = shiftleft(F.length("line").cast("bigint"), 32)
    sort_key += shiftrightunsigned(xxhash64("line"), 32)
    first_occurrences = lines.groupBy(sort_key.alias("leading"), "line").agg(
        F.min(struct("doc_id", "doc_key", "number")).alias("first")
    )
    line_id = monotonically_increasing_id().alias("line_id")
    length = shiftright("leading", 32).cast("int").alias("length")
    return first_occurrences.select(line_id, "first.*", length, "line")


def _split_into_bands(
    lines: DataFrame, limit: EditLimit, tiling: TilingConfig
) -> Iterator[DataFrame]:
    """Yield length bands of similar size, such that every near-duplicate pair shares a band.

    Lines short enough to use the minimum edit limit appear only in the first band.
    """
    length = col("length")
    length_bins = lines.filter(length >= limit.grows_at).groupBy(
        floor(log(BAND_STEP, length))
    )
    length_bins = sorted(length_bins.agg(F.min(length), F.sum(length)).collect())
    total_chars = sum(bin_chars for _, _, bin_chars in length_bins)
    n_bands = min(MAX_BANDS, -(-total_chars // tiling.band_size))
    # A band reads only part of each file, so coalesce several files into each task.
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, lines.rdd.getNumPartitions() // max(n_bands, 1))
    current_band = band_start = chars_seen = 0
    for _, bin_min_length, bin_chars in length_bins:
        band = (chars_seen + bin_chars // 2) * n_bands // total_chars
        if chars_seen and band > current_band:
            band_end = bin_min_length - 1 + limit.of(bin_min_length - 1)
            yield lines.filter(length.between(band_start, band_end)).coalesce(n_tasks)
            band_start = bin_min_length
        current_band = band
        chars_seen = chars_seen + bin_chars
    yield lines.filter(length >= band_start).coalesce(n_tasks)


def build_probe_plan(max_edits: int) -> list[tuple[int, int, int]]:
    """Return a line's index probes as (length difference, segment, shift) tuples.

    The length difference is how much shorter the indexed line is. At least one unchanged segment
    has no more edits than segments on either side, which bounds its shift from both ends of the
    line. Unshifted probes at the line's own length double as its index entries and come first.
    """
    plan = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]
    return sorted(plan, key=lambda probe: (probe[0], abs(probe[2])))


def _probe_span(probe: tuple[int, int, int], n_segments: int) -> tuple[Column, Column]:
    """Return a probe's zero-based character offset and size, based on the ``length`` column."""
    length_diff, segment, shift = probe
    length = col("length").cast("bigint") - length_diff
    start, end = ((length * i / n_segments).cast("int") for i in (segment, segment + 1))
    return start + shift, end - start


def _find_bucket_collisions(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return ``bucket``, ``entry_id`` and ``probe`` for both sides of each match between entries.

    Entries match only within the same ``scope``, and only ``indexable`` entries are indexed.
    """
    n_segments = max_edits + 1
    plan = build_probe_plan(max_edits)
    # UTF-32 is fixed-width, so a substring can be located without scanning from the start.
    entries = entries.withColumn("points", encode("text", "UTF-32"))
    buckets = []
    for length_diff, segment, shift in plan:
        offset, size = _probe_span((length_diff, segment, shift), n_segments)
        substring = col("points").substr(4 * offset + 1, 4 * size)
        buckets.append(
            xxhash64("scope", col("length") - length_diff, lit(segment), substring)
        )

    index = (
        entries.filter("indexable")
        .select("entry_id", explode(array(*buckets[:n_segments])).alias("bucket"))
        .groupBy("bucket")
        .agg(when(count("*") == 1, F.min("entry_id")).alias("only_entry"))
    )
    probes = entries.select(
        "entry_id", posexplode(array(*buckets)).alias("probe", "bucket")
    )
    hits = join_aggregates(probes, index, "bucket").filter(
        "NOT entry_id <=> only_entry"
    )
    segment = lit([segment for _, segment, _ in plan])[col("probe")]
    index_entry = struct(col("only_entry").alias("entry_id"), segment.alias("probe"))
    collisions = hits.select(
        "bucket", inline(array(struct("entry_id", "probe"), index_entry))
    )
    return collisions.dropna().distinct()


def _strip_shared_segments(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Build the next level's entries by removing each bucket's shared segment from its texts."""
    spans = (_probe_span(probe, max_edits + 1) for probe in build_probe_plan(max_edits))
    span = array(*(array(*pair) for pair in spans))[col("probe")]
    return candidates.select(
        monotonically_increasing_id().alias("entry_id"),
        "line_id",
        "line_length",
        col("bucket").alias("scope"),
        col("indexed").alias("indexable"),
        (col("length") - span[1]).alias("length"),
        overlay("text", lit(""), span[0] + 1, span[1]).alias("text"),
    )


def _grid_size_aggs(tiling: TilingConfig) -> tuple[Column, Column]:
    """Return aggregate expressions for the ``n_rows`` and ``n_columns`` of a bucket's tile grid."""
    length = col("line_length")
    return (
        ceil(F.sum(when(col("indexed"), length)) / tiling.size).alias("n_rows"),
        ceil(F.sum(length) / tiling.size).alias("n_columns"),
    )


def _assign_grid_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each line to every ``tile`` in one grid column, plus one grid row if indexed."""
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    salt = xxhash64("line_id")
    column_tiles = sequence(pmod(salt, n_columns), n_rows * n_columns - 1, n_columns)
    row_start = pmod(salt, n_rows) * n_columns
    row_tiles = sequence(row_start, row_start + n_columns - 1)
    tiles = when(col("indexed"), array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return candidates.select(
        "line_id", "bucket", "indexed", explode(tiles).alias("tile")
    )


def _assign_pivot_tiles(
    lines: DataFrame, limit: EditLimit, tiling: TilingConfig
) -> DataFrame:
    """Map each long line's ``line_id`` to every ``bucket`` and ``tile`` it is verified in."""
    lengths = lines.select("line_id", col("length").alias("line_length"))
    candidates = find_candidate_buckets(lines, limit, tiling.max_partners).join(
        lengths, "line_id"
    )
    candidates = materialize(candidates, "meetings")
    return _assign_grid_tiles(
        join_aggregates(
            candidates,
            candidates.groupBy("bucket").agg(*_grid_size_aggs(tiling)),
            "bucket",
        )
    )


def _iter_tile_assignments(
    lines: DataFrame, max_edits: int, tiling: TilingConfig
) -> Iterator[DataFrame]:
    """Yield the ``bucket`` and ``tile`` assignments of each ``line_id``, one join level at a time."""
    entries = lines.select(
        col("line_id").alias("entry_id"),
        "line_id",
        col("length").alias("line_length"),
        lit(0).alias("scope"),
        lit(True).alias("indexable"),
        "length",
        col("line").alias("text"),
    )
    while True:
        candidates = _find_bucket_collisions(entries, max_edits).join(
            entries.drop("scope", "text"), "entry_id"
        )
        is_indexed = col("indexable") & (col("probe") <= max_edits)
        candidates = materialize(
            candidates.withColumn("indexed", is_indexed), "meetings"
        )
        grids = candidates.groupBy("bucket").agg(
            *_grid_size_aggs(tiling),
            (F.min("length") >= 2 * (max_edits + 1)).alias("can_be_cut"),
        )
        needs_rejoin = (col("n_rows") > tiling.max_rows) & col("can_be_cut")
        grids = materialize(grids.withColumn("again", needs_rejoin), "grids")
        candidates = candidates.join(grids, "bucket")
        yield _assign_grid_tiles(candidates.filter("NOT again"))
        if not grids.filter("again").count():
            return
        oversized = candidates.filter("again").join(
            entries.select("entry_id", "text"), "entry_id"
        )
        entries = materialize(_strip_shared_segments(oversized, max_edits), "entries")


def _near_repeats(
    lines: DataFrame, limit: EditLimit, tiling: TilingConfig, has_short_lines: bool
) -> DataFrame:
    """Return the ``line_id`` of each near duplicate of an earlier line. Ids may repeat."""
    tiles = _assign_pivot_tiles(
        lines.filter(col("length") >= limit.grows_at), limit, tiling
    )
    if has_short_lines:
        short_lines = lines.filter(col("length") < limit.grows_at + limit.max_edits)
        tiles = reduce(
            DataFrame.union,
            _iter_tile_assignments(short_lines, limit.max_edits, tiling),
            tiles,
        )
    tiles = materialize(tiles, "tiles")
    return (
        tiles.join(prefilter_by_keys(lines, tiles, "line_id"), "line_id")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "doc_id", "doc_key", "number")
        .select("bucket", "tile", "line_id", "indexed", "line")
        .mapInArrow(lambda batches: verify_tiles(batches, limit), "line_id bigint")
    )
