import random

from tallyfit.llm import line_dedup
from tallyfit.llm.edit_distance import EditLimit
from tallyfit.llm.line_dedup import TilingConfig, drop_repeated_lines
from tallyfit.sources import scratch
from tests.llm.corpus import make_documents_df, generate_text

EDIT_LIMIT = EditLimit(2, 40)


def test_similar_lengths_share_a_band_and_band_size_is_bounded(spark):
    lines_df = spark.range(20, 1000).toDF("length")
    bands = line_dedup._split_into_bands(
        lines_df, EDIT_LIMIT, TilingConfig(band_size=1000)
    )
    bands = [{row.length for row in band.collect()} for band in bands]
    assert all(
        any({n, n + EDIT_LIMIT.of(n)} <= band for band in bands) for n in range(20, 950)
    )
    assert max(map(sum, bands)) < sum(range(20, 1000)) / 2


def test_bands_clean_up_scratch_tables_and_find_duplicates_across_boundaries(
    spark, monkeypatch, tmp_path
):
    original_near_repeats = line_dedup._near_repeats
    scratch_snapshots = []

    def near_repeats_spy(*args, **kwargs):
        scratch_snapshots.append(
            {table.name for table in tmp_path.iterdir() if "repeats" not in table.name}
        )
        return original_near_repeats(*args, **kwargs)

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(line_dedup, "_near_repeats", near_repeats_spy)
    # Synthetic lines of every length, plus two variants of each: one with a suffix exactly at
    # the edit limit, and one with a prefix one character over it.
    lines = [generate_text(random.Random(n), n)[:n] for n in range(30, 300)]
    at_limit = [line + "#" * EDIT_LIMIT.of(len(line)) for line in lines]
    over_limit = ["%" * (EDIT_LIMIT.of(len(line)) + 1) + line for line in lines]
    rows = list(enumerate(map("\n".join, [lines, at_limit, over_limit])))
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, rows), tiling=TilingConfig(band_size=50_000)
    )
    assert sorted(row[:2] for row in deduped_df.collect()) == [rows[0], rows[2]]
    assert scratch_snapshots == [scratch_snapshots[0]] * 3
