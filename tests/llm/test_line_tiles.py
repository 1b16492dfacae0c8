import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import edit_distance, line_tiles
from tallyfit.llm.edit_distance import Aligner, EditLimit
from tallyfit.llm.line_tiles import verify_tiles
from tests.llm.corpus import generate_text
from tests.llm.test_line_dedup import apply_random_edits, levenshtein

# All lines in this module are synthetic and intentionally corrupted.
EDIT_LIMIT = EditLimit(2, 40)


def get_verified_line_ids(rows):
    columns = ["bucket", "tile", "line_id", "indexed", "line"]
    batches = pa.table(list(map(list, zip(*rows, strict=True))), columns).to_batches(37)
    return {
        line_id
        for batch in verify_tiles(batches, EDIT_LIMIT)
        for line_id in batch["line_id"].to_pylist()
    }


def brute_force_duplicate_ids(rows):
    def is_duplicate(a, b):
        return (
            a[:2] == b[:2]
            and a[2] != b[2]
            and (a[3] or b[3])
            and EDIT_LIMIT.allows(a[4], b[4])
        )

    return {
        row[2]
        for n, row in enumerate(rows)
        if any(is_duplicate(row, other) for other in rows[:n])
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("a 😀", max_size=24), min_size=1, max_size=5),
    st.integers(0, 2**32),
)
def test_batch_alignment_agrees_with_levenshtein(texts, seed):
    distances = np.array([[levenshtein(a, b) for b in texts] for a in texts])
    cases = list(product(range(len(texts)), range(len(texts)), range(12)))
    for batch in (cases, random.Random(seed).sample(cases, 12)):
        a, b, limits = np.array(batch).T
        assert (
            Aligner(texts).within(a, b, limits).tolist()
            == (distances[a, b] <= limits).tolist()
        )


@pytest.mark.parametrize("long_run", [0, 512])
def test_verify_tiles_matches_brute_force_across_batch_boundaries(
    monkeypatch, long_run
):
    monkeypatch.setattr(edit_distance, "LONG_RUN", long_run)
    monkeypatch.setattr(line_tiles, "BATCH_BYTES", 20_000)
    monkeypatch.setattr(line_tiles, "PAIRS_AT_ONCE", 200)
    rng, rows = random.Random(0), []
    for bucket, base in enumerate(
        [
            generate_text(rng, 6),
            generate_text(rng, 20),
            generate_text(rng, 60),
            "a" * 520,
        ]
    ):
        for tile, size in enumerate([1, 2, 7, 70]):
            for _ in range(size):
                line_id = len(rows)
                line = apply_random_edits(rng, base, rng.randint(1, 2 + len(base) // 9))
                for _ in range(rng.choice([1, 1, 2])):
                    rows.append((bucket, tile, line_id, rng.random() < 0.4, line))
    assert get_verified_line_ids(rows) == brute_force_duplicate_ids(rows)


def test_near_miss_pairs_are_not_aligned_individually(monkeypatch):
    rng = random.Random(1)
    scalar_calls = []
    original_within_edits = edit_distance.within_edits
    base = generate_text(rng, 60)
    rows = [
        (0, 0, n, True, apply_random_edits(rng, base, rng.randint(9, 18)))
        for n in range(80)
    ]
    expected = brute_force_duplicate_ids(rows)

    def within_edits_spy(*args):
        scalar_calls.append(args)
        return original_within_edits(*args)

    monkeypatch.setattr(edit_distance, "within_edits", within_edits_spy)
    assert get_verified_line_ids(rows) == expected
    assert len(scalar_calls) < len(rows)
