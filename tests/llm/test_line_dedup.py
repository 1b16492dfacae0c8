import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import line_dedup
from tallyfit.llm.edit_distance import CountFilter, ParityFilter, within_edits
from tallyfit.llm.line_dedup import (
    TilingConfig,
    dedupe_lines,
    drop_repeated_lines,
    build_probe_plan,
)
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def levenshtein(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def brute_force_line_dedup(rows, max_edits, min_length):
    def is_near_duplicate(a, b):
        is_candidate = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return is_candidate and levenshtein(a, b) <= max_edits

    seen = set()
    for doc_id, text in sorted(rows):
        lines, deduped_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not (
                line in seen or any(is_near_duplicate(line, other) for other in seen)
            ):
                deduped_lines.append(line)
            seen.add(line)
        yield doc_id, "\n".join(deduped_lines), len(lines), len(lines) - len(
            deduped_lines
        )


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        replacement = rng.choice(["", "a", "b", "é", "😀"])
        line = line[:pos] + replacement + line[pos + rng.randint(0, 1) :]
    return line


@settings(deadline=None, max_examples=2000)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
def test_banded_distance_and_filters_agree_with_levenshtein(a, b, limit):
    within_limit = levenshtein(a, b) <= limit
    assert within_edits(a, b, limit) == within_limit
    if within_limit and a and b:
        assert ParityFilter([a, b]).earlier_candidates(1, limit) == [0]
        assert list(CountFilter([a, b]).earlier_candidates(1, limit)) == [0]


@pytest.mark.parametrize(
    "max_edits, tiling",
    [
        (0, TilingConfig()),
        (1, TilingConfig(100)),
        (2, TilingConfig()),
        (2, TilingConfig(60)),
        (2, TilingConfig(100, max_rows=1)),
        (3, TilingConfig(200)),
    ],
)
def test_dedupe_lines_matches_brute_force(spark, many_partitions, max_edits, tiling):
    rng = random.Random(max_edits)
    bases = [
        "",
        *("".join(rng.choices("abcé😀", k=n)) for n in (5, 8, 9, 12, 13, 17, 25)),
    ]
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 5))
        for _ in range(400)
    ]
    rows = [(n, "\n".join(lines[n::80])) for n in range(80)]
    actual = dedupe_lines(
        make_documents_df(spark, rows), max_edits, 8, tiling
    ).collect()
    assert sorted(map(tuple, actual)) == list(
        brute_force_line_dedup(rows, max_edits, 8)
    )


def test_long_line_with_one_word_replaced_is_a_near_duplicate(spark):
    # These lines are synthetic test data.
    long_template, short_template = (
        f"{generate_text(random.Random(n), n)} {{}} and so on" for n in (75, 3)
    )
    rows = [
        (n, f"{long_template}\n{short_template}".format(word, word))
        for n, word in enumerate(["winter", "July"])
    ]
    docs = make_documents_df(spark, rows)
    expected = {0: rows[0][1], 1: short_template.format("July")}
    for dedupe_fn in (dedupe_lines, drop_repeated_lines):
        assert dict(row[:2] for row in dedupe_fn(docs).collect()) == expected


@pytest.mark.parametrize(
    "tiling", [TilingConfig(max_partners=10**6), TilingConfig(2000, max_partners=3)]
)
def test_length_scaled_edit_limit_matches_brute_force(spark, many_partitions, tiling):
    def get_edit_limit(*lines):
        return max(2, (min(map(len, lines)) + 10) // 20)

    # Synthetic lines with edit counts near the limit, at random or evenly spaced positions.
    rng, lines = random.Random(5), []
    for length in [*range(46, 54), 69, 70, 90, 159, 160, 165, 170, 333, 1000, 9000]:
        for text in (
            generate_text(rng, length),
            generate_text(rng, length),
            "la " * length,
            "a" * length,
        ):
            base, n_edits = text[:length], get_edit_limit(text[:length])
            lines += [
                base,
                apply_random_edits(rng, base, n_edits + 1),
                "x" * n_edits + base,
                base[n_edits:],
            ]
            for replacement in ("", "#", "%%"):
                edit_positions = {
                    length * (2 * n + 1) // (2 * n_edits) for n in range(n_edits)
                }
                lines.append(
                    "".join(
                        replacement if n in edit_positions else char
                        for n, char in enumerate(base)
                    )
                )
    rng.shuffle(lines)
    actual = dedupe_lines(
        make_documents_df(spark, list(enumerate(lines))), tiling=tiling
    ).collect()
    assert {row.doc_id for row in actual if row.n_removed} == {
        n
        for n, line in enumerate(lines)
        if any(
            within_edits(other, line, get_edit_limit(other, line))
            for other in lines[:n]
        )
    }


def test_templated_lines_avoid_all_pairs_comparison(spark):
    rng = random.Random(0)
    texts = [
        f"This page was last changed by {rng.getrandbits(64):016x}" for _ in range(3000)
    ]
    rows = [(n, len(text), text) for n, text in enumerate(texts)]
    lines_df = create_local_dataframe(
        spark, rows, "line_id bigint, length int, line string"
    )
    levels = line_dedup._iter_tile_assignments(
        lines_df, 2, TilingConfig(5000, max_rows=2)
    )
    tile_sizes = Counter(
        (row.bucket, row.tile) for level in levels for row in level.collect()
    )
    assert sum(size * size for size in tile_sizes.values()) < 3000 * 3000 / 20


def test_probe_count_matches_published_minimum():
    for k in range(6):
        assert len(build_probe_plan(k)) == sum(
            (k**2 - d**2) // 2 + k + 1 for d in range(k + 1)
        )


def test_edge_case_rows_are_unchanged(spark):
    actual = dedupe_lines(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_drop_repeated_lines_preserves_columns_and_drops_emptied_documents(spark):
    long_line = "".join(f"{n:x}" for n in range(40_000))
    rows = [
        (1, long_line),
        (2, f"X{long_line}Y\n"),
        (3, f"new\n{long_line[:999]}{long_line[1000:]}"),
    ]
    docs = make_documents_df(spark, [*rows, (4, None), (5, "")])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert dict(row[:2] for row in deduped_df.collect()) == {
        1: long_line,
        3: "new",
        4: None,
        5: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(make_documents_df(spark, [])).count() == 0
