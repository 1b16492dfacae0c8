import random
import re
from collections import Counter, defaultdict

import pytest

from tallyfit.llm.decontamination import (
    _winnow_fingerprints,
    build_contamination_report,
    drop_contaminated,
)
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df


def tokenize_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[a-z0-9\x80-\U0010ffff]+", lowercased))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids)
        )


def run_contamination_report(spark, rows, items, **options):
    benchmark = create_local_dataframe(spark, items, "item_id bigint, text string")
    report_rows = build_contamination_report(
        make_documents_df(spark, rows), benchmark, **options
    ).collect()
    return Counter((*row[:3], tuple(row["items"])) for row in report_rows)


@pytest.mark.parametrize(
    "options", [{}, {"gram": 2}, {"gram": 10}, {"max_broadcast_bytes": 0}]
)
def test_finds_all_shared_ngrams_when_hashes_tie(spark, options):
    rng = random.Random(5)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "A", "b,"], k=n_words))

    rows = [(n, generate_text(rng.randint(0, 60))) for n in range(200)] + [
        (200, "a " * 500)
    ]
    items = [(n, generate_text(rng.randint(10, 25))) for n in range(8, 14)] + [
        (1, "a " * 30)
    ]
    assert run_contamination_report(spark, rows, items, **options) == Counter(
        brute_force_contamination(rows, items)
    )


@pytest.mark.parametrize("options", [{}, {"max_broadcast_bytes": 0}])
def test_matches_brute_force_on_short_items_and_edge_cases(spark, options):
    numbered_words = [f"n{n}" for n in range(30)]
    rows = EDGE_CASE_ROWS + [
        (n, f"x {' '.join(numbered_words[n : 2 * n])} y") for n in range(7, 14)
    ]
    items = [
        (1, None),
        (2, "..."),
        (3, "LARGEST"),
        (4, "ünïcödé été"),
        (None, "without any id"),
        (5, "that is delivered twice over"),
        (5, "that is delivered twice over"),
        (5, "quite another text under the same id"),
        (6, "one text under a shared id and"),
        (10, " ".join(numbered_words)),
        (9, " ".join(numbered_words[12:22])),
        (7, LONG_TEXT[-200:]),
    ]
    assert run_contamination_report(spark, rows, items, **options) == Counter(
        brute_force_contamination(rows, items)
    )


def test_empty_tables(spark):
    assert run_contamination_report(spark, [], [(1, "some words")]) == Counter()
    assert run_contamination_report(spark, [(1, "some words")], []) == Counter(
        [(1, 2, 0, ())]
    )


def test_winnowing_selects_about_two_in_seven_ngrams(spark):
    words = create_local_dataframe(
        spark, [([f"w{n}" for n in range(7000)],)], "words array<string>"
    )
    positions = sorted(
        row.position for row in _winnow_fingerprints(words, 5, 10, 10).collect()
    )
    assert 1900 < len(positions) < 2100
    assert all(1 <= b - a <= 6 for a, b in zip(positions, positions[1:], strict=False))


def test_drop_contaminated_leaves_clean_rows_unchanged(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    items = create_local_dataframe(
        spark, [(1, "delivered twice", 0)], "item_id int, text string, words int"
    )
    clean_docs = drop_contaminated(docs, items)
    assert Counter(clean_docs.collect()) == Counter(
        row for row in docs.collect() if row.doc_id != 9005
    )
