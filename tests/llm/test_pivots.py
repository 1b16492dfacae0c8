import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tallyfit.llm.edit_distance import EditLimit
from tallyfit.llm.pivots import find_candidate_buckets
from tallyfit.sources.tables import create_local_dataframe

# All lines in this module are synthetic and intentionally corrupted.
EDIT_LIMIT = EditLimit(2, 40)


def generate_random_string(rng, length):
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))


def collect_bucket_members(spark, texts, limit=EDIT_LIMIT, max_partners=64):
    rows = [(n, len(text), text) for n, text in enumerate(texts)]
    lines_df = create_local_dataframe(
        spark, rows, "line_id bigint, length int, line string"
    )
    lines_df = lines_df.withColumn("place", col("line_id"))
    return find_candidate_buckets(lines_df, limit, max_partners).collect()


def get_candidate_pairs(members):
    buckets = defaultdict(list)
    for row in members:
        buckets[row.bucket].append(row.line_id)
    pairs = (
        (row.line_id, other_id)
        for row in members
        if row.indexed
        for other_id in buckets[row.bucket]
    )
    return {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}


def test_near_duplicates_are_not_replicated_per_pair(spark):
    base = generate_random_string(random.Random(0), 400)
    members = collect_bucket_members(
        spark, [f"{base[: 10 * n]}#{base[10 * n :]}" for n in range(40)]
    )
    assert len(get_candidate_pairs(members)) == 40 * 39 // 2
    assert len(members) <= 2 * 40


def test_substring_shifted_beyond_edit_limit_yields_no_candidates(spark):
    rng, texts = random.Random(1), []
    for _ in range(50):
        substring = generate_random_string(rng, 150)
        texts += [
            substring + generate_random_string(rng, 250),
            generate_random_string(rng, 18)
            + substring
            + generate_random_string(rng, 232),
        ]
    assert collect_bucket_members(spark, texts) == []


@pytest.mark.parametrize(
    "limit, max_partners",
    [(EDIT_LIMIT, 64), (EDIT_LIMIT, 1), (EditLimit(1, 50), 64), (EditLimit(3, 20), 64)],
)
def test_finds_candidate_pairs_when_edits_shift_pivots(spark, limit, max_partners):
    rng, texts = random.Random(2), []
    for length in [*range(limit.grows_at, 700), 5000, 400_000]:
        base = generate_random_string(rng, length)
        n_edits = limit.of(length)
        start, stop = sorted(rng.choices(range(length + 1), k=2))
        start, stop = rng.choice(
            [(0, length), (0, stop), (start, length), (start, stop)]
        )
        edited_chars = [*base, ""]
        for n in range(n_edits):
            edited_chars[start + (stop - start) * n // n_edits] += "#"
        texts += [base, "".join(edited_chars)]
    candidate_pairs = get_candidate_pairs(
        collect_bucket_members(spark, texts, limit, max_partners)
    )
    assert candidate_pairs >= {(n, n + 1) for n in range(0, len(texts), 2)}
