import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode

from tallyfit.llm import jaccard_join as join_module
from tallyfit.llm.cliques import find_cliques
from tallyfit.llm.components import connected_components
from tallyfit.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallyfit.llm.lsh_forest import LSHForest, SortedTries
from tallyfit.llm.overlaps import count_overlaps
from tallyfit.llm.words import Words
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    tokenize_words,
)

FRAGMENTS = ["a", "B", " ", ".", "É", "abcdefgh"]


def extract_shingles(text, size=5):
    words = tokenize_words(text)
    return [
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    ]


def brute_force_clusters(rows):
    texts = [text or "" for _, text in rows]
    sets = [set(extract_shingles(text)) for text in texts]

    def is_similar(i, j):
        overlap = len(sets[i] & sets[j])
        return (
            texts[i] == texts[j]
            or 5 * overlap >= 4 * (len(sets[i]) + len(sets[j]) - overlap) > 0
        )

    adjacency = [
        {j for j in range(len(rows)) if is_similar(i, j)} for i in range(len(rows))
    ]
    for (doc_id, _), text, neighbors in zip(rows, texts, adjacency, strict=True):
        component = neighbors
        while (
            expanded := set().union(*(adjacency[n] for n in component))
        ) != component:
            component = expanded
        ids = [rows[n][0] for n in component if rows[n][0] is not None]
        yield doc_id, min(ids, default=None), len(neighbors) - 1, texts.count(text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)

    def replace_random_words(text, n_changes):
        words = text.split()
        for _ in range(n_changes):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        return " ".join(words)

    hot_text = generate_text(rng, 150)
    window_words = generate_text(rng, 400).split()
    texts = [replace_random_words(hot_text, rng.randint(0, 3)) for _ in range(120)]
    texts += [" ".join(window_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(80)]
    # Jaccard similarity to the first text is exactly 0.8 for the second and just below for the third.
    unique_words = [f"n{n}" for n in range(104)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
    ]
    texts += ["Two Words", "two, words!", replace_random_words(LONG_TEXT, 50)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("block_texts", [2048, 16])
def test_clusters_and_link_counts_match_brute_force(
    spark, many_partitions, rows, block_texts
):
    actual = jaccard_join(
        make_documents_df(spark, rows), block_texts=block_texts
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_clusters(rows))


def test_keeps_one_row_per_cluster(spark, rows):
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    # The two unrelated texts with ID 9006 form separate clusters.
    class_ids = [9006, *{class_id for _, class_id, _, _ in brute_force_clusters(rows)}]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(class_ids)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_verify = join_module._verified
    tile_assignment_counts = []

    def verify_spy(routed_df, *args):
        tile_assignment_counts.append(routed_df.select(explode("meets")).count())
        return original_verify(routed_df, *args)

    monkeypatch.setattr(join_module, "_verified", verify_spy)
    base_text = generate_text(random.Random(4), 100)
    docs = make_documents_df(
        spark, [(n, f"{base_text} copy{n % 1000}") for n in range(1100)]
    )
    actual = jaccard_join(docs, block_texts=16).collect()
    assert Counter((row.class_id, row.n_links) for row in actual) == {(0, 1099): 1100}
    assert tile_assignment_counts == [0]


def test_texts_without_neighbors_are_not_shuffled_for_verification(spark, monkeypatch):
    original_verify = join_module._verified
    candidate_ids = []

    def verify_spy(routed_df, candidates_df, *args):
        candidate_ids.extend(row.doc_id for row in candidates_df.collect())
        return original_verify(routed_df, candidates_df, *args)

    monkeypatch.setattr(join_module, "_verified", verify_spy)
    texts = [generate_text(random.Random(n), 100) for n in range(300)]
    actual = jaccard_join(
        make_documents_df(spark, list(enumerate([*texts, f"{texts[7]} again"])))
    ).collect()
    assert {row.doc_id: row.class_id for row in actual if row.n_links} == {7: 7, 300: 7}
    assert sorted(candidate_ids) == [7, 300]


def test_clique_members_are_pairwise_similar_across_candidate_groups(spark):
    words = [f"n{n}" for n in range(104)]
    texts = (
        [words] * 60
        + [words[n:] for n in range(1, 16)]
        + [words[:-n] for n in range(1, 16)]
    )
    texts = [" ".join(text) for text in texts]
    group_rows = [(n, 1, n % 2, text) for n, text in enumerate(texts)]
    group_rows += [(-1, 1, 2, "nothing in common"), (-2, 1, 2, "with each other")]
    groups_df = create_local_dataframe(
        spark, group_rows, "text_id bigint, n_copies bigint, crowd bigint, text string"
    )
    members = find_cliques(groups_df, 5, 0.8).collect()
    assert len({row.clique for row in members}) == 1
    # A clique member may be missing up to 9 of the 100 shingles.
    assert {row.text_id for row in members} == {*range(69), *range(75, 84)}
    sets = [set(extract_shingles(texts[row.text_id])) for row in members]
    assert all(len(a & b) / len(a | b) >= 0.8 for a, b in combinations(sets, 2))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0


def test_prefix_depth_decreases_with_neighbor_count(spark):
    forest = LSHForest()
    counts_df = create_local_dataframe(
        spark, [(1,), (10,), (300,), (10_000,), (10**6,), (10**9,)], "n int"
    )
    depths_df = counts_df.select(
        forest.sufficient_depth(dict.fromkeys(forest.depths, col("n")))
    )
    assert [row[0] for row in depths_df.collect()] == [6, 5, 4, 3, 2, 1]
    assert LSHForest(recall=0.9).depths[0] > forest.depths[0]
    with pytest.raises(ValueError):
        LSHForest(threshold=0.3)


def test_finds_all_neighbors_of_high_degree_text_at_threshold(spark, many_partitions):
    # With so few trees, prefixes of ``min_depth`` miss one in eight pairs at the threshold.
    forest = LSHForest(recall=0.85, n_trees=4)
    shared_words = [f"n{n}" for n in range(40)]
    texts = [
        shared_words,
        *(shared_words + [f"x{n}y{m}" for m in range(10)] for n in range(300)),
    ]
    docs = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    actual = jaccard_join(docs, 1, forest, block_texts=64).collect()
    assert Counter((row.class_id, row.n_links) for row in actual) == {
        (0, 300): 1,
        (0, 1): 300,
    }


def test_recall_at_threshold_matches_prediction_at_every_depth():
    forest, n_pairs = LSHForest(recall=0.9), 2000
    hash_pool = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, 50), dtype=np.uint64
    )
    shingle_hashes = np.concatenate(
        [hash_pool[:, :45].ravel(), hash_pool[:, 5:].ravel()]
    )
    signatures = forest.signatures(shingle_hashes, np.full(2 * n_pairs, 45))
    signatures = signatures.reshape(2 * n_pairs, forest.n_trees, -1)
    for depth in forest.depths:
        tries = SortedTries(signatures, np.full(2 * n_pairs, depth))
        matches = tries.finds(np.arange(n_pairs), n_pairs + np.arange(n_pairs))
        expected_misses = n_pairs * forest.miss_chance(depth)
        assert (
            abs(n_pairs - matches.trace() - expected_misses)
            <= 1 + 4 * expected_misses**0.5
        )
        assert matches.sum() == matches.trace()


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_shingles_map_one_to_one_to_hashes(texts):
    hashes, counts = Words(pa.array(texts)).shingles(3)
    shingles_per_text = [extract_shingles(text, 3) for text in texts]
    assert counts.tolist() == [len(shingles) for shingles in shingles_per_text]
    pairs = set(zip(hashes.tolist(), sum(shingles_per_text, []), strict=True))
    assert (
        len(pairs) == len(set(hashes.tolist())) == len(set(sum(shingles_per_text, [])))
    )


def test_count_overlaps_handles_frequent_and_rare_elements():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.2, 300)).astype(np.uint64) for _ in range(150)]
    expected = [[len(np.intersect1d(a, b)) for b in sets[60:]] for a in sets[:60]]
    assert count_overlaps(sets[:60], sets[60:]).tolist() == expected


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (700, 700),
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
