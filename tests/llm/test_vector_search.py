import numpy as np
import pytest

from tallyfit.llm.cover_tree import (
    NO_SCORE,
    RADIUS_SHRINK_FACTOR,
    CoverTree,
    DualTreeSearch,
)
from tallyfit.llm.vector_search import quantize, top_k_inner_products
from tallyfit.sources.tables import create_local_dataframe


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in vectors if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def search(spark, queries, vectors, k=5, **options):
    schema = "vec_id bigint, vector array<bigint>, score string, cell string"
    inputs = ([(*row, "x", "y") for row in rows] for rows in (queries, vectors))
    input_dfs = (create_local_dataframe(spark, rows, schema) for rows in inputs)
    return sorted(map(tuple, top_k_inner_products(*input_dfs, k, **options).collect()))


def generate_clustered_vectors(n_rows, width):
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (30, width))
    return centres[rng.integers(30, size=n_rows)] + rng.integers(
        -20, 20, (n_rows, width)
    )


@pytest.mark.parametrize("block_rows", [8192, 40])
@pytest.mark.parametrize("shape", ["clusters", "ties"])
def test_top_k_matches_brute_force(spark, shape, block_rows):
    points = (
        generate_clustered_vectors(900, 6)
        if shape == "clusters"
        else generate_clustered_vectors(900, 6) % 3 - 1
    )
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    actual = search(spark, vectors[::7], vectors, block_rows=block_rows)
    assert actual == list(brute_force_top_k(vectors[::7], vectors, 5))


def test_handles_edge_case_invalid_and_duplicate_vectors(spark):
    large_value = 2**30 + 1
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [0, 0])]
    valid_rows += [(5, [large_value, 1]), (6, [large_value, 2]), (7, [-large_value])]
    invalid_rows = [(None, [1, 1]), (8, None), (9, [1, None]), (10, [2**62, 0])]
    rows = valid_rows + invalid_rows + valid_rows[:2]
    assert search(spark, rows, rows, k=9) == list(
        brute_force_top_k(valid_rows, valid_rows, 9)
    )


@pytest.mark.parametrize("n_queries, n_vectors", [(0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, n_queries, n_vectors):
    assert search(spark, [(1, [1])] * n_queries, [(1, [1])] * n_vectors) == []


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    values = [0.5, -0.001, None, float("nan"), float("-inf")]
    df = create_local_dataframe(spark, [(values,)], "embedding array<float>")
    assert df.select(quantize("embedding")).first()[0] == [128, -1, None, None, None]


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    points = generate_clustered_vectors(2000, 4)
    tree = CoverTree(points, leaf_size=8)
    assert sorted(tree.order) == list(range(2000))
    for node, children in enumerate(tree.children):
        node_points = points[tree.order[tree.start[node] :][: tree.size[node]]]
        distances = np.linalg.norm(node_points - tree.centre[node], axis=1)
        assert distances.max() == pytest.approx(tree.radius[node])
        if children:
            centres = tree.centre[children]
            scale = tree.radius[node] / RADIUS_SHRINK_FACTOR
            centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert np.array_equal(centres[0], tree.centre[node])
            assert tree.size[children].sum() == tree.size[node]
            assert (
                tree.radius[children].max()
                <= scale
                < centre_distances[centre_distances > 0].min()
            )


def test_dual_tree_search_prunes_most_pairs_of_clustered_points():
    points = generate_clustered_vectors(40_000, 8)
    ids = np.arange(40_000)
    tree_search = DualTreeSearch(
        ids[:2000], points[:2000], np.full(2000, NO_SCORE), ids, points, 5
    )
    query_ids, _, scores = tree_search.run()
    assert tree_search.n_scored < 0.25 * 2000 * 40_000
    for n in range(0, 2000, 97):
        assert (
            sorted(scores[query_ids == n])
            == sorted(np.delete(points @ points[n], n))[-5:]
        )
