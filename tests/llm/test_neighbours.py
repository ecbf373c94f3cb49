"""Tests for vector search against a brute-force NumPy implementation."""

import numpy as np
import pytest

from curbwatch.llm.centroids import CentroidGraph, fit_balanced_centroids
from curbwatch.llm.neighbours import VectorIndex, find_exact_neighbours
from curbwatch.llm.vector_scan import find_top_k
from tests.llm import plain
from tests.llm.made_up import make_dataframe, with_placeholder_columns
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    centres = rng.normal(size=(40, 16))
    return rng.normal(rng.choice(centres, count), 0.2)


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroids():
    points = generate_clustered_vectors(np.random.default_rng(0), 8000)
    graph = CentroidGraph.over(fit_balanced_centroids(points, 250))
    assert graph.assign(points, ratio=1, most=1).sum(axis=0).max() < 4 * 8000 / 250
    assert set(graph.assign(points, ratio=1.1, most=3).sum(axis=1)) == {1, 2, 3}
    approximate = graph.search(points[:500], 1.3)
    exact = graph.assign(points[:500], 1.3, most=250)
    assert (
        approximate & exact
    ).sum() > 0.98 * exact.sum() and approximate.mean() < 0.05


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "uneven lengths", "a third copies"]
)
def test_recall_is_high_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(1)
    vectors = (
        generate_clustered_vectors(rng, 4000)
        if shape == "clustered"
        else rng.normal(size=(4000, 32))
    )
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (4000, 1))
    if shape == "a third copies":
        vectors[::3] = vectors[0]
    embeddings = make_dataframe(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    index = VectorIndex.build(embeddings)
    actual = index.search(
        embeddings.filter("vec_id % 10 = 0"), k=10, trial_queries=80
    ).collect()
    expected = plain.exact_nearest_neighbours(vectors, range(0, 4000, 10), 10)
    assert index.postings.filter("size(lists) > 0").count() == 4000
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert plain.recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], rel=1e-12
        )


def test_top_k_with_small_blocks_is_exact_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(2).integers(-1, 2, (300, 3)).astype(float)
    rows = [(vec_id, vector, [0, 1]) for vec_id, vector in enumerate(vectors.tolist())]
    postings = make_dataframe(
        spark, rows, "id long, vector array<double>, lists array<int>"
    )
    actual = find_top_k(postings, postings.filter("id % 2 = 0"), 5, block_rows=60)
    assert_same_rows(
        actual, plain.exact_nearest_neighbours(vectors, range(0, 300, 2), 5)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [-2.0, 1.0]), (2, [1e100, 0.0]), (None, [1.0, 1.0])]
    embeddings = make_dataframe(
        spark, [*rows, *rows, *enumerate(invalid_vectors, start=3)], EMBEDDING_SCHEMA
    )
    embeddings = with_placeholder_columns(embeddings, "id", "vector", "length", "lists")
    queries = embeddings.filter("vec_id NOT IN (1, 2)")
    expected = [(0, 1, 2, 1e100), (0, 2, 1, -2.0)]
    assert_same_rows(find_exact_neighbours(embeddings, queries, 20), expected)
    index = VectorIndex.build(embeddings)
    assert_same_rows(index.search(queries, 20), expected)
    assert index.search(queries.limit(0), 20).isEmpty()


@pytest.mark.parametrize("count", [0, 1])
def test_search_returns_empty_without_other_vectors(spark, count):
    single_embedding = make_dataframe(spark, [(0, [1.0])], EMBEDDING_SCHEMA)
    assert (
        VectorIndex.build(single_embedding.limit(count))
        .search(single_embedding, 3)
        .isEmpty()
    )
