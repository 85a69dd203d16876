"""Tests for nearest neighbour search with collision-counting LSH, checked against brute force."""

from math import inf, nan

import numpy as np
import pytest

from docshred.llm import queries
from docshred.llm.neighbours import CollisionIndex, LshConfig, nearest_neighbours
from docshred.workspace import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows, table
from tests.llm import plain

SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbours: list[tuple], vectors: dict, query_ids: list[int]) -> float:
    """Return recall@5, asserting that each true neighbour retrieved has its exact cosine similarity."""
    ground_truth = {
        (query_id, vec_id): cosine
        for query_id in query_ids
        for vec_id, cosine in plain.nearest(vectors, query_id, 5)
    }
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in neighbours}
    assert sorted(row[:2] for row in neighbours) == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 6)
    ]
    assert all(
        scores[pair] == pytest.approx(ground_truth[pair], abs=1e-12)
        for pair in scores.keys() & ground_truth.keys()
    )
    return len(scores.keys() & ground_truth.keys()) / len(ground_truth)


@pytest.mark.parametrize(("dimensions", "spread"), [(2, 9.0), (64, 9.0), (200, 0.3)])
def test_recall_is_high_across_multiple_shards_and_blocks(spark, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(30, dimensions)).repeat(40, axis=0) + spread * rng.normal(
        size=(1200, dimensions)
    )
    vectors_df = create_small_dataframe(spark, list(enumerate(points.tolist())), SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 30 = 0"), shard_rows=500, block_rows=15
    )
    assert (
        recall(
            collect_rows(neighbours_df),
            dict(enumerate(points)),
            list(range(0, 1200, 30)),
        )
        >= 0.95
    )


def test_index_verifies_only_a_small_fraction_of_vectors():
    points = np.random.default_rng(1).normal(size=(6000, 64))
    index = CollisionIndex(np.arange(len(points)), points, LshConfig())
    assert np.mean(
        [len(index.verified(points[i], 5, i)[0]) for i in range(30)]
    ) < 0.15 * len(points)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0]),
        (0, [1.0, 0]),
        (9, [2.0, 2]),
        (3, [1.0, 1]),
        (5, [-1e300, 0]),
        (6, [0, 1e-300]),
    ]
    invalid_rows = [
        (1, None),
        (2, []),
        (4, [0.0, 0]),
        (7, [nan, 1]),
        (8, [-inf, 1]),
        (10, [None, 1.0]),
        (None, [1.0, 0]),
    ]
    vectors_df = create_small_dataframe(
        spark, [*valid_rows, *invalid_rows, (11, [1.0, 0, 0])], SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS shard", "4 AS score"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, 1, 4, 7, 11)")
    )
    assert_same_rows(
        neighbours_df,
        [(0, 1, 3, 0.5**0.5), (0, 2, 9, 0.5**0.5), (0, 3, 6, 0.0), (0, 4, 5, -1.0)],
    )


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    points = np.random.default_rng(2).normal(size=(900, 16))
    points[::3] = points[0]
    vectors_df = create_small_dataframe(spark, list(enumerate(points.tolist())), SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 6"), shard_rows=200
    ).select("rank", "vec_id")
    assert_same_rows(neighbours_df, enumerate([0, 3, 9, 12, 15], 1))


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    single_row_df = create_small_dataframe(spark, [(0, [1.0])], SCHEMA)
    assert all(
        nearest_neighbours(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_recall_is_high_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in table(sample_dir, "embeddings")
    }
    neighbours = collect_rows(queries.nearest_vectors(spark, sample_dir))
    assert (
        recall(neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])
        >= 0.95
    )
