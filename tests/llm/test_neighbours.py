"""Tests for nearest neighbour search, compared against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from aerolake.llm import queries
from aerolake.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from aerolake.llm.neighbours import find_nearest_neighbours
from tests.compare import assert_same_rows
from tests.llm.builders import table, with_conflicting_columns


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def compute_recall(neighbours, matrix: np.ndarray, step: int) -> float:
    """Validate each query's ranks and distances, then return recall@10."""
    neighbours, hits = sorted(neighbours.collect()), []
    query_ids = range(0, len(matrix), step)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(10)
    ]
    for start in range(0, len(neighbours), 10):
        query_id, rows = neighbours[start].query_id, neighbours[start : start + 10]
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        hits += [
            row.vec_id in np.argsort(distances, kind="stable")[:10] for row in rows
        ]
    return np.mean(hits)


def test_hadamard_transform_matches_hadamard_matrix():
    h2 = np.array([[1.0, 1.0], [1.0, -1.0]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_similar_vectors_have_higher_collision_rate():
    rng = np.random.default_rng(12)
    points = rng.normal(size=(300, 24))
    hasher = CrossPolytopeHash(
        np.zeros(24), math.sqrt(24), tables=4, buckets=1_000, seed=0
    )
    primary_buckets = hasher.probes(points)
    probes = hasher.probes(points + rng.normal(0, 0.2, points.shape), 8)
    assert (hasher.probes(points, 8)[:, :, :1] == primary_buckets).all()
    assert (
        (probes[::-1] == primary_buckets).any(axis=2).mean()
        < 0.03
        < 0.4
        < (probes[:, :, :1] == primary_buckets).mean()
    )
    assert (probes == primary_buckets).any(axis=2).mean() > 0.9


def test_nearest_embeddings_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    matrix = np.array(
        [
            row.embedding
            for row in sorted(
                queries.read_table(spark, data_dir, "embeddings").collect()
            )
        ]
    )
    assert (
        compute_recall(queries.nearest_embeddings(spark, data_dir), matrix, 100) >= 0.9
    )


def test_recall_holds_out_of_sample_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(13)
    matrix = 50 + rng.normal(size=(4_500, 16)) * rng.lognormal(size=(4_500, 1))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    neighbours_df = find_nearest_neighbours(
        vectors_df, col("vec_id") % 5 == 0, bucket_size=16, sample_size=100
    )
    assert compute_recall(neighbours_df, matrix, 5) >= 0.9


def test_finds_neighbours_when_probed_buckets_are_empty(spark):
    matrix = np.random.default_rng(14).normal(size=(60, 16))
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    assert (
        compute_recall(
            find_nearest_neighbours(
                vectors_df, lit(True), tables=1, bucket_size=1, recall=0
            ),
            matrix,
            1,
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [2.0]),
        (4, [2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        make_vectors_df(
            spark,
            [*vectors, *((-i, vector) for i, vector in enumerate(invalid_vectors))],
        )
    )
    neighbours_df = find_nearest_neighbours(vectors, col("vec_id") <= 1)
    assert_same_rows(
        neighbours_df, [(1, 1, 4, 1.0), (1, 2, 4, 1.0), (1, 3, 2, 2.0), (1, 4, 3, 2.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_without_rows_candidates_or_queries(spark, rows):
    assert (
        find_nearest_neighbours(
            make_vectors_df(spark, rows), col("vec_id") == 0
        ).collect()
        == []
    )
