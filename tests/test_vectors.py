"""Test vector search against exact results computed with NumPy."""

import numpy as np
import pytest
from takerate.plans.catalog.neighbours import embedding_neighbours
from tests.support import collect_sorted_rows, run_sql


def assert_approximate_nearest_neighbors(neighbors, vectors):
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2) + np.diag(
        [np.inf] * len(vectors)
    )
    sorted_distances = np.sort(distances, axis=1)
    assert (
        len({(row[0], row[2]) for row in neighbors})
        == len({row[:2] for row in neighbors})
        == 2 * len(vectors)
    )
    assert all(
        dist == pytest.approx(distances[vec_id, neighbor_id])
        for vec_id, _, neighbor_id, dist in neighbors
    )
    assert (
        np.mean(
            [
                dist <= 1.15 * sorted_distances[vec_id, rank - 1]
                for vec_id, rank, _, dist in neighbors
            ]
        )
        >= 0.9
    )


def test_embedding_neighbors_approximate_exact_knn(spark, small_dir):
    _, rows = run_sql("SELECT embedding FROM embeddings ORDER BY vec_id", small_dir)
    assert_approximate_nearest_neighbors(
        collect_sorted_rows(embedding_neighbours(spark, small_dir)),
        np.array(rows)[:, 0],
    )


def test_invalid_embeddings_are_excluded_from_neighbor_search(spark, awkward_dir):
    neighbors = collect_sorted_rows(embedding_neighbours(spark, awkward_dir))
    assert {row[0] for row in neighbors} | {row[2] for row in neighbors} == set(
        range(13)
    )
    assert (0, 1, 12, 0.0) in neighbors
