import math
from collections import Counter

import numpy as np
import pytest

from ebbwatch.llm import embedding_dedup, queries
from ebbwatch.llm.embedding_dedup import (
    LshCalibration,
    count_collisions,
    find_embedding_duplicates,
)
from tests.llm.corpus import make_dataframe, find_connected_components, write_tables


def make_vector_pairs(cosine, count, seed):
    """Generate pairs of randomly oriented unit vectors with exactly the given cosine similarity."""
    base, orthogonal = np.random.default_rng(seed).standard_normal((2, count, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    unit = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    roots = find_connected_components(range(len(unit)), np.argwhere(adjacency).tolist())
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


def test_collision_counts_match_query_centered_windows():
    query_points, points = np.random.default_rng(0).integers(-9, 9, (2, 256, 7)) / 2
    expected = (np.abs(query_points[:, None] - points) <= 1.5).sum(axis=2)
    assert (count_collisions(query_points, points, 1.5) == expected).all()


def test_collision_threshold_accepts_similar_pairs_and_rejects_unrelated_pairs():
    calibration = LshCalibration(recall=0.98)
    directions = calibration.directions(0, 32, calibration.projections)
    left, right = (vectors @ directions for vectors in make_vector_pairs(0.9, 1500, 1))
    is_candidate = (
        count_collisions(left, right, calibration.half_window)
        >= calibration.least_count
    )
    assert is_candidate.diagonal().mean() >= 0.98
    assert is_candidate.mean() < 0.002


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    vectors = np.vstack(
        [*make_vector_pairs(0.9001, 600, 2), *make_vector_pairs(0.8999, 300, 3)]
    )
    rows = find_embedding_duplicates(
        make_dataframe(spark, list(enumerate(vectors.tolist())), "embeddings")
    ).collect()
    n_links = [row.n_links for row in sorted(rows)]
    assert sum(n_links[:1200]) >= 0.99 * 1200
    assert not any(n_links[1200:])


@pytest.mark.parametrize("cell_size", [embedding_dedup.CELL_SIZE, 40])
def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(4)
    cluster = rng.standard_normal(32) + 0.33 * rng.standard_normal((90, 32))
    angles = 0.35 * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    parts = [
        cluster,
        chain,
        [cluster[0]] * 30,
        [5 * cluster[1]],
        rng.standard_normal((100, 32)),
    ]
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32)
    embeddings = make_dataframe(spark, list(enumerate(vectors.tolist())), "embeddings")
    result = find_embedding_duplicates(
        embeddings, LshCalibration(recall=1 - 1e-7), cell_size
    )
    assert sorted(map(tuple, result.collect())) == brute_force_dedup(vectors)


def test_query_handles_edge_cases(spark, nothing_fits, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 100))
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3e38, 1.0]), (3, [1e-44, 0.0])]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [-1.0, 0.0])]
    result = queries.embedding_near_duplicates(
        spark, write_tables(tmp_path, True, embeddings=rows)
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), None, 4, 5)
    ]
    duplicates = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    assert Counter(map(tuple, result.collect())) == Counter(singletons + duplicates)
