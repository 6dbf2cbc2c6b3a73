from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.functions import kmeans, kmeans_1d
from tests import brute_force

tenures = st.one_of(st.integers(-5, 80), st.integers(-(2**31), 2**31 - 1))


def histogram(values):
    return np.unique(values, return_counts=True)


def split_squared_error(values, starts):
    months = sorted(set(values))
    clusters = (months[start:end] for start, end in pairwise([*starts, len(months)]))
    return sum(
        brute_force.squared_error([v for v in values if v in cluster])
        for cluster in clusters
    )


@settings(deadline=None)
@given(st.lists(tenures, min_size=1, max_size=10), st.integers(1, 5))
def test_optimal_error_matches_exhaustive_search(values, k):
    months, weights = histogram(values)
    starts, errors = kmeans_1d.find_optimal_clusters(months, weights, k)

    splits = combinations(range(1, len(months)), min(k, len(months)) - 1)
    min_error = float(min(split_squared_error(values, (0, *split)) for split in splits))
    assert len(starts) == min(k, len(months))
    assert float(split_squared_error(values, starts)) == pytest.approx(
        min_error, rel=1e-12
    )
    assert errors[-1] == pytest.approx(min_error, rel=1e-12)


@settings(deadline=None)
@given(st.lists(tenures, min_size=30, max_size=150))
def test_errors_match_quadratic_reference(values):
    _, errors = kmeans_1d.find_optimal_clusters(*histogram(values), 30)
    assert list(errors) == pytest.approx(
        brute_force.min_squared_errors(values, 30), rel=1e-12, abs=0
    )


def test_large_weights_do_not_overflow():
    months = np.array([1, 2, 10, 2**31 - 1])
    starts, errors = kmeans_1d.find_optimal_clusters(months, np.full(4, 10**12), 3)
    assert list(starts) == [0, 2, 3]
    assert errors[-1] == 10**12 / 2


def test_kmeans_plus_plus_centers_are_distinct_and_depend_on_seed():
    months = np.arange(50.0)
    weights = np.arange(50) + 1
    centers, same_seed, other_seed = (
        kmeans.init_kmeans_plus_plus(months, weights, 10, seed) for seed in (1, 1, 2)
    )
    assert len(set(centers)) == 10
    assert list(centers) == list(same_seed) != list(other_seed)
    assert list(kmeans.init_kmeans_plus_plus(months[:3], weights[:3], 10, 1)) == [
        0,
        1,
        2,
    ]
