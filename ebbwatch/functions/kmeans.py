"""Steps of k-means on a bounded number of weighted points. Runs inside tasks.

Points and centers are arrays of numbers, or of rows with one number per feature.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks get these functions with their closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """One row for each point, with its distance to each center."""
    gaps = points[:, None] - centers
    return (
        np.abs(gaps)
        if points.ndim == 1
        else np.sqrt(np.einsum("pcf,pcf->pc", gaps, gaps))
    )


def find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The position of each point's nearest center. A tie goes to the first."""
    return compute_distances(points, centers).argmin(axis=1)


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Draw up to k centers as k-means++ does (Arthur and Vassilvitskii, SODA 2007)."""
    generator = np.random.default_rng(seed)
    centers, odds, to_nearest = [], weights, np.inf
    while len(centers) < k and odds.any():
        centers.append(generator.choice(points, p=odds / odds.sum()))
        to_nearest = np.minimum(
            to_nearest, compute_distances(points, centers[-1])[:, 0]
        )
        odds = weights * to_nearest**2
    return np.unique(centers, axis=0)


def lloyd_step(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's step: the mean and weight of each center's points. A center without any stays."""
    owners = find_nearest_centers(points, centers)
    counts = np.bincount(owners, weights, len(centers))
    sums = np.zeros_like(centers)
    np.add.at(sums, owners, (points.T * weights).T)
    return np.divide(sums.T, counts, out=centers.T.copy(), where=counts > 0).T, counts


def run_lloyd(
    points: np.ndarray,
    weights: np.ndarray,
    centers: np.ndarray,
    max_steps: int,
    tolerance: float,
) -> tuple[np.ndarray, int]:
    """Step until no center moves beyond the tolerance: the centers and the steps taken."""
    steps, moving = 0, True
    while moving and steps < max_steps:
        means, _ = lloyd_step(points, weights, centers)
        steps = steps + 1
        moving = np.abs(means - centers).max() > tolerance
        centers = means
    return centers, steps


def merge_centers_ward(centers: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Until k are left, merge the two centers whose union adds least error (Ward, JASA 1963)."""
    while len(centers) > k:
        added_error = compute_distances(centers, centers) ** 2 / np.add.outer(
            1 / weights, 1 / weights
        )
        np.fill_diagonal(added_error, np.inf)
        two = list(np.unravel_index(added_error.argmin(), added_error.shape))
        merged = np.average(centers[two], axis=0, weights=weights[two])
        centers = np.append(np.delete(centers, two, axis=0), [merged], axis=0)
        weights = np.append(np.delete(weights, two), weights[two].sum())
    return centers
