"""Exact k-means on a histogram of one integer feature. Runs inside tasks, one segment at a time.

On a line the best clusters are ranges of neighbouring values, so dynamic programming finds the
true optimum (Wang and Song, R Journal, 2011). A range's best start never moves left as its end
moves right, which makes each added cluster cost O(n log n) (Gronlund et al., arXiv:1701.07204).
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks get these functions with their closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Errors within this factor differ only by rounding. The leftmost start wins among them, so the
# choice is the same however the starts are divided among tasks.
TIE_FACTOR = 1 + 1e-14


def cumulative_moments(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Count, sum and sum of squares of the first 0, 1, ... n values, as three rows of integers.

    Floats would lose the errors of ordinary tenures beside a single absurd one.
    """
    values = values.astype(object)
    weights = weights.astype(object)
    terms = np.array([weights, weights * values, weights * values * values])
    moments = np.insert(terms, 0, 0, axis=1).cumsum(axis=1)
    return (
        moments.astype(np.int64) if moments[0, -1] * moments[2, -1] < 2**63 else moments
    )


def add_cluster(
    errors: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each end, the least total error with one more cluster, and where that cluster starts.

    `starts` and `ends` are running moments at the candidate positions, in rising order. `errors`
    holds, for each start, the least error of the values before it.
    """
    count = ends.shape[1]
    last_start = np.searchsorted(starts[0], ends[0]) - 1
    least = np.empty(count)
    # One padding entry on each side bounds the search for the outermost ends.
    best = np.append(np.zeros(count + 1, dtype=int), last_start[-1])
    for level in reversed(range(count.bit_length())):
        step = 2**level
        solved = np.arange(step, count + 1, 2 * step)
        low = best[solved - step]
        high = np.minimum(
            best[np.minimum(solved + step, count + 1)], last_start[solved - 1]
        )
        sizes = high - low + 1
        offsets = sizes.cumsum() - sizes
        end = np.repeat(solved - 1, sizes)
        start = np.arange(sizes.sum()) + np.repeat(low - offsets, sizes)
        weight, linear, square = ends[:, end] - starts[:, start]
        totals = errors[start] + ((weight * square - linear * linear) / weight).astype(
            float
        )
        limits = np.repeat(np.minimum.reduceat(totals, offsets) * TIE_FACTOR, sizes)
        tied = np.flatnonzero(totals <= limits)
        winners = tied[np.searchsorted(tied, offsets)]
        best[solved], least[solved - 1] = start[winners], totals[winners]
    return least, best[1:-1]


def find_optimal_clusters(
    values: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first position of each of the best k clusters, and the least errors of 1 to k clusters.

    `values` must be distinct and rising. With k values or fewer, each is a cluster of its own.
    """
    moments = cumulative_moments(values, weights)
    errors = np.full(len(values), np.inf)
    least_errors, choices = np.zeros(k), []
    for clusters in range(min(k, len(values))):
        errors, starts = add_cluster(
            np.append(0.0, errors[:-1]), moments[:, :-1], moments[:, 1:]
        )
        least_errors[clusters] = errors[-1]
        choices.append(starts)
    bounds = [len(values)]
    while bounds[0] > 0:
        bounds.insert(0, choices.pop()[bounds[0] - 1])
    return np.array(bounds[:-1]), least_errors
