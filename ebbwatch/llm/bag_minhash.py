"""Word shingle multisets (bags), BagMinHash signatures (Ertl 2018) and exact similarity checks.

Each element has one Poisson process per weight level, whose points are assigned to random
signature components. A bag includes the levels up to each element's weight, and each component
stores the earliest point from those levels. Two bags therefore match in a component with probability
equal to their weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights.

To avoid iterating over every level, a range of levels is treated as one process with the combined
rate, and is bisected only while its next point is early enough to affect the signature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ebbwatch.llm.arrays import run_start_mask, mix64, concat_ranges, find_runs
from ebbwatch.llm.words import Words, byte_lookup_table, lower_case

_IS_WORD_BYTE = ~byte_lookup_table(b" \t\n\v\f\r")
_NO_POINT_SENTINEL = np.iinfo(np.uint64).max
_HALF_WIDTH_BITS = np.uint64(32)
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Bags:
    """`count` multisets stored as (bag index, 64-bit element, positive integer weight) entries."""

    count: int
    rows: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "Bags":
        """Build a bag of lowercase `width`-word shingles per text. Shorter texts yield one shingle."""
        text = lower_case(texts)
        words = Words.find(text, _IS_WORD_BYTE[text.values])
        # Zero-pad between texts so that a short text's shingle does not extend into the next text.
        positions = np.arange(len(words.rows)) + (width - 1) * words.rows
        padded_hashes = np.zeros(
            len(positions) + (width - 1) * (len(text) + 1), np.uint64
        )
        padded_hashes[positions] = words.hashes() | np.uint64(1)
        shingles = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for shift in range(width):
            shingles = mix64(shingles + padded_hashes[shift : shift + len(shingles)])
        is_shingle = (padded_hashes[positions + width - 1] != 0) | run_start_mask(
            words.rows
        )
        rows = words.rows[is_shingle]
        elements = shingles[positions[is_shingle]]

        order = np.argsort(elements + rows.view(np.uint64))
        starts, weights = find_runs(rows[order], elements[order])
        return cls(len(text), rows[order[starts]], elements[order[starts]], weights)

    def totals(self) -> np.ndarray:
        return np.bincount(self.rows, self.weights, self.count).astype(np.int64)

    def signatures(self, size: int) -> np.ndarray:
        """Return `size` signature components per bag, each the 32-bit hash of its earliest point."""
        earliest = np.full((self.count, size), _NO_POINT_SENTINEL)
        totals = self.totals()
        # This time cutoff fills every component for 95% of bags. The rest retry with it doubled.
        cutoffs = size * (math.log(size) + 3) / np.maximum(totals, 1)
        is_pending = totals > 0
        while is_pending.any():
            _update_earliest_points(
                earliest, cutoffs, *self._early_levels(is_pending, cutoffs)
            )
            is_pending &= (earliest == _NO_POINT_SENTINEL).any(axis=1)
            cutoffs *= 2
        return earliest.astype(np.uint32)

    def similar(self, left: slice, right: slice, threshold: float) -> np.ndarray:
        """Return a `left` by `right` mask of pairs with exact weighted Jaccard >= `threshold`.

        Numbering each element's occurrences turns a bag into a set, so intersection sizes can be
        computed as a matrix product.
        """
        totals = self.totals()
        rows = np.repeat(self.rows, self.weights)
        occurrences = np.repeat(self.elements, self.weights) + mix64(
            concat_ranges(0, self.weights).view("u8")
        )
        _, columns, bag_counts = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        is_left = (left.start <= rows) & (rows < left.stop)
        left_counts = np.bincount(columns[is_left], minlength=len(bag_counts))
        is_shared = ((bag_counts > 1) & (left_counts > 0))[columns]
        is_candidate = (
            np.bincount(rows[is_shared], None, self.count) / totals.clip(1) >= threshold
        )
        is_relevant = is_shared & is_candidate[rows]
        _, columns = np.unique(columns[is_relevant], return_inverse=True)
        intersections = _count_intersections(
            rows[is_relevant], columns, self.count, left, right
        )
        return (
            intersections / (totals[left, None] + totals[right] - intersections).clip(1)
            >= threshold
        )

    def _early_levels(
        self, bag_mask: np.ndarray, cutoffs: np.ndarray
    ) -> list[np.ndarray]:
        """Return the bag index, RNG state and first arrival time of bag levels within the cutoff.

        The processes start on the ranges 0-1, 1-2, 2-4, 4-8 and so on, since most weights are 1.
        """
        entries = np.flatnonzero(bag_mask[self.rows])
        n_ranges = np.frexp(self.weights[entries] - 1)[1] + 1
        entry_idx = np.repeat(entries, n_ranges)
        range_idx = concat_ranges(0, n_ranges)
        low = (1 << range_idx) >> 1
        width = np.maximum(low, 1)
        state = mix64(self.elements[entry_idx] ^ mix64(range_idx.view(np.uint64)))
        time = _sample_exponential(state) / width
        levels = []
        while len(entry_idx):
            is_relevant = (time <= cutoffs[self.rows[entry_idx]]) & (
                low < self.weights[entry_idx]
            )
            leaves, to_split = (
                np.flatnonzero(is_relevant & mask) for mask in (width == 1, width > 1)
            )
            levels.append((self.rows[entry_idx[leaves]], state[leaves], time[leaves]))

            # A randomly chosen half inherits the current point. Its sibling samples a later one.
            half = width[to_split] // 2
            child_state = mix64(state[to_split])
            sibling_state = mix64(~state[to_split])
            shift = half * (child_state & np.uint64(1)).view(np.int64)
            low = np.concatenate([low[to_split] + shift, low[to_split] + half - shift])
            time = np.concatenate(
                [
                    time[to_split],
                    time[to_split] + _sample_exponential(sibling_state) / half,
                ]
            )
            state = np.concatenate([child_state, sibling_state])
            entry_idx, width = np.tile(entry_idx[to_split], 2), np.tile(half, 2)
        return [np.concatenate(column) for column in zip(*levels)]


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    """Map each RNG state to a sample from the exponential distribution with rate 1."""
    return -np.log1p((state >> np.uint64(11)).view(np.int64) * -(2.0**-53))


def _update_earliest_points(
    earliest: np.ndarray,
    cutoffs: np.ndarray,
    row: np.ndarray,
    state: np.ndarray,
    time: np.ndarray,
) -> None:
    """Update `earliest` in place from all points up to the cutoff, packed as (time, 32-bit hash)."""
    size = earliest.shape[1]
    while len(row):
        point_hash = mix64(state)
        component = (
            (point_hash >> _HALF_WIDTH_BITS) * np.uint64(size) >> _HALF_WIDTH_BITS
        ).view(np.int64)
        time_bits = (
            time.astype(np.float32).view(np.uint32).astype(np.uint64)
            << _HALF_WIDTH_BITS
        )
        np.minimum.at(
            earliest.reshape(-1),
            row * size + component,
            time_bits | point_hash.astype(np.uint32),
        )
        state = mix64(point_hash)
        time = time + _sample_exponential(state)
        within_cutoff = np.flatnonzero(time <= cutoffs[row])
        row = row[within_cutoff]
        state = state[within_cutoff]
        time = time[within_cutoff]


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, left: slice, right: slice
) -> np.ndarray:
    """Compute row dot products of a sparse binary matrix using dense blocks of bounded size."""
    intersections = np.zeros((left.stop - left.start, right.stop - right.start))
    order = np.argsort(columns)
    block_ids, block_columns = np.divmod(
        columns[order], max(1, _MAX_MATRIX_CELLS // n_rows)
    )
    for start, count in zip(*find_runs(block_ids)):
        entries = slice(start, start + count)
        block = np.zeros((n_rows, block_columns[entries].max() + 1), np.float32)
        block[rows[order[entries]], block_columns[entries]] = 1
        intersections += block[left] @ block[right].T
    return intersections
