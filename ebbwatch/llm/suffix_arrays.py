"""Vectorized suffix sorting, longest common prefix (LCP) arrays and merging of sorted suffixes."""

from dataclasses import dataclass

import numpy as np

from ebbwatch.llm.arrays import run_start_mask, sliding_uint64_view, find_runs

# Two ranks and a position pack into one 64-bit integer, and np.sort is far faster than np.argsort.
_INDEX_BITS = 21
MAX_BYTES = 2**_INDEX_BITS - 1

_INITIAL_PREFIX_BYTES = 5
_LANE_LENGTH = 64


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array of `data`. `order` sorts on the first `depth` bytes, and ties share a rank."""

    data: np.ndarray
    order: np.ndarray
    ranks: np.ndarray
    depth: int

    @classmethod
    def build(cls, data: np.ndarray, min_depth: int = MAX_BYTES) -> "SuffixArray":
        """Build the suffix array by prefix doubling, as refined by Larsson and Sadakane (2007).

        Suffixes with the same first `depth` bytes form a group, which is sorted by the ranks of the
        suffixes that start `depth` bytes later. Singleton groups are skipped in later iterations.
        """
        size = len(data)
        if size > MAX_BYTES:
            raise ValueError(f"A suffix array takes at most {MAX_BYTES} bytes.")
        order = np.empty(size, np.int64)
        ranks = np.zeros(size + 1, np.int32)
        positions = suffixes = np.arange(size)
        prefixes = sliding_uint64_view(data)[:size].byteswap() >> np.uint64(
            64 - 8 * _INITIAL_PREFIX_BYTES
        )
        keys = prefixes.view(np.int64) << 3 | np.minimum(
            size - suffixes, _INITIAL_PREFIX_BYTES
        )
        depth = _INITIAL_PREFIX_BYTES
        while True:
            packed = np.sort((keys << _INDEX_BITS | suffixes).view(np.uint64)).view(
                np.int64
            )
            order[positions] = suffixes = packed & MAX_BYTES
            is_group_start = run_start_mask(packed >> _INDEX_BITS)
            ranks[suffixes] = group_ranks = np.maximum.accumulate(
                (positions + 1) * is_group_start
            )
            tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
            if depth >= min_depth or not len(tied):
                return cls(data, order, ranks[:size], depth)
            positions = positions[tied]
            suffixes = suffixes[tied]
            keys = (
                group_ranks[tied] << _INDEX_BITS
                | ranks[np.minimum(suffixes + depth, size)]
            )
            depth *= 2

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP length of each suffix in `order` with its predecessor, capped at `depth`.

        Follows Kasai et al. (2001): in text order, the LCP drops by at most one byte per suffix.
        The text is split into lanes that advance in lockstep. The bound does not hold after a tie,
        whose order is arbitrary, so the lane restarts from zero there.
        """
        size = len(self.data)
        is_group_start = run_start_mask(self.ranks[self.order])
        predecessors = np.full(size, -1, np.int32)
        predecessors[self.order[1:][is_group_start[1:]]] = self.order[:-1][
            is_group_start[1:]
        ]
        lcp = np.zeros(size, np.int32)
        words = sliding_uint64_view(self.data)
        for offset in range(_LANE_LENGTH):
            suffixes = offset + _LANE_LENGTH * np.flatnonzero(
                predecessors[offset::_LANE_LENGTH] >= 0
            )
            min_lcp = np.maximum(lcp[suffixes - 1] - 1, 0)
            lcp[suffixes] = _extend_common_prefixes(
                words, suffixes, predecessors[suffixes], min_lcp, size
            )
        return np.where(is_group_start, lcp[self.order], self.depth)


def merge_order(
    strings: np.ndarray, group_ids: np.ndarray, source_ids: np.ndarray
) -> np.ndarray:
    """Return the indices that sort `strings` within each group by merging per-source sorted runs.

    Rows must be ordered by group, then by source. Adjacent runs are merged pairwise, bottom-up:
    a binary search finds where each row of the right run belongs in the left run. Rows are prefixed
    with a pair id to keep the pairs separate, so each merge level needs only one search.
    """
    order = np.arange(len(strings))
    run_ids = np.cumsum(run_start_mask(group_ids, source_ids))
    starts, sizes = find_runs(group_ids)
    run_ids -= np.repeat(run_ids[starts], sizes)
    last_run_ids = np.repeat(run_ids[starts + sizes - 1], sizes)
    positions = np.arange(len(strings))
    while (is_unmerged := last_run_ids > 0).any():
        positions = positions[is_unmerged]
        run_ids = run_ids[is_unmerged]
        last_run_ids = last_run_ids[is_unmerged]
        pair_ids = np.cumsum(run_start_mask(group_ids[positions], run_ids >> 1)).astype(
            ">u4"
        )
        keys = as_byte_strings(
            np.hstack([pair_ids[:, None].view(np.uint8), strings[order[positions]]])
        )
        is_right = run_ids & 1 == 1
        insertion_points = np.searchsorted(keys[~is_right], keys[is_right], "right")
        from_right = np.zeros(len(positions), bool)
        from_right[insertion_points + np.arange(len(insertion_points))] = True
        rows = order[positions]
        order[positions[from_right]], order[positions[~from_right]] = (
            rows[is_right],
            rows[~is_right],
        )
        run_ids = run_ids >> 1
        last_run_ids = last_run_ids >> 1
    return order


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View each row of a byte matrix as a fixed-width string that compares lexicographically."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def _extend_common_prefixes(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, size: int
) -> np.ndarray:
    """Extend the known LCP length of each suffix pair, comparing eight bytes at a time."""
    max_lcp = size - np.maximum(left, right)
    active = np.arange(len(left))
    while len(active):
        diff_bits = (
            words[left[active] + lcp[active]] ^ words[right[active] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)
