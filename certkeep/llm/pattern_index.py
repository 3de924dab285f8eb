"""Internal pattern matching: find other occurrences of a substring within the same sequence."""

import numpy as np

from certkeep.llm.arrays import sizes_to_bounds, run_start_mask
from certkeep.llm.wavelet import WaveletTree


class PatternIndex:
    """A suffix array indexed by a wavelet tree, for blocks of at least ``2**min_level`` symbols.

    The first and last symbols must each be unique. The array is built by prefix doubling, which
    also yields, for every level and position, the interval of suffixes that begin with the
    ``2**level`` symbols at that position. Equal blocks have equal intervals, so all comparisons are
    exact. ``levels`` is the first level at which no block repeats.
    """

    def __init__(self, symbols: np.ndarray, min_level: int):
        self.size = len(symbols)
        suffixes, self._ranks = _build_suffix_array(symbols)
        self.levels = len(self._ranks)
        # Exclude suffixes whose first block is unique, since they cannot match any other suffix.
        is_repeated = np.zeros(self.size, bool)
        if min_level < self.levels:
            is_repeated = self.occurrence_counts(min_level, suffixes) > 1
        self._place_in_tree = sizes_to_bounds(is_repeated)
        self._tree = WaveletTree(suffixes[is_repeated], self.size)

    def occurrence_counts(self, level: int, starts: np.ndarray) -> np.ndarray:
        """Count the occurrences of the block of ``2**level`` symbols at each start position."""
        ranks = self._ranks[level]
        return np.bincount(ranks)[ranks[starts]]

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and suffix intervals of aligned blocks that occur more than once."""
        starts = np.arange(0, self.size, 1 << level)
        counts = self.occurrence_counts(level, starts)
        starts = starts[counts > 1]
        counts = counts[counts > 1]
        interval_starts = self._ranks[level][starts]
        return (
            starts,
            self._place_in_tree[
                np.stack([interval_starts, interval_starts + counts], axis=1)
            ],
        )

    def next_occurrence(
        self, intervals: np.ndarray, min_starts: np.ndarray
    ) -> np.ndarray:
        """Return each block's first occurrence at or after ``min_starts``, or ``size`` if none."""
        return self._tree.successor(intervals[:, 0], intervals[:, 1], min_starts)

    def agreement_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length starting at each pair of distinct positions."""
        length = np.zeros(len(left), np.int64)
        for level in reversed(range(self.levels)):
            ranks = self._ranks[level]
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def agreement_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length ending just before each pair of positions."""
        length = np.zeros(len(earlier), np.int64)
        for level in reversed(range(self.levels)):
            ranks = self._ranks[level]
            offset = np.minimum(length + (1 << level), earlier)
            length += (ranks[earlier - offset] == ranks[later - offset]) * (1 << level)
        return length


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array and one rank array per level by prefix doubling.

    A position's rank is the suffix array index where its group of equal blocks starts. Once a
    suffix is unique its index is final, so each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffixes = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    ranks = []
    tied = np.arange(size)
    slots = np.arange(size)
    keys = symbols
    while True:
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[slots] = tied
        rank[tied] = np.maximum.accumulate(slots * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied, slots = tied[still_tied], slots[still_tied]
        if not len(tied):
            return suffixes, ranks
        keys = rank[tied] * np.int64(size) + rank[tied + (1 << len(ranks))]
        ranks.append(rank.copy())
