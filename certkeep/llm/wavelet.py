"""A pointerless wavelet tree (Claude and Navarro, 2012) with vectorized queries."""

import numpy as np


class WaveletTree:
    """Answers range order-statistic queries over a static array of integers below ``limit``.

    Each level partitions the values by one bit, most significant first, and stores the number of
    zeros before each position. These counts map a range from one level to the next.
    """

    def __init__(self, values: np.ndarray, limit: int):
        self._limit = limit
        self._levels: list[tuple[int, np.ndarray]] = []
        for shift in reversed(range(limit.bit_length())):
            is_zero = values & (1 << shift) == 0
            zero_counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zero_counts[1:])
            self._levels.append((1 << shift, zero_counts))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def successor(
        self, start: np.ndarray, stop: np.ndarray, lower_bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest of ``values[start:stop]`` >= ``lower_bound``, or ``limit`` if none."""
        num_smaller = self._count_below(
            start, stop, np.minimum(lower_bound, self._limit)
        )
        has_successor = num_smaller < stop - start
        successors = np.full(len(start), self._limit, np.int64)
        successors[has_successor] = self._ranked(
            start[has_successor], stop[has_successor], num_smaller[has_successor]
        )
        return successors

    def _count_below(
        self, start: np.ndarray, stop: np.ndarray, upper_bound: np.ndarray
    ) -> np.ndarray:
        count = np.zeros(len(start), np.int64)
        for bit, zero_counts in self._levels:
            has_bit = upper_bound & bit != 0
            count += has_bit * (zero_counts[stop] - zero_counts[start])
            start = _get_child_position(zero_counts, start, has_bit)
            stop = _get_child_position(zero_counts, stop, has_bit)
        return count

    def _ranked(
        self, start: np.ndarray, stop: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        value = np.zeros(len(start), np.int64)
        for bit, zero_counts in self._levels:
            zeros_in_range = zero_counts[stop] - zero_counts[start]
            has_bit = rank >= zeros_in_range
            rank = rank - has_bit * zeros_in_range
            value += has_bit * bit
            start = _get_child_position(zero_counts, start, has_bit)
            stop = _get_child_position(zero_counts, stop, has_bit)
        return value


def _get_child_position(
    zero_counts: np.ndarray, position: np.ndarray, has_bit: np.ndarray
) -> np.ndarray:
    zeros_before = zero_counts[position]
    return np.where(has_bit, zero_counts[-1] + position - zeros_before, zeros_before)
