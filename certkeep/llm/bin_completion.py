"""Bin packing by bin completion (Korf, 2002), run within a single task.

Best-fit decreasing provides the initial incumbent. A depth-first search then fills one bin at a
time, starting from the largest remaining item and trying only undominated completions. It
backtracks as soon as the accumulated waste rules out improving on the incumbent.

Items of equal size are interchangeable, so the search works on counts per size. Sets of sizes and
of subset sums are stored as integer bitsets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Put each item, largest first, into the fullest bin that still has room for it."""
    bins: Bins = []
    bins_by_residual: dict[int, Bins] = defaultdict(list)
    residual_bits = 0
    for size in sorted(sizes, reverse=True):
        if feasible_bits := residual_bits >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_bits |= 1 << residual - size
    return bins


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Compute the wasted-space lower bound (Martello and Toth, 1990) from item counts per size.

    Each item larger than half the capacity needs its own bin. Residual capacities below a given
    size can only hold items below that size, and any space those items cannot fill is waste.
    """
    capacity = len(counts) - 1
    small_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return int(-(-(counts @ np.arange(capacity + 1) + waste) // capacity))


class _SearchState:
    """Tracks the unpacked items and the remaining search budget (``effort``)."""

    def __init__(self, counts: np.ndarray, effort: int):
        self.capacity = len(counts) - 1
        self.effort = effort
        self.counts: list[int] = counts.tolist()
        self.present = sum(1 << size for size in np.flatnonzero(counts).tolist())
        self._mirrored = sum(
            1 << self.capacity - size for size in np.flatnonzero(counts).tolist()
        )

    def move(self, sizes: list[int], delta: int) -> None:
        """Remove items from the unpacked set (``delta`` of -1) or restore them (+1)."""
        for size in sizes:
            self.counts[size] += delta
            if self.counts[size] == (delta > 0):
                self.present ^= 1 << size
                self._mirrored ^= 1 << self.capacity - size

    def completions(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins that contain the largest remaining item, fullest first.

        The items of a yielded bin stay removed from the unpacked set until the generator resumes.
        """
        largest = self.present.bit_length() - 1
        self.move([largest], -1)
        for completion in self._fillings(self.capacity - largest, max_waste):
            self.effort -= 1
            if self.effort < 0:
                break
            self.move(completion, -1)
            if not self._dominated(
                completion, self.capacity - largest - sum(completion)
            ):
                yield [largest, *completion]
            self.move(completion, +1)
        self.move([largest], +1)

    def _dominated(self, completion: list[int], slack: int) -> bool:
        """Check whether an unpacked item could replace a subset of equal or smaller total size."""
        single_sums, multi_sums = 0, 0
        for size in completion:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        larger_sizes = (1 | single_sums | multi_sums) << 1 if slack else 0
        covered_slack = 1
        while covered_slack < slack:
            step = min(covered_slack, slack - covered_slack)
            larger_sizes = larger_sizes | larger_sizes << step
            covered_slack = covered_slack + step
        return bool((multi_sums | larger_sizes) & self.present)

    def _fillings(self, residual: int, max_waste: int) -> Iterator[list[int]]:
        if residual == 0 or self.counts[residual]:
            yield [residual] if residual else []
            return
        # Exact-fit pairs do not need the subset-sum table. Try the most balanced pairs first to
        # save small items for later bins.
        pair_bits = (
            self.present
            & self._mirrored >> self.capacity - residual
            & (2 << residual // 2) - 1
        )
        while pair_bits:
            smaller = pair_bits.bit_length() - 1
            pair_bits ^= 1 << smaller
            if 2 * smaller < residual or self.counts[smaller] > 1:
                yield [residual - smaller, smaller]
        sizes, sums = self._subset_sums(residual)
        total_bits = sums[-1]
        while (
            total_bits
            and (total := total_bits.bit_length() - 1) >= residual - max_waste
        ):
            total_bits ^= 1 << total
            subsets = self._subsets(total, sizes, sums)
            yield from (
                subset for subset in subsets if total < residual or len(subset) > 2
            )

    def _subset_sums(self, residual: int) -> tuple[list[int], list[int]]:
        """Return the sizes that fit, ascending, and a subset-sum bitset for each prefix of them."""
        sizes = []
        sums = [1]
        fit_mask = (2 << residual) - 1
        candidate_bits = self.present & fit_mask
        while candidate_bits:
            size = (candidate_bits & -candidate_bits).bit_length() - 1
            candidate_bits ^= 1 << size
            reachable = sums[-1]
            for _ in range(min(self.counts[size], residual // size)):
                reachable |= reachable << size & fit_mask
            sizes.append(size)
            sums.append(reachable)
        self.effort -= len(sizes) // 16
        return sizes, sums

    def _subsets(
        self, total: int, sizes: list[int], sums: list[int]
    ) -> Iterator[list[int]]:
        """Yield every multiset of items that sums to ``total``, largest items first."""
        stack = [(total, len(sizes), [])]
        while stack:
            remaining, num_sizes, subset = stack.pop()
            if not remaining:
                yield subset
                continue
            while sizes[num_sizes - 1] > remaining:
                num_sizes -= 1
            size = sizes[num_sizes - 1]
            smaller_sums = sums[num_sizes - 1]
            for copies in range(min(self.counts[size], remaining // size) + 1):
                if smaller_sums >> remaining - copies * size & 1:
                    stack.append(
                        (
                            remaining - copies * size,
                            num_sizes - 1,
                            subset + [size] * copies,
                        )
                    )


def pack_by_bin_completion(sizes: Sequence[int], capacity: int, effort: int) -> Bins:
    """Pack items of sizes 1 to ``capacity``, minimizing the number of bins.

    The result is optimal unless the search exhausts its budget of ``effort`` candidate completions,
    and is never worse than best-fit decreasing.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    best, lower_bound, total_size = (
        best_fit_decreasing(sizes, capacity),
        bin_count_lower_bound(counts),
        sum(sizes),
    )
    search = _SearchState(counts, effort)

    def get_waste_budget() -> int:
        """Return the total waste of a packing with one bin fewer than the incumbent."""
        return (len(best) - 1) * capacity - total_size

    path: Bins = []
    waste_stack = [0]
    search_stack = [search.completions(get_waste_budget())]
    while search_stack and len(best) > lower_bound and search.effort >= 0:
        next_bin = next(search_stack[-1], None)
        if next_bin is None:
            del search_stack[-1], waste_stack[-1], path[-1:]
        elif (
            total_waste := waste_stack[-1] + capacity - sum(next_bin)
        ) > get_waste_budget():
            continue
        elif search.present:
            path.append(next_bin)
            waste_stack.append(total_waste)
            search_stack.append(search.completions(get_waste_budget() - total_waste))
        else:
            best = [*path, next_bin]
    return best
