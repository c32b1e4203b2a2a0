"""Bin packing by bin completion (Korf, 2002), on a length histogram instead of individual items.

The problem size depends only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np

SEARCH_STEPS = 20_000

# The contents of one bin as (length, count) pairs.
BinPattern = tuple[tuple[int, int], ...]


class BinGroup(NamedTuple):
    """A packing pattern and the number of bins that use it."""

    filling: BinPattern
    repeats: int


def bin_count(plan: list[BinGroup]) -> int:
    """Return the total number of bins in a plan."""
    return sum(group.repeats for group in plan)


def plan_bins(
    histogram: Mapping[int, int], capacity: int, search_steps: int = SEARCH_STEPS
) -> list[BinGroup]:
    """Pack a histogram of item lengths (1 to ``capacity``), minimizing the number of bins.

    The plan is optimal if the search finishes within ``search_steps`` candidate patterns.
    Otherwise it is the best plan found, which is never worse than best-fit decreasing.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return _BranchAndBoundSearch(counts, search_steps).best_plan()


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Pack items longest first, placing each in the fullest bin that can fit it."""
    capacity = len(counts) - 1
    residuals = []
    groups_by_residual = defaultdict(list)

    def add_group(residual: int, pattern: BinPattern, repeats: int) -> None:
        if pattern and repeats:
            insort(residuals, residual)
            groups_by_residual[residual].append(BinGroup(pattern, repeats))

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            residual, (pattern, repeats) = capacity, BinGroup((), remaining)
            if (best_fit_idx := bisect_left(residuals, length)) < len(residuals):
                residual = residuals.pop(best_fit_idx)
                pattern, repeats = groups_by_residual[residual].pop()
            copies = min(residual // length, remaining)
            bins_used = min(repeats, remaining // copies)
            add_group(residual, pattern, repeats - bins_used)
            add_group(
                residual - copies * length, (*pattern, (length, copies)), bins_used
            )
            remaining -= bins_used * copies
    return [
        group
        for residual in sorted(groups_by_residual)
        for group in groups_by_residual[residual]
    ]


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each node completes the bin of the longest remaining item."""

    def __init__(self, counts: np.ndarray, max_steps: int):
        self.counts, self.steps = counts, max_steps
        self.capacity = len(counts) - 1

    def best_plan(self) -> list[BinGroup]:
        incumbent = best_fit_decreasing(self.counts)
        upper_bound = bin_count(incumbent)
        lower_bound = self._bins_needed()
        path = []
        branch_stack = []
        branch_idx = 0
        used = 0
        while upper_bound > lower_bound:
            needed = self._bins_needed()
            if not needed or self.steps <= 0:
                incumbent = min(
                    incumbent, path + best_fit_decreasing(self.counts), key=bin_count
                )
                upper_bound = bin_count(incumbent)
                if self.steps <= 0:
                    break
            branches = (
                self._branches(upper_bound - 1 - used)
                if used + needed < upper_bound
                else ()
            )
            if group := next(islice(branches, branch_idx, None), None):
                path.append(group)
                branch_stack.append(branch_idx)
                branch_idx, used = 0, used + self._take(group, 1)
            elif path:
                branch_idx = branch_stack.pop() + 1
                used = used + self._take(path.pop(), -1)
            else:
                break
        return incumbent

    def _take(self, group: BinGroup, sign: int) -> int:
        for length, copies in group.filling:
            self.counts[length] -= sign * copies * group.repeats
        return sign * group.repeats

    def _volume(self) -> int:
        return int(self.counts @ np.arange(self.capacity + 1))

    def _bins_needed(self) -> int:
        """Return a lower bound on the bin count, including unavoidable waste beside long items."""
        residuals = np.arange((self.capacity + 1) // 2)
        waste = np.cumsum(
            residuals
            * (self.counts[self.capacity - residuals] - self.counts[residuals])
        )
        return -(-(self._volume() + int(waste.max())) // self.capacity)

    def _branches(self, bins_left: int) -> Iterator[BinGroup]:
        """Yield undominated patterns, fullest first, each with maximum repeats and then with 1."""
        longest = int(np.flatnonzero(self.counts)[-1])
        residual = self.capacity - longest
        other_counts = self.counts[: residual + 1] - (
            np.arange(residual + 1) == longest
        )
        completions = _Completions(other_counts)
        for waste in range(
            min(residual, bins_left * self.capacity - self._volume()) + 1
        ):
            for subset in completions.summing_to(residual - waste):
                self.steps -= 1
                if self.steps <= 0:
                    return
                if not completions.dominated(subset, waste):
                    subset[longest] = subset.get(longest, 0) + 1
                    pattern = tuple(sorted(subset.items(), reverse=True))
                    max_repeats = min(
                        int(self.counts[length]) // copies for length, copies in pattern
                    )
                    yield from (
                        BinGroup(pattern, repeats)
                        for repeats in dict.fromkeys([max_repeats, 1])
                    )


class _Completions:
    """Enumerates ways to fill a bin's residual capacity. Subset sums are stored as int bitsets."""

    def __init__(self, counts: np.ndarray):
        residual = len(counts) - 1
        self._counts = counts
        self._lengths = np.flatnonzero(counts).tolist()
        # Subset sums for each prefix of the sorted lengths, until longer lengths add no new sums.
        self._sums = [1]
        full_mask = (2 << residual) - 1
        for length in self._lengths:
            if self._sums[-1] >> length == full_mask >> length:
                break
            copies = min(int(counts[length]), residual // length)
            self._sums.append(
                _extend_subset_sums(self._sums[-1], length, copies) & full_mask
            )

    def summing_to(
        self, target: int, num_lengths: int | None = None
    ) -> Iterator[dict[int, int]]:
        """Yield multisets of the ``num_lengths`` shortest lengths that sum to ``target``.

        Longer items are tried first.
        """
        if not target:
            yield {}
            return
        for idx in reversed(
            range(bisect_left(self._lengths, target + 1, hi=num_lengths))
        ):
            if not self._can_make(target, idx + 1):
                return
            length = self._lengths[idx]
            for copies in range(
                min(int(self._counts[length]), target // length), 0, -1
            ):
                if self._can_make(target - copies * length, idx):
                    for rest in self.summing_to(target - copies * length, idx):
                        yield {length: copies, **rest}

    def dominated(self, subset: dict[int, int], waste: int) -> bool:
        """Check whether one unused item can replace items in ``subset`` without adding waste."""
        unused = int.from_bytes(
            np.packbits(self._counts > 0, bitorder="little").tobytes(), "little"
        )
        sums, multi_item_sums = 1, 0
        for length, copies in subset.items():
            if copies == self._counts[length]:
                unused ^= 1 << length
            partial_sums = _extend_subset_sums(sums, length, copies - 1)
            multi_item_sums |= (partial_sums & ~1) << length
            sums = partial_sums | partial_sums << length
        larger_sums = _extend_subset_sums(sums << 1, 1, waste - 1) if waste else 0
        return bool(unused & (multi_item_sums | larger_sums))

    def _can_make(self, target: int, num_lengths: int) -> bool:
        return bool(self._sums[min(num_lengths, len(self._sums) - 1)] >> target & 1)


def _extend_subset_sums(sums: int, length: int, copies: int) -> int:
    """Extend a subset-sum bitset with up to ``copies`` items of the given length."""
    step = 1
    while copies > 0:
        sums |= sums << length * min(step, copies)
        copies, step = copies - step, 2 * step
    return sums
