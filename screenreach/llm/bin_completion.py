"""Branch-and-bound bin packing of the item lengths within a single task.

The search follows Korf, "A new algorithm for optimal bin packing" (2002). It fills one bin at a
time, starting from the largest remaining item, and tries only undominated completions. A branch is
pruned once it wastes too much to beat the best known solution, which best-fit decreasing seeds.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(lengths: list[int], capacity: int) -> Bins:
    """Place each item, longest first, into the fullest bin with enough free space."""
    bins: Bins = []
    bins_by_free_space: dict[int, Bins] = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        # Bit r of ``free_space_mask`` is set if some bin has exactly r tokens of free space.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


class _BinCompletionSearch:
    """Search state: the unpacked items and the remaining step budget."""

    def __init__(self, lengths: list[int], capacity: int, steps: int) -> None:
        self.capacity, self.steps = capacity, steps
        self.sizes = np.arange(capacity + 1)
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.present = sum(1 << length for length in set(lengths))
        self.volume = sum(lengths)

    def take(self, lengths: list[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.present ^= 1 << length
        self.volume -= sum(lengths)

    def put_back(self, lengths: list[int]) -> None:
        for length in lengths:
            self.counts[length] += 1
            self.present |= 1 << length
        self.volume += sum(lengths)

    def bins_needed(self) -> int:
        """Return a lower bound from the remaining volume plus the waste that long items force."""
        half = (self.capacity + 1) // 2
        forced_waste = np.cumsum(
            (self.counts[::-1][:half] - self.counts[:half]) * self.sizes[:half]
        )
        return -(-(self.volume + int(forced_waste.max())) // self.capacity)

    def _subsets(
        self, total: int, max_length: int, cum_volumes: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield multisets of lengths up to ``max_length`` that sum to ``total``, longest first."""
        if not total:
            yield []
        candidate_mask = self.present & ((2 << min(total, max_length)) - 1)
        while candidate_mask and self.steps > 0:
            self.steps -= 1
            length = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << length
            if cum_volumes[length] < total:
                return
            for count in range(min(self.counts[length], total // length), 0, -1):
                for rest in self._subsets(
                    total - count * length, length - 1, cum_volumes
                ):
                    yield [length] * count + rest

    def _dominated(self, completion: list[int], waste: int) -> bool:
        """Return whether an unpacked item could be added, or replace a shorter item or several."""
        single_item_sums = multi_item_sums = 0
        for length in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << length
            single_item_sums |= 1 << length
        dominating_mask = multi_item_sums
        subset_sums = 1 | single_item_sums | multi_item_sums
        for extra in range(1, waste + 1):
            dominating_mask |= subset_sums << extra
        self.take(completion)
        unpacked_mask = self.present
        self.put_back(completion)
        return bool(dominating_mask & unpacked_mask)

    def completions(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins that contain the largest item, in order of increasing waste.

        A yielded bin's items stay removed from the search state until the generator resumes.
        """
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        self.take([largest])
        cum_volumes = np.cumsum(
            self.counts[: free_space + 1] * self.sizes[: free_space + 1]
        )
        for waste in range(
            max(free_space - int(cum_volumes[-1]), 0), min(free_space, max_waste) + 1
        ):
            for completion in self._subsets(free_space - waste, largest, cum_volumes):
                self.steps -= len(completion)
                if not self._dominated(completion, waste):
                    self.take(completion)
                    yield [largest, *completion]
                    self.put_back(completion)
        self.put_back([largest])


def pack_bins(lengths: list[int], capacity: int, steps: int) -> Bins:
    """Pack lengths from 1 to ``capacity`` into the fewest bins found within the ``steps`` budget.

    The result is optimal if the search completes, and never worse than best-fit decreasing.
    """
    best = best_fit_decreasing(lengths, capacity)
    if not lengths:
        return best
    search = _BinCompletionSearch(lengths, capacity, steps)
    lower_bound = search.bins_needed()
    partial: Bins = []
    deepest_partial: Bins = []

    def expand_node() -> Iterator[list[int]]:
        return search.completions(
            (len(best) - 1 - len(partial)) * capacity - search.volume
        )

    stack = [expand_node()]
    while stack and len(best) > lower_bound and search.steps > 0:
        search.steps -= 1
        del partial[len(stack) - 1 :]
        next_bin = next(stack[-1], None)
        if next_bin is None:
            stack.pop()
            if len(partial) > len(deepest_partial):
                deepest_partial = list(partial)
            continue
        partial.append(next_bin)
        if len(partial) + search.bins_needed() < len(best):
            if search.volume:
                stack.append(expand_node())
            else:
                best = list(partial)

    # The search may have stalled on a good partial solution, so complete it with best fit.
    if len(best) > lower_bound:
        prefix = max(deepest_partial, partial, key=len)
        remaining = _BinCompletionSearch(lengths, capacity, 0)
        remaining.take([length for packed_bin in prefix for length in packed_bin])
        suffix = best_fit_decreasing(
            np.repeat(remaining.sizes, remaining.counts).tolist(), capacity
        )
        best = min(best, prefix + suffix, key=len)
    return best
