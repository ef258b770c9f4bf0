"""Bin packing by bin completion (Korf 2002): branch and bound over whole bins, seeded with a best-fit solution."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

Bins = list[list[int]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: Bins = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(bins_by_free_space, (size, 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(position)
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total size plus unavoidable waste in bins with large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carry += small_sizes.pop()
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def _iter_completions(
    sizes: list[int], free_space: int, max_waste: int
) -> Iterator[list[int]]:
    """Yield distinct subsets of ascending ``sizes`` that fill ``free_space`` to within ``max_waste``, fullest first."""
    # Bit s of subset_sums[i] is set if a subset of the first i sizes sums to s, which prunes infeasible branches.
    subset_sums, mask = [1], (2 << free_space) - 1
    for size in sizes:
        reachable = (subset_sums[-1] | subset_sums[-1] << size) & mask
        subset_sums.append(
            subset_sums[-1] if reachable == subset_sums[-1] else reachable
        )
    for target in range(free_space, max(free_space - max_waste, 0) - 1, -1):
        stack = [([], target, len(sizes))]
        while stack:
            selected, remaining, end = stack.pop()
            end = bisect_right(sizes, remaining, hi=end)
            if not remaining:
                yield selected
            elif subset_sums[end] >> remaining & 1:
                index = end - 1
                while not subset_sums[index] >> (remaining - sizes[index]) & 1:
                    index -= 1
                stack.append((selected, remaining, bisect_left(sizes, sizes[index])))
                stack.append(
                    ([*selected, sizes[index]], remaining - sizes[index], index)
                )


def _is_dominated(completion: list[int], sizes: list[int], slack: int) -> bool:
    """Check whether an excluded item could be added, or replace selected items of equal or smaller total size."""
    subset_sums, multi_item_sums = set(), set()
    for size in completion:
        multi_item_sums |= {total + size for total in subset_sums}
        subset_sums |= multi_item_sums | {size}
    selected_counts = Counter(completion)
    for total in {0, *subset_sums}:
        min_size = total if total in multi_item_sums else total + 1
        n_available = bisect_right(sizes, total + slack) - bisect_left(sizes, min_size)
        if n_available > sum(
            count
            for size, count in selected_counts.items()
            if min_size <= size <= total + slack
        ):
            return True
    return False


class _BinCompletionSearch:
    """Depth-first search in which each level completes the bin containing the largest remaining item."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_fillings: int) -> None:
        self._stock = sorted(sizes)
        self._capacity = capacity
        self._budget = max_fillings
        self._total = sum(sizes)
        self.best = best_fit_decreasing(sizes, capacity)

    def _spare(self, waste: int) -> int:
        """Return the additional waste allowed in a solution that uses fewer bins than the current best."""
        return (len(self.best) - 1) * self._capacity - self._total - waste

    def _completions(self, waste: int) -> Iterator[tuple[list[int], int]]:
        """Yield each undominated bin and the cumulative waste, removing its items from ``_stock`` until resumed."""
        largest = self._stock.pop()
        free_space = self._capacity - largest
        candidates = self._stock[: bisect_right(self._stock, free_space)]
        for completion in _iter_completions(candidates, free_space, self._spare(waste)):
            self._budget -= 1
            slack = free_space - sum(completion)
            if self._budget < 0 or slack > self._spare(waste):
                break
            if not _is_dominated(completion, candidates, slack):
                for size in completion:
                    del self._stock[bisect_left(self._stock, size)]
                yield [largest, *completion], waste + slack
                for size in completion:
                    insort(self._stock, size)
        self._stock.append(largest)

    def run(self) -> Bins:
        lower_bound = bin_count_lower_bound(self._stock, self._capacity)
        bins: Bins = []
        stack = [self._completions(0)]
        while stack and len(self.best) > lower_bound and self._budget > 0:
            del bins[len(stack) - 1 :]
            if (bin_and_waste := next(stack[-1], None)) is None:
                stack.pop()
                continue
            bins.append(bin_and_waste[0])
            if self._stock:
                stack.append(self._completions(bin_and_waste[1]))
            else:
                self.best = list(bins)
        return self.best


def pack_sizes(sizes: Sequence[int], capacity: int, max_fillings: int) -> Bins:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_fillings`` bin completions.

    The result is never worse than best-fit decreasing, and is optimal if the search ends before reaching the limit.
    """
    return _BinCompletionSearch(sizes, capacity, max_fillings).run()
