"""Bin packing by bin completion (Korf, 2003), a branch-and-bound search.

Best-fit decreasing provides the initial solution. The search then fills one bin at a time, starting with the largest
remaining item and branching over that bin's *undominated* completions. A branch is pruned when its waste so far plus a
lower bound on future waste rules out saving a bin. Items of equal length are interchangeable, so only counts matter.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

Bin = tuple[int, ...]


class PackingResult(NamedTuple):
    """The item lengths in each bin, and whether the number of bins is proven optimal."""

    bins: list[Bin]
    is_optimal: bool


def pack_lengths(counts: Sequence[int], spare_steps: int) -> PackingResult:
    """Pack ``counts[n]`` items of each length n >= 1 into bins of capacity ``len(counts) - 1``.

    The step budget covers one descent plus ``spare_steps``. If it is exhausted, return the best solution so far.
    """
    search = _BinCompletionSearch(counts, steps=2 * sum(counts[:-1]) + spare_steps + 1)
    is_optimal = search.run()
    return PackingResult(search.best, is_optimal)


def best_fit_decreasing(counts: Sequence[int]) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that can hold it."""
    capacity = len(counts) - 1
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for length in range(capacity, 0, -1):
        for _ in range(counts[length]):
            if (index := bisect_left(residuals, length)) == len(residuals):
                residual = capacity
                bins.append(target_bin := [])
            else:
                target_bin = bins_by_residual[residual := residuals[index]].pop()
                if not bins_by_residual[residual]:
                    del residuals[index]
            target_bin.append(length)
            if not bins_by_residual[residual - length]:
                insort(residuals, residual - length)
            bins_by_residual[residual - length].append(target_bin)
    return [tuple(lengths) for lengths in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on waste: the space left by items over half the capacity, minus the items that fit there."""
    capacity = len(counts) - 1
    residuals = np.arange((capacity + 1) // 2)
    return int(
        np.cumsum(residuals * (counts[capacity - residuals] - counts[residuals])).max()
    )


class _BinCompletionSearch:
    """Branch-and-bound search state. Sets of lengths and subset sums are stored as integer bitmasks."""

    def __init__(self, counts: Sequence[int], steps: int):
        self.best = best_fit_decreasing(counts)
        self._capacity = len(counts) - 1
        self._steps = steps
        self._counts = np.array(counts)
        self._lengths = sum(1 << length for length, count in enumerate(counts) if count)
        self._total = sum(length * count for length, count in enumerate(counts))
        self._filled: list[Bin] = []
        self._wasted = 0

    def run(self) -> bool:
        """Try to improve ``best``. Return whether the search finished within the step budget."""
        for _ in range(self._counts[-1]):
            self._close((self._capacity,))
        stack = [self._completions()] if self._lengths else []
        while stack and self._steps > 0:
            self._steps -= 1
            if (completion := next(stack[-1], None)) is None:
                stack.pop()
            else:
                self._close(completion)
                if self._lengths:
                    stack.append(self._completions())
                    continue
                self.best = list(self._filled)
            if stack:
                self._reopen()
        return self._steps > 0

    def _spare_room(self) -> int:
        """Return the remaining waste budget for a solution that uses fewer bins than ``best``."""
        return (len(self.best) - 1) * self._capacity - self._total - self._wasted

    def _completions(self) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, fullest first, while they can still improve ``best``."""
        largest = self._lengths.bit_length() - 1
        bound = waste_lower_bound(self._counts)
        waste = -1
        if bound > self._spare_room():
            return
        if (preferred := self._with_plentiful_pair(largest)) and self._is_undominated(
            preferred
        ):
            yield preferred
        while (
            bound <= self._spare_room()
            and (waste := self._next_waste(largest, waste)) <= self._spare_room()
        ):
            for completion in self._fillings(
                (largest,), self._capacity - largest - waste
            ):
                if completion != preferred and self._is_undominated(completion):
                    yield completion
                    if max(bound, waste) > self._spare_room():
                        return

    def _with_plentiful_pair(self, largest: int) -> Bin:
        """Return a full bin of ``largest`` and two items, favouring abundant lengths. Trying it first saves short and
        rare lengths for the last bins, which could not be filled without them."""
        residual = self._capacity - largest
        shorter = np.arange(max(residual - largest, 1), residual // 2 + 1)
        if not len(shorter) or (residual < largest and self._counts[residual]):
            return ()
        length = int(
            shorter[
                np.argmax(
                    self._counts[shorter] * self._counts[residual - shorter] * shorter
                )
            ]
        )
        return largest, residual - length, length

    def _next_waste(self, largest: int, previous_waste: int) -> float:
        """Return the smallest achievable waste above ``previous_waste`` for a bin containing ``largest``."""
        residual = self._capacity - largest
        sums = self._sums((largest,), residual - previous_waste - 1)
        return residual - sums.bit_length() + 1 if sums else np.inf

    def _fillings(self, selected: Bin, remaining: int) -> Iterator[Bin]:
        """Yield each extension of ``selected`` that adds exactly ``remaining``, with items in non-increasing order."""
        if remaining == 0:
            yield selected
            return
        self._steps -= 1
        candidates = self._left_beside(selected) & _bitmask_up_to(
            min(selected[-1], remaining)
        )
        while candidates and self._steps > 0:
            length = candidates.bit_length() - 1
            candidates ^= 1 << length
            if self._sums((*selected, length), remaining - length) >> (
                remaining - length
            ):
                yield from self._fillings((*selected, length), remaining - length)

    def _sums(self, selected: Bin, max_sum: int) -> int:
        """Return subset sums up to ``max_sum`` of items that can follow ``selected``. Only the largest is guaranteed."""
        mask = _bitmask_up_to(max_sum)
        sums = 1 & mask
        candidates = self._lengths & mask & _bitmask_up_to(selected[-1])
        while candidates and not sums >> max_sum:
            length = candidates.bit_length() - 1
            candidates ^= 1 << length
            for _ in range(
                min(
                    self._counts.item(length) - selected.count(length),
                    max_sum // length,
                )
            ):
                sums |= (sums << length) & mask
        return sums

    def _is_undominated(self, completion: Bin) -> bool:
        """Check that the items are available and no other item can be added or replace a subset without more waste."""
        if any(
            completion.count(length) > self._counts[length]
            for length in set(completion)
        ):
            return False
        sums, replacements = 1, 0
        for length in completion[1:]:
            replacements |= (sums & ~1) << length
            sums |= sums << length
        for slack in range(1, self._capacity - sum(completion) + 1):
            replacements |= sums << slack
        return not replacements & self._left_beside(completion)

    def _left_beside(self, selected: Bin) -> int:
        exhausted = {
            length
            for length in selected
            if selected.count(length) == self._counts[length]
        }
        return self._lengths & ~sum(1 << length for length in exhausted)

    def _close(self, completion: Bin) -> None:
        self._lengths = self._left_beside(completion)
        self._filled.append(completion)
        self._wasted += self._capacity - sum(completion)
        for length in completion:
            self._counts[length] -= 1

    def _reopen(self) -> None:
        completion = self._filled.pop()
        self._wasted -= self._capacity - sum(completion)
        for length in completion:
            self._counts[length] += 1
            self._lengths |= 1 << length


def _bitmask_up_to(max_bit: int) -> int:
    return (1 << (max_bit + 1)) - 1
