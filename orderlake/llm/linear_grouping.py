"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a length histogram.

Large items are sorted into groups of equal cardinality and rounded up to the group's maximum
length. A linear program finds the optimal mix of bin configurations for these few sizes. The actual
items then replace the rounded ones, and the remaining items are packed by best-fit decreasing.

Identically packed bins are run-length encoded, so running time and plan size depend on the capacity
rather than the number of items.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import counts_to_offsets
from orderlake.llm.configurations import solve_configuration_lp


class PackingPlan(NamedTuple):
    """Maps items to bins by their zero-based rank in ascending order of length.

    Entry ``i`` assigns equal-length items, starting at rank ``first_ranks[i]``, to consecutive bins
    starting at ``first_bins[i]``. Each bin gets ``per_bin[i]`` items, beginning at ``offsets[i]``.
    """

    bins: int
    first_ranks: np.ndarray
    first_bins: np.ndarray
    per_bin: np.ndarray
    offsets: np.ndarray

    def places(
        self, ranks: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and its offset within that bin."""
        entry = np.searchsorted(self.first_ranks, ranks, "right") - 1
        bin_delta, slot_index = np.divmod(
            ranks - self.first_ranks[entry], self.per_bin[entry]
        )
        return (
            self.first_bins[entry] + bin_delta,
            self.offsets[entry] + slot_index * lengths,
        )


def plan_packing(
    histogram: np.ndarray, large_share: float, num_groups: int
) -> PackingPlan:
    """Plan the packing of ``histogram[n]`` items of each length n; the last index is the capacity.

    Items longer than ``large_share`` of the capacity are large, and are split into at most
    ``num_groups`` groups. Items that fill a bin exactly are excluded from the linear program.
    """
    capacity = len(histogram) - 1
    packer = _Packer(histogram)
    first_large = packer.first_rank_of(min(int(large_share * capacity) + 1, capacity))
    first_full = packer.first_rank_of(capacity)
    num_large = first_full - first_large
    bounds = np.unique(
        [first_large + num_large * g // num_groups for g in range(num_groups + 1)]
    )
    sizes = np.array([packer.length_at(end - 1) for end in bounds[1:]], np.int64)
    pending = [
        range(start, end) for start, end in zip(bounds[:-1], bounds[1:], strict=True)
    ]

    solution = solve_configuration_lp(sizes, np.diff(bounds), capacity)
    for counts, lp_bins in zip(*solution, strict=True):
        group_ids = np.flatnonzero(counts)
        num_bins = min(
            int(lp_bins + 1e-6), *(len(pending[g]) // int(counts[g]) for g in group_ids)
        )
        slots = []
        for group in np.repeat(group_ids, counts[group_ids])[::-1]:
            slots.append(pending[group][:num_bins])
            pending[group] = pending[group][num_bins:]
        packer.substitute(slots)

    full_ranks = range(first_full, packer.first_rank_of(capacity + 1))
    for ranks in reversed([range(first_large), *pending, full_ranks]):
        packer.best_fit(ranks)
    return packer.plan()


class _Packer:
    """Builds a packing plan, tracking runs of consecutive bins by their free space."""

    def __init__(self, histogram: np.ndarray):
        self._capacity = len(histogram) - 1
        self._first_ranks = counts_to_offsets(histogram).tolist()
        self._bins = 0
        self._runs: dict[int, list[range]] = defaultdict(list)
        self._rooms: list[int] = []
        self._entries: list[tuple[int, int, int, int]] = []

    def first_rank_of(self, length: int) -> int:
        return self._first_ranks[length]

    def length_at(self, rank: int) -> int:
        return bisect.bisect_right(self._first_ranks, rank) - 1

    def substitute(self, slots: list[range]) -> None:
        """Fill new bins with one item from each of the equal-sized rank ranges in ``slots``."""
        while slots[0]:
            count = min(len(self._of_first_length(slot)) for slot in slots)
            bins = self._open(count)
            free_space = self._capacity
            for slot in slots:
                free_space = self._put(slot.start, bins, free_space, per_bin=1)
            self._keep(bins, free_space)
            slots = [slot[count:] for slot in slots]

    def best_fit(self, ranks: range) -> None:
        """Assign each item, longest first, to the fullest bin it fits in (best-fit decreasing)."""
        while ranks:
            length = self.length_at(ranks[-1])
            same_length_ranks = range(
                max(ranks.start, self.first_rank_of(length)), ranks.stop
            )
            bins, free_space = self._take_tightest(length)
            per_bin = min(free_space // length, len(same_length_ranks))
            bins_needed = len(same_length_ranks) // per_bin
            bins = bins or self._open(bins_needed)
            used_bins = bins[:bins_needed]
            ranks = ranks[: len(ranks) - len(used_bins) * per_bin]
            self._keep(bins[bins_needed:], free_space)
            self._keep(used_bins, self._put(ranks.stop, used_bins, free_space, per_bin))

    def plan(self) -> PackingPlan:
        entries = np.array(sorted(self._entries), np.int64).reshape(-1, 4)
        return PackingPlan(self._bins, *entries.T.copy())

    def _of_first_length(self, ranks: range) -> range:
        return ranks[
            : self.first_rank_of(self.length_at(ranks.start) + 1) - ranks.start
        ]

    def _open(self, count: int) -> range:
        self._bins += count
        return range(self._bins - count, self._bins)

    def _put(self, first_rank: int, bins: range, free_space: int, per_bin: int) -> int:
        """Append a plan entry and return the remaining free space per bin."""
        self._entries.append(
            (first_rank, bins.start, per_bin, self._capacity - free_space)
        )
        return free_space - per_bin * self.length_at(first_rank)

    def _keep(self, bins: range, free_space: int) -> None:
        if bins and free_space:
            if not self._runs[free_space]:
                bisect.insort(self._rooms, free_space)
            self._runs[free_space].append(bins)

    def _take_tightest(self, length: int) -> tuple[range, int]:
        """Pop the best-fitting run with its free space, or return no bins and the full capacity."""
        index = bisect.bisect_left(self._rooms, length)
        if index == len(self._rooms):
            return range(0), self._capacity
        free_space = self._rooms[index]
        bins = self._runs[free_space].pop()
        if not self._runs[free_space]:
            del self._rooms[index]
        return bins, free_space
