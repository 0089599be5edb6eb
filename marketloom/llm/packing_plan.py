"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

The input has one count per possible length, and sequences with the same pattern are processed together, so neither
the running time nor the plan size grows with the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout of (length, copies) ``runs``, the number of ``sequences`` using it, and the unfilled ``gap`` in each."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


class SubsetSumIndex:
    """Track the available pieces and the number of ways to reach each sum with one, two or three of them.

    Sums never exceed the capacity, so they serve directly as array indices. The table of combinations only needs
    updating when few pieces of a length remain.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = np.zeros_like(counts)
        self.ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, len(counts)), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(counts):
            self.add(length, counts[length])

    def add(self, length: int, delta: int) -> None:
        """Adjust the number of available pieces of ``length`` by ``delta``, which may be negative."""
        if (
            min(self.counts[length], self.counts[length] + delta)
            >= MAX_COMPLEMENT_PIECES
        ):
            self.counts[length] += delta
            return
        sizes = range(1, MAX_COMPLEMENT_PIECES + 1)
        for size in sizes:
            self.ways[size] -= self._ways_using(length, size)
        self.counts[length] += delta
        for size in reversed(sizes):
            self.ways[size] += self._ways_using(length, size)

    def _ways_using(self, length: int, size: int) -> np.ndarray:
        """Count the ``size``-piece combinations per sum that use ``length``, assuming smaller sizes exclude it."""
        ways = np.zeros_like(self.ways[size])
        for copies in range(1, min(size, self.counts[length]) + 1):
            ways[copies * length :] += self.ways[size - copies, : -copies * length]
        return ways

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the lengths of the fewest available pieces (up to three) that sum to ``gap``, or None."""
        sizes = np.flatnonzero(self.ways[:, gap])
        return self._combination(gap, sizes[0]) if len(sizes) else None

    def _combination(
        self, total: int, size: int, chosen: tuple[int, ...] = ()
    ) -> tuple[int, ...] | None:
        """Find the combination that maximises the minimum piece length, saving short pieces for small gaps."""
        if not size:
            return chosen
        candidates = np.arange(total // size, max(chosen, default=1) - 1, -1)
        for length in candidates[
            (self.counts[candidates] > 0)
            & (self.ways[size - 1, total - candidates] > 0)
        ]:
            if self.counts[length] > chosen.count(length):
                if combination := self._combination(
                    total - length, size - 1, (*chosen, int(length))
                ):
                    return combination
        return None


def _fill_gap(index: SubsetSumIndex, length: int, gap: int) -> Counter:
    """Return piece counts by length that fill ``gap`` with copies of ``length`` plus an exact complement.

    ``length`` is the longest available length. Tries fewer copies first, and falls back to as many as fit if no exact
    complement is found.
    """
    max_copies = min(gap // length, int(index.counts[length]))
    for copies in range(max(1, gap // length - MAX_COMPLEMENT_PIECES), max_copies + 1):
        index.add(length, -copies)
        complement = index.complement(gap - copies * length)
        index.add(length, copies)
        if complement is not None:
            return Counter({length: copies}) + Counter(complement)
    return Counter({length: max_copies})


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[length]`` pieces of each length from 1 to the capacity, ``len(counts) - 1``.

    Uses best-fit decreasing: the longest remaining piece goes into the smallest open gap that fits it, or starts a new
    sequence. The leftover space is filled with an exact complement if one exists, and otherwise stays open.
    """
    index, patterns = SubsetSumIndex(counts), []
    while len(available := np.flatnonzero(index.counts)):
        longest = int(available[-1])
        best_fit = bisect_left(patterns, (longest,))
        target = (
            patterns.pop(best_fit)
            if best_fit < len(patterns)
            else PackingPattern(len(counts) - 1, (), math.inf)
        )
        new_runs = _fill_gap(index, longest, target.gap).items()
        num_sequences = min(
            target.sequences,
            *(int(index.counts[length]) // copies for length, copies in new_runs),
        )
        for length, copies in new_runs:
            index.add(length, -copies * num_sequences)
        gap = target.gap - sum(length * copies for length, copies in new_runs)
        insort(patterns, PackingPattern(gap, (*target.runs, *new_runs), num_sequences))
        if target.runs and target.sequences > num_sequences:
            insort(
                patterns, target._replace(sequences=target.sequences - num_sequences)
            )
    return patterns
