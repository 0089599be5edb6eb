"""Suffix sorting for one block of text, using mergesort with polynomial hash comparisons.

Precomputed prefix hashes allow two substrings to be tested for equality in constant time. A binary search over these
tests finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order, so a comparison
takes logarithmic time regardless of repeat length. Hashes can collide, so the final order is verified against the bytes.

Every step is vectorized over many comparisons.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketloom.llm.arrays import run_bounds

HASH_BASE = 0x9E3779B97F4A7C15

_VERIFY_BATCH_SIZE = 256

Test = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _bisect(low: np.ndarray, high: np.ndarray, predicate: Test) -> np.ndarray:
    """For each search, return the first index from ``low`` to ``high`` where ``predicate(searches, indices)`` fails."""
    result = low.copy()
    searches = np.flatnonzero(low < high)
    low, high = low[searches], high[searches]
    while len(searches):
        middle = (low + high) >> 1
        go_right = predicate(searches, middle)
        low = np.where(go_right, middle + 1, low)
        high = np.where(go_right, high, middle)
        result[searches] = low
        active = np.flatnonzero(low < high)
        searches = searches[active]
        low = low[active]
        high = high[active]
    return result


class HashedText:
    """A byte array with its prefix hashes modulo 2**64. Suffixes are compared on their first ``depth`` bytes."""

    def __init__(self, content: np.ndarray, depth: int, base: int = HASH_BASE) -> None:
        self.content, self.depth = content, depth
        self._powers = np.cumprod(np.full(len(content), base, np.uint64))
        self._prefixes = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(self._powers * content, out=self._prefixes[1:])

    def _agreement(
        self, first: np.ndarray, second: np.ndarray
    ) -> Callable[[np.ndarray | int], np.ndarray]:
        """Return a prefix equality test for suffix pairs. Each hash is scaled by the other's power to align them."""
        prefixes = self._prefixes
        first_start_hash = prefixes[first]
        second_start_hash = prefixes[second]
        first_power = self._powers[first]
        second_power = self._powers[second]
        return lambda length: (
            (prefixes[first + length] - first_start_hash) * second_power
            == (prefixes[second + length] - second_start_hash) * first_power
        )

    def common_extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair of suffixes, capped at ``depth``."""
        lcp = self._agreement(first, second)(self.depth) * self.depth
        partial_matches = np.flatnonzero(
            (lcp == 0) & (self.content[first] == self.content[second])
        )
        if len(partial_matches):
            prefixes_equal = self._agreement(
                first[partial_matches], second[partial_matches]
            )
            lengths = np.zeros(len(partial_matches), np.int64)
            for exponent in reversed(range((self.depth - 1).bit_length())):
                lengths += (
                    prefixes_equal(np.minimum(lengths + 2**exponent, self.depth))
                    * 2**exponent
                )
            lcp[partial_matches] = lengths
        return lcp

    def in_order(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mismatch_offsets = np.minimum(
            self.common_extensions(first, second), self.depth - 1
        )
        return (
            self.content[first + mismatch_offsets]
            <= self.content[second + mismatch_offsets]
        )

    def _cuts(
        self,
        suffixes: np.ndarray,
        pivots: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        return _bisect(
            low,
            high,
            lambda searches, indices: self.in_order(
                suffixes[indices], pivots[searches]
            ),
        )

    def _merge(
        self,
        suffixes: np.ndarray,
        starts: np.ndarray,
        middles: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Merge pairs of sorted runs by repeatedly splitting both at the insertion point of the right run's median."""
        merged = np.full_like(suffixes, -1)
        is_unplaced = np.ones(len(suffixes), bool)
        ranges = np.array([starts, middles, middles, ends, middles])
        while ranges.size:
            left_low, left_high, right_low, right_high, middle = ranges
            median = (right_low + right_high) >> 1
            split = self._cuts(suffixes, suffixes[median], left_low, left_high)
            merged[split + median - middle], is_unplaced[median] = (
                suffixes[median],
                False,
            )
            lower = np.compress(
                right_low < median, [left_low, split, right_low, median, middle], axis=1
            )
            upper = np.compress(
                median + 1 < right_high,
                [split, left_high, median + 1, right_high, middle],
                axis=1,
            )
            ranges = np.hstack([lower, upper])
        merged[merged < 0] = suffixes[is_unplaced]
        return merged

    def mergesort(self, suffixes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Sort the suffixes within each run of equal ``buckets``. Runs that are already in order are not merged."""
        bounds = run_bounds(buckets)
        starts = np.arange(len(suffixes))
        bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
        ranks = starts - np.repeat(bounds[:-1], np.diff(bounds))
        width = 1
        while len(
            paired := np.flatnonzero(
                (ranks & width == 0) & (starts + width < bucket_ends)
            )
        ):
            starts = starts[paired]
            ranks = ranks[paired]
            bucket_ends = bucket_ends[paired]
            middles = starts + width
            ends = np.minimum(starts + 2 * width, bucket_ends)
            unsorted = np.flatnonzero(
                ~self.in_order(suffixes[middles - 1], suffixes[middles])
            )
            if len(unsorted):
                suffixes = self._merge(
                    suffixes, starts[unsorted], middles[unsorted], ends[unsorted]
                )
            width *= 2
        return suffixes


def _compare_bytes(
    content: np.ndarray, first: np.ndarray, second: np.ndarray, depth: int
) -> np.ndarray:
    """Return the byte difference at the first mismatch of each suffix pair, or 0 if they match up to ``depth``."""
    windows = sliding_window_view(content, depth)
    mismatch_offsets = np.zeros_like(first)
    for start in range(0, len(first), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        mismatch_offsets[batch] = (
            windows[first[batch]] != windows[second[batch]]
        ).argmax(axis=1)
    return (
        content[first + mismatch_offsets].astype(np.int16)
        - content[second + mismatch_offsets]
    )


def suffix_array(
    content: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``suffixes`` sorted by bucket and first ``depth`` bytes, and a mask of ties between adjacent suffixes.

    Requires at least one suffix, and each must be at least ``depth`` bytes long. The result is exact: if a hash
    collision corrupts the sort, the block is re-sorted by its raw bytes.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    text = HashedText(content, depth, base)
    buckets = buckets[bucket_order]
    suffixes = text.mergesort(suffixes[bucket_order], buckets)
    same_bucket = buckets[:-1] == buckets[1:]
    ties = same_bucket.copy()
    pairs = np.flatnonzero(same_bucket)
    ties[pairs] = text.common_extensions(suffixes[pairs], suffixes[pairs + 1]) == depth

    differences = _compare_bytes(content, suffixes[pairs], suffixes[pairs + 1], depth)
    if np.where(ties[pairs], differences != 0, differences >= 0).any():
        windows = np.ndarray(len(content) - depth + 1, f"S{depth}", content, strides=1)
        suffixes = suffixes[np.lexsort((windows[suffixes], buckets))]
        ties[pairs] = (
            _compare_bytes(content, suffixes[pairs], suffixes[pairs + 1], depth) == 0
        )
    return suffixes, ties
