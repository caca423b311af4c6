"""Sort the suffixes within a task using mergesort and polynomial prefix hashes.

A binary search over prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next symbol
determines their order, so each comparison takes logarithmic time. Because hashes can collide, adjacent sorted
suffixes are then verified symbol by symbol. If verification fails, the sort is retried with a different base.
"""

import random

import numpy as np

from sievehouse.llm.common.tasks import positions_in_runs

MODULUS = 2**31 - 1


def sort_suffixes(
    suffixes: np.ndarray, buckets: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted within ``buckets``, and each entry's LCP length with its predecessor.

    Each row of ``suffixes`` holds one suffix, truncated or zero-padded to the comparison depth.
    The first entry of each bucket has an LCP length of -1.
    """
    rng = random.Random(0)
    while True:
        hashed = _HashedSuffixes(suffixes, rng.randrange(2, modulus), modulus)
        order = _mergesort(hashed, buckets)
        successor_indices = (
            np.flatnonzero(buckets[order][1:] == buckets[order][:-1]) + 1
        )
        previous = order[successor_indices - 1]
        current = order[successor_indices]
        lcp = np.full(len(order), -1, np.int32)
        lcp[successor_indices] = hashed.common_extension(previous, current)
        if _verify_suffix_order(
            suffixes[previous], suffixes[current], lcp[successor_indices]
        ):
            return order, lcp


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int, modulus: int):
        self._symbols = suffixes
        self._depth = suffixes.shape[1]
        terms = suffixes * np.array(
            [pow(base, exponent, modulus) for exponent in range(self._depth)], np.uint64
        )
        np.cumsum(terms, axis=1, out=terms)
        terms %= np.uint64(modulus)
        # Column i is the hash of the first i + 1 symbols.
        self._prefix_hashes = terms.astype(np.uint32)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.full(len(a), self._depth)
        unequal = np.flatnonzero(
            self._prefix_hashes[a, -1] != self._prefix_hashes[b, -1]
        )
        a, b = a[unequal], b[unequal]
        low = np.zeros(len(a), np.int64)
        high = np.full(len(a), self._depth - 1)
        for _ in range((self._depth - 1).bit_length()):
            middle = (low + high) >> 1
            hashes_match = (
                self._prefix_hashes[a, middle] == self._prefix_hashes[b, middle]
            )
            low = np.where(hashes_match, middle + 1, low)
            high = np.where(hashes_match, high, middle)
        lcp[unequal] = low
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mismatch_pos = np.minimum(self.common_extension(a, b), self._depth - 1)
        return self._symbols[a, mismatch_pos] <= self._symbols[b, mismatch_pos]


def _mergesort(suffixes: _HashedSuffixes, buckets: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, vectorizing all merges of the same width across buckets."""
    order = np.argsort(buckets, kind="stable")
    _, starts, sizes = np.unique(buckets[order], return_index=True, return_counts=True)
    width = 1
    while (unsorted := sizes > width).any():
        starts, sizes = starts[unsorted], sizes[unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        left_starts = np.repeat(starts, n_merges) + 2 * width * positions_in_runs(
            n_merges
        )
        n_right = np.minimum(
            np.repeat(starts + sizes, n_merges) - left_starts - width, width
        )
        needs_merge = ~suffixes.in_order(
            order[left_starts + width - 1], order[left_starts + width]
        )
        _merge(suffixes, order, left_starts[needs_merge], width, n_right[needs_merge])
        width *= 2
    return order


def _merge(
    suffixes: _HashedSuffixes,
    order: np.ndarray,
    starts: np.ndarray,
    width: int,
    n_right: np.ndarray,
) -> None:
    """Merge each run of ``width`` entries at ``starts`` with the following ``n_right`` entries, in place."""
    left_start = np.repeat(starts, n_right)
    rank = positions_in_runs(n_right)
    right_entries = order[left_start + width + rank]
    left_entries = order[(starts[:, None] + np.arange(width)).ravel()]
    insert_pos, step = left_start, width
    while step:
        probe = np.minimum(insert_pos + step, left_start + width)
        insert_pos = np.where(
            suffixes.in_order(order[probe - 1], right_entries), probe, insert_pos
        )
        step //= 2
    # The running maximum keeps the result a valid permutation after a hash collision; otherwise it is a no-op.
    right_slots = np.maximum.accumulate(insert_pos) + rank
    is_free = np.zeros(len(order), bool)
    is_free[np.repeat(starts, width + n_right) + positions_in_runs(width + n_right)] = (
        True
    )
    is_free[right_slots] = False
    order[right_slots], order[is_free] = right_entries, left_entries


def _verify_suffix_order(
    previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
) -> bool:
    differs = previous != current
    rows = np.arange(len(previous))
    mismatch_pos = differs.argmax(axis=1)
    exact_lcp = np.where(differs[rows, mismatch_pos], mismatch_pos, previous.shape[1])
    return (
        np.array_equal(lcp, exact_lcp)
        and (previous[rows, mismatch_pos] <= current[rows, mismatch_pos]).all()
    )
