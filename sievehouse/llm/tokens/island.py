"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. A *packing* maps each item to its bin ID; items are indexed by decreasing length.
"""

from bisect import bisect_left, insort
from itertools import count

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 24
_MAX_DISSOLVED_BINS = 12


class Island:
    """A population of packings of the same items. Evolution is deterministic given the same arguments."""

    def __init__(
        self,
        lengths: np.ndarray,
        capacity: int,
        packings: list[np.ndarray],
        size: int,
        seed: list[int],
    ):
        self._lengths = lengths
        self._capacity = capacity
        self._size = size
        self._draws = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )
        self._by_cost = {}
        for packing in sorted(packings, key=np.ndarray.tobytes):
            self._admit(packing)
        if not packings:
            self._settle()

    @property
    def packings(self) -> list[np.ndarray]:
        """The population sorted by cost, best first."""
        return [self._by_cost[cost] for cost in sorted(self._by_cost)]

    @property
    def best_cost(self) -> tuple[int, int]:
        return min(self._by_cost)

    def evolve(self, n_offspring: int) -> None:
        """Generate offspring to replace higher-cost packings. Stop early if the bin count reaches its lower bound."""
        for _ in range(n_offspring):
            if self.best_cost[0] == self._fewest_bins:
                return
            population = self.packings
            recipient, donor = (
                population[self._draws.integers(len(population), size=2).min()]
                for _ in range(2)
            )
            self._admit(self.cross(recipient, donor))

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover: inject well-filled ``donor`` bins into ``recipient`` and best-fit the displaced items.

        Recipient bins that contain an injected item are removed to avoid duplicates. As a mutation, a few of its
        least-loaded bins are also removed, and displaced items are reinserted in randomly perturbed decreasing order.
        """
        donor_loads = np.bincount(donor, self._lengths)
        fullest_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(
            donor,
            self._draws.choice(
                fullest_bins, self._draws.integers(1, _MAX_INJECTED_BINS + 1)
            ),
        )
        bins_by_load = np.argsort(np.bincount(recipient, self._lengths), kind="stable")
        emptiest_bins = bins_by_load[: self._draws.integers(1, _MAX_DISSOLVED_BINS + 1)]
        child = np.where(
            np.isin(recipient, np.r_[recipient[is_injected], emptiest_bins]),
            _UNASSIGNED,
            recipient,
        )
        child[is_injected] = donor[is_injected] + len(bins_by_load)
        return self._best_fit(child, disturbance=self._draws.random())

    def _settle(self) -> None:
        """Initialize the population with best-fit decreasing, then best-fit on increasingly perturbed item orders."""
        for disturbance in np.linspace(0, 1, self._size):
            self._admit(
                self._best_fit(np.full(len(self._lengths), _UNASSIGNED), disturbance)
            )
            if self.best_cost[0] == self._fewest_bins:
                return

    def _admit(self, packing: np.ndarray) -> None:
        """Add a packing, deduplicating by cost, and evict the worst if the population exceeds its size limit.

        The cost favors fewer bins, then more uneven loads, which are closer to emptying a bin.
        """
        loads = np.bincount(packing, self._lengths).astype(np.int64)
        self._by_cost.setdefault((len(loads), -int(loads @ loads)), packing)
        if len(self._by_cost) > self._size:
            del self._by_cost[max(self._by_cost)]

    def _best_fit(self, packing: np.ndarray, disturbance: float) -> np.ndarray:
        """Place each unassigned item in the fullest bin with enough capacity, then renumber the bins.

        Items are processed longest first, after scaling each length by a random factor from 1 to ``1 + disturbance``.
        """
        is_assigned = packing != _UNASSIGNED
        items = np.flatnonzero(packing == _UNASSIGNED)
        perturbed_lengths = self._lengths[items] * (
            1 + disturbance * self._draws.random(len(items))
        )
        items = items[np.argsort(-perturbed_lengths, kind="stable")]
        free_space = self._capacity - np.bincount(
            packing[is_assigned], self._lengths[is_assigned]
        ).astype(np.int64)
        open_ids = np.flatnonzero(
            (free_space >= self._lengths[items].min()) & (free_space < self._capacity)
        )
        open_bins = sorted(zip(free_space[open_ids].tolist(), open_ids.tolist()))
        new_ids = count(len(free_space))
        assignments = []
        for length in self._lengths[items].tolist():
            idx = bisect_left(open_bins, (length, 0))
            remaining, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self._capacity, next(new_ids))
            )
            assignments.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
