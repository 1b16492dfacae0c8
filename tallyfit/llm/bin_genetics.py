"""One island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing maps each item to a bin id, numbered consecutively from 0. Its genes are whole bins.
"""

from bisect import bisect_left, insort

import numpy as np

DISPLACED = -1
MAX_INJECTED_BINS = 6
MAX_REMOVED_BINS = 4


class Island:
    """Evolves packings for items of the given ``lengths``, none longer than ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self.fewest_bins = max(
            -(-int(lengths.sum()) // capacity), np.sum(2 * lengths > capacity)
        )

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing with increasingly noisy sort keys."""
        empty_packing = np.full(len(self._lengths), DISPLACED, np.int32)
        lengths = self._lengths
        sort_keys = (
            lengths * self._random.normal(1, 0.02 * n, len(lengths))
            for n in range(size)
        )
        return [
            self._best_fit(empty_packing, np.argsort(-key, kind="stable"))
            for key in sort_keys
        ]

    def adopt(self, migrant: np.ndarray) -> np.ndarray:
        """Apply another island's packing to this island's items, repacking overflowing bins."""
        packing = np.full(len(self._lengths), DISPLACED, np.int32)
        packing[: len(migrant)] = migrant[: len(packing)]
        return self._repack(
            packing, np.flatnonzero(self.loads(packing) > self._capacity)
        )

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the ``size`` fittest packings, best first."""
        ranked = sorted(
            ((self._cost(packing), packing) for packing in population), key=_first
        )
        for _ in range(generations):
            del ranked[size:]
            if ranked[0][0][0] <= self.fewest_bins:
                break
            # Select each parent by binary tournament.
            parent, donor = self._random.integers(len(ranked), size=(2, 2)).min(axis=1)
            child = self.mutate(self.cross(ranked[parent][1], ranked[donor][1]))
            cost = self._cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=_first)
        return [packing for _, packing in ranked[:size]]

    def cross(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins into ``parent``, repacking bins that held their items."""
        loads = self.loads(donor)
        is_injected = np.isin(
            donor, self._some(loads >= np.median(loads), MAX_INJECTED_BINS)
        )
        child = np.where(is_injected, donor + parent.max() + 1, parent)
        return self._repack(child, parent[is_injected])

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the least loaded bin and a few random bins with spare capacity."""
        loads = self.loads(packing)
        sampled_bins = self._some(loads < self._capacity, MAX_REMOVED_BINS)
        return self._repack(packing, np.append(sampled_bins, loads.argmin()))

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then most uneven loads, which leave a bin closer to being emptied."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def _some(self, eligible: np.ndarray, max_bins: int) -> np.ndarray:
        bins = np.flatnonzero(eligible)
        return self._random.choice(
            bins, min(len(bins), self._random.integers(1, max_bins + 1))
        )

    def _repack(self, packing: np.ndarray, removed_bins: np.ndarray) -> np.ndarray:
        keep_mask = self.loads(packing) > 0
        keep_mask[removed_bins] = False
        new_bin_ids = np.append(
            np.where(keep_mask, np.cumsum(keep_mask) - 1, DISPLACED), DISPLACED
        )
        packing = self._trade_up(new_bin_ids[packing].astype(np.int32))
        return self._best_fit(packing, self._displaced(packing))

    def _displaced(self, packing: np.ndarray) -> np.ndarray:
        """Return the unassigned items, longest first."""
        items = np.flatnonzero(packing == DISPLACED)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with a shorter packed one if that fills the bin exactly."""
        free_space = np.append(self._capacity - self.loads(packing), 0)[packing]
        exact_fit_lengths = np.where(free_space > 0, self._lengths + free_space, 0)
        for item in self._displaced(packing):
            evicted = (exact_fit_lengths == self._lengths[item]).argmax()
            if exact_fit_lengths[evicted] == self._lengths[item]:
                exact_fit_lengths[packing == packing[evicted]] = 0
                packing[item], packing[evicted] = packing[evicted], DISPLACED
        return packing

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin it fits in, opening a new bin if there is none."""
        free_space = self._capacity - self.loads(packing)
        n_bins = len(free_space)
        open_bins = np.flatnonzero(
            free_space >= self._lengths[items].min(initial=self._capacity)
        )
        gaps = sorted(
            zip(free_space[open_bins].tolist(), open_bins.tolist(), strict=True)
        )
        assigned_bins = []
        for length in self._lengths[items].tolist():
            best_index = bisect_left(gaps, (length, 0))
            if best_index < len(gaps):
                gap, bin_id = gaps.pop(best_index)
            else:
                gap = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if gap > length:
                insort(gaps, (gap - length, bin_id))
            assigned_bins.append(bin_id)
        packing = packing.copy()
        packing[items] = assigned_bins
        return packing


def _first(pair: tuple) -> tuple:
    return pair[0]
