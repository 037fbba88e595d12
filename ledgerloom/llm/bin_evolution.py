"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array of each item's bin ID, with IDs contiguous from 0. Genes are whole bins: the
operators inject and remove bins, then reinsert the displaced items using best fit.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 24
_MAX_REMOVED_BINS = 12


class Island:
    """Evolves one population of packings using its own random number generator."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        volume_bound = -(-int(lengths.sum()) // capacity)
        self.fewest_bins = max(volume_bound, np.count_nonzero(2 * lengths > capacity))

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomised variants.

        Including the greedy solution guarantees the result is no worse than best-fit decreasing.
        """
        empty_packing = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        greedy = self._best_fit(empty_packing, noise=0)
        if self.is_optimal(greedy):
            return [greedy]
        return [
            greedy,
            *(self._best_fit(empty_packing, noise=0.1) for _ in range(size - 1)),
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve with one crossover per generation and return the top ``size``, best first."""
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            if self.is_optimal(population[min(population)]):
                return [population[min(population)]]
            costs = sorted(population)[:size]
            population = {cost: population[cost] for cost in costs}
            rank_a, rank_b, donor_rank = self.random.integers(len(costs), size=3)
            child = self.crossover(
                population[costs[min(rank_a, rank_b)]], population[costs[donor_rank]]
            )
            for packing in (child, self.mutate(child)):
                population[self.cost(packing)] = packing
        return [population[cost] for cost in sorted(population)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven loads.

        Uneven loads win ties because a nearly empty bin is the easiest to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the packing meets the lower bound on the number of bins."""
        return packing.max() < self.fewest_bins

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove recipient bins that share items with them,
        and reinsert the displaced items using best fit."""
        loads = self._fills(donor)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(donor, self._some(well_filled_bins, _MAX_INJECTED_BINS))
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNASSIGNED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self._best_fit(child, noise=0)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bin and a few random non-full bins, then reinsert using best fit."""
        loads = self._fills(packing)
        open_bins = np.flatnonzero(loads < self.capacity)
        removed_bins = [loads.argmin(), *self._some(open_bins, _MAX_REMOVED_BINS)]
        return self._best_fit(
            np.where(np.isin(packing, removed_bins), _UNASSIGNED, packing), noise=0.3
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self.random.permutation(bins)[: self.random.integers(1, max_count + 1)]

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item, roughly longest first, in the fullest bin that fits it."""
        loads = self._fills(partial_packing)
        packing = np.append(np.cumsum(loads > 0) - 1, _UNASSIGNED).astype(np.int32)[
            partial_packing
        ]
        free_space = self.capacity - loads[loads > 0]
        # Encode open bins as ``free_space * base + bin`` so one binary search finds the best fit.
        base, n_bins = len(packing), len(free_space)
        bin_keys = np.sort(
            (free_space * base + np.arange(n_bins))[free_space > 0]
        ).tolist()
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        priority = self.lengths[unassigned] * self.random.lognormal(
            0, noise, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        assigned_bins = []
        for length in self.lengths[unassigned].tolist():
            index = bisect_left(bin_keys, length * base)
            if index < len(bin_keys):
                bin_key = bin_keys.pop(index)
            else:
                bin_key = self.capacity * base + n_bins
                n_bins = n_bins + 1
            assigned_bins.append(bin_key % base)
            if (bin_key := bin_key - length * base) >= base:
                insort(bin_keys, bin_key)
        packing[unassigned] = assigned_bins
        return packing
