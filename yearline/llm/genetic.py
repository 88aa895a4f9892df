"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin ID, with bins numbered consecutively. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

TARGET_FILL_RATIO = 0.995

_UNPACKED = -1
# A mutation unpacks this many of the least-filled bins, plus about as many chosen at random.
_DISSOLVED_BINS = 12


class Island:
    """Evolves packings for a set of items. Deterministic for the same lengths and seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Iterable[int]):
        self._lengths = lengths
        self._capacity = capacity
        self._random = np.random.default_rng(list(seed))

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        is_packed = packing != _UNPACKED
        return np.bincount(packing[is_packed], self._lengths[is_packed]).astype(
            np.int64
        )

    def well_filled(self, packing: np.ndarray) -> np.ndarray:
        """Return a mask of the bins that meet the target fill ratio and can be inherited."""
        return self.fills(packing) >= TARGET_FILL_RATIO * self._capacity

    def _cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then free space concentrated in few bins."""
        fills = self.fills(packing)
        return len(fills), -int((fills**2).sum())

    def _by_length(self, items: np.ndarray) -> dict[int, list[int]]:
        items_by_length = defaultdict(list)
        for item, length in zip(
            items.tolist(), self._lengths[items].tolist(), strict=True
        ):
            items_by_length[length].append(item)
        return items_by_length

    def _without(self, packing: np.ndarray, remove_mask: np.ndarray) -> np.ndarray:
        """Return the packing with the masked bins unpacked and the remaining bins renumbered."""
        return np.where(remove_mask, _UNPACKED, np.cumsum(~remove_mask) - 1)[packing]

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unpacked item, longest first, to the fullest bin that can hold it."""
        packing, fills = packing.copy(), self.fills(packing)
        open_ids = np.flatnonzero(fills < self._capacity)
        open_bins = sorted(
            zip((self._capacity - fills[open_ids]).tolist(), open_ids.tolist())
        )
        items = np.flatnonzero(packing == _UNPACKED)
        items = items[np.argsort(-self._lengths[items], kind="stable")]
        num_bins, assignments = len(fills), []
        for length in self._lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        packing[items] = assignments
        return packing

    def _exact_fill(self, packing: np.ndarray) -> np.ndarray:
        """Put unpacked items in new bins, finishing each with an exact-fit item or pair, if any."""
        packing = packing.copy()
        items = np.flatnonzero(packing == _UNPACKED)
        items_by_length = self._by_length(items)
        length_counts = np.bincount(self._lengths[items], minlength=self._capacity + 1)
        bin_id = packing.max() + 1
        free_space = self._capacity
        num_unpacked = len(items)
        while num_unpacked:
            candidates = length_counts[: free_space + 1].nonzero()[0]
            if len(candidates) == 0:
                bin_id, free_space = bin_id + 1, self._capacity
                continue
            length = candidates[-1]
            if length < free_space < self._capacity:
                pairs = candidates[
                    length_counts[free_space - candidates]
                    > (2 * candidates == free_space)
                ]
                if len(pairs):
                    # Prefer pairs of similar length, saving short items for hard-to-fill gaps.
                    length = pairs[int(len(pairs) * self._random.beta(4, 4))]
            packing[items_by_length[length].pop()] = bin_id
            length_counts[length] -= 1
            free_space = free_space - length
            num_unpacked = num_unpacked - 1
        return packing

    def _inject(self, recipient: np.ndarray, genes: np.ndarray) -> np.ndarray:
        """Insert bins, unpack existing bins that share their items, and best-fit the remainder."""
        is_injected = genes != _UNPACKED
        child = self._without(
            recipient,
            np.bincount(recipient[is_injected], minlength=recipient.max() + 1) > 0,
        )
        child[is_injected] = genes[is_injected] + child.max() + 1
        return self.best_fit(child)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Return the recipient with a random subset of the donor's well-filled bins inserted."""
        eligible = self.well_filled(donor)
        # Draw the fraction of bins to inherit from a log-uniform distribution.
        fraction = len(eligible) ** -self._random.random()
        inherited = eligible & (self._random.random(len(eligible)) < fraction)
        return self._inject(recipient, self._without(donor, ~inherited))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Return the packing with its least-filled bins and a few random bins repacked."""
        fills = self.fills(packing)
        remove_mask = self._random.random(len(fills)) < _DISSOLVED_BINS / len(fills)
        remove_mask[np.argsort(fills, kind="stable")[:_DISSOLVED_BINS]] = True
        return self._exact_fill(self._without(packing, remove_mask))

    def welcome(self, recipient: np.ndarray, patterns: list[list[int]]) -> np.ndarray:
        """Return the recipient with bins migrated from another island's elite packing.

        Islands hold different items, so each bin is passed as a list of lengths and rebuilt from
        local items. Patterns that cannot be rebuilt are skipped.
        """
        items_by_length = self._by_length(np.arange(len(recipient)))
        genes = np.full(len(recipient), _UNPACKED)
        bin_id = 0
        for pattern in patterns:
            items = [
                items_by_length[length].pop()
                for length in pattern
                if items_by_length[length]
            ]
            if len(items) == len(pattern):
                genes[items], bin_id = bin_id, bin_id + 1
            else:
                for item in items:
                    items_by_length[self._lengths[item]].append(item)
        return self._inject(recipient, genes)

    def founders(self, size: int) -> list[np.ndarray]:
        """Create the initial population. Includes best-fit decreasing, so no elite is ever worse."""
        empty = np.full(len(self._lengths), _UNPACKED)
        return [
            self.best_fit(empty),
            *(self._exact_fill(empty) for _ in range(size - 1)),
        ]

    def _fittest(self, population: list[np.ndarray], size: int) -> list[np.ndarray]:
        """Return the best packings in order, keeping only the first of each cost for diversity."""
        by_cost = {self._cost(packing): packing for packing in reversed(population)}
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def evolve(
        self, population: list[np.ndarray], generations: int, size: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the `size` fittest packings, best first.

        Stops early once a generation's best packing uses as few bins as the total length allows.
        """
        population = self._fittest(population, len(population))
        for _ in range(generations):
            parent_pairs = np.sort(
                self._random.integers(len(population), size=(size, 2))
            )
            children = [
                self.mutate(self.crossover(population[recipient], population[donor]))
                for recipient, donor in parent_pairs
            ]
            population = self._fittest(population + children, size)
            if population[0].max() * self._capacity < self._lengths.sum():
                break
        return population
