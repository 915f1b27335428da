"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin id. Bin ids are consecutive, starting at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

POPULATION = 6
INJECTED_BINS = 8
DISSOLVED_BINS = 4
UNPLACED = -1


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and two exact-fill heuristics.

        Filling bins longest item first works best when short items are plentiful. When they are
        scarce, it is better to start with them and leave the longest items to be paired.
        """
        unplaced = np.full(len(self.lengths), UNPLACED, np.int32)
        partial_packings = [
            self._exact_bins(longest_first) for longest_first in (True, False)
        ]
        return list(map(self.best_fit, [unplaced, *partial_packings]))

    def evolve(
        self, population: list[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Generate one child per generation and return the final population, best first.

        The best packing is always retained. Stops early at the lower bound on the number of bins.
        """
        min_bins = max(
            -(-self.lengths.sum() // self.capacity),
            (2 * self.lengths > self.capacity).sum(),
        )
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            costs = sorted(by_cost)[:POPULATION]
            if costs[0][0] <= min_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            first, second, donor = self.random.integers(len(costs), size=3)
            child = self.crossover(
                by_cost[costs[min(first, second)]], by_cost[costs[donor]]
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:POPULATION]]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        The second term favours uneven loads, because a nearly empty bin is easy to eliminate.
        """
        loads = self._loads(packing)
        return len(loads), -float(np.square(loads).sum())

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins into the receiver and repair the resulting packing.

        Receiver bins that contain an injected item are removed, along with a few of the least
        loaded bins as a mutation step. Displaced items are reinserted using best fit.
        """
        injected = self._pick(self._loads(donor), INJECTED_BINS, noise=4)[donor]
        loads = self._loads(receiver)
        removed = self._pick(-loads, DISSOLVED_BINS, noise=self.capacity / 4)
        removed[receiver[injected]] = True
        child = np.where(removed[receiver], UNPLACED, receiver)
        child[injected] = len(loads) + donor[injected]
        return self.best_fit(child)

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin with enough free space."""
        packing, loads = packing.copy(), self._loads(packing)
        items = np.flatnonzero(packing == UNPLACED)
        items = items[np.argsort(-self.lengths[items], kind="stable")]
        min_length = self.lengths[items].min(initial=self.capacity)
        usable = np.flatnonzero((loads > 0) & (loads + min_length <= self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[usable]).tolist(), usable.tolist())
        )
        assignments = []
        for new_bin_id, length in enumerate(self.lengths[items].tolist(), len(loads)):
            pos = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(pos)
                if pos < len(open_bins)
                else (self.capacity, new_bin_id)
            )
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - UNPLACED, self.lengths)[1:].astype(np.int64)

    def _pick(self, scores: np.ndarray, count: int, noise: float) -> np.ndarray:
        """Return a mask of up to ``count`` top-scoring bins, after adding noise to the scores."""
        count = min(self.random.integers(1, count + 1), len(scores))
        scores = scores + noise * self.random.random(len(scores))
        return scores >= np.partition(scores, -count)[-count]

    def _exact_bins(self, longest_first: bool) -> np.ndarray:
        """Try to fill a bin exactly starting from each item, leaving the other items unplaced.

        Once a length fails, no more bins are started with it, which bounds the wasted work.
        """
        packing = np.full(len(self.lengths), UNPLACED, np.int32)
        items_by_length: dict[int, list[int]] = {}
        for item, length in enumerate(self.lengths.tolist()):
            items_by_length.setdefault(length, []).append(item)
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        bin_id = 0
        for length in sorted(items_by_length, reverse=longest_first):
            while items_by_length[length]:
                item = items_by_length[length].pop()
                counts[length] -= 1
                fill_lengths = self._take_filling(self.capacity - length, counts)
                if not fill_lengths:
                    break
                packing[
                    [
                        item,
                        *(
                            items_by_length[fill_length].pop()
                            for fill_length in fill_lengths
                        ),
                    ]
                ] = bin_id
                bin_id += 1
        return packing

    def _take_filling(self, free_space: int, counts: np.ndarray) -> list[int]:
        """Return lengths that sum to ``free_space`` and decrement their ``counts`` in place.

        On failure, restore ``counts`` and return an empty list.
        """
        selected = []
        while free_space:
            length = self._next_length(free_space, counts)
            if not length:
                for unused in selected:
                    counts[unused] += 1
                return []
            selected.append(length)
            counts[length] -= 1
            free_space -= length
        return selected

    def _next_length(self, free_space: int, counts: np.ndarray) -> int:
        """Choose a length that fills ``free_space`` exactly, either alone or as one of a pair.

        Fall back to a length of at most a third of ``free_space``, or 0 if none is available.
        """
        if counts[free_space]:
            return free_space
        half = (free_space + 1) // 2
        choices = (
            counts[:half] * counts[free_space : free_space - half : -1]
        ).nonzero()[0]
        if not len(choices):
            choices = counts[: free_space // 3 + 1].nonzero()[0]
        # Bias towards longer items, since short ones are easier to place later.
        return (
            int(choices[int(len(choices) * self.random.random() ** 0.5)])
            if len(choices)
            else 0
        )
