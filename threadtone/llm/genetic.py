"""Per-island operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin ID. Bin IDs are contiguous from 0, and each bin is a gene.
"""

from bisect import bisect_left, insort

import numpy as np

_INJECTED_BINS = 6
_EMPTIED_BINS = 3


class Island:
    """Evolves a population of packings for items with the given ``lengths``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self.fewest_bins = lower_bound(lengths, capacity)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Seed a population with best-fit decreasing (a quality floor) and packings built around exactly full bins."""
        population = [self.best_fit(np.full(len(self._lengths), -1))]
        while len(population) < population_size and not self.is_optimal(population[-1]):
            population.append(self.best_fit(self._exact_bins()))
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to ``num_offspring`` children and return the ``population_size`` fittest packings, best first."""
        ranked = sorted(
            ((self._cost(bins), bins) for bins in population),
            key=lambda entry: entry[0],
        )[:population_size]
        for _ in range(num_offspring):
            if self.is_optimal(ranked[0][1]):
                break
            receiver, donor = sorted(self._random.integers(len(ranked), size=2))
            child = self.cross(ranked[receiver][1], ranked[donor][1])
            cost = self._cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[population_size:]
        return [bins for _, bins in ranked]

    def is_optimal(self, bins: np.ndarray) -> bool:
        """Return whether the packing reaches the lower bound on the number of bins."""
        return bool(bins.max() < self.fewest_bins)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject ``donor`` bins into ``receiver``, drop overlapping bins and repack unassigned items.

        A donor bin is a candidate if it is fuller than the receiver's bin for at least one of its items. Mutation
        also empties a few random bins, favoring those with more unused capacity.
        """
        receiver_loads = self._loads(receiver)
        donor_loads = self._loads(donor)
        candidate_bins = np.unique(donor[donor_loads[donor] > receiver_loads[receiver]])
        sampled_bins = self._random.permutation(candidate_bins)[: 2 * _INJECTED_BINS]
        fullest_bins = sampled_bins[
            np.argsort(-donor_loads[sampled_bins], kind="stable")
        ][: self._random.integers(_INJECTED_BINS) + 1]
        is_injected = np.isin(donor, fullest_bins)
        emptied_bins = np.argsort(
            (receiver_loads - self._capacity)
            * self._random.random(len(receiver_loads)) ** 4
        )[:_EMPTIED_BINS]
        is_displaced = np.isin(receiver, np.append(receiver[is_injected], emptied_bins))
        return self.best_fit(
            np.where(
                is_injected,
                donor + len(receiver_loads),
                np.where(is_displaced, -1, receiver),
            )
        )

    def best_fit(self, bins: np.ndarray) -> np.ndarray:
        """Pack unassigned items (bin -1) by best-fit decreasing: longest first, each into the tightest bin that fits."""
        loads = self._loads(bins)
        is_open = (loads > 0) & (loads < self._capacity)
        open_bins = sorted(
            zip(
                (self._capacity - loads[is_open]).tolist(),
                np.flatnonzero(is_open).tolist(),
            )
        )
        unassigned = np.flatnonzero(bins < 0)
        unassigned = unassigned[np.argsort(-self._lengths[unassigned], kind="stable")]
        assignments = []
        for length in self._lengths[unassigned].tolist():
            index = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, len(loads) + len(assignments))
            )
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        bins[unassigned] = assignments
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]

    def _exact_bins(self) -> np.ndarray:
        """Build exactly full bins, starting each with the longest remaining item. Unassigned items get bin -1."""
        bins = np.full(len(self._lengths), -1)
        length_counts = np.bincount(self._lengths, minlength=self._capacity + 1)
        by_length = np.argsort(self._lengths, kind="stable")
        offsets = np.cumsum(length_counts) - length_counts
        bin_id = 0
        for longest in np.flatnonzero(length_counts)[::-1].tolist():
            while length_counts[longest] and (
                selected_lengths := self._complete(longest, length_counts.copy())
            ):
                for length in selected_lengths:
                    length_counts[length] -= 1
                    bins[by_length[offsets[length] + length_counts[length]]] = bin_id
                bin_id += 1
        return bins

    def _complete(self, length: int, length_counts: np.ndarray) -> list[int] | None:
        selected_lengths, free_space = [], self._capacity
        while True:
            selected_lengths.append(length)
            length_counts[length] -= 1
            free_space -= length
            if not free_space:
                return selected_lengths
            if length_counts[free_space]:
                return [*selected_lengths, free_space]
            candidates = np.flatnonzero(length_counts[: free_space // 2 + 1])
            if not len(candidates):
                return None
            pair_candidates = candidates[
                length_counts[free_space - candidates] > (2 * candidates == free_space)
            ]
            choices = pair_candidates if len(pair_candidates) else candidates
            # Prefer even splits to conserve short items, which are the only ones that can complete a nearly full bin.
            length = int(choices[-1 - int(len(choices) * self._random.random() ** 4)])

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self._lengths)[1:].astype(np.int64)

    def _cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to freeing a bin."""
        loads = self._loads(bins)
        return len(loads), -int(loads @ loads)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth L2 bound on bin count: gaps smaller than ``k`` cannot hold items of length >= ``k``."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_items = np.cumsum(counts)
    cum_tokens = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    bounds = (
        cum_items[-1]
        - cum_items[capacity - k]
        - (cum_tokens[k - 1] - cum_tokens[capacity - k]) // capacity
    )
    return int(bounds.max(initial=cum_items[-1] - cum_items[capacity // 2]))
