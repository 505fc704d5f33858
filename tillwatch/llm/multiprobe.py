"""Multi-probe locality-sensitive hashing with 2-stable projections (Datar et al., SoCG 2004; Lv et al., VLDB 2007).

Each hash table quantizes several Gaussian projections into fixed-width slots; a bucket is a combination of slots.
A query also probes buckets that are one slot away in some projections. The closer the query is to the slot
boundaries a perturbation crosses, the more likely that bucket holds a neighbour, so buckets from all tables are
probed in ascending order of the sum of squared distances to those boundaries.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PERTURBATIONS_PER_TABLE = 128


@dataclass(frozen=True)
class HashTables:
    """Random hash functions for all tables. `offsets` are in units of `width`; `mixers` combine slots into bucket keys."""

    projections: np.ndarray
    offsets: np.ndarray
    mixers: np.ndarray
    perturbations: np.ndarray
    width: float

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, n_hashes: int, width: float, seed: int
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((dimension, n_tables * n_hashes)),
            rng.random((n_tables, n_hashes)),
            rng.integers(1, 2**62, (n_tables, n_hashes + 1)),
            generate_probe_sequence(n_hashes, PERTURBATIONS_PER_TABLE),
            width,
        )

    @property
    def max_probes(self) -> int:
        return len(self.offsets) * len(self.perturbations)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table. Keys differ across tables, so they can share one index."""
        return self._keys(np.floor(self._positions(points)))

    def probes(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` lowest-cost bucket keys across all tables for each point, best first."""
        positions = self._positions(points)
        slots = np.floor(positions)
        boundary_distances = np.concatenate(
            [positions - slots, slots + 1 - positions], axis=2
        )
        boundary_order = np.argsort(boundary_distances, axis=2)
        costs = np.take_along_axis(
            boundary_distances, boundary_order, axis=2
        ) ** 2 @ self.perturbations.T.astype(float)

        boundary_deltas = np.hstack([-self.mixers[:, 1:], self.mixers[:, 1:]])
        key_deltas = (
            np.take_along_axis(boundary_deltas[None], boundary_order, axis=2)
            @ self.perturbations.T
        )
        keys = (self._keys(slots)[:, :, None] + key_deltas).reshape(len(points), -1)
        return np.take_along_axis(
            keys, np.argsort(costs.reshape(keys.shape))[:, :n_probes], axis=1
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.projections).reshape(
            -1, *self.offsets.shape
        ) / self.width + self.offsets

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return self.mixers[:, 0] + (slots.astype(np.int64) * self.mixers[:, 1:]).sum(
            axis=2
        )


def generate_probe_sequence(n_hashes: int, count: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as 0/1 rows over slot boundaries, nearest first.

    The first set is empty and probes the query's own bucket. No set crosses both boundaries of the same slot.
    """
    n_boundaries = 2 * n_hashes
    rank = np.arange(1, n_hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    expected_costs = np.concatenate(
        [near_costs, (1 - rank / (n_hashes + 1) + near_costs)[::-1]]
    )

    perturbations = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(perturbations) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            perturbations.append(boundaries)
        if boundaries[-1] + 1 < n_boundaries:
            for successor in (*boundaries[:-1], boundaries[-1] + 1), (
                *boundaries,
                boundaries[-1] + 1,
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in boundaries for boundary in range(n_boundaries)]
            for boundaries in perturbations
        ],
        np.int64,
    )


class BucketIndex:
    """Inverted index from the bucket keys of all tables to the rows of one shard."""

    def __init__(self, buckets: np.ndarray) -> None:
        self._n_rows, n_tables = buckets.shape
        order = np.argsort(buckets, axis=None)
        self._rows = order // n_tables
        self._keys, self._starts, self._sizes = np.unique(
            buckets.ravel()[order], return_index=True, return_counts=True
        )

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the probed buckets, in ascending order."""
        seen = np.zeros(self._n_rows, bool)
        seen[self._visit(probes)[0]] = True
        return np.flatnonzero(seen)

    def first_visits(self, probes: np.ndarray) -> np.ndarray:
        """Return the index of the first probe that finds each row, or `len(probes)` if none does."""
        rows, sizes = self._visit(probes)
        first_probe = np.full(self._n_rows, len(probes))
        np.minimum.at(first_probe, rows, np.repeat(np.arange(len(probes)), sizes))
        return first_probe

    def _visit(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_indices = np.minimum(
            np.searchsorted(self._keys, probes), len(self._keys) - 1
        )
        sizes = np.where(self._keys[key_indices] == probes, self._sizes[key_indices], 0)
        ends = np.cumsum(sizes)
        return (
            self._rows[
                np.repeat(self._starts[key_indices] - (ends - sizes), sizes)
                + np.arange(ends[-1])
            ],
            sizes,
        )
