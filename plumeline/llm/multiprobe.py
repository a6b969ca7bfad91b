"""Multi-probe LSH with p-stable projections for one bounded shard of vectors.

Each table hashes a vector by quantizing several Gaussian projections into slots (Datar et al.,
2004). A neighbour outside the query's bucket most likely lies just across a nearby slot boundary,
so buckets are probed in order of the summed squared distances to the boundaries crossed (Lv et
al., "Multi-probe LSH", 2007).
"""

from dataclasses import dataclass, replace
from itertools import count, product

import numpy as np

from plumeline.llm.hashing import mix, generate_odd_multipliers
from plumeline.operators.kernels import concat_ranges

# Minimum slot width, as a multiple of the k-th neighbour distance, and maximum probes per table.
_SLOT_WIDTH = 2.0
_PERTURBATIONS = 256


@dataclass(frozen=True)
class HashFamily:
    """A family of p-stable hash functions and its probing parameters.

    ``directions`` has shape (dimension, table, projection). Both ``directions`` and ``shifts``
    are in units of the slot width.
    """

    directions: np.ndarray
    shifts: np.ndarray
    crossings: np.ndarray
    probes: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._bucket(np.floor(self._projected(vectors)))

    def probe_order(self, query: np.ndarray) -> np.ndarray:
        """Return the top ``probes`` bucket keys across all tables, most promising first."""
        projected = self._projected(query)
        slots = np.floor(projected)
        slot_offsets = projected - slots
        boundary_dist = np.minimum(slot_offsets, 1 - slot_offsets)
        order = np.argsort(boundary_dist, axis=1)
        boundary_dist = np.take_along_axis(boundary_dist, order, 1)
        factors = self._factors()
        key_deltas = np.take_along_axis(
            np.where(slot_offsets < 0.5, -factors, factors), order, 1
        )
        scores = boundary_dist**2 @ (self.crossings == 1) + (
            1 - boundary_dist
        ) ** 2 @ (self.crossings == -1)
        buckets = self._bucket(slots)[:, None] + key_deltas @ self.crossings.astype(
            np.uint64
        )
        return buckets.ravel()[
            np.argsort(scores, axis=None, kind="stable")[: self.probes]
        ]

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(
            np.tensordot(vectors, self.directions, 1) + self.shifts, -(2**52), 2**52
        )

    def _factors(self) -> np.ndarray:
        return generate_odd_multipliers(self.shifts.size).reshape(self.shifts.shape)

    def _bucket(self, slots: np.ndarray) -> np.ndarray:
        factors = self._factors()
        return (slots.astype(np.int64).view(np.uint64) * factors).sum(-1) + mix(
            factors[:, 0]
        )


class HashTables:
    """All hash tables of a shard, stored as one sorted array of bucket keys."""

    def __init__(self, family: HashFamily, vectors: np.ndarray):
        chunks = np.array_split(vectors, len(vectors) // 2048 + 1)
        keys = np.concatenate([family.keys(chunk) for chunk in chunks])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._rows = order // keys.shape[1]
        self._family, self._size = family, len(vectors)

    def first_probes(self, query: np.ndarray) -> np.ndarray:
        """Return the index of the first probe to hit each row, or the probe count if none does."""
        buckets = self._family.probe_order(query)
        starts = np.searchsorted(self._keys, buckets)
        counts = np.searchsorted(self._keys, buckets, side="right") - starts
        first_hits = np.full(self._size, self._family.probes)
        probe_indices = np.repeat(np.arange(len(buckets)), counts)
        np.minimum.at(
            first_hits, self._rows[concat_ranges(starts, counts)], probe_indices
        )
        return first_hits

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the probed buckets of all tables."""
        return np.flatnonzero(self.first_probes(query) < self._family.probes)


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(1))


def fit_family(
    sample: np.ndarray,
    k: int,
    recall: float,
    tables: int,
    projections: int,
    num_queries: int = 200,
) -> HashFamily:
    """Tune the slot width and probe count to reach ``recall`` on a sample.

    Neighbours are closer in the full dataset than in a sample, so the estimate is conservative.
    """
    rng = np.random.default_rng(0)
    sample = rng.permutation(np.unique(sample, axis=0))
    queries = sample[:num_queries]
    distances = np.array([euclidean_distances(sample, query) for query in queries])
    ground_truth = np.argsort(distances, axis=1)[:, 1 : k + 1]
    kth_distance = (
        np.median(np.take_along_axis(distances, ground_truth, 1)[:, -1])
        if ground_truth.size
        else 0.0
    )
    directions = rng.standard_normal((sample.shape[1], tables, projections))
    shifts = rng.random((tables, projections))
    perturbations = _generate_perturbations(projections)
    for attempt in count():
        width = _SLOT_WIDTH * (kth_distance or 1.0) * 1.25**attempt
        family = HashFamily(
            directions / width, shifts, perturbations, tables * perturbations.shape[1]
        )
        if not ground_truth.size:
            return family
        index = HashTables(family, sample)
        required_probes = [
            index.first_probes(query)[neighbours] + 1
            for query, neighbours in zip(queries, ground_truth)
        ]
        if (
            probes := int(np.quantile(required_probes, recall, method="higher"))
        ) <= family.probes:
            return replace(family, probes=max(probes, tables))


def _generate_perturbations(projections: int) -> np.ndarray:
    """Return the perturbation vectors with the lowest expected scores, one per column.

    Row j is the projection with the j-th closest slot boundary: 1 crosses that boundary and -1
    crosses the opposite one.
    """
    perturbations = np.array(list(product((0, 1, -1), repeat=projections)))
    boundary_dist = np.arange(1, projections + 1) / (2 * (projections + 1))
    expected_scores = (perturbations == 1) @ boundary_dist**2 + (
        perturbations == -1
    ) @ (1 - boundary_dist) ** 2
    return perturbations[np.argsort(expected_scores, kind="stable")[:_PERTURBATIONS]].T
