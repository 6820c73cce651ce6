"""Exact metric-space similarity join for a region that fits in one task (based on Jacox and Samet, TODS 2008).

Each set is assigned to the Voronoi cell of its nearest pivot. If two sets are within the radius of
each other, the triangle inequality puts each at most twice the radius farther from the other's pivot
than from its own. Replicating sets from later cells within that window therefore covers every match.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from paycanon.llm import arrays

NUM_PIVOTS = 8
# Floating-point tolerance for distance bounds. Distances are only used for pruning, so widening is safe.
EPSILON = 1e-9
# A split is only worth the replication cost if at most this fraction of candidate pairs remains.
MAX_REMAINING_PAIR_RATIO = 0.8

_SMALL_CELL_SIZE = 16


class Region:
    """Non-empty sets, stored as flat ``elements`` and ``offsets``, with their current component labels."""

    def __init__(
        self, elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> None:
        self._elements = elements
        self._bounds = offsets
        self._sizes = np.diff(offsets)
        self._threshold = threshold
        self._radius = float(1 - threshold) + EPSILON
        self.labels = np.arange(len(self._sizes))

    def merge(self, members: np.ndarray) -> None:
        """Merge the connected components of the given sets."""
        labels = self.labels[members]
        if len(labels) and np.ptp(labels):
            is_merged = np.zeros(len(self.labels), bool)
            is_merged[labels] = True
            self.labels[is_merged[self.labels]] = labels.min()

    def join(self) -> np.ndarray:
        """Run the similarity join and return the lowest set index in each set's connected component."""
        rng = np.random.default_rng(0)
        cells = [np.arange(len(self.labels))]
        while cells:
            if np.ptp(self.labels[members := cells.pop()]):
                cells += self._split_or_finish(members, rng)
        return self.labels

    def _split_or_finish(
        self, members: np.ndarray, rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Split a cell into subcells, or join it directly and return an empty list if splitting does not help."""
        sizes = self._sizes[members]
        differences = _SymmetricDifferences(
            self._elements[arrays.concat_ranges(self._bounds[members], sizes)], sizes
        )

        def compute_distances_and_merge(index: int) -> np.ndarray:
            """Return one set's Jaccard distances to all members, merging those that pass the exact threshold test."""
            intersection = (sizes[index] + sizes - differences.from_set(index)) // 2
            union = sizes[index] + sizes - intersection
            self.merge(
                members[
                    self._threshold.denominator * intersection
                    >= self._threshold.numerator * union
                ]
            )
            return 1 - intersection / union

        if len(members) > _SMALL_CELL_SIZE:
            distances = np.stack(
                list(
                    map(
                        compute_distances_and_merge,
                        rng.choice(len(members), NUM_PIVOTS, replace=False),
                    )
                ),
                axis=1,
            )
            in_window = (
                distances <= distances.min(axis=1, keepdims=True) + 2 * self._radius
            )
            in_cell = in_window & (
                np.arange(NUM_PIVOTS) <= distances.argmin(axis=1)[:, None]
            )
            if (
                np.square(in_cell.sum(axis=0)).sum()
                <= MAX_REMAINING_PAIR_RATIO * len(members) ** 2
            ):
                return [members[mask] for mask in in_cell.T if mask.any()]

        # Every unresolved pair includes a set outside the largest component, so only those sets need to be probed.
        labels = self.labels[members]
        for index in np.flatnonzero(labels != np.bincount(labels).argmax()):
            compute_distances_and_merge(index)
        return []


class _SymmetricDifferences:
    """Inverted index for computing symmetric difference sizes between sets.

    Each set is delta-encoded against the consensus set (the elements present in most sets). This
    preserves symmetric differences and leaves only a few elements to look up for each near-duplicate.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray) -> None:
        _, elements, frequencies = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        is_majority = 2 * frequencies > len(sizes)
        consensus = np.flatnonzero(is_majority)
        in_consensus = is_majority[elements]
        is_missing = np.ones((len(sizes), len(consensus)), bool)
        is_missing[
            set_ids[in_consensus], (np.cumsum(is_majority) - 1)[elements[in_consensus]]
        ] = False
        missing_set_ids, missing_positions = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_consensus], missing_set_ids])
        deltas = np.concatenate([elements[~in_consensus], consensus[missing_positions]])

        self._counts = np.bincount(set_ids, minlength=len(sizes))
        self._by_set, self._set_bounds = deltas[
            arrays.stable_argsort(set_ids)
        ], arrays.counts_to_offsets(self._counts)
        self._deviants = np.bincount(deltas, minlength=len(frequencies))
        self._by_element = set_ids[arrays.stable_argsort(deltas)]
        self._element_bounds = arrays.counts_to_offsets(self._deviants)

    def from_set(self, index: int) -> np.ndarray:
        deltas = self._by_set[self._set_bounds[index] : self._set_bounds[index + 1]]
        matching_set_ids = self._by_element[
            arrays.concat_ranges(self._element_bounds[deltas], self._deviants[deltas])
        ]
        return (
            len(deltas)
            + self._counts
            - 2 * np.bincount(matching_set_ids, minlength=len(self._counts))
        )
