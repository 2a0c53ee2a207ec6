"""Exact nearest-neighbour search over a codebook by slicing (based on Nene and Nayar, PAMI 1997).

An entry within a given radius of a point is also within that radius in every dimension. Each dimension stores
its sorted coordinates and a bitmask of the entries in each prefix of that order, so a range query (a slice) is
the difference of two masks. ANDing a point's slices leaves a few candidates for exact distance computation.
"""

import numpy as np

_WORD_BITS = 64


class BitSlicedIndex:
    """Index over a codebook of integer vectors, one per row. Bitmasks use as many 64-bit words as needed."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n_entries, n_dims = entries.shape
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, self.order, axis=1)
        word_idx, bit_idx = np.divmod(np.arange(n_entries), _WORD_BITS)
        entry_masks = np.zeros((n_entries, word_idx[-1] + 1), np.uint64)
        entry_masks[np.arange(n_entries), word_idx] = np.uint64(1) << bit_idx.astype(
            np.uint64
        )
        self.prefixes = np.zeros(
            (n_dims, n_entries + 1, entry_masks.shape[1]), np.uint64
        )
        self.prefixes[:, 1:] = np.bitwise_or.accumulate(entry_masks[self.order], axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index."""
        point_idx, entry_idx = self.candidates(points, self.initial_radius(points))
        distances = _squared_norms(points[point_idx] - self.entries[entry_idx])
        starts = np.searchsorted(point_idx, np.arange(len(points)))
        min_distances = np.minimum.reduceat(distances, starts)
        return (
            np.minimum.reduceat(
                np.where(
                    distances == min_distances[point_idx], entry_idx, len(self.entries)
                ),
                starts,
            ),
            min_distances,
        )

    def initial_radius(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance, rounded up, to the closest of its per-dimension nearest entries.

        The distance to an actual entry is an upper bound on the nearest distance, so the search never needs a retry.
        """
        min_distances = np.full(len(points), np.iinfo(np.int64).max)
        for values, coordinates, order in zip(points.T, self.coordinates, self.order):
            neighbour_idx = order[
                np.searchsorted((coordinates[:-1] + coordinates[1:]) // 2, values)
            ]
            min_distances = np.minimum(
                min_distances, _squared_norms(points - self.entries[neighbour_idx])
            )
        return np.ceil(np.sqrt(min_distances)).astype(np.int64)

    def candidates(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (point, entry) indices for the entries within each point's radius in every dimension."""
        masks = np.tile(self.prefixes[0, -1], (len(points), 1))
        for values, coordinates, prefixes in zip(
            points.T, self.coordinates, self.prefixes
        ):
            start = np.searchsorted(coordinates, values - radius, side="left")
            end = np.searchsorted(coordinates, values + radius, side="right")
            masks &= prefixes[end] ^ prefixes[start]
        return np.nonzero(
            np.unpackbits(
                masks.astype("<u8").view(np.uint8), 1, len(self.entries), "little"
            )
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
