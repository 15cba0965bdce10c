"""Exact nearest-neighbour search over a codebook, using a grid to prune most distance computations.

Space is divided into cubic cells. An entry is dominated in a cell if its minimum distance to the cell's bounding box
exceeds another entry's maximum distance, so it cannot be nearest to any point in that cell. A cell's undominated
entries are computed lazily on first lookup and cached by a hash of the cell.
"""

from __future__ import annotations

import math

import numpy as np

from graftwood.llm.arrays import unique_with_inverse, is_run_start
from graftwood.llm.words import mix64

# Components up to this magnitude, and their differences, fit in 64 bits.
MAX_COMPONENT = 2**60
_MAX_CACHED_COORDINATES = 2**18


class CellCache:
    """Fixed-size, direct-mapped cache of each cell's candidates. Collisions affect speed but not correctness."""

    def __init__(
        self, codebook: np.ndarray, side: int | None = None, n_slots: int | None = None
    ):
        self._codebook = codebook
        self._side = side or _cell_side(codebook)
        n_entries, n_dims = codebook.shape
        n_slots = n_slots or max(_MAX_CACHED_COORDINATES // n_dims, 1)
        self._cells = np.zeros((n_slots, n_dims), np.int64)
        # One bit per entry. Every cell has an undominated entry, so an all-zero bitmask marks an empty slot.
        self._undominated = np.zeros((n_slots, math.ceil(n_entries / 8)), np.uint8)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each integer point's nearest entry index and squared distance. Ties go to the lowest index."""
        point_idx, entry_idx = self.candidates(points)
        distances = squared_norms(
            points.take(point_idx, axis=0) - self._codebook.take(entry_idx, axis=0)
        )
        min_distances = np.minimum.reduceat(
            distances, np.flatnonzero(is_run_start(point_idx))
        )
        nearest_idx = np.flatnonzero(distances == min_distances[point_idx])
        return (
            entry_idx[nearest_idx[is_run_start(point_idx[nearest_idx])]],
            min_distances,
        )

    def candidates(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (point, entry) index pairs for the undominated entries in each point's cell."""
        cells = points // self._side
        slots = self._slots_of(cells)
        undominated = self._undominated[slots]
        misses = np.flatnonzero(
            (self._cells[slots] != cells).any(axis=1) | ~undominated.any(axis=1)
        )
        if len(misses):
            misses = misses[np.lexsort(cells[misses].T)]
            is_new_cell = np.append(True, np.diff(cells[misses], axis=0).any(axis=1))
            undominated[misses] = self._survey(cells[misses[is_new_cell]])[
                np.cumsum(is_new_cell) - 1
            ]
            miss_slots, first = np.unique(slots[misses], return_index=True)
            self._cells[miss_slots], self._undominated[miss_slots] = (
                cells[misses[first]],
                undominated[misses[first]],
            )
        return np.divmod(
            np.flatnonzero(np.unpackbits(undominated).view(bool)),
            8 * undominated.shape[1],
        )

    def _slots_of(self, cells: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(cells), np.uint64)
        for coordinates in cells.astype(np.uint64).T:
            hashes = mix64(hashes + coordinates + np.uint64(1))
        return hashes % np.uint64(len(self._cells))

    def _survey(self, cells: np.ndarray) -> np.ndarray:
        """Compute the bitmask of undominated entries for each cell.

        Squared distances to a box are sums over the axes, and each axis has few distinct cell coordinates, so each
        term is computed once per distinct coordinate.
        """
        min_distances = max_distances = 0
        for coordinates, components in zip(cells.T, self._codebook.T, strict=True):
            distinct, inverse = unique_with_inverse(coordinates)
            offsets = components - (distinct * self._side)[:, None]
            margins = upcast_if_needed(
                np.stack([offsets, self._side - 1 - offsets]),
                math.isqrt(2**62 // cells.shape[1]),
            )
            min_distances = (
                min_distances + (np.minimum(margins.min(axis=0), 0) ** 2)[inverse]
            )
            max_distances = max_distances + (margins.max(axis=0) ** 2)[inverse]
        return np.packbits(
            min_distances <= max_distances.min(axis=1, keepdims=True), axis=1
        )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return exact squared norms along the last axis, as Python integers if summing many could overflow 64 bits."""
    vectors = upcast_if_needed(vectors, math.isqrt(2**52 // vectors.shape[-1]))
    return np.einsum("...i,...i->...", vectors, vectors)


def upcast_if_needed(values: np.ndarray, max_magnitude: int) -> np.ndarray:
    """Upcast to Python integers, which cannot overflow, if any absolute value exceeds ``max_magnitude``."""
    return (
        values.astype(object)
        if max(values.max(initial=0), -values.min(initial=0)) > max_magnitude
        else values
    )


def _cell_side(codebook: np.ndarray) -> int:
    """Return half the median nearest-neighbour distance between entries.

    Larger cells prune fewer entries, and smaller cells lower the cache hit rate.
    """
    entries = np.unique(codebook, axis=0)
    if len(entries) == 1:
        return MAX_COMPONENT
    neighbour_distances = np.sort(
        np.sort(squared_norms(entries - entries[:, None]), axis=1)[:, 1]
    )
    return min(
        max(math.isqrt(neighbour_distances[len(entries) // 2]) // 2, 1), MAX_COMPONENT
    )
