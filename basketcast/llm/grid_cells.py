"""Exact search for the nearest codebook entry, caching candidates per cell of a coarse grid."""

from __future__ import annotations

from collections import OrderedDict

import numpy as np

# With 16 dimensions and 256 entries, a cache of this many cells uses about 25 MB.
MAX_CELLS = 2**16

_CELLS_PER_BATCH = 16


class CellSearch:
    """Finds the nearest entry of an integer codebook for integer points.

    The space is partitioned into cubes of side ``width``. An entry is *dominated* in a cell if its
    minimum distance to the cell's bounding box exceeds another entry's maximum distance; it then
    cannot be nearest, or tied for nearest, to any point in the cell. The remaining candidates are
    cached by cell coordinates, and distances are computed only for them. Neither the cell width
    nor the size of the LRU cache affects the results.
    """

    def __init__(
        self, codebook: np.ndarray, width: int | None = None, max_cells: int = MAX_CELLS
    ):
        self._codebook = codebook
        self._width = width or _choose_cell_width(codebook)
        self._max_cells = max_cells
        self._memo: OrderedDict[bytes, bytes] = OrderedDict()
        # Ties go to the first entry, so later duplicates are never candidates.
        self._is_first = np.zeros(len(codebook), bool)
        self._is_first[np.unique(codebook, axis=0, return_index=True)[1]] = True
        self.cells_examined = self.distances_measured = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry (the first on a tie) and its squared distance."""
        entries = np.zeros(len(points), np.int64)
        distances = np.full(len(points), np.iinfo(np.int64).max)
        candidate_mask = np.ascontiguousarray(self._contenders(points // self._width).T)
        for entry in np.flatnonzero(candidate_mask.any(axis=1)):
            rows = np.flatnonzero(candidate_mask[entry])
            diffs = points.take(rows, axis=0) - self._codebook[entry]
            sq_distances = np.einsum("ij,ij->i", diffs, diffs)
            is_closer = sq_distances < distances[rows]
            entries[rows[is_closer]], distances[rows[is_closer]] = (
                entry,
                sq_distances[is_closer],
            )
            self.distances_measured += len(rows)
        return entries, distances

    def _contenders(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the non-dominated entries for each cell, using the cache."""
        keys = cells.view(f"V{cells.shape[1] * cells.itemsize}").ravel().tolist()
        cache_misses = {
            key: row for row, key in enumerate(keys) if key not in self._memo
        }
        if cache_misses:
            packed = np.packbits(
                self._examine(cells[list(cache_misses.values())]), axis=1
            )
            self._memo.update(zip(cache_misses, map(bytes, packed), strict=True))
        bits = np.frombuffer(b"".join(map(self._memo.get, keys)), np.uint8).reshape(
            len(keys), -1
        )
        for key in keys:
            self._memo.move_to_end(key)
        while len(self._memo) > self._max_cells:
            self._memo.popitem(last=False)
        return np.unpackbits(bits, axis=1, count=len(self._codebook)).view(bool)

    def _examine(self, cells: np.ndarray) -> np.ndarray:
        """Compute each cell's candidate mask from lower and upper distance bounds.

        Both bounds are sums of per-axis terms. Each axis has few distinct coordinates, so the terms
        are computed once per coordinate.
        """
        terms, term_indices = [], []
        for coordinates, components in zip(cells.T, self._codebook.T, strict=True):
            unique_coords, inverse = np.unique(coordinates, return_inverse=True)
            gap_below = unique_coords[:, None] * self._width - components
            gap_above = -gap_below - (self._width - 1)
            axis_bounds = np.maximum(gap_below, gap_above).clip(min=0), np.minimum(
                gap_below, gap_above
            )
            term_indices.append(inverse + sum(map(len, terms)))
            terms.append(np.square(np.stack(axis_bounds, axis=1)))

        # Use small batches and the narrowest dtype that fits the sums to stay in the CPU cache.
        dtype = np.min_scalar_type(sum(int(term.max()) for term in terms))
        terms, term_indices = np.concatenate(terms).astype(dtype), np.array(
            term_indices
        )
        candidate_masks = []
        for start in range(0, len(cells), _CELLS_PER_BATCH):
            bounds = terms[term_indices[:, start : start + _CELLS_PER_BATCH]].sum(
                axis=0, dtype=dtype
            )
            candidate_masks.append(
                bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True)
            )
        self.cells_examined += len(cells)
        return np.concatenate(candidate_masks) & self._is_first


def _choose_cell_width(codebook: np.ndarray) -> int:
    """Return half the median absolute deviation. Wider cells get more cache hits but prune less."""
    return max(1, int(np.median(np.abs(codebook - np.median(codebook, axis=0))) / 2))
