"""A hierarchical index for Hamming search over 64-bit fingerprints in Gray order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Adjacent fingerprints in Gray order share many bits. Each node stores the bits
common to all fingerprints in its subtree that no ancestor stores, so every bit is compared once
during traversal, and a subtree is pruned as soon as its accumulated distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FANOUT = 4
_VISITS_PER_BATCH = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


@dataclass
class _Level:
    """A tree level: the bit masks and patterns of nodes over ``span`` consecutive fingerprints."""

    span: int
    mask: np.ndarray
    pattern: np.ndarray


class GrayIndex:
    """An index over a non-empty, pre-sorted array of unsigned fingerprints."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._levels = [_Level(1, ~np.zeros_like(codes), codes)]
        while len((child_level := self._levels[0]).mask) > 1:
            first_children = np.arange(0, len(child_level.mask), _FANOUT)
            parents = np.arange(len(child_level.mask)) // _FANOUT
            pattern = child_level.pattern[first_children]
            matching_bits = child_level.mask & ~(child_level.pattern ^ pattern[parents])
            mask = np.bitwise_and.reduceat(matching_bits, first_children)
            child_level.mask = child_level.mask & ~mask[parents]
            self._levels.insert(0, _Level(child_level.span * _FANOUT, mask, pattern))

    def pairs(
        self, max_distance: int, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of all index pairs ``i < j < stops[i]`` within ``max_distance`` bits."""
        queries = np.flatnonzero(np.arange(len(stops)) + 1 < stops)
        stack = [(0, queries, np.zeros_like(queries), np.zeros(len(queries), np.uint8))]
        while stack:
            depth, *visits = stack.pop()
            if len(visits[0]) > _VISITS_PER_BATCH:
                stack.append(
                    (depth, *(column[_VISITS_PER_BATCH:] for column in visits))
                )
            query, node, distance = (column[:_VISITS_PER_BATCH] for column in visits)
            level = self._levels[depth]

            in_range = (node * level.span < stops[query]) & (
                (node + 1) * level.span > query + 1
            )
            query = query[in_range]
            node = node[in_range]
            distance = distance[in_range]
            differing_bits = (self._codes[query] ^ level.pattern[node]) & level.mask[
                node
            ]
            distance = distance + np.bitwise_count(differing_bits)
            in_radius = distance <= max_distance
            query = query[in_radius]
            node = node[in_radius]
            distance = distance[in_radius]

            if level.span == 1:
                yield query, node
            elif len(query):
                children = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                stack.append(
                    (
                        depth + 1,
                        query.repeat(_FANOUT),
                        children,
                        distance.repeat(_FANOUT),
                    )
                )
