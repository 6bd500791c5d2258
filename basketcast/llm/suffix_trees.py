"""Constant-time longest common extension (LCE) queries using suffix trees and Euler tours."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from itertools import count

import numpy as np

from basketcast.llm.arrays import lengths_to_offsets


class SuffixForest:
    """Suffix trees of multiple sequences, preprocessed together for batch LCE queries.

    Each sequence is terminated by a sentinel, and positions index their concatenation: sequence
    ``k`` starts at ``offsets[k]``. ``rank`` orders the suffixes of a sequence lexicographically,
    using a symbol order in which the sentinel sorts last.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        texts = [_encode_symbols(sequence) for sequence in sequences]
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        parent, depth, first_symbol, is_leaf = _build_forest_arrays(texts, self.offsets)

        # In the Euler tour, event 2v enters node v and event 2v + 1 exits it.
        events = _euler_tour(parent, first_symbol)
        event_times = np.empty_like(events)
        event_times[events] = np.arange(len(events))
        self.rank = event_times[::2][is_leaf]
        depth_after = np.column_stack([depth, depth[parent]]).ravel()
        self._shallowest = _RangeMinimum(depth_after[events])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions in the same sequence.

        This is the string depth of the two leaves' lowest common ancestor, which is the shallowest
        node that the Euler tour visits between them.
        """
        entry_times = self.rank[left], self.rank[right]
        return self._shallowest.between(
            np.minimum(*entry_times), np.maximum(*entry_times)
        )


def build_suffix_tree(text: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Build a suffix tree with Ukkonen's algorithm. ``text`` must end with a unique sentinel.

    Node ``i`` is the leaf of suffix ``i``, node ``len(text)`` is the root, and internal nodes follow.
    Returns each node's parent, its string depth and a start position of its path label in ``text``.
    """
    root = len(text)
    parent = [root] * (root + 1)
    suffix_link = [root] * (root + 1)
    depth = list(range(root, -1, -1))
    start = list(range(root + 1))
    children = [None] * root + [{}]

    # Active point: the longest suffix that has no leaf yet, and a node on its path.
    suffix, node = 0, root
    for end, symbol in enumerate(text):
        unlinked = 0
        while suffix <= end:
            edges = children[node]
            edge_symbol = text[suffix + depth[node]]
            child = edges.get(edge_symbol)
            if child is None:
                edges[edge_symbol] = suffix
                parent[suffix] = suffix_link[unlinked] = node
                unlinked = 0
            elif depth[child] <= (match_length := end - suffix):
                node = child
                continue
            elif (expected := text[start[child] + match_length]) == symbol:
                suffix_link[unlinked] = node
                break
            else:
                split_node = edges[edge_symbol] = parent[child] = parent[suffix] = (
                    suffix_link[unlinked]
                ) = len(parent)
                unlinked = split_node
                parent.append(node)
                suffix_link.append(root)
                depth.append(match_length)
                start.append(suffix)
                children.append({expected: child, symbol: suffix})
            suffix += 1
            node = suffix_link[node]
    return parent, depth, start


def _encode_symbols(sequence: Sequence[Hashable]) -> list[int]:
    """Encode each item as the index of its first occurrence and append the sentinel."""
    return [*map({}.setdefault, sequence, count()), len(sequence)]


def _build_forest_arrays(
    texts: Sequence[list[int]], offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the parent, depth, first incoming edge symbol and leaf flag of every forest node."""
    symbols, parents, depths, starts, sizes = [], [], [], [], []
    for text in texts:
        parent, depth, start = build_suffix_tree(text)
        symbols += text
        parents += parent
        depths += depth
        starts += start
        sizes.append(len(parent))
    symbol, parent, depth, start = (
        np.array(values, np.int32) for values in (symbols, parents, depths, starts)
    )
    node_offset = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parent = parent + node_offset
    edge_start = start + depth[parent] + np.repeat(offsets[:-1], sizes)
    is_leaf = np.arange(len(parent)) - node_offset < np.repeat(np.diff(offsets), sizes)
    return parent, depth, symbol.take(edge_start, mode="clip"), is_leaf


def _euler_tour(parent: np.ndarray, first_symbol: np.ndarray) -> np.ndarray:
    """Return the concatenated Euler tour events of all trees, visiting children in symbol order."""
    nodes = np.arange(len(parent))
    is_root = parent == nodes
    sibling_group = np.where(is_root, -1, parent)
    order = np.argsort(sibling_group << 32 | np.where(is_root, nodes, first_symbol))
    has_prev_sibling = sibling_group[order[1:]] == sibling_group[order[:-1]]

    successors = np.empty(2 * len(nodes), np.int64)
    successors[::2], successors[1::2] = 2 * nodes + 1, 2 * parent + 1
    successors[
        np.where(has_prev_sibling, 2 * order[:-1] + 1, 2 * parent[order[1:]])
    ] = (2 * order[1:])
    event, next_event = 2 * int(order[0]), memoryview(successors)
    return np.array(
        [event, *[event := next_event[event] for _ in range(len(next_event) - 1)]]
    )


class _RangeMinimum:
    """Sparse table for range minimum queries: entry ``[k, i]`` is ``min(values[i : i + 2**k])``."""

    def __init__(self, values: np.ndarray):
        self._values = values.astype(np.min_scalar_type(values.max()))
        self._table = self._values[None]

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[left, right]``."""
        level = np.frexp(right - left + 1)[1] - 1
        table = self._rows(level.max(initial=0) + 1)
        window_minima = table[level, left], table[level, right + 1 - (1 << level)]
        return np.minimum(*window_minima).astype(np.int64)

    def _rows(self, num_levels: int) -> np.ndarray:
        """Return the table, lazily building only the levels needed by the longest range so far."""
        if len(self._table) < num_levels:
            self._table = np.tile(self._values, (num_levels, 1))
            for level in range(1, num_levels):
                prev_row = self._table[level - 1]
                half = 1 << level - 1
                np.minimum(
                    prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
                )
        return self._table
