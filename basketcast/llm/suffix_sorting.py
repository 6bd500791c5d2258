"""Deep-shallow sorting of byte strings.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort orders the strings that differ early. Strings still tied at the shallow
depth are sorted with a blind trie, which inspects only the bytes at branching positions and compares
each string in full just once, to avoid rescanning long common prefixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

SHALLOW_DEPTH = 32

# Number of bytes per multikey quicksort key.
_KEY_BYTES = 8


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def deep_shallow_sort(
    strings: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort ``strings`` in ascending order. The sort is stable."""
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order += indices
        elif depth >= shallow_depth:
            order += _blind_sort(strings, indices)
        else:
            less, equal, greater = _partition(strings, indices, depth)
            stack += [(greater, depth), (equal, depth + _KEY_BYTES), (less, depth)]
    return order


def _partition(
    strings: Sequence[bytes], indices: list[int], depth: int
) -> tuple[list[int], list[int], list[int]]:
    """Three-way partition ``indices`` by the key at ``depth``, using a median-of-three pivot."""
    key_slice = slice(depth, depth + _KEY_BYTES)
    pivot = sorted(
        strings[indices[len(indices) * quarter // 4]][key_slice]
        for quarter in (1, 2, 3)
    )[1]
    less, equal, greater = [], [], []
    for index in indices:
        key = strings[index][key_slice]
        (less if key < pivot else greater if key > pivot else equal).append(index)
    return less, equal, greater


@dataclass(slots=True)
class _TrieNode:
    """Trie node for strings that share a prefix and branch on the byte at ``depth``.

    A leaf is a list of the indices of equal strings.
    """

    depth: int
    children: dict[bytes, _TrieNode | list[int]]


def _blind_sort(strings: Sequence[bytes], indices: list[int]) -> list[int]:
    root = _TrieNode(-1, {b"": indices[:1]})
    for index in indices[1:]:
        _trie_insert(root, strings, index)
    order: list[int] = []
    stack: list[_TrieNode | list[int]] = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order


def _trie_insert(root: _TrieNode, strings: Sequence[bytes], index: int) -> None:
    string = strings[index]
    # Comparing only the branching bytes is enough to reach a leaf with the longest common prefix.
    leaf = root.children[b""]
    while isinstance(leaf, _TrieNode):
        byte = string[leaf.depth : leaf.depth + 1]
        leaf = leaf.children.get(byte) or next(iter(leaf.children.values()))
    best_match = strings[leaf[0]]
    if best_match == string:
        leaf.append(index)
        return

    depth = common_prefix_length(string, best_match)
    parent, byte, node = root, b"", root.children[b""]
    while isinstance(node, _TrieNode) and node.depth < depth:
        parent = node
        byte = string[node.depth : node.depth + 1]
        node = parent.children[byte]
    if not isinstance(node, _TrieNode) or node.depth > depth:
        node = parent.children[byte] = _TrieNode(
            depth, {best_match[depth : depth + 1]: node}
        )
    node.children[string[depth : depth + 1]] = [index]
