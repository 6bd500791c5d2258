"""Moving between Arrow batches and flat NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of each owner ``i``: every item's owner and its place there."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - lengths_to_offsets(counts)[owners]


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array end to end, and each value's offset in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``items`` as a binary array, cut at ``offsets``, which count items."""
    bounds = pa.array(offsets * items.itemsize).cast(pa.int32())
    buffers = [None, bounds.buffers()[1], pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """``items`` as a list array, cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every item of a list array: the row that it is in, and its value."""
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return rows, lists.flatten().to_numpy(zero_copy_only=False)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh about ``limit`` each; an item is never divided."""
    if len(weights):
        cuts = np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
        yield from (
            slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(weights)])
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = 2**22
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes in ``column``."""
    for batch in batches:
        for rows in slice_by_weight(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[rows]


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Offsets of the runs of equal, non-null keys."""
    changes = np.zeros(max(len(batch) - 1, 0), bool)
    for key in keys:
        changes |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(batch)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``keys`` anew, so that no group is divided."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group = int(group_offsets(pending, keys)[-2])
        if last_group:
            yield pending[:last_group]
            pending = pending[last_group:]
    if pending is not None and len(pending):
        yield pending
