"""A static range asymmetric numeral system (rANS) coder for blocks of token ids.

Based on Duda, "Asymmetric Numeral Systems" (2013), and Giesen, "Interleaved Entropy Coders" (2014).
A block's ids are assigned to lanes round-robin. Each lane has a 64-bit state, all lanes share one
stream of 32-bit words, and each step advances all lanes at once.

Block layout (little-endian):

    header     id count (u64), lane count (u32), steps per segment (u32)
    directory  per segment: word count (u32), CRC-32 of its ids (u32)
    states     per segment: the initial state of every lane (u64)
    words      the encoded stream (u32)

The states are checkpoints, so each segment can be decoded and verified independently.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from basketcast.llm.arrays import lengths_to_offsets

PRECISION_BITS = 20

_TOTAL_FREQUENCY = 2**PRECISION_BITS
_STATE_LOWER_BOUND = 2**31
_MAX_LANES = 1024
_SEGMENT_STEPS = 512
_HEADER_STRUCT = struct.Struct("<QII")


class CorruptDataError(ValueError):
    """Raised when stored bytes fail checksum or format validation."""


class FrequencyTable:
    """The shared model: one frequency per token id, summing to ``2 ** PRECISION_BITS``."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != _TOTAL_FREQUENCY:
            raise CorruptDataError(f"Frequencies must add up to {_TOTAL_FREQUENCY}")
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Build a table by scaling counts, giving every observed id a frequency of at least 1."""
        if not counts.any():
            return cls(np.array([_TOTAL_FREQUENCY]))
        remaining = _TOTAL_FREQUENCY - np.count_nonzero(counts)
        if remaining < 0:
            raise ValueError(f"At most {_TOTAL_FREQUENCY} different ids can be coded")
        frequencies = (counts > 0) + (counts / counts.sum() * remaining).astype(
            np.int64
        )
        frequencies[
            np.argsort(-counts, kind="stable")[: _TOTAL_FREQUENCY - frequencies.sum()]
        ] += 1
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, content: bytes) -> FrequencyTable:
        """Deserialise a table written by ``to_bytes``."""
        return cls(np.frombuffer(content, "<u4"))

    def to_bytes(self) -> bytes:
        """Serialise the frequencies as little-endian unsigned 32-bit integers."""
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        """The CRC-32 that identifies this table in the data encoded with it."""
        return zlib.crc32(self.to_bytes())

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """The lookup table from cumulative frequency slot to token id."""
        ids = np.arange(len(self.frequencies), dtype=np.uint32)
        return ids.repeat(self.frequencies.astype(np.intp))


def encode_block(
    ids: np.ndarray, table: FrequencyTable, max_lanes: int = _MAX_LANES
) -> bytes:
    """Encode ids as one independent block. Every id must have a non-zero frequency in the table."""
    ids = ids.astype("<u4", copy=False)
    lanes = min(max(len(ids) // _SEGMENT_STEPS, 1), max_lanes)
    state = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    directory, checkpoints, words = [], [], []
    # rANS is last-in, first-out, so encode in reverse to let the decoder run forwards.
    for offset in reversed(range(0, len(ids), lanes * _SEGMENT_STEPS)):
        segment = ids[offset : offset + lanes * _SEGMENT_STEPS]
        frequencies = table.frequencies[segment]
        starts = table.starts[segment]
        if not frequencies.all():
            raise ValueError("The frequency table lacks an id of this block")
        limits = frequencies << (63 - PRECISION_BITS)
        words_written = 0
        for step in reversed(range(0, len(segment), lanes)):
            row = slice(step, step + lanes)
            active = state[: len(segment) - step]
            renorm_lanes = np.flatnonzero(active >= limits[row])
            words.append(active[renorm_lanes].astype("<u4"))
            words_written += len(renorm_lanes)
            active[renorm_lanes] >>= 32
            active += (
                active // frequencies[row] * (_TOTAL_FREQUENCY - frequencies[row])
                + starts[row]
            )
        directory.append(np.array([words_written, zlib.crc32(segment)], "<u4"))
        checkpoints.append(state.astype("<u8"))
    header = _HEADER_STRUCT.pack(len(ids), lanes, _SEGMENT_STEPS)
    return b"".join([header, *directory[::-1], *checkpoints[::-1], *words[::-1]])


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the segments that hold them."""
    num_ids, lanes, steps = _HEADER_STRUCT.unpack_from(block)
    stop = num_ids if stop is None else min(stop, num_ids)
    segment_size = lanes * steps
    num_segments = -(-num_ids // segment_size)
    directory = np.frombuffer(
        block, "<u4", 2 * num_segments, _HEADER_STRUCT.size
    ).reshape(num_segments, 2)
    checkpoints = np.frombuffer(
        block, "<u8", lanes * num_segments, _HEADER_STRUCT.size + directory.nbytes
    )
    words = np.frombuffer(
        block, "<u4", -1, _HEADER_STRUCT.size + directory.nbytes + checkpoints.nbytes
    )
    word_offsets = lengths_to_offsets(directory[:, 0])

    decoded = [np.empty(0, "<u4")]
    for segment in range(start // segment_size, -(-stop // segment_size)):
        state = checkpoints[segment * lanes : (segment + 1) * lanes].astype(np.uint64)
        segment_words = words[word_offsets[segment] : word_offsets[segment + 1]]
        ids = _decode_segment(
            state,
            segment_words,
            min(segment_size, num_ids - segment * segment_size),
            table,
        )
        if zlib.crc32(ids) != directory[segment, 1]:
            raise CorruptDataError(f"The ids of segment {segment} fail their checksum")
        decoded.append(
            ids[max(start - segment * segment_size, 0) : stop - segment * segment_size]
        )
    return np.concatenate(decoded)


def _decode_segment(
    state: np.ndarray, words: np.ndarray, num_ids: int, table: FrequencyTable
) -> np.ndarray:
    ids, words_read = np.empty(num_ids, "<u4"), 0
    for step in range(0, num_ids, len(state)):
        active = state[: num_ids - step]
        slot = active & (_TOTAL_FREQUENCY - 1)
        symbols = table.id_of_slot.take(slot.view(np.int64)).astype(np.intp)
        ids[step : step + len(active)] = symbols
        active >>= PRECISION_BITS
        active *= table.frequencies.take(symbols)
        active += slot - table.starts.take(symbols)
        renorm_lanes = np.flatnonzero(active < _STATE_LOWER_BOUND)
        if words_read + len(renorm_lanes) > len(words):
            raise CorruptDataError("A segment's words end too early")
        active[renorm_lanes] = (
            active[renorm_lanes] << 32
            | words[words_read : words_read + len(renorm_lanes)]
        )
        words_read += len(renorm_lanes)
    return ids
