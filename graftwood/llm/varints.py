"""Varint encoding (seven bits per byte) for lists of non-negative integers, to reduce shuffle size for small values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from graftwood.llm.arrays import lengths_to_offsets
from graftwood.llm.words import to_utf8_bytes


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as a byte string of varints."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions, remaining = byte_offsets[:-1], values
    while len(positions):
        has_continuation = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_continuation)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint byte strings into flattened values and list offsets."""
    strings = to_utf8_bytes(packed)
    data = np.frombuffer(b"".join(strings), np.uint8)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    bytes_read = 1
    pending = np.flatnonzero(widths > 1)
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[widths[pending] > bytes_read]
    return values, np.searchsorted(
        end_positions,
        lengths_to_offsets(np.array([len(string) for string in strings], int)),
    )


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode the lists, then :func:`pack` them. Each list must be sorted and non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_ascending(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = unpack(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
