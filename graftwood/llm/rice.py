"""Golomb-Rice coding for sorted hashes, using about log2(mean delta) + 1.5 bits per value."""

from __future__ import annotations

import struct

import numpy as np

# Header fields: first value, value count, and Rice parameter (the number of low bits stored verbatim per delta).
_HEADER = "<qIB"


def pack(values: np.ndarray) -> bytes:
    """Delta-encode one or more sorted non-negative integers as binary remainders followed by unary quotients."""
    deltas = np.diff(values, prepend=values[0]).astype("<i8", copy=False)
    bit_width = max((int(values[-1] - values[0]) // len(values)).bit_length() - 1, 0)
    low_bits = np.unpackbits(deltas.view(np.uint8), bitorder="little").reshape(-1, 64)[
        :, :bit_width
    ]
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    unary = np.zeros(unary_ends[-1], np.uint8)
    unary[unary_ends - 1] = 1
    return (
        struct.pack(_HEADER, values[0], len(values), bit_width)
        + np.packbits(np.append(low_bits, unary)).tobytes()
    )


def unpack(data: bytes) -> np.ndarray:
    first_value, n_values, bit_width = struct.unpack_from(_HEADER, data)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER)))
    low_bits = np.zeros((n_values, 64), np.uint8)
    low_bits[:, :bit_width] = bits[: n_values * bit_width].reshape(n_values, bit_width)
    quotient_sums = np.flatnonzero(bits[n_values * bit_width :].view(bool)) - np.arange(
        n_values
    )
    return (
        first_value
        + np.cumsum(np.packbits(low_bits, bitorder="little").view("<i8"))
        + (quotient_sums << bit_width)
    )
