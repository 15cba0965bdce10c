"""Tokenize a batch of texts into words and hash them without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from graftwood.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Lookup tables of word bytes: everything except ASCII whitespace, or only digits, letters and non-ASCII characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

# The odd constants of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of ``window_size`` hashes into a single hash."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= _STEP
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text ``t`` spans words ``offsets[t]:offsets[t + 1]``.

    ``word_byte_table`` flags the bytes that belong to words, and ``fold`` enables ASCII case folding.
    """

    def __init__(
        self, texts: list[bytes], word_byte_table: bytes = NOT_SPACE, fold: bool = False
    ):
        joined = b"\n".join([*texts, b""])
        self.data = joined.lower() if fold else joined
        is_word_byte = np.frombuffer(b"\0" + self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._inside = is_word_byte[1:]
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.offsets = np.searchsorted(
            self.starts,
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], int)),
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def spellings(self) -> pa.Array:
        buffers = (
            lengths_to_offsets(self.lengths),
            np.frombuffer(self.data, np.uint8)[self._inside],
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes += self.lengths.view(np.uint64) * _STEP
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tails = (
            blocks[self.starts[indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[indices] - offsets, 8)]
        )
        np.add.at(
            hashes, indices, mix64(mix64(tails) + offsets.view(np.uint64) * _STEP)
        )
        return mix64(hashes)

    def windows(
        self, window_size: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram of ``window_size`` words. N-grams never span texts."""
        ngram_starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )
        return ngram_starts, hash_windows(hashes, window_size)[ngram_starts]
