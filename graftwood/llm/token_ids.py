"""Encode texts as token ids using a ``tokenizers`` file, running the tokenizer only on uncached words."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from graftwood.llm.arrays import lengths_to_offsets, slice_by_weight, sums
from graftwood.llm.batches import flatten_lists, to_list_array

_CACHE_BYTES = 8 * 2**20
_TOKENIZE_BATCH_SIZE = 2**12
# The tokenizer uses over 100x its input size in memory, so very long words are tokenized in windows.
_WINDOW_BYTES = 2**16

_OTHER, _SPACE, _LETTER, _PUNCTUATION, _VISIBLE = range(5)
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = {*range(0xC3, 0xE1), *range(0xE4, 0xF5)}
_BYTE_KINDS = bytes(
    {b" ": _SPACE, b",": _PUNCTUATION, b".": _PUNCTUATION}.get(
        bytes([byte]),
        (
            _LETTER
            if bytes([byte]).isalpha()
            else (
                _VISIBLE
                if 0x20 < byte < 0x7F or byte in _VISIBLE_LEAD_BYTES
                else _OTHER
            )
        ),
    )
    for byte in range(256)
)


class TextEncoder:
    """A tokenizer that adds no special tokens and treats special token strings in the input as ordinary text.

    The tokenizer file only needs to exist on the client.
    """

    def __init__(self, tokenizer_file: str, window_bytes: int = _WINDOW_BYTES):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._window = window_bytes
        self._goes_by_words = _is_plain_byte_level(json.loads(self._definition))
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Invalid UTF-8 is decoded as U+FFFD."""
        decoded = (text.decode(errors="replace") for text in texts)
        if not self._goes_by_words:
            return flatten_lists(
                pa.array(map(self._ids_of, decoded), pa.list_(pa.uint32()))
            )
        words, word_offsets = _pretokenize([text.encode() for text in decoded])
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        ids, counts = flatten_lists(word_ids.take(dict_encoded.indices[n_cached:]))
        n_to_cache = np.searchsorted(
            np.cumsum(pc.binary_length(dict_encoded.dictionary)), _CACHE_BYTES
        )
        self._words, self._word_ids = (
            dict_encoded.dictionary[:n_to_cache],
            word_ids[:n_to_cache],
        )
        return ids, sums(counts, word_offsets)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        return n_bytes

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Space-prefixed words are tokenized in batches, then split by byte length."""
        word_bytes = words.to_pylist()
        lengths = np.array(list(map(len, word_bytes)), np.int64)
        data = b"".join(word_bytes)
        offsets = lengths_to_offsets(lengths)
        is_batch_start = ~_is_word_space(_classify_bytes(data))[offsets[:-1]] | (
            lengths == 1
        )
        is_batch_start[
            [batch.start for batch in slice_by_weight(lengths, _TOKENIZE_BATCH_SIZE)]
        ] = True
        bounds = [*offsets[:-1][is_batch_start].tolist(), len(data)]
        id_chunks = (
            ids
            for start, end in pairwise(bounds)
            for ids in self._in_windows(data[start:end])
        )
        ids = np.concatenate([np.zeros(0, np.uint32), *id_chunks])
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _in_windows(self, data: bytes) -> list[np.ndarray]:
        """Tokenize in overlapping windows, returning chunks of the same ids that a single pass would produce.

        A token sequence is the byte-pair encoding of its text if the same holds for every adjacent pair. Two windows
        can therefore be merged where their overlapping tokens match. On a mismatch, restart with double the window size.
        """
        window_size = self._window
        start = 0
        chunks = []
        expected_prefix = []
        while True:
            ids = self._ids_of(
                data[start : start + window_size].decode(errors="ignore")
            )
            prefix_matches = np.array_equal(
                ids[: len(expected_prefix)], expected_prefix
            )
            if prefix_matches and start + window_size >= len(data):
                return [*chunks, ids]
            token_starts = start + lengths_to_offsets(self._token_bytes[ids])[:-1]
            is_char_boundary = (
                np.frombuffer(data, np.uint8)[token_starts] & 0xC0 != 0x80
            )
            overlap = np.flatnonzero(
                is_char_boundary & ((token_starts - start) * 8 // window_size == 6)
            )
            if prefix_matches and len(overlap) > 1:
                chunks.append(ids[: overlap[0]])
                start = token_starts[overlap[0]]
                expected_prefix = ids[overlap[0] : overlap[-1] + 1]
            else:
                window_size = 2 * window_size
                start = 0
                chunks = []
                expected_prefix = []


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer's first step is to split the unmodified text with the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _classify_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(_BYTE_KINDS) + bytes([_OTHER] * 2), np.uint8)


def _is_word_space(kinds: np.ndarray) -> np.ndarray:
    return (kinds[:-1] == _SPACE) & (kinds[1:] > _SPACE)


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split the texts where the byte-level regex always would, returning the words and each text's word offset.

    Splits occur before a space followed by a visible character, and between a letter and a comma or full stop.
    """
    data = b"".join(texts)
    text_offsets = lengths_to_offsets(np.array(list(map(len, texts)), np.int64))
    kinds = _classify_bytes(data)
    is_boundary = _is_word_space(kinds)
    is_boundary[1:] |= (kinds[:-2] == _LETTER) & (kinds[1:-1] == _PUNCTUATION)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, text_offsets)
