"""Lossless SentencePiece encoding and decoding using maximum-likelihood segmentation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from graftwood.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    sums,
)
from graftwood.llm.batches import Columns, add_columns, to_list_array, text_slices
from graftwood.llm.double_array import DoubleArrayTrie
from graftwood.llm.viterbi import WINDOW_BYTES, Viterbi
from graftwood.llm.words import to_utf8_bytes

SPACE_MARKER = "▁"
# Natural-log probability penalty for a byte-fallback token, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
_SPACE = ord(" ")
_ENCODE_BATCH_SIZE = _DECODED_AT_ONCE = 2**18

_ENCODED_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "n_fallback": pa.int64(),
        "log_score": pa.float64(),
    }
)
_VERIFIED_SCHEMA = _ENCODED_SCHEMA.append(pa.field("round_trip", pa.bool_()))
_DECODED_SCHEMA = pa.schema({"decoded": pa.string()})


class PieceVocabulary:
    """A vocabulary of pieces with natural-log scores. Token ids are assigned by position.

    All byte-fallback pieces, ``<0x00>`` to ``<0xFF>``, are required. An empty piece is a control token: it is
    never emitted and decodes to an empty string.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        window_bytes: int = WINDOW_BYTES,
    ):
        piece_to_id = {piece: token_id for token_id, piece in enumerate(pieces)}
        byte_names = [f"<0x{byte:02X}>" for byte in range(256)]
        if not piece_to_id.keys() >= set(byte_names):
            raise ValueError("The vocabulary lacks pieces for byte fallback")
        self.byte_ids = np.array([piece_to_id.pop(name) for name in byte_names])
        # Space markers are matched as spaces, so a literal marker in the input uses byte fallback and round-trips.
        bytes_to_id = {
            piece.replace(SPACE_MARKER, " ").encode(): token_id
            for piece, token_id in piece_to_id.items()
            if piece
        }
        self.scores = np.array(scores, float)
        self.scores[self.byte_ids] = (
            self.scores[list(bytes_to_id.values())].min(initial=0) - _FALLBACK_PENALTY
        )
        self._is_byte = np.isin(np.arange(len(pieces)), self.byte_ids)
        self._spans_words = any(
            re.search(rb"[^ ] ", piece_bytes) for piece_bytes in bytes_to_id
        )
        id_to_bytes = {
            token_id: piece_bytes for piece_bytes, token_id in bytes_to_id.items()
        }
        id_to_bytes |= {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self.byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(pieces))],
            pa.large_binary(),
        )
        self._lengths = np.asarray(pc.binary_length(self._spellings), np.int64)
        self._viterbi = Viterbi(
            DoubleArrayTrie(bytes_to_id),
            self.scores,
            self._lengths,
            self.byte_ids,
            window_bytes,
        )

    def encode(self, texts: list[bytes]) -> Columns:
        """Tokenize the texts, adding a prefix space to each non-empty one."""
        batches = []
        for is_long, group in groupby(
            texts, lambda text: len(text) > _ENCODE_BATCH_SIZE
        ):
            prefixed = [b" " + text if text else b"" for text in group]
            batches += (
                map(self._encode_long, prefixed)
                if is_long
                else [self._encode_words(prefixed)]
            )
        ids, n_ids, n_fallback, log_scores = map(
            np.concatenate, zip(*batches or [self._encode_words([])])
        )
        return {
            "token_ids": to_list_array(ids.astype(np.int32), n_ids),
            "n_fallback": n_fallback,
            "log_score": log_scores,
        }

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode token ids and strip the prefix space. Unknown ids and invalid UTF-8 become U+FFFD."""
        ids = pc.list_flatten(token_ids)
        id_offsets = lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0))
        buffer, text_offsets = bytearray(), np.zeros(len(id_offsets), np.int64)
        for batch_start in range(0, len(ids), _DECODED_AT_ONCE):
            batch = ids[batch_start : batch_start + _DECODED_AT_ONCE]
            is_known = pc.and_(
                pc.greater_equal(batch, 0), pc.less(batch, len(self._spellings))
            )
            pieces = self._spellings.take(pc.if_else(is_known, batch, None)).fill_null(
                "\ufffd".encode()
            )
            offsets = lengths_to_offsets(pc.binary_length(pieces))
            buffer += (pieces.buffers()[2] or b"")[: offsets[-1]]
            text_offsets += offsets[np.clip(id_offsets - batch_start, 0, len(batch))]
        return [
            buffer[start:end].removeprefix(b" ").decode(errors="replace")
            for start, end in pairwise(text_offsets)
        ]

    def _encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return flattened ids and per-text token counts, fallback counts and scores. Segments each distinct word once."""
        words, word_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        offsets = lengths_to_offsets(pc.binary_length(dict_encoded.dictionary))
        data = np.frombuffer(
            dict_encoded.dictionary.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        ids = self._viterbi.best_pieces(data, offsets)
        id_offsets = np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        word_idx = np.asarray(dict_encoded.indices, np.int64)
        n_ids = np.diff(id_offsets)
        word_stats = (
            n_ids,
            sums(self._is_byte[ids], id_offsets),
            sums(self.scores[ids], id_offsets),
        )
        return ids[concat_ranges(id_offsets[word_idx], n_ids[word_idx])], *(
            sums(values[word_idx], word_offsets) for values in word_stats
        )

    def _encode_long(self, text: bytes) -> tuple[np.ndarray | list, ...]:
        """Like ``_encode_words`` for one long text, but without allocating 64-bit arrays over all its words or ids."""
        ids = self._viterbi.best_pieces(
            np.frombuffer(text, np.uint8), np.array([0, len(text)])
        )
        batches = np.array_split(ids, len(ids) // _DECODED_AT_ONCE + 1)
        token_counts = sum(
            np.bincount(batch, minlength=len(self.scores)) for batch in batches
        )
        return (
            ids,
            [len(ids)],
            [token_counts[self._is_byte].sum()],
            [(token_counts * self.scores).sum()],
        )

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split before each run of spaces, unless any piece spans words. Return the words and per-text word offsets."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_space = np.frombuffer(data, np.uint8) == _SPACE
            is_boundary[1 : len(data)] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return words, np.searchsorted(boundaries, text_offsets)


def load_vocabulary(model_file: str) -> PieceVocabulary:
    """Read the pieces of a SentencePiece model with byte fallback. Only the caller's machine needs the file.

    A unigram model's scores are log probabilities and are used as they are. A BPE model's are whole numbers that only
    rank its pieces; then the piece of rank r gets a probability in proportion to 1 / r, by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = list(range(model.get_piece_size()))
    is_special = np.any(
        [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], axis=0
    )
    scores = np.array(model.get_score(ids))
    if np.all(scores == np.round(scores)):
        is_ranked = ~is_special & ~np.array(model.is_byte(ids))
        weights = 1 / np.arange(1, is_ranked.sum() + 1)
        scores[is_ranked] = np.log(weights / weights.sum())
    pieces = [
        "" if special else piece
        for piece, special in zip(model.id_to_piece(ids), is_special, strict=True)
    ]
    return PieceVocabulary(pieces, scores)


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids``, their ``log_score``, and ``n_fallback``, the number of byte-fallback tokens.

    No normalization is applied, so decoding is lossless. With ``verify``, the same task decodes the ids and records
    whether they match the input in ``round_trip``. Null or empty text has no tokens. Ties between segmentations go to
    the one with the longer last piece. Text of any length, with or without spaces, is encoded without truncation in
    linear time, using a few times the memory of the text and its ids.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        originals = to_utf8_bytes(texts)
        encoded = vocabulary.encode(originals)
        decoded = vocabulary.decode(encoded["token_ids"]) if verify else []
        return encoded | {
            "round_trip": [
                decoded_text.encode() == original
                for decoded_text, original in zip(decoded, originals)
            ]
        }

    slicer = partial(text_slices, slice_bytes=_ENCODE_BATCH_SIZE)
    return add_columns(
        docs,
        encode_batch,
        _VERIFIED_SCHEMA if verify else _ENCODED_SCHEMA,
        text,
        slicer=slicer,
    )


def decode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. A null or empty list yields an empty string."""
    return add_columns(
        docs,
        lambda id_lists: {"decoded": vocabulary.decode(id_lists)},
        _DECODED_SCHEMA,
        token_ids,
        slicer=lambda id_lists: slice_by_weight(
            np.asarray(pc.list_value_length(id_lists).fill_null(0)) + 1,
            _DECODED_AT_ONCE,
        ),
    )
