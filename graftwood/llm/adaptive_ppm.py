"""Adaptive prediction by partial matching (PPM): each text is encoded with an initially empty trie, updated per symbol.

This needs no training and no shuffle. Repetitive text costs few bits per byte, and noise costs many. A trie's state at
any step can be derived from the access times of its nodes and edges, so encoding is vectorized across all symbols.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graftwood.llm.arrays import (
    unique_with_inverse,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_weight,
    sums,
)
from graftwood.llm.batches import Columns, add_columns, text_slices
from graftwood.llm.language_models import DEFAULT_ORDER, N_SYMBOLS, ByteContextReader
from graftwood.llm.words import to_utf8_bytes

_ENCODE_BATCH_SIZE = 2**17
_EXCLUSION_BATCH_SIZE = 2**20
_SCORES_SCHEMA = pa.schema(
    {"n_symbols": pa.int64(), "score": pa.float64(), "bits_per_symbol": pa.float64()}
)


def score_adaptively(
    docs: DataFrame, order: int = DEFAULT_ORDER, text_col: str = "text"
) -> DataFrame:
    """Add ``n_symbols``, the log10 probability ``score``, and the code length as ``bits_per_symbol``.

    Symbols, escapes and exclusion match :func:`language_models.train_ppm`, but each symbol is predicted only from
    earlier symbols in the same text, so rows are scored independently. Null or empty text has only the end-of-text
    symbol. Existing columns are preserved unless they share a name with an added column.
    """
    reader = ByteContextReader(order)
    slicer = partial(text_slices, slice_bytes=_ENCODE_BATCH_SIZE)
    return add_columns(
        docs,
        lambda texts: _score_texts(to_utf8_bytes(texts), reader),
        _SCORES_SCHEMA,
        text_col,
        slicer=slicer,
    )


class _EventLog:
    """Event times indexed by integer id. All times must be less than ``time_bound``."""

    def __init__(self, ids: np.ndarray, times: np.ndarray, time_bound: int):
        self._horizon = time_bound
        self._entries = np.sort(ids * time_bound + times)
        self._offsets = lengths_to_offsets(np.bincount(ids))

    def count_before(self, ids: np.ndarray, times: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self._entries, ids * self._horizon + times)
            - self._offsets[ids]
        )

    def first_times(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._entries[concat_ranges(self._offsets[ids], counts)] % self._horizon


class _TrieLevel:
    """One trie level: the ``node`` and ``edge`` at each step, and logs of node visits, edge uses and edge creation."""

    def __init__(self, node: np.ndarray, symbols: np.ndarray):
        times = np.arange(len(node))
        _, first_seen, self.edge = np.unique(
            node * N_SYMBOLS + symbols, return_index=True, return_inverse=True
        )
        self.node = node
        self.visits, self.uses = _EventLog(node, times, len(times)), _EventLog(
            self.edge, times, len(times)
        )
        self.new_edges = _EventLog(node[first_seen], first_seen, len(times))


def _score_texts(texts: list[bytes], reader: ByteContextReader) -> Columns:
    events, offsets = reader.events(texts)
    n_symbols = np.diff(offsets)
    symbols = reader.symbols(events, 0)
    nodes = [parent_indices(n_symbols)]
    for lag in range(1, reader.order + 1):
        nodes.append(
            unique_with_inverse(nodes[-1] * N_SYMBOLS + reader.symbols(events, lag))[1]
        )
    scores = np.zeros(len(events))
    pending = np.arange(len(events))
    higher_level = None
    while nodes:
        level = _TrieLevel(nodes.pop(), symbols)
        node = level.node[pending]
        count = level.uses.count_before(level.edge[pending], pending)
        n_distinct = level.new_edges.count_before(node, pending)
        total = (
            level.visits.count_before(node, pending)
            + n_distinct
            - (
                _excluded_symbol_counts(higher_level, level, pending)
                if higher_level
                else 0
            )
        )
        # Escaping from a previously unseen context costs zero bits.
        scores[pending] += np.log10(
            np.maximum(np.where(count > 0, count, n_distinct), 1) / np.maximum(total, 1)
        )
        pending = pending[count == 0]
        n_distinct = n_distinct[count == 0]
        higher_level = level
    scores[pending] -= np.log10(N_SYMBOLS - n_distinct)
    score = sums(scores, offsets)
    return {
        "n_symbols": n_symbols,
        "score": score,
        "bits_per_symbol": -np.log2(10) * score / n_symbols,
    }


def _excluded_symbol_counts(
    higher_level: _TrieLevel, lower_level: _TrieLevel, times: np.ndarray
) -> np.ndarray:
    """For each step, sum the lower-order context's prior counts of symbols excluded by the higher-order context."""
    nodes = higher_level.node[times]
    excluded = np.zeros(len(times), np.int64)
    n_distinct = higher_level.new_edges.count_before(nodes, times)
    for batch in slice_by_weight(n_distinct, _EXCLUSION_BATCH_SIZE):
        edges = lower_level.edge[
            higher_level.new_edges.first_times(nodes[batch], n_distinct[batch])
        ]
        counts = lower_level.uses.count_before(
            edges, np.repeat(times[batch], n_distinct[batch])
        )
        excluded[batch] = sums(counts, lengths_to_offsets(n_distinct[batch]))
    return excluded
