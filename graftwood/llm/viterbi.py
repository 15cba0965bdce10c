"""Windowed Viterbi decoding of the most likely segmentation of bytes into pieces.

The lattice of candidate pieces is about 100 times larger than the text, so it is built one window at a time. Scores
for the few positions that pieces reach past the window carry over to the next one. Only each position's backpointer
(its best last piece) is retained for backtracking. The result is therefore independent of the window size.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from graftwood.llm.arrays import lengths_to_offsets
from graftwood.llm.double_array import DoubleArrayTrie

WINDOW_BYTES = 2**15
# Below this many active segments, a scalar loop is faster than vectorized operations.
_VECTORIZE_THRESHOLD = 24


class Viterbi:
    """Decoder built from a trie of piece ids, ``scores`` and ``lengths`` indexed by id, and a fallback id per byte."""

    def __init__(
        self,
        trie: DoubleArrayTrie,
        scores: np.ndarray,
        lengths: np.ndarray,
        byte_ids: np.ndarray,
        window: int,
    ):
        self._trie = trie
        self._scores = scores
        self._lengths = lengths
        self._byte_ids = byte_ids
        self._window = window

    def best_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece ids for concatenated texts delimited by ``offsets``. Pieces never cross a text boundary."""
        max_length = int(self._lengths.max())
        backpointers = np.zeros(
            len(data) + max_length + 1, np.min_scalar_type(len(self._scores))
        )
        # The forward pass marks only cut points: positions that no piece spans, where the score resets to zero.
        is_boundary = np.ones(len(data) + 1, bool)
        carry_scores = np.full(max_length, -np.inf)
        carry_end = 0
        for window_start in range(0, len(data), self._window):
            positions = np.arange(min(self._window, len(data) - window_start))
            text_ends = (
                offsets[
                    np.searchsorted(offsets, window_start + positions, side="right")
                ]
                - window_start
            )
            *lattice, max_ends = self._lattice(data[window_start:], text_ends)
            running_max_ends = np.maximum.accumulate(np.append(carry_end, max_ends))
            is_boundary[window_start : window_start + len(positions)] = is_cut = (
                running_max_ends[:-1] <= positions
            )
            best_scores = np.concatenate(
                [carry_scores, np.full(len(positions), -np.inf), [0.0]]
            )
            self._advance(
                *lattice,
                is_cut,
                best_scores,
                backpointers[window_start : window_start + len(best_scores)],
            )
            carry_scores = best_scores[len(positions) : -1]
            carry_end = running_max_ends[-1] - len(positions)
        for window_start in reversed(range(0, len(data), self._window)):
            self._trace_back(window_start, backpointers, is_boundary)
        return backpointers[1 : len(data) + 1][is_boundary[1:]]

    def _lattice(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece starting in the window, and the maximum end per position."""
        positions = np.arange(len(text_ends))
        single_byte_ids = self._byte_ids[data[positions]]
        max_ends = positions + 1
        multi_byte_pieces = []
        for length, starts, ids in self._trie.occurrences(data, text_ends):
            if length == 1:
                single_byte_ids[starts] = ids
            else:
                max_ends[starts] = starts + length
                multi_byte_pieces.append((starts, starts + length, ids))
        return (
            *map(
                np.concatenate,
                zip((positions, positions + 1, single_byte_ids), *multi_byte_pieces),
            ),
            max_ends,
        )

    def _advance(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        ids: np.ndarray,
        is_cut: np.ndarray,
        best_scores: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Run the forward pass, updating ``best_scores`` and ``backpointers`` in place.

        The last entry of ``best_scores`` is a zero sentinel, used as the initial score at cut points.
        """
        positions = np.arange(len(is_cut))
        # Segments between cut points advance in lockstep, one byte per step. End positions are unique within a step.
        steps = (positions - np.maximum.accumulate(positions * is_cut)).astype(
            np.min_scalar_type(len(positions))
        )
        order = np.argsort(steps[starts], kind="stable")
        n_vectorized_steps = np.count_nonzero(
            np.bincount(steps) >= _VECTORIZE_THRESHOLD
        )
        bounds = lengths_to_offsets(
            np.bincount(steps[starts])[:n_vectorized_steps]
        ).tolist()
        sources, ends, ids = (
            np.where(is_cut[starts], -1, starts)[order],
            ends[order],
            ids[order],
        )
        piece_scores = self._scores[ids]
        for low, high in pairwise(bounds):
            totals = best_scores[sources[low:high]] + piece_scores[low:high]
            better = np.flatnonzero(totals > best_scores[ends[low:high]])
            best_scores[ends[low + better]], backpointers[ends[low + better]] = (
                totals[better],
                ids[low + better],
            )
        scores_view = memoryview(best_scores)
        backpointers_view = memoryview(backpointers)
        remaining = (
            memoryview(values[bounds[-1] :])
            for values in (sources, ends, ids, piece_scores)
        )
        for source, end, piece_id, piece_score in zip(*remaining):
            if (total := scores_view[source] + piece_score) > scores_view[end]:
                scores_view[end], backpointers_view[end] = total, piece_id

    def _trace_back(
        self, window_start: int, backpointers: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Backtrack from each known boundary in the window, marking piece boundaries until one is already marked."""
        positions = (
            window_start
            + 1
            + np.flatnonzero(
                is_boundary[window_start + 1 : window_start + self._window + 1]
            )
        )
        while len(positions) >= _VECTORIZE_THRESHOLD:
            positions -= self._lengths[backpointers[positions]]
            positions = positions[~is_boundary[positions]]
            is_boundary[positions] = True
            positions = positions[positions > window_start]
        lengths_view, backpointers_view, boundary_view = map(
            memoryview, (self._lengths, backpointers, is_boundary)
        )
        for pos in positions.tolist():
            while (
                pos > window_start
                and not boundary_view[pos := pos - lengths_view[backpointers_view[pos]]]
            ):
                boundary_view[pos] = True
