"""First-fit decreasing bin packing for the documents in one group."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` tokens in a document, beginning at offset ``start``."""

    document: int
    start: int
    length: int


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._n_leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._n_leaves)

    def place(self, length: int) -> int:
        """Allocate ``length`` tokens in the first bin with enough capacity and return its index."""
        remaining, node = self._room, 1
        if remaining[node] < length:
            raise ValueError(f"No bin has room for {length}")
        while node < self._n_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bin_idx = node - self._n_leaves
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_idx


def first_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[Piece]]:
    """Pack documents into bins, splitting only at multiples of ``capacity``. Ties are broken by input order."""
    pieces = [
        Piece(doc_idx, start, min(capacity, length - start))
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    tree = TournamentTree(len(pieces), capacity)
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bins[tree.place(piece.length)].append(piece)
    return list(bins.values())


def compact_bins(
    bins: list[list[Piece]], capacity: int, min_fill: float
) -> list[list[Piece]]:
    """Remove the emptiest bins until the average fill ratio reaches ``min_fill`` or the bin count is minimal.

    Pieces from removed bins are redistributed, and split as needed, into the bins with the most free space.
    """
    n_tokens, n_bins = sum(map(_total_length, bins)), len(bins)
    while (
        n_bins > math.ceil(n_tokens / capacity)
        and n_tokens < min_fill * n_bins * capacity
    ):
        n_bins -= 1
    if n_bins == len(bins):
        return bins
    sorted_bins = sorted(map(list, bins), key=_total_length, reverse=True)
    retained_bins = sorted_bins[:n_bins]
    unassigned = [piece for pieces in sorted_bins[n_bins:] for piece in pieces]
    for pieces in reversed(retained_bins):
        remaining = capacity - _total_length(pieces)
        while unassigned and remaining:
            piece = unassigned.pop()
            n_assigned = min(remaining, piece.length)
            pieces.append(piece._replace(length=n_assigned))
            remaining -= n_assigned
            if n_assigned < piece.length:
                unassigned.append(
                    Piece(
                        piece.document,
                        piece.start + n_assigned,
                        piece.length - n_assigned,
                    )
                )
    return retained_bins


def _total_length(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)
