"""Signature trees over token sets, with dual-tree traversal for an exact Jaccard similarity join.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. Every token has a dedicated
bit, so the upper bound on the overlap of two nodes is exact at the leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from graftwood.llm.arrays import (
    unique_with_inverse,
    parent_indices,
    slice_by_weight,
    sums,
)

_FANOUT = 4
_CELL_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Leaves:
    """Token sets stored as bitmaps over a sorted ``vocabulary``. ``sizes`` also counts tokens unique to a set."""

    vocabulary: np.ndarray
    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def arrange(
        cls, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
    ) -> tuple[Leaves, np.ndarray]:
        """Return the leaves and their sort order: by descending core token count, then by bitmap to group similar sets."""
        vocabulary, columns = unique_with_inverse(tokens)
        bits = np.zeros((len(sizes), (len(vocabulary) + 7) // 8), np.uint8)
        np.add.at(
            bits.ravel(),
            parent_indices(lengths) * bits.shape[1] + (columns >> 3),
            (128 >> (columns & 7)).astype("u1"),
        )
        n_core = sums(
            (2 * np.bincount(columns) > len(sizes))[columns],
            np.append(0, np.cumsum(lengths)),
        ).tolist()
        order = np.array(
            sorted(
                range(len(sizes)), key=lambda row: (-n_core[row], bits[row].tobytes())
            )
        )
        return cls(vocabulary, bits[order], sizes[order]), order

    def frequencies(self) -> np.ndarray:
        """Return the number of sets containing each token."""
        return sum(rows.sum(axis=0, dtype=np.int64) for rows in self._unpacked())

    def bitmaps(self, columns: np.ndarray) -> np.ndarray:
        """Return packed bitmaps projected onto the given token columns."""
        return np.concatenate(
            [_pack_bits(rows.take(columns, axis=1)) for rows in self._unpacked()]
        )

    def _unpacked(self):
        for batch_slice in slice_by_weight(
            np.full(len(self.sizes), len(self.vocabulary)), 8 * _CELL_BATCH_SIZE
        ):
            yield np.unpackbits(
                self.bits[batch_slice], axis=1, count=len(self.vocabulary)
            )


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree depth, with the maximum popcount and minimum core token count over each node's sets."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray
    fewest_core: np.ndarray

    def parents(self) -> _Level:
        group_starts = np.arange(0, len(self.smallest), _FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
            np.maximum.reduceat(self.most_bits, group_starts),
            np.minimum.reduceat(self.fewest_core, group_starts),
        )


def links_within(leaves: Leaves, percent: int) -> np.ndarray:
    """Return the upper-triangular adjacency matrix of sets whose Jaccard similarity is at least ``percent``."""
    frequencies = leaves.frequencies()
    columns = np.flatnonzero(frequencies > 1)
    is_core = 2 * frequencies[columns] > len(leaves.sizes)
    tree = _build_levels(leaves, columns, is_core, len(leaves.sizes))
    return np.triu(_traverse(tree, tree, is_core.sum(), percent), 1)


def links_between(left: Leaves, right: Leaves, percent: int) -> np.ndarray:
    """Return a boolean matrix marking the left-right pairs whose Jaccard similarity is at least ``percent``."""
    _, left_cols, right_cols = np.intersect1d(
        left.vocabulary, right.vocabulary, assume_unique=True, return_indices=True
    )
    is_core = 2 * (
        left.frequencies()[left_cols] + right.frequencies()[right_cols]
    ) > len(left.sizes) + len(right.sizes)
    n_leaves = max(len(left.sizes), len(right.sizes))
    return _traverse(
        _build_levels(left, left_cols, is_core, n_leaves),
        _build_levels(right, right_cols, is_core, n_leaves),
        is_core.sum(),
        percent,
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node id in its connected component, given edges between ``src`` and ``dst``."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    words = np.zeros((len(flags), flags.shape[1] // 64 + 1), np.uint64)
    packed = np.packbits(flags, axis=1)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def _count_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int64)


def _build_levels(
    leaves: Leaves, columns: np.ndarray, is_core: np.ndarray, n_leaves: int
) -> list[_Level]:
    """Build the levels of a tree deep enough for ``n_leaves`` leaves, ordered root first."""
    bitmaps = leaves.bitmaps(columns)
    n_core = _count_bits(bitmaps & _pack_bits(is_core[None]))
    levels = [_Level(bitmaps, leaves.sizes, leaves.sizes, _count_bits(bitmaps), n_core)]
    while _FANOUT ** (len(levels) - 1) < n_leaves:
        levels.insert(0, levels[0].parents())
    return levels


def _traverse(
    left: list[_Level], right: list[_Level], n_core: int, percent: int
) -> np.ndarray:
    """Traverse both trees level by level, expanding only the node pairs that the bounds leave undecided.

    Sets of sizes a and b match if (100 + percent) * overlap >= percent * (a + b). A node pair is pruned if its overlap
    upper bound fails this test for the smallest sizes. All its set pairs are accepted if the lower bound from core
    tokens alone passes for the largest sizes, which resolves near-duplicate clusters close to the root. Core tokens
    are those present in more than half of the sets across both trees.
    """
    matches, undecided = np.zeros((1, 1), bool), np.ones((1, 1), bool)
    for left_level, right_level in zip(left, right, strict=True):
        level_slices = (
            slice(len(left_level.smallest)),
            slice(len(right_level.smallest)),
        )
        matches, undecided = (
            pairs.repeat(_FANOUT, 0).repeat(_FANOUT, 1)[level_slices]
            for pairs in (matches, undecided)
        )
        rows, columns = np.nonzero(np.triu(undecided) if left is right else undecided)
        batch_size = max(_CELL_BATCH_SIZE // (left_level.bitmaps.shape[1] + 8), 1)
        for start in range(0, len(rows), batch_size):
            left_idx = rows[start : start + batch_size]
            right_idx = columns[start : start + batch_size]
            max_overlap = _count_bits(
                left_level.bitmaps[left_idx] & right_level.bitmaps[right_idx]
            )
            max_overlap = np.minimum(
                max_overlap,
                np.minimum(
                    left_level.most_bits[left_idx], right_level.most_bits[right_idx]
                ),
            )
            min_overlap = (
                max_overlap
                if left_level is left[-1]
                else left_level.fewest_core[left_idx]
                + right_level.fewest_core[right_idx]
                - n_core
            )
            is_match = (100 + percent) * min_overlap >= percent * (
                left_level.largest[left_idx] + right_level.largest[right_idx]
            )
            is_candidate = (100 + percent) * max_overlap >= percent * (
                left_level.smallest[left_idx] + right_level.smallest[right_idx]
            )
            matches[left_idx, right_idx], undecided[left_idx, right_idx] = (
                is_match,
                is_candidate & ~is_match,
            )
    return matches
