"""Frequency-vector trie for finding word pairs at edit distance 1 (one insertion, deletion or substitution).

The alphabet is partitioned into groups, and level ``g`` of the trie branches on a word's letter count in group ``g``.
A single edit increments at most one count and decrements at most one. The search can therefore deviate from a word's
own path at most once in each direction. The few candidates in the leaves it reaches are verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from graftwood.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    slice_by_weight,
)

_N_GROUPS = 10
_STATE_BATCH_SIZE = 2**15
_LETTER_BATCH_SIZE = 2**18


class _Level(NamedTuple):
    """The trie nodes at one depth, sorted by ``keys``, which encode (parent, letter count)."""

    keys: np.ndarray
    # Offsets of each parent's children in this level, and of each node's words in trie order.
    first_child: np.ndarray
    first_word: np.ndarray


class _SearchStates(NamedTuple):
    """A batch of search states: the query node, the candidate node, and the remaining surplus and deficit budgets."""

    own: np.ndarray
    reached: np.ndarray
    surplus: np.ndarray
    deficit: np.ndarray


class FrequencyTrie:
    """Tries over buckets of distinct words. Each bucket holds words of some length n and longer words of n + 1."""

    def __init__(self, words: list[str], buckets: np.ndarray, is_longer: np.ndarray):
        self._lengths = np.array(list(map(len, words)), np.int64)
        self._starts = lengths_to_offsets(self._lengths)
        self._letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        flat_indices = parent_indices(
            self._lengths
        ) * _N_GROUPS + _assign_letter_groups(self._letters)
        counts = np.bincount(flat_indices, minlength=len(words) * _N_GROUPS).reshape(
            -1, _N_GROUPS
        )
        # Leave an unused key between parents, so probing count +/- 1 never hits another parent's children.
        self._stride = int(counts.max(initial=0)) + 2
        self._order = np.lexsort(
            (
                *counts.T[::-1].astype(np.min_scalar_type(self._stride)),
                is_longer,
                buckets,
            )
        )
        buckets = buckets[self._order]
        is_longer = is_longer[self._order]
        is_node_start = is_run_start(buckets) | is_run_start(is_longer)
        self._roots = _initial_states(buckets[is_node_start], is_longer[is_node_start])
        self._levels = []
        for group in range(_N_GROUPS):
            keys = (np.cumsum(is_node_start) - 1) * self._stride + counts[
                self._order, group
            ]
            node_starts = np.flatnonzero(is_run_start(keys))
            first_child = np.append(
                np.flatnonzero(is_node_start[node_starts]), len(node_starts)
            )
            self._levels.append(
                _Level(
                    keys[node_starts], first_child, np.append(node_starts, len(words))
                )
            )
            is_node_start[node_starts] = True

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of same-bucket pairs at edit distance 1, as two word indices and the first mismatch position.

        Each pair is emitted once, and its second word is never one of the bucket's longer words.
        """
        first_word = self._levels[-1].first_word
        for states in self._search():
            sizes = first_word[states.own + 1] - first_word[states.own]
            left = concat_ranges(first_word[states.own], sizes)
            state_idx = parent_indices(sizes)
            low = np.where(
                (states.own == states.reached)[state_idx],
                left + 1,
                first_word[states.reached[state_idx]],
            )
            n_candidates = first_word[states.reached[state_idx] + 1] - low
            for batch in slice_by_weight(
                n_candidates * (self._lengths[self._order[left]] + 1),
                _LETTER_BATCH_SIZE,
            ):
                right = concat_ranges(low[batch], n_candidates[batch])
                yield self._verified(
                    self._order[np.repeat(left[batch], n_candidates[batch])],
                    self._order[right],
                )

    def _search(self) -> Iterator[_SearchStates]:
        """Search depth-first and yield the leaf states. Words share search states along their common path prefix."""
        stack = [(0, self._roots)]
        while stack:
            depth, states = stack.pop()
            if depth == _N_GROUPS:
                yield states
                continue
            children = self._descend(self._levels[depth], states)
            for start in range(0, len(children.own), _STATE_BATCH_SIZE):
                stack.append(
                    (
                        depth + 1,
                        _SearchStates(
                            *(
                                values[start : start + _STATE_BATCH_SIZE]
                                for values in children
                            )
                        ),
                    )
                )

    def _descend(self, level: _Level, states: _SearchStates) -> _SearchStates:
        n_children = level.first_child[states.own + 1] - level.first_child[states.own]
        state_idx = parent_indices(n_children)
        own = concat_ranges(level.first_child[states.own], n_children)
        same_count_keys = (
            level.keys[own] + ((states.reached - states.own) * self._stride)[state_idx]
        )
        # To avoid duplicate pairs, only the word with the surplus in the first differing group finds the other.
        allows_deficit = (states.deficit & (states.own != states.reached))[state_idx]
        low = np.searchsorted(level.keys, same_count_keys - states.surplus[state_idx])
        n_reached = (
            np.searchsorted(level.keys, same_count_keys + allows_deficit, side="right")
            - low
        )
        child_idx = parent_indices(n_reached)
        reached = concat_ranges(low, n_reached)
        own = own[child_idx]
        state_idx = state_idx[child_idx]
        delta = same_count_keys[child_idx] - level.keys[reached]
        has_pairs = (own != reached) | (
            level.first_word[own + 1] - level.first_word[own] > 1
        )
        children = (
            own,
            reached,
            states.surplus[state_idx] & (delta <= 0),
            states.deficit[state_idx] & (delta >= 0),
        )
        return _SearchStates(*(values[has_pairs] for values in children))

    def _verified(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the candidate pairs whose common prefix and suffix cover everything except a single edit."""
        lengths = self._lengths[right]
        length_diff = self._lengths[left] - lengths
        pair_idx = parent_indices(lengths)
        pos = concat_ranges(0, lengths)
        left_idx = self._starts[left][pair_idx] + pos
        right_letters = self._letters[self._starts[right][pair_idx] + pos]
        prefix_mismatches = np.flatnonzero(self._letters[left_idx] != right_letters)
        suffix_mismatches = np.flatnonzero(
            self._letters[left_idx + length_diff[pair_idx]] != right_letters
        )
        first_mismatch = lengths.copy()
        last_mismatch = np.full(len(lengths), -1)
        np.minimum.at(
            first_mismatch, pair_idx[prefix_mismatches], pos[prefix_mismatches]
        )
        np.maximum.at(
            last_mismatch, pair_idx[suffix_mismatches], pos[suffix_mismatches]
        )
        is_one_edit = np.where(
            length_diff == 1,
            last_mismatch < first_mismatch,
            last_mismatch == first_mismatch,
        )
        return left[is_one_edit], right[is_one_edit], first_mismatch[is_one_edit]


def _assign_letter_groups(letters: np.ndarray) -> np.ndarray:
    """Assign letters to groups in snake order by frequency, so the groups have roughly equal total frequency."""
    frequencies = np.bincount(letters)
    cycle_pos = np.empty(len(frequencies), np.int64)
    cycle_pos[np.argsort(-frequencies, kind="stable")] = np.arange(len(frequencies)) % (
        2 * _N_GROUPS
    )
    return np.minimum(cycle_pos, 2 * _N_GROUPS - 1 - cycle_pos)[letters]


def _initial_states(buckets: np.ndarray, is_longer: np.ndarray) -> _SearchStates:
    """Start every search at the root of its bucket's shorter words. Longer words get no deficit budget."""
    own = np.flatnonzero(~is_longer | ~is_run_start(buckets))
    return _SearchStates(
        own, own - is_longer[own], np.ones(len(own), bool), ~is_longer[own]
    )
