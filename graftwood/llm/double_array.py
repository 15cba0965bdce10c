"""A byte-level double-array trie with vectorized search from many start positions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np

_ROOT = 0
_NONE = -1


class DoubleArrayTrie:
    """A trie where state ``s`` transitions to ``t = base[s] + b`` on byte ``b`` if ``check[t] == s``.

    ``value`` stores each key's value at its terminal state.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        states = list(_place(_build_nested_trie(entries)))
        state, parent, base, value = np.array(states, np.int64).T
        size = int(max(state.max(), base.max())) + 256
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, _NONE)
        self.value = np.full(size, _NONE)
        self.base[state], self.check[state], self.value[state] = base, parent, value

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data`` that end at or before ``limits[start]``."""
        starts = np.arange(len(limits))
        states = np.full(len(limits), _ROOT)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            length += 1
            valid = np.flatnonzero(self.check[next_states] == states)
            starts, states = starts[valid], next_states[valid]
            values = self.value[states]
            terminal = np.flatnonzero(values != _NONE)
            yield length, starts[terminal], values[terminal]
            in_bounds = np.flatnonzero(starts + length < limits[starts])
            starts = starts[in_bounds]
            states = states[in_bounds]


def _build_nested_trie(entries: Mapping[bytes, int]) -> dict:
    """Build a trie of nested dicts keyed by byte, storing each key's value under ``None``."""
    root: dict = {}
    for key, value in entries.items():
        node = root
        for byte in key:
            node = node.setdefault(byte, {})
        node[None] = value
    return root


def _place(root: dict) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(state, parent, base, value)`` for each node, assigning the first base where all its children fit."""
    occupied = bytearray(b"\1" * 256 + bytes(512))
    # A single child fits any free slot. For multiple children, resume from the last fit, as few earlier slots are free.
    first_free = last_fit = 0
    queue = [(root, _ROOT, _NONE)]
    for node, state, parent in queue:
        labels, base = sorted(byte for byte in node if byte is not None), 0
        if labels:
            first_free = occupied.find(0, first_free)
            slot = first_free if len(labels) == 1 else occupied.find(0, last_fit)
            while any(occupied[slot - labels[0] + label] for label in labels[1:]):
                slot = last_fit = occupied.find(0, slot + 1)
            base = slot - labels[0]
            occupied.extend(bytes(max(base + 1024 - len(occupied), 0)))
        for label in labels:
            occupied[base + label] = 1
            queue.append((node[label], base + label, state))
        yield state, parent, base, node.get(None, _NONE)
