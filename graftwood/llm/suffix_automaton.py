"""Find maximal common substrings with an indexed text in linear time, even for highly repetitive input."""

from __future__ import annotations

from collections.abc import Iterator


class SuffixAutomaton:
    """An automaton that accepts the substrings of ``tokens``. Each state groups substrings with the same end positions."""

    def __init__(self, tokens: list[int]):
        # Per-state arrays: transitions, suffix link, maximum substring length and end of the first occurrence.
        transitions = [{}]
        suffix_link = [-1]
        max_length = [0]
        first_end = [0]
        last = 0

        def add_state(*values) -> int:
            for column, value in zip(
                (transitions, suffix_link, max_length, first_end), values, strict=True
            ):
                column.append(value)
            return len(transitions) - 1

        for end, token in enumerate(tokens, 1):
            state, last = last, add_state({}, 0, end, end)
            while state >= 0 and token not in transitions[state]:
                transitions[state][token] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = transitions[state][token]
            if max_length[target] > max_length[state] + 1:
                clone = add_state(
                    dict(transitions[target]),
                    suffix_link[target],
                    max_length[state] + 1,
                    first_end[target],
                )
                suffix_link[last] = suffix_link[target] = clone
                while state >= 0 and transitions[state][token] == target:
                    transitions[state][token] = clone
                    state = suffix_link[state]
        self._moves = transitions
        self._link = suffix_link
        self._longest = max_length
        self._first_end = first_end

    def matches(
        self, query: list[int], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the matches in ``query`` that have at least ``min_length`` tokens and are not part of a longer match.

        Each match is a tuple of (start of the first occurrence in the indexed text, start in ``query``, length).
        """
        state = length = 0
        for end, token in enumerate([*query, None]):
            if length >= min_length and token not in self._moves[state]:
                yield self._first_end[state] - length, end - length, length
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
